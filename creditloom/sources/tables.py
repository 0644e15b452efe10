"""Read and write Parquet tables, and build small DataFrames of statistics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the DataFrame to `<folder>/<name>.parquet` and read it back.

    Overwrites any existing table with that name; the rest of the folder is left unchanged.
    """
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a local relation of statistics or model parameters, which needs no tasks to read."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
