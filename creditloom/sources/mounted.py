"""Read and write many small files on a mounted file system directly from Spark tasks.

On a `file:` path without its native library, Hadoop spawns a `chmod` process for each folder, file
and checksum. Spark then commits and lists all of them in a single process. With one file per
upload, that takes far longer than scoring. This module uses the same layout as `partitionBy`.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARSE_BATCH_BYTES = 4_000_000


def write_files(
    lines_df: DataFrame,
    partition_cols: Sequence[str],
    folder: str,
    file_name: str,
    header="",
) -> None:
    """Write `header` followed by the `text` lines to `file_name` in each partition folder.

    Rows with the same partition key must be contiguous within one Spark partition. Each file is
    written to a temporary path and renamed atomically, so task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_values, group_rows in groupby(rows, itemgetter(slice(-1))):
            partition_dir = _partition_path(folder, partition_cols, partition_values)
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
            with open(temp_path, "wb") as file:
                file.write(header.encode())
                file.writelines(row[-1] + b"\n" for row in group_rows)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        yield from ()

    encoded_df = lines_df.select(
        *[F.col(name).cast("string") for name in partition_cols],
        F.col("text").cast("binary"),
    )
    encoded_df.mapInArrow(write_partition, "nothing int").collect()


def read_csv_files(
    keys_df: DataFrame, folder: str, file_name: str, header: str, schema: StructType
) -> DataFrame:
    """Read the CSV files written by `write_files` for the given keys, adding partition columns."""
    partition_cols = keys_df.columns
    arrow_schema = to_arrow_schema(schema)
    indexed_schema = pa.schema([pa.field("_file_no", pa.int64()), *arrow_schema])

    def read_indexed_lines(
        file_index: int, partition_values: Sequence
    ) -> Iterator[bytes]:
        with open(
            f"{_partition_path(folder, partition_cols, partition_values)}/{file_name}",
            "rb",
        ) as file:
            file.seek(len(header.encode()))
            in_quotes = False
            for line in file:
                yield line if in_quotes else b"%d,%b" % (file_index, line)
                in_quotes ^= line.count(b'"') % 2

    def parse_buffer(
        buffer: bytearray, key_batch: pa.RecordBatch
    ) -> list[pa.RecordBatch]:
        records = csv.read_csv(
            pa.py_buffer(buffer),
            csv.ReadOptions(
                column_names=indexed_schema.names, use_threads=False, block_size=2**30
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=indexed_schema,
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )
        record_keys = pa.table(key_batch).take(records["_file_no"])
        output_columns = [*record_keys.columns, *records.columns[1:]]
        return pa.table(
            output_columns, names=[*partition_cols, *arrow_schema.names]
        ).to_batches()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch in batches:
            buffer = bytearray()
            for file_index, partition_values in enumerate(
                zip(*key_batch.to_pydict().values())
            ):
                buffer += b"".join(read_indexed_lines(file_index, partition_values))
                if len(buffer) >= _PARSE_BATCH_BYTES:
                    yield from parse_buffer(buffer, key_batch)
                    buffer = bytearray()
            if buffer:
                yield from parse_buffer(buffer, key_batch)

    return keys_df.mapInArrow(read_partition, StructType([*keys_df.schema, *schema]))


def _partition_path(
    folder: str, partition_cols: Sequence[str], values: Sequence
) -> str:
    def escape_value(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
            or _NULL_PARTITION
        )

    return "/".join(
        [
            folder,
            *[
                f"{name}={escape_value(value)}"
                for name, value in zip(partition_cols, values)
            ],
        ]
    )
