"""Shared helpers for reading documents and joining operator results back to them."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.llm.arrays import slice_by_size
from creditloom.operators.ranges import with_value_ranges

MAX_BATCH_BYTES = 2**21
DOCUMENT_KEY = ("digest", "doc_id")


def sanitize_text(text_col: str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their last column to keep intermediate arrays small."""
    for batch in batches:
        values = batch.columns[-1]
        if pa.types.is_nested(values.type):
            yield batch
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
            yield from (batch[rows] for rows in slice_by_size(sizes, MAX_BATCH_BYTES))


def map_arrow_columns(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_cols: Sequence[Column | str],
    func: Callable[..., Sequence[pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to `input_cols` as Arrow arrays; return `passthrough_cols` and its outputs."""
    projected = df.select(*passthrough_cols, *input_cols)
    n_passthrough = len(passthrough_cols)
    schema = StructType(
        projected.schema.fields[:n_passthrough]
        + StructType.fromDDL(output_schema).fields
    )
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = func(*batch.columns[n_passthrough:])
            yield pa.record_batch([*batch.columns[:n_passthrough], *results], names)

    return projected.mapInArrow(map_batches, schema)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily evaluates `factory(*args)` once per Python worker.

    The arguments, such as a vocabulary, are broadcast. The result is cached inside the broadcast
    value, which a worker retains for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["definition"])
        return state["built"]

    return get_or_create


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `DOCUMENT_KEY` and `text`. The digest distinguishes texts with null or duplicate ids.

    Call this before exploding a text to avoid rehashing it for every exploded row.
    """
    return docs.select(F.xxhash64(text_col), id_col, text_col).toDF(
        *DOCUMENT_KEY, "text"
    )


def with_document_ranges(df: DataFrame, size_col: str) -> DataFrame:
    """Assign rows to ranges ordered by integer `doc_id` (nulls first), then by `size_col`.

    Including the size reduces skew by spreading null or placeholder ids over many ranges.
    """
    # The fraction stays below 0.5, so a very large id never rounds up to the next id.
    size_fraction = F.log2(F.col(size_col) + 1) / 128
    null_sort_key = (size_fraction - 2) * 2.0**64
    return with_value_ranges(
        df, F.coalesce(F.col("doc_id") + size_fraction, null_sort_key)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with user columns."""
    return f"working_{uuid.uuid4().hex}"


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str,
    text_col: str,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `findings` to `docs`, and add or replace the columns from `derive_columns`.

    `findings` contains `DOCUMENT_KEY` and an array `found`, which is passed to `derive_columns`.
    Unmatched documents get an empty array.
    """
    digest_col = temp_column_name()
    findings_col = temp_column_name()
    doc_id = F.col(id_col)
    finding = F.col(findings_col)
    join_condition = (F.col(digest_col) == finding["digest"]) & doc_id.eqNullSafe(
        finding["doc_id"]
    )
    # Compute the digest before the join so texts are shuffled only if the output needs them. A
    # shuffled hash join on the narrow findings streams the texts; a sort-merge join would sort them.
    build_side = findings.select(F.struct("*").alias(findings_col)).hint("shuffle_hash")
    return (
        docs.withColumn(digest_col, F.xxhash64(text_col))
        .join(build_side, join_condition, "left")
        .withColumns(dict(derive_columns(F.coalesce(finding["found"], F.array()))))
        .drop(digest_col, findings_col)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often array functions reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
