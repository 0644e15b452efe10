"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split into full-length sequences, and the remainder by the binary digits of its
length. Chunks of equal length form a bucket, and each chunk is its own sequence. No sequence spans
documents, so a batch drawn from one bucket needs neither padding nor an attention mask.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import with_document_ranges
from creditloom.llm.tokenizing import ID_BYTES
from creditloom.operators.ranges import RANGE_COLUMN, with_row_numbers, range_count
from creditloom.sources.storage import COMPACT_PARQUET


def split_into_chunks(tokenized: DataFrame, max_length: int = 1024) -> DataFrame:
    """Split the `ids` from `tokenize` into chunks: `doc_id, start, length, doc_tokens, ids`.

    Lengths are powers of two up to `max_length`, longest first, and each token is in exactly one
    chunk, regardless of document length. Null or empty ids and empty input produce no chunks.
    Duplicate rows and rows with a null `doc_id` are split like any other. Other columns are
    ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    n_tokens = F.col("doc_tokens")
    slot = F.col("slot")
    n_full = F.floor(n_tokens / max_length)
    # A document has a slot for each full sequence, then one for each shorter power of two.
    slots = F.sequence(F.lit(0), n_full + max_length.bit_length() - 1)
    shift_bits = F.greatest(slot - n_full + 1, F.lit(0)).cast("int")
    length = F.call_function("shiftright", F.lit(max_length), shift_bits).cast("long")
    start = F.when(slot < n_full, slot * length).otherwise(
        n_tokens.bitwiseAND(-2 * length)
    )
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return (
        tokenized.select("doc_id", "ids")
        .withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("long"))
        .withColumn("slot", F.explode(slots))
        .filter((slot < n_full) | (n_tokens.bitwiseAND(length) > 0))
        .select("doc_id", start, length, n_tokens, ids)
        .toDF("doc_id", "start", "length", "doc_tokens", "ids")
    )


def pack_sequences(
    tokenized: DataFrame, output_dir: str, max_length: int = 1024
) -> DataFrame:
    """Write the output of `split_into_chunks` to `<output_dir>/length=<n>` and read it back.

    The directory must not exist yet. Each task writes its tokens directly to their buckets, without
    a shuffle.
    """
    chunks = split_into_chunks(tokenized, max_length)
    chunks.write.options(**COMPACT_PARQUET).partitionBy("length").parquet(output_dir)
    return (
        chunks.sparkSession.read.schema(chunks.schema)
        .parquet(output_dir)
        .select(chunks.columns)
    )


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Add `sequence_id` and `offset`, which is always 0 because a chunk fills its sequence.

    Ids are consecutive from 0, ordered by descending length, then by the integer `doc_id`,
    `doc_tokens` and `start`. Each bucket is therefore a contiguous id range that a data loader can
    slice into batches.
    """
    ranged = with_document_ranges(chunks, "doc_tokens")
    # Number each bucket range by range to avoid skew, as most tokens are in the longest bucket.
    bucket = F.bit_count(F.col("length") - 1)
    ranges_per_bucket = range_count(chunks.sparkSession) + 1
    ranged = ranged.withColumn(
        RANGE_COLUMN, F.col(RANGE_COLUMN) - bucket * ranges_per_bucket
    )
    return with_row_numbers(
        ranged, [], ["doc_id", "doc_tokens", "start"], "sequence_id"
    ).withColumns(
        {"sequence_id": F.col("sequence_id") - 1, "offset": F.lit(0).cast("long")}
    )
