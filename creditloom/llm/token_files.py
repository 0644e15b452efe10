"""Token files: frequency-ranked ids encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Token ids are remapped to their frequency rank in the corpus, so the 256 most frequent take one
byte. Each rank takes one to four little-endian data bytes. Its length is stored separately, in two
bits of a control byte shared by four ranks. A lookup table over all 256 control bytes makes
decoding branchless.

The output directory contains two Parquet tables, so Spark's commit protocol handles executor
failures on any file system.

    vocabulary/              rank, token_id, n_uses
    documents/shard=<n>/     doc_id, start, n_tokens, control, data

Documents are sorted by `doc_id` within and across shards, and `start` is a document's global token
offset. Each document is padded with rank 0 to a multiple of four ranks, so it can be decoded
independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    expand_spans,
    to_binary,
)
from creditloom.llm.documents import (
    map_arrow_columns,
    split_batches,
    with_document_ranges,
)
from creditloom.llm.tokenizing import ID_BYTES, ID_TYPE
from creditloom.operators.ranges import RANGE_COLUMN, with_running_totals
from creditloom.sources import storage
from creditloom.sources.tables import local_table

MAX_VOCABULARY = 2**22

_VOCABULARY_SCHEMA = "rank int, token_id long, n_uses long"
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, control binary, data binary, shard int"
)

# Lookup tables indexed by control byte: the byte lengths of its four values, their sum, and a mask
# of which of their 16 bytes are stored.
_BYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _BYTE_LENGTHS.sum(axis=1)
_STORED_BYTE_MASK = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes. The count must be a multiple of four."""
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by `encode_values`."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return unpacked.view(ID_TYPE)


def write_token_files(tokenized: DataFrame, path: str) -> None:
    """Write the output of `tokenize` (an integer `doc_id` and `ids`) to a new directory.

    Rows are never split or truncated. Null `ids` are treated as empty. Rows with a null `doc_id`
    sort first, and rows with the same `doc_id` are adjacent, shortest first. Empty input produces a
    directory with no documents. Other columns are ignored. Token ids must be below
    `MAX_VOCABULARY`.
    """
    spark = tokenized.sparkSession
    ids = F.coalesce("ids", F.lit(b""))
    n_tokens = (F.length(ids) / ID_BYTES).cast("long")
    docs = tokenized.select(
        F.col("doc_id").cast("long"), n_tokens.alias("n_tokens"), ids.alias("ids")
    )
    with storage.Workspace(spark, "tokens") as workspace:
        docs = workspace.store(docs)
        vocabulary = [
            (rank, *row) for rank, row in enumerate(_count_token_frequencies(docs))
        ]
        local_table(spark, vocabulary, _VOCABULARY_SCHEMA).coalesce(1).write.parquet(
            f"{path}/vocabulary"
        )

        # Encode documents before sorting them to minimize shuffle size.
        encode = _make_encoder(
            np.array([token_id for _, token_id, _ in vocabulary], np.int64)
        )
        with_ranges = with_document_ranges(docs, "n_tokens")
        encoded = with_ranges.select(
            RANGE_COLUMN, "doc_id", "n_tokens", encode("ids").alias("coded")
        )
        with_totals = with_running_totals(
            encoded, [], ["doc_id", "n_tokens", "coded"], ["n_tokens"]
        )
        start = (F.col("n_tokens_upto") - F.col("n_tokens")).alias("start")
        (
            with_totals.select(
                "doc_id",
                start,
                "n_tokens",
                "coded.*",
                F.col(RANGE_COLUMN).alias("shard"),
            )
            .sortWithinPartitions("shard", "start", "doc_id")
            .write.partitionBy("shard")
            .parquet(f"{path}/documents", compression="none")
        )
    storage.commit(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id, start, n_tokens, shard` and decode its original `ids`."""
    if not storage.is_committed(spark, path):
        raise FileNotFoundError(f"{path} holds no complete token files")
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").toArrow()
    )
    rank_to_id = vocabulary.sort_by("rank")["token_id"].to_numpy().astype(ID_TYPE)

    def decode(n_tokens: pa.Array, control: pa.Array, data: pa.Array) -> list[pa.Array]:
        lengths = n_tokens.to_numpy()
        control_bytes, control_offsets = from_binary(control)
        ranks = decode_values(control_bytes, from_binary(data)[0])
        ranks = np.delete(
            ranks, expand_spans(4 * control_offsets[:-1] + lengths, -lengths % 4)
        )
        return [to_binary(rank_to_id.take(ranks), lengths_to_offsets(lengths))]

    encoded = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    inputs = [F.col("n_tokens").alias("length"), "control", "data"]
    return map_arrow_columns(
        encoded, ["doc_id", "start", "n_tokens", "shard"], inputs, decode, "ids binary"
    )


def _count_token_frequencies(docs: DataFrame) -> list[tuple[int, int]]:
    """Return `(token_id, count)` pairs sorted by descending count, then ascending id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches):
            ids, _ = from_binary(batch[0], ID_TYPE)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"Token id {ids.max()} is not below {MAX_VOCABULARY}")
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch([seen_ids, counts[seen_ids]], ["token_id", "n_uses"])

    partial_counts = docs.select("ids").mapInArrow(
        count_partition, "token_id long, n_uses long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n_uses")).collect()
    return sorted(map(tuple, totals), key=lambda row: (-row[1], row[0]))


def _make_encoder(rank_to_id: np.ndarray):
    """Build an Arrow UDF that encodes `ids` as a struct of `control` and `data`."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    @F.arrow_udf("control binary, data binary")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(pa.record_batch([ids], ["ids"]) for ids in arrays):
            ids, offsets = from_binary(batch[0], ID_TYPE)
            lengths = np.diff(offsets)
            ranks = np.insert(
                id_to_rank.take(ids), np.repeat(offsets[1:], -lengths % 4), 0
            )
            control, data = encode_values(ranks)
            control_offsets = lengths_to_offsets((lengths + 3) // 4)
            data_offsets = lengths_to_offsets(_GROUP_BYTES.take(control))[
                control_offsets
            ]
            streams = [
                to_binary(control, control_offsets),
                to_binary(data, data_offsets),
            ]
            yield pa.StructArray.from_arrays(streams, ["control", "data"])

    return encode
