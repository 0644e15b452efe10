"""Tests that sequence packing preserves all tokens, never mixes documents and needs no padding."""

import zlib
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.packing import (
    split_into_chunks,
    assign_sequence_ids,
    pack_sequences,
)
from creditloom.sources.tables import local_table, read_table
from tests.llm.corpora import reference_token_ids, load_reference_tokenizer
from tests.support import collect_tuples


def make_tokenized_df(spark, sizes):
    rows = [
        (doc_id, n and np.arange(n, dtype="<u4").tobytes(), 7) for doc_id, n in sizes
    ]
    return local_table(spark, rows, "doc_id long, ids binary, length int")


def test_splits_document_into_power_of_two_chunks(spark):
    chunks = (
        split_into_chunks(make_tokenized_df(spark, [(1, 45)]), max_length=16)
        .orderBy("start")
        .collect()
    )
    assert [(c.start, c.length) for c in chunks] == [
        (0, 16),
        (16, 16),
        (32, 8),
        (40, 4),
        (44, 1),
    ]
    assert (
        b"".join(chunk.ids for chunk in chunks) == np.arange(45, dtype="<u4").tobytes()
    )


def test_partitions_by_length_with_contiguous_sequence_ids(spark, tmp_path):
    sizes = [(2**62, 100_003), (-5, 1), (3, 12), (3, 12), (None, 6), (4, None), (9, 64)]
    chunks_df = pack_sequences(
        make_tokenized_df(spark, sizes).repartition(3),
        str(tmp_path / "out"),
        max_length=64,
    )
    sequences = assign_sequence_ids(chunks_df).orderBy("sequence_id").collect()

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    sort_keys = [(-row.length, row.doc_id or -99, row.start) for row in sequences]
    assert sort_keys == sorted(sort_keys) and {row.offset for row in sequences} == {0}
    assert all(len(row.ids) == 4 * row.length for row in sequences)
    token_counts = Counter()
    for row in sequences:
        token_counts[row.doc_id] += row.length
    assert token_counts == {2**62: 100_003, -5: 1, 3: 24, None: 6, 9: 64}
    partition_dirs = {path.name for path in (tmp_path / "out").glob("length=*")}
    assert partition_dirs == {f"length={n}" for n in (1, 2, 4, 8, 32, 64)}


def test_duplicate_doc_ids_are_ordered_by_token_count(spark):
    doc_ids = [None, -(2**63), -(2**53) - 1, -(2**53), 0, 2**53, 2**53 + 1]
    sizes = [(doc_id, size) for doc_id in doc_ids for size in range(1, 30)]
    chunks_df = split_into_chunks(
        make_tokenized_df(spark, sizes[::-1]).repartition(3), max_length=1
    )
    sequences_df = assign_sequence_ids(chunks_df).orderBy("sequence_id")
    assert collect_tuples(sequences_df.select("doc_id", "doc_tokens", "start")) == [
        (doc_id, size, start) for doc_id, size in sizes for start in range(size)
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        assign_sequence_ids(
            pack_sequences(make_tokenized_df(spark, []), str(tmp_path / "out"))
        ).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        split_into_chunks(make_tokenized_df(spark, []), max_length=1000)


def test_packing_query_preserves_all_tokens(spark, small_dir):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    rows = collect_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: reference_token_ids(tokenizer, text, 0) for doc_id, text in rows
    }
    token_counts = Counter()
    for chunk in queries.packing(spark, small_dir).orderBy("start").collect():
        token_bytes = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, 4 * chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_bytes),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_bytes[4 * chunk.start :][: 4 * chunk.length]
        )
        assert 1024 % chunk.length == 0
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in tokens_by_doc.items()
    }
