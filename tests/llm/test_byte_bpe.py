"""Tests for the vectorized byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.byte_bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
    text_encoder,
)
from creditloom.llm.tokenizing import get_tokenizer_path
from creditloom.sources.tables import read_table
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import collect_tuples

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def load_bpe_and_reference(name: str) -> tuple[ByteBpe, tiktoken.Encoding]:
    entries = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_file(get_tokenizer_path(name)), reference


@pytest.fixture(scope="module")
def english():
    return load_bpe_and_reference("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(name):
    bpe, reference = load_bpe_and_reference(name)
    cached_encoder = text_encoder(bpe.ranks, bpe.pattern)
    alphabet = st.sampled_from([*" \n'stdaeé1!\x1c\x85\u00a0"]) | st.characters(
        exclude_categories=["Cs", "Cn"]
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(st.text(alphabet, max_size=40), max_size=8))
    def check_encoding(texts):
        ids = bpe.encode(texts)
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]
        assert (
            cached_encoder(pa.array(texts, pa.string())).to_pylist() == ids.to_pylist()
        )

    check_encoding()


def test_matches_tiktoken_at_and_beyond_bucket_boundaries(english):
    bpe, reference = english
    letters = "".join(filter(str.isalpha, generate_text(20_000, 1)))
    sizes = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        50_000
    ]
    texts = [
        run[:size]
        for size in sizes
        for run in (letters, "a" * size, " " * size, "=-" * size)
    ]
    assert bpe.encode(texts).to_pylist() == [
        reference.encode_ordinary(t) for t in texts
    ]


def test_leftmost_pair_merges_first_on_rank_tie():
    bpe = ByteBpe(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    assert bpe.encode(["aaaaa", "xyz", "xyzx"]).to_pylist() == [
        [256, 256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_custom_split_pattern_allows_merges_across_words():
    line_encoder = text_encoder(SINGLE_BYTES | {b"a ": 256, b"a b": 257}, r".+|\n")
    assert line_encoder(pa.array(["a b\na c"])).to_pylist() == [[257, 10, 256, 99]]


def test_rejects_incomplete_vocabulary_and_unknown_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    for unknown_id in (256, 301):
        with pytest.raises(IndexError):
            ByteBpe(SINGLE_BYTES | {b"ab": 300}).decode(pa.array([[unknown_id]]))


def test_edge_case_rows_and_empty_input_round_trip(spark, english):
    bpe, reference = english
    for rows in (edge_case_rows(), []):
        docs_df = documents(spark, rows)
        expected = Counter(
            (
                doc_id,
                tuple(reference.encode_ordinary(text or "")),
                (text or "").encode(),
            )
            for doc_id, text in rows
        )
        decoded_df = decode_documents(encode_documents(docs_df, bpe), bpe)
        for result_df in (decoded_df, encode_documents(docs_df, bpe, round_trip=True)):
            assert (
                Counter(
                    (key, tuple(ids), text)
                    for key, ids, text in collect_tuples(result_df)
                )
                == expected
            )


def test_round_trip_query_hashes_match_tiktoken(spark, small_dir, english):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = english[1].encode_ordinary(text)
        hashes = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *hashes

    rows = collect_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    actual = collect_tuples(queries.byte_bpe_round_trip(spark, small_dir))
    assert sorted(actual) == sorted(build_expected_row(*row) for row in rows)
