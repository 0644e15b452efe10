"""Test that per-word encoding matches whole-text encoding by the tokenizers library."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from creditloom.functions.text import WHITESPACE
from creditloom.llm import word_cache
from creditloom.llm.tokenizing import TextEncoder, tokenize, get_tokenizer_path
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r'stdAéßÿ×.,!1_\u00a0\u0301\u2028\x1c\x85Σ中", "  ", "'ll", "word"]
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return load_reference_tokenizer(request.param)


def assert_matches_reference_ids(
    encoder: TextEncoder, tokenizer, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoder_matches_reference_tokenizer_on_arbitrary_text(tokenizer):
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word
    text_strategy = st.lists(
        EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=12
    ).map("".join)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(st.lists(text_strategy, max_size=3))
    def check_matches_reference(texts):
        assert_matches_reference_ids(encoder, tokenizer, texts)

    check_matches_reference()
    latin_texts = [
        f" {chr(code)}a{chr(code)} a{chr(code)}{chr(code)}" for code in range(0x250)
    ]
    whitespace_texts = [
        f"a{first}{second}  b{first}\n\nc"
        for first in WHITESPACE
        for second in WHITESPACE
    ]
    long_words = [
        char * n + suffix
        for char in "a\0"
        for n in (22, 23, 24, 25)
        for suffix in ("", "b")
    ]
    for _ in range(2):
        assert_matches_reference_ids(
            encoder, tokenizer, latin_texts + whitespace_texts + long_words
        )


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 4)
    monkeypatch.setattr(word_cache, "REMEMBERED_IDS", 500)
    encoder = TextEncoder(tokenizer.to_str())
    for n_words in (20, 30, 2000, 20, 30):
        assert_matches_reference_ids(encoder, tokenizer, [generate_text(n_words, 1)])


def test_each_word_is_encoded_only_once():
    cache_misses = []

    def fake_encode(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = word_cache.WordCache(fake_encode)
    assert cache.encode(pa.array(["to be, be", ""])).to_pylist() == [[2, 3, 1, 3], []]
    assert cache.encode(pa.array(["to be  free"])).to_pylist() == [[2, 3, 6]]
    assert cache_misses == ["to", " be", ",", "  free"]


@pytest.mark.parametrize(
    "splitter", [None, pre_tokenizers.ByteLevel(add_prefix_space=True)]
)
def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(splitter):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = splitter
    encoder = TextEncoder(tokenizer.to_str())
    assert not encoder.by_word
    assert_matches_reference_ids(encoder, tokenizer, [generate_text(100, 2), ""])


def test_edge_case_rows_are_fully_tokenized(spark):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    result_df = tokenize(
        documents(spark, edge_case_rows()),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, 2))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(collect_tuples(result_df)) == Counter(expected)
