"""Tokenize text with a Hugging Face `tokenizers` file and a per-worker word cache."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from creditloom.llm.arrays import from_lists, lengths_to_offsets, to_binary
from creditloom.llm.documents import map_arrow_columns, cache_per_worker, sanitize_text
from creditloom.llm.word_cache import WordCache

ID_TYPE = "<u4"
ID_BYTES = 4

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "It's a  Probe:\n\nÉté, naïve Straße\t1234 x2 (don't) \r\n we'll.\nΟΔΟΣ 中文 a_b end. "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document without truncation and return `doc_id` and `ids`.

    `ids` holds the token ids followed by `end_id`, packed as little-endian 32-bit integers. No
    other special tokens are added, and any that appear literally in a text are encoded as plain
    text. Null and empty texts produce only `end_id`. Each input row produces one output row,
    regardless of its id; other columns are ignored. The tokenizer is read on the driver, so
    executors do not need a copy of the file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, definition)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, lengths = from_lists(get_encoder().encode(texts))
        terminated_ids = np.insert(ids.astype(ID_TYPE), lengths.cumsum(), end_id)
        return [to_binary(terminated_ids, lengths_to_offsets(lengths + 1))]

    doc_id = F.col(id_col).alias("doc_id")
    return map_arrow_columns(
        docs, [doc_id], [sanitize_text(text_col)], encode, "ids binary"
    )


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word in a `WordCache`.

    Falls back to encoding whole texts if the tokenizer has an unsupported pre-tokenizer or
    non-special added tokens, or if cached and direct encoding disagree on a probe text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache, self._spelling = (
            WordCache(self._encode_words),
            self._learn_spelling(),
        )
        self.by_word = (
            bool(self._spelling)
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and self._cache.encode(pa.array([_PROBE_TEXT])).to_pylist()
            == [self._ids(_PROBE_TEXT)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word:
            return self._cache.encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = []
        offsets = [0]
        model_tokenize = self._tokenizer.model.tokenize
        for word in words:
            # Fast path: a run of letters needs no pre-tokenization, which dominates encoding time.
            if _LATIN_WORD.fullmatch(word):
                ids += [
                    token.id for token in model_tokenize(word.translate(self._spelling))
                ]
            else:
                ids += self._ids(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_spelling(self) -> list[str]:
        """Build a translation table from Latin-1 characters to their normalized, pre-tokenized form.

        Returns an empty list unless the pre-tokenizer is `ByteLevel` or `Sequence`.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not isinstance(
            pre_tokenizer, pre_tokenizers.ByteLevel | pre_tokenizers.Sequence
        ):
            return []
        normalize = normalizer.normalize_str if normalizer else str
        pieces_per_char = (
            pre_tokenizer.pre_tokenize_str(normalize(chr(code))) for code in range(256)
        )
        return ["".join(piece for piece, _ in pieces) for pieces in pieces_per_char]
