"""Cache token ids per word to avoid re-encoding repeated words.

GPT-2-style byte-level tokenizers never merge across the start of whitespace or from a letter into
punctuation, and about 90% of words are repeats. Word splitting, cache lookup and id substitution
are vectorized, so the tokenizer is only called on cache misses.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    expand_spans,
    to_binary,
)

# These sizes limit a cache to 64 MB for the hash table and 64 MB for the token id buffer, although
# a very large text can grow the buffer.
SLOT_BITS = 21
REMEMBERED_IDS = 2**24

_KEY_BYTES = 24
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64) | 1
)
# Masks that pad a word to the key width, indexed by word length. 0xFF never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8)).view(
    np.uint64
)

# A word starts where a byte's separator level exceeds the previous byte's binding level.
_SPACES, _MARKS, _LETTERS = map(
    str.encode, (string.whitespace, string.punctuation, string.ascii_letters)
)
_SEPARATOR_LEVELS = bytes(
    2 if byte in _SPACES else byte in _MARKS for byte in range(256)
)
_BINDING_LEVELS = bytes(
    2 if byte in _SPACES else byte not in _LETTERS for byte in range(256)
)


class WordCache:
    """A direct-mapped cache from words to token ids, cleared when its id buffer is nearly full."""

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating the token ids of its words."""
        if self._n_ids > REMEMBERED_IDS * 7 // 8:
            self._clear()
        text_bytes, text_offsets = from_binary(texts)
        word_offsets = _find_word_boundaries(text_bytes, text_offsets)
        keys, is_cacheable = _keys(text_bytes, word_offsets)
        slots = (keys @ _HASH_MULTIPLIERS >> 64 - SLOT_BITS).view(np.int64)
        entries = self._entries.take(slots, axis=0)
        key_diff = entries[:, :3] ^ keys
        key_diff = key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]
        spans = entries[:, 3].astype(np.int64)

        misses = np.flatnonzero((key_diff != 0) | (spans == 0) | ~is_cacheable)
        spans[misses] = self._add(to_binary(text_bytes, word_offsets).take(misses))
        misses = misses[is_cacheable[misses]]
        misses = misses[np.unique(slots[misses], return_index=True)[1]]
        self._entries[slots[misses]] = np.column_stack(
            [keys[misses], spans[misses].view(np.uint64)]
        )

        starts, lengths = spans >> 32, spans & 2**32 - 1
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets, self._ids.take(expand_spans(starts, lengths))
        )

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode words into the id buffer and return their spans as `start << 32 | length`."""
        dict_encoded = words.dictionary_encode()
        distinct_words = (
            dict_encoded.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, lengths = from_lists(self._encode_words(distinct_words))
        offsets = self._n_ids + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._n_ids : offsets[-1]] = ids
        self._n_ids = offsets[-1]
        return (offsets[:-1] << 32 | lengths)[dict_encoded.indices.to_numpy()]

    def _clear(self) -> None:
        # Each entry holds a key and a packed span. Buffer offsets start at 1, so a span of 0 always
        # marks an empty slot.
        self._entries = np.zeros((2**SLOT_BITS, 4), np.uint64)
        self._ids, self._n_ids = np.zeros(REMEMBERED_IDS, np.int32), 1


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    raw = text_bytes.tobytes()
    separator_levels, binding_levels = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_SEPARATOR_LEVELS, _BINDING_LEVELS)
    )
    is_start = np.zeros(len(text_bytes) + 1, bool)
    is_start[1:-1] = separator_levels[1:] > binding_levels[:-1]
    # Don't split after characters with these UTF-8 lead bytes, as they may be whitespace too.
    is_start[2:] &= text_bytes[:-1] != 0xC2
    is_start[3:] &= (text_bytes[:-2] < 0xE1) | (text_bytes[:-2] > 0xE3)
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _keys(
    text_bytes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (leading bytes as three uint64s) and whether the word fits."""
    lengths = np.diff(word_offsets)
    windows = np.ndarray(
        len(text_bytes),
        f"V{_KEY_BYTES}",
        np.pad(text_bytes, (0, _KEY_BYTES)),
        strides=1,
    )
    keys = windows[word_offsets[:-1]].view(np.uint64).reshape(-1, 3)
    keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys, lengths <= _KEY_BYTES
