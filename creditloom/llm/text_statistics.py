"""Document-level text quality features for any language with whitespace-delimited words."""

import unicodedata
from collections import Counter
from collections.abc import Iterable

import numpy as np

# Character classes by Unicode category prefix. The first match wins.
CHARACTER_CLASSES = {
    "upper_case": ("Lu", "Lt"),
    "other_letter": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "space": ("Z",),
    "control": ("C",),
}
STATISTICS = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "alphabetic_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_trigram_share",
    "sentence_ends_per_word",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_SENTENCE_ENDS = (".", "!", "?", "。")
_MAX_SHORT_WORD_LENGTH = 3


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index.

    Covers the first two Unicode planes. The last entry is shared by all higher code points.
    """
    categories = [
        unicodedata.category(chr(code_point)) for code_point in range(0x20001)
    ]
    class_by_category = {
        category: [
            category.startswith(prefixes) for prefixes in CHARACTER_CLASSES.values()
        ].index(True)
        for category in set(categories)
    }
    return np.array([class_by_category[category] for category in categories], np.uint8)


_CHAR_CLASS_TABLE = _build_char_class_table()


def text_statistics(texts: Iterable[str]) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. An empty text produces all zeros."""
    return np.array([_compute_statistics(text) for text in texts], np.float32).reshape(
        -1, len(STATISTICS)
    )


def _compute_statistics(text: str) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        _CHAR_CLASS_TABLE.take(code_points, mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )
    words = text.split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_trigrams = max(len(words) - 2, 0)
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(class_counts / max(len(text), 1)).tolist(),
        len(words),
        word_lengths.sum() / n_words,
        word_lengths.max(initial=0),
        np.count_nonzero(word_lengths <= _MAX_SHORT_WORD_LENGTH) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (n_trigrams - n_distinct_trigrams) / max(n_trigrams, 1),
        sum(map(text.count, _SENTENCE_ENDS)) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]
