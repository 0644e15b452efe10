"""Helpers for building small test corpora. All texts are synthetic."""

import random
import struct

from tokenizers import Tokenizer

from creditloom.llm.tokenizing import get_tokenizer_path
from creditloom.sources.tables import local_table

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "ids",
    "start",
    "length",
    "digest",
    "found",
    "kept",
    "label",
    "kind",
    "n",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "one",
    "It's  we'll\tdon't \r\n\r\n 12345 x2 <|endoftext|>",
    "naïve Straße ΟΔΟΣ İ 中文 😀 e\u0301 a\u00a0 b\u2028c \x00 \x1c! ",
    "a" * 3000,
)


def generate_text(n_words: int, seed: int, words_per_line: int = 12) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "a", "ne", "ch", "ü", "is"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 1)]
    duplicate_row = (50, generate_text(20, 2))
    return [
        *enumerate(texts, -3),
        duplicate_row,
        duplicate_row,
        (50, generate_text(30, 3)),
        (None, generate_text(20, 4)),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from (doc_id, text) rows, adding the `CONFLICTING_COLUMN_NAMES` columns."""
    df = local_table(spark, rows, "doc_id long, text string").repartition(n_partitions)
    return df.selectExpr(
        "*", *[f"'own' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
    return struct.pack(f"<{len(ids)}I", *ids)
