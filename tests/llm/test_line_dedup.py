"""Tests for line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from creditloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples


def run_line_dedup(spark, rows, **kwargs) -> list[tuple]:
    result_df = remove_repeated_lines(documents(spark, rows), **kwargs)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_removed_lines",
    ]
    result_rows = collect_tuples(result_df)
    assert all(set(row[2:-1]) == {"own"} for row in result_rows)
    return [(*row[:2], row[-1]) for row in result_rows]


def reference_line_dedup(texts, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, text and deduped_text, len(removed)))
    return results


def test_removes_later_duplicate_passages_and_keeps_short_repeats(spark):
    texts = ["a\nb\nc\nd", "x\na\n\n b\r\nc\nd\n\ny", "a\nb\nz\nc\nd", "a\nb\nc\nd"]
    assert sorted(run_line_dedup(spark, list(enumerate(texts)))) == [
        (0, texts[0], 0),
        (1, "x\n\ny", 5),
        (2, texts[2], 0),
        (3, "", 4),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_random_and_very_long_texts_match_reference(spark, size):
    rng = random.Random(size)
    lines = ["a", "b", " b ", "c", "é", "ab", "bc", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(45)) for _ in range(50_000)),
        *texts[:20],
    ]
    actual = run_line_dedup(spark, list(enumerate(texts)), window_lines=size)
    assert sorted(actual) == reference_line_dedup(texts, size)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "p\nq\nr\ns"),
        (None, "q\nr\ns"),
    ]
    assert Counter(run_line_dedup(spark, [*rows, (None, "k\nk\nk\nk")])) == {
        (1, "a\nb\nc", 0): 2,
        (2, "d", 3): 1,
        (2, "p", 3): 1,
        (None, "q\nr\ns", 0): 1,
        (None, "k", 3): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
