"""Deduplicate sequences of lines across a corpus, using only built-in DataFrame functions.

Each document is hashed in sliding windows of three lines by default. The first occurrence of each
window is kept, and the lines covered by later occurrences are removed. Windows overlap, so a longer
duplicate passage is removed in full, while a single common line between unique lines is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    bind_once,
    with_findings,
)
from creditloom.sources.storage import Workspace, materialize

_HASH_COLUMNS = ("hash", "second_hash")


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate line windows and record the number of removed lines in `count_col`.

    The first occurrence is the one with the smallest id, then the earliest line, so duplicates
    within a document are removed too. Lines are split on LF and compared after trimming spaces,
    tabs and CR. Blank lines are excluded from windows and dropped only inside a removed window.

    Every row is returned, with empty text if all of it was duplicated. Null and empty texts, and
    those with fewer lines than a window, are unchanged; long texts are never truncated. Rows with
    the same id and text are treated as one document and get the same result. Null ids sort first.
    Empty input returns no rows, and other columns pass through regardless of their names.
    """
    if window_lines < 1:
        raise ValueError(f"A window needs at least one line, not {window_lines}")
    texts = select_keyed_texts(docs, id_col, text_col)
    doc_windows = bind_once(
        _non_blank_lines("text"), lambda lines: _hash_line_windows(lines, window_lines)
    )
    with Workspace(docs.sparkSession, "line-windows") as workspace:
        windows = workspace.store(texts.select(*DOCUMENT_KEY, F.inline(doc_windows)))
        position = F.struct("doc_id", "digest", "first")
        window_stats = windows.groupBy(*_HASH_COLUMNS).agg(
            F.min(position).alias("origin"), F.count("*").alias("n")
        )
        repeated = workspace.store(window_stats.filter(F.col("n") > 1).drop("n"))
        duplicates = windows.join(repeated, list(_HASH_COLUMNS)).filter(
            position != F.col("origin")
        )
        intervals = F.sort_array(F.collect_set(F.struct("first", "last")))
        duplicate_ranges = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                bind_once(intervals, _merge_intervals).alias("found")
            )
        )

    def build_output_columns(ranges: Column) -> dict[str, Column]:
        kept_lines = bind_once(
            F.split(text_col, "\n"), lambda lines: _exclude_line_ranges(lines, ranges)
        )
        cleaned_text = F.array_join(kept_lines, "\n")
        n_removed = F.aggregate(
            ranges,
            F.lit(0),
            lambda acc, interval: acc + interval["last"] - interval["first"] + 1,
        )
        return {
            text_col: F.when(F.size(ranges) > 0, cleaned_text).otherwise(
                F.col(text_col)
            ),
            count_col: n_removed.cast("long"),
        }

    return with_findings(docs, duplicate_ranges, id_col, text_col, build_output_columns)


def _non_blank_lines(text_col: str) -> Column:
    """Return the index and trimmed content of each non-blank line."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(" \t\r")).alias("content")
        )

    lines = F.transform(F.split(text_col, "\n"), to_line_struct)
    return F.filter(lines, lambda line: line["content"] != "")


def _hash_line_windows(lines: Column, window_lines: int) -> Column:
    """Return each window's line range and a 128-bit hash, wide enough for trillions of windows."""

    def hash_window(start: Column) -> Column:
        window = [lines[start + offset] for offset in range(window_lines)]
        contents = [line["content"] for line in window]
        hashes = [
            F.xxhash64(F.lit(name), *contents).alias(name) for name in _HASH_COLUMNS
        ]
        first = window[0]["number"]
        last = window[-1]["number"]
        return F.struct(*hashes, first.alias("first"), last.alias("last"))

    return F.transform(_numbers(F.lit(0), F.size(lines) - window_lines), hash_window)


def _merge_intervals(covered: Column) -> Column:
    """Merge sorted line intervals that overlap or are adjacent."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    starts = F.filter(covered, lambda window, i: has_gap(F.get(covered, i - 1), window))
    ends = F.filter(covered, lambda window, i: has_gap(window, F.get(covered, i + 1)))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _exclude_line_ranges(lines: Column, ranges: Column) -> Column:
    """Return the lines outside the given inclusive ranges."""
    ends = F.array_prepend(ranges["last"], -1)
    starts = F.array_append(ranges["first"], F.size(lines))
    gaps = F.zip_with(ends, starts, lambda end, start: _numbers(end + 1, start - 1))
    return F.transform(F.flatten(gaps), lambda index: lines[index])


def _numbers(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
