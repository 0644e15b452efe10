"""Compute moments and quantiles of whole columns without sorting or shuffling their values.

Spark's exact `percentile` collects a column's distinct values in one task. Here one scan builds a
fine-grained log-scale histogram. Its counts locate the bucket holding each target rank, and further
scans subdivide only those buckets. Only bucket statistics are shuffled, and their number is bounded
regardless of the data. Monetary amounts take two scans at any table size, and an approximate result
usually takes one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)

# The first scan uses this many buckets per unit of ln(1 + |x|), up to a magnitude of e^48, giving
# at most 98,305 buckets per column.
_BUCKETS_PER_LOG_UNIT = 1024
_MAX_LOG = 48.0
_SUBDIVISIONS = 8192
_COLUMNS_PER_SCAN = 48


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics of a numeric column. Only the counts are set if all values are missing."""

    n_present: int
    n_missing: int
    mean: float | None = None
    squared_deviations: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: tuple[float, ...] = ()

    @property
    def sample_deviation(self) -> float | None:
        if self.n_present < 2:
            return None
        return math.sqrt(self.squared_deviations / (self.n_present - 1))


class _Bucket(NamedTuple):
    """The interval [`low`, `high`] of one column, with the number of values below it."""

    column: int
    low: float
    high: float
    n_below: int


def summarize(
    df: DataFrame,
    exprs: Sequence[Column],
    shares: Sequence[float] = QUARTILES,
    rank_error: float = 0.0,
) -> list[NumericSummary]:
    """Summarise double expressions that are finite or null, batching them to share scans.

    The quantile for each probability p in `shares` is interpolated at position p * (n - 1) of the
    sorted values. Its rank may be off by up to `rank_error` * n; all other statistics are exact.
    """
    return [
        summary
        for batch in batched(exprs, _COLUMNS_PER_SCAN)
        for summary in _summarize_batch(df, batch, shares, rank_error)
    ]


def _summarize_batch(
    df: DataFrame, exprs: Sequence[Column], shares: Sequence[float], rank_error: float
) -> list[NumericSummary]:
    x = F.col("x")
    magnitude = F.least(F.log1p(F.abs(x)), F.lit(_MAX_LOG))
    log_bucket = F.floor(F.signum(x) * magnitude * _BUCKETS_PER_LOG_UNIT)
    histograms = _count_buckets(
        df.select(F.posexplode(F.array(*exprs)).alias("part", "x")),
        log_bucket,
        len(exprs),
    )
    non_null = [buckets[~np.isnan(buckets["low"])] for buckets in histograms]
    counts = [int(buckets["n"].sum()) for buckets in non_null]
    positions = [
        [probability * (n - 1) for probability in shares] if n else [] for n in counts
    ]
    values_by_rank = _select_ranks(
        df, exprs, non_null, positions, [rank_error * n for n in counts]
    )

    summaries = []
    for column, buckets in enumerate(non_null):
        quantiles = []
        for position in positions[column]:
            lower = values_by_rank[column, math.floor(position)]
            upper = values_by_rank[column, math.ceil(position)]
            quantiles.append(lower + (upper - lower) * (position % 1))
        n_missing = int(histograms[column]["n"].sum()) - counts[column]
        summaries.append(_merge_bucket_stats(buckets, n_missing, tuple(quantiles)))
    return summaries


def _select_ranks(
    df: DataFrame,
    exprs: Sequence[Column],
    histograms: list[np.ndarray],
    positions: list[list[float]],
    tolerances: list[float],
) -> dict[tuple[int, int], float]:
    """Find the values on both sides of each position, keyed by column and zero-based rank."""
    values_by_rank = {}
    pending = {
        _Bucket(column, -math.inf, math.inf, 0): {
            *map(math.floor, targets),
            *map(math.ceil, targets),
        }
        for column, targets in enumerate(positions)
    }
    while True:
        narrowed: dict[_Bucket, set[int]] = {}
        for (parent, ranks), buckets in zip(pending.items(), histograms):
            cum_counts = parent.n_below + np.cumsum(buckets["n"])
            for rank in ranks:
                index = np.searchsorted(cum_counts, rank, side="right")
                low, high, n = buckets[["low", "high", "n"]][index].item()
                start = int(cum_counts[index]) - n
                if rank == start + n - 1:
                    values_by_rank[parent.column, rank] = high
                elif rank == start or low == high or n <= tolerances[parent.column]:
                    values_by_rank[parent.column, rank] = low
                else:
                    narrowed.setdefault(
                        _Bucket(parent.column, low, high, start), set()
                    ).add(rank)
        if not narrowed:
            return values_by_rank
        pending = narrowed
        histograms = _subdivide_buckets(df, exprs, list(narrowed))


def _subdivide_buckets(
    df: DataFrame, exprs: Sequence[Column], buckets: list[_Bucket]
) -> list[np.ndarray]:
    """Count values in equal-width sub-buckets. A bucket's min and max never share a sub-bucket."""
    masked_cols = [
        F.when(exprs[b.column].between(b.low, b.high), exprs[b.column]) for b in buckets
    ]
    values_df = (
        df.filter(F.isnotnull(F.coalesce(*masked_cols)))
        .select(F.posexplode(F.array(*masked_cols)).alias("part", "x"))
        .filter(F.isnotnull("x"))
    )
    low = F.get(F.lit([bucket.low for bucket in buckets]), "part")
    width = F.get(F.lit([bucket.high - bucket.low for bucket in buckets]), "part")
    return _count_buckets(
        values_df, F.floor((F.col("x") - low) / width * _SUBDIVISIONS), len(buckets)
    )


def _count_buckets(df: DataFrame, bucket_id: Column, n_parts: int) -> list[np.ndarray]:
    """Collect each part's non-empty buckets, ascending. Nulls form a bucket with NaN bounds."""
    stats_df = df.groupBy("part", bucket_id.alias("cell")).agg(
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.count("*").alias("n"),
        F.avg("x").alias("average"),
        F.var_pop("x").alias("variance"),
    )
    stats = (
        stats_df.drop("cell")
        .toArrow()
        .sort_by([("part", "ascending"), ("low", "ascending")])
    )
    buckets = np.rec.fromarrays(
        [c.to_numpy() for c in stats.columns], names=stats.column_names
    )
    return np.split(buckets, np.searchsorted(buckets["part"], range(1, n_parts)))


def _merge_bucket_stats(
    buckets: np.ndarray, n_missing: int, quantiles: tuple[float, ...]
) -> NumericSummary:
    n = int(buckets["n"].sum())
    if n == 0:
        return NumericSummary(0, n_missing)
    low = float(buckets["low"][0])
    high = float(buckets["high"][-1])
    if low == high:
        return NumericSummary(n, n_missing, low, 0.0, low, high, quantiles)
    mean = float(np.average(buckets["average"], weights=buckets["n"]))
    sum_squares = float(
        np.sum(buckets["n"] * (buckets["variance"] + (buckets["average"] - mean) ** 2))
    )
    return NumericSummary(n, n_missing, mean, sum_squares, low, high, quantiles)
