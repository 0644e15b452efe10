"""Running totals and row numbers within groups of any size.

A window partitioned by group sends the whole group to one task. To avoid that skew, rows are first
split into contiguous ranges of the sort order. Windows then run per group and range, and each range
gets its starting offset from a small table of subtotals.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.session import task_count
from creditloom.sources.storage import materialize

RANGE_COLUMN = "_range"
RANGES_PER_TASK = 4

_BOUNDARY_SAMPLE_FRACTION = 0.05


def range_count(spark: SparkSession) -> int:
    """Return a range count that keeps all tasks busy even if one group holds every row."""
    return RANGES_PER_TASK * task_count(spark)


def with_value_ranges(
    df: DataFrame, value: Column, like: DataFrame | None = None
) -> DataFrame:
    """Add range IDs that increase with a numeric value, split at its approximate quantiles.

    The quantiles are taken from `like`, if given. Pass the source DataFrame there when `df` is an
    aggregate of it, so that the aggregate is not computed twice.
    """
    n_ranges = range_count(df.sparkSession)
    sort_key = value.cast("double")
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    sample_df = (df if like is None else like).select(sort_key.alias("_value"))
    # Sampling only determines the range boundaries, which do not affect the results.
    sample_df = sample_df.sample(_BOUNDARY_SAMPLE_FRACTION, seed=0)
    boundaries = sample_df.approxQuantile("_value", probabilities, 0.25 / n_ranges)
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    bucketed_df = bucketizer.transform(df.withColumn("_value", sort_key + 0.0))
    return bucketed_df.withColumn(RANGE_COLUMN, F.col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )


def with_hash_ranges(df: DataFrame, hash_col: Column) -> DataFrame:
    """Add range IDs that increase with a 64-bit hash. It is uniform, so its top bits suffice."""
    n_bits = range_count(df.sparkSession).bit_length()
    return df.withColumn(RANGE_COLUMN, F.shiftright(hash_col, 64 - n_bits).cast("int"))


def with_sorted_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add range IDs that follow any sort order, including string keys.

    Spark resamples range partition boundaries on every execution, so the result is materialised
    once to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_COLUMN, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_upto`, the group's sum up to and including the row, and `<col>_total`.

    `df` must have range IDs that increase with `order`.
    """
    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = df.groupBy(*by, RANGE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    # Start each range with a sentinel row holding the sum of preceding ranges, to avoid a join.
    offsets_df = subtotals_df.select(
        *by,
        RANGE_COLUMN,
        F.lit(True).alias("_opening"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols],
    )
    running_window = (
        Window.partitionBy(RANGE_COLUMN, *by)
        .orderBy(F.desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_upto": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter(F.isnull("_opening"))
        .drop("_opening")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, as a bigint. Range IDs must increase with `order`."""
    numbered_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), by, order, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_upto", name).drop(
        "_row", "_row_total", RANGE_COLUMN
    )


def limit_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered by `row_no`.

    Spark applies the limit in every task before the shuffle, so large groups add no extra cost.
    """
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("row_no", row_no).filter(F.col("row_no") <= n)
