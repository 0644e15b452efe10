"""Profile features per group, such as an office or a week. Group sizes may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, named, struct_array
from creditloom.operators.profile import fences
from creditloom.operators.quantiles import QUARTILES, summarize
from creditloom.operators.ranges import with_running_totals, with_value_ranges
from creditloom.operators.reshape import (
    unpivot_categorical_features,
    unpivot_numeric_features,
)
from creditloom.operators.sketches import sketch_groups
from creditloom.schema import FeatureColumns


def describe_groups(
    df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, range and exact quartiles per group and numeric feature.

    Duplicate values are pre-aggregated before any shuffle and ranked within range partitions, so no
    task has to process an entire group.
    """
    keys = [*by, "feature"]
    value, n = F.col("value"), F.col("n_total")
    values_df = unpivot_numeric_features(df, names, by)
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("value").alias("n"))
    # The null row keeps all-null groups in the output. Its count is 0, so it can go in any range.
    ranged_df = with_value_ranges(counts_df, F.zeroifnull(value), like=values_df)
    ranked_df = with_running_totals(
        ranged_df.withColumn("mass", value * F.col("n")), keys, ["value"], ["n", "mass"]
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("n_upto") > rank, value))

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    mean = F.try_divide("mass_total", n)
    sum_squares = F.sum(F.col("n") * (value - mean) * (value - mean))
    return ranked_df.groupBy(*keys).agg(
        F.max(n).alias("n_present"),
        F.max(mean).alias("mean_value"),
        _safe_stddev(F.max(n), F.sqrt(F.try_divide(sum_squares, F.max(n) - 1))).alias(
            "std_value"
        ),
        F.min(value).alias("min_value"),
        *[
            quantile(probability).alias(f"q{i}")
            for i, probability in enumerate(QUARTILES, 1)
        ],
        F.max(value).alias("max_value"),
    )


def estimate_group_quartiles(
    df: DataFrame, by: Sequence[str], names: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute count, range and approximate quartiles per group and numeric feature."""

    def get_stat_fields(name: str) -> tuple:
        return name, *(named(name)[stat] for stat in ("n", "low", "quantiles", "high"))

    feature_stats = struct_array(
        map(get_stat_fields, names),
        "feature string, n_present bigint, min_value double, quartiles array<double>,"
        " max_value double",
    )
    quartiles = [F.get("quartiles", index).alias(f"q{index + 1}") for index in range(3)]
    return (
        sketch_groups(
            df,
            by,
            {name: finite_or_null(name) for name in names},
            QUARTILES,
            rank_error,
        )
        .select(*by, F.inline(feature_stats))
        .select(*by, "feature", "n_present", "min_value", *quartiles, "max_value")
    )


def compute_group_moments(
    df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute missing count, mean, sample stddev and range per group and numeric feature.

    Supports streaming DataFrames.
    """
    return (
        unpivot_numeric_features(df, names, by)
        .groupBy(*by, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count("value")).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            _safe_stddev(F.count("value"), F.stddev_samp("value")).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def profile_input_quality(
    df: DataFrame, train_df: DataFrame, by: Sequence[str], features: FeatureColumns
) -> DataFrame:
    """Count missing and unusual values per group and feature.

    Unusual values are numbers outside the training outlier fences or categories unseen in training.
    """

    def build_observation(
        name: str, value: Column, category: Column, is_outlier: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            category.cast("string").alias("category"),
            value.isNull().alias("is_missing"),
            is_outlier.alias("is_outside"),
        )

    numeric_cols = [finite_or_null(name) for name in features.numerics]
    observations = []
    for name, x, summary in zip(
        features.numerics, numeric_cols, summarize(train_df, numeric_cols)
    ):
        is_outlier = (
            ~x.between(*fences(summary)) if summary.n_present else x.isNotNull()
        )
        observations.append(build_observation(name, x, F.lit(None), is_outlier))
    for name in features.categoricals:
        observations.append(
            build_observation(name, named(name), named(name), F.lit(False))
        )

    vocabulary_df = unpivot_categorical_features(
        train_df, features.categoricals
    ).distinct()
    is_unusual = F.col("is_outside") | (F.isnotnull("category") & F.isnull("is_known"))
    return (
        df.select(*by, F.inline(F.array(*observations)))
        .groupBy(*by, "feature", "category", "is_missing", "is_outside")
        .count()
        .join(
            vocabulary_df.withColumn("is_known", F.lit(True)),
            ["feature", "category"],
            "left",
        )
        .groupBy(*by, "feature")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("is_missing"), F.col("count")).otherwise(0)).alias(
                "n_missing"
            ),
            F.sum(F.when(is_unusual, F.col("count")).otherwise(0)).alias("n_unusual"),
        )
    )


def _safe_stddev(n_present: Column, stddev: Column) -> Column:
    """Return the sample stddev: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(F.min("value") < F.max("value"), stddev).when(n_present > 1, 0.0)
