"""Fit preprocessing parameters: medians, scaling statistics, modes and vocabularies.

Multiple preprocessors (e.g. one per fold) are fitted in shared scans. Each is defined by a filter
condition that selects its training rows, and is identified by its index, `subset`.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, replace
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, string_array
from creditloom.operators.preprocessor import (
    SHORT_VOCABULARY,
    CategoryEncoding,
    NumericScaling,
    Preprocessor,
)
from creditloom.operators.quantiles import NumericSummary, summarize
from creditloom.operators.ranges import (
    limit_per_group,
    with_row_numbers,
    with_sorted_ranges,
)
from creditloom.operators.reshape import (
    unpivot_categorical_features,
    unpivot_numeric_features,
)
from creditloom.schema import FeatureColumns
from creditloom.session import run_concurrently
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import local_table, write_table


class PreprocessorTables(NamedTuple):
    """Fitted preprocessors represented as DataFrames, supporting vocabularies of any size.

    `features` has a row per subset and feature, `categories` one per subset, feature and category.
    """

    features: DataFrame
    categories: DataFrame


def scaling_from_summary(feature: str, summary: NumericSummary) -> NumericScaling:
    """Compute scaling parameters from a summary whose only quantile is the median.

    Imputation fills in a constant, so the imputed moments can be derived from the original ones.
    """
    (median,) = summary.quantiles
    if summary.minimum == summary.maximum:
        return NumericScaling(feature, median, median, 1.0)
    n_rows = summary.n_present + summary.n_missing
    delta = median - summary.mean
    missing_rate = summary.n_missing / n_rows
    sum_squares = (
        summary.squared_deviations + delta * delta * summary.n_present * missing_rate
    )
    stddev = math.sqrt(sum_squares / n_rows) or 1.0
    return NumericScaling(feature, median, summary.mean + delta * missing_rate, stddev)


def fit_scalings(
    df: DataFrame, names: Sequence[str], subsets: Sequence[Column] | None = None
) -> list[tuple[NumericScaling, ...]]:
    """Fit numeric scalings per subset using exact medians, skipping features with no values."""
    numeric_cols = [finite_or_null(name) for name in names]
    if subsets is None:
        subset_summaries = [summarize(df, numeric_cols, shares=[0.5])]
    else:
        # Rows outside a subset become null. Count them with a constant column to correct n_missing.
        masked_cols = [
            F.when(subset, x) for subset in subsets for x in (F.lit(0.0), *numeric_cols)
        ]
        subset_summaries = [
            [
                replace(stats, n_missing=stats.n_missing - baseline.n_missing)
                for stats in summaries
            ]
            for baseline, *summaries in batched(
                summarize(df, masked_cols, [0.5]), len(names) + 1
            )
        ]
    return [
        tuple(
            scaling_from_summary(name, stats)
            for name, stats in zip(names, summaries)
            if stats.n_present
        )
        for summaries in subset_summaries
    ]


def count_categories(
    df: DataFrame, names: Sequence[str], subsets: Sequence[Column] | None = None
) -> DataFrame:
    """Return `n_rows` per `subset`, `feature` and observed non-null `category`."""
    subset_flags = {
        f"_in{i}": subset for i, subset in enumerate(subsets or [F.lit(True)])
    }
    return (
        unpivot_categorical_features(
            df.withColumns(subset_flags), names, list(subset_flags)
        )
        .filter(F.isnotnull("category"))
        .groupBy("feature", "category")
        .agg(F.array(*map(F.count_if, subset_flags)).alias("counts"))
        .select("feature", "category", F.posexplode("counts").alias("subset", "n_rows"))
        .filter("n_rows > 0")
    )


def compute_modes(counts_df: DataFrame) -> DataFrame:
    """Find the mode per subset and feature in `count_categories` output; the smallest wins ties."""
    mode = F.min(F.struct(-F.col("n_rows"), "category"))["category"]
    return counts_df.groupBy("subset", "feature").agg(
        mode.alias("fill_category"), F.count("*").alias("n_categories")
    )


def build_category_vocabulary(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each feature's categories with their sort position `place`, `n_rows` and `is_mode`."""
    counts_df = with_sorted_ranges(count_categories(df, names), ["feature", "category"])
    # Safe to broadcast: one row per feature.
    modes_df = F.broadcast(compute_modes(counts_df).select("feature", "fill_category"))
    return (
        with_row_numbers(counts_df, ["feature"], ["category"], "place")
        .join(modes_df, "feature")
        .select(
            "feature",
            "category",
            F.col("place").cast("int"),
            "n_rows",
            (F.col("category") == F.col("fill_category")).alias("is_mode"),
        )
    )


def slot_names(df: DataFrame, features: FeatureColumns) -> DataFrame:
    """Return the feature vector slots of a preprocessor fitted on `df`, without collecting them."""
    numeric_df = unpivot_numeric_features(df, features.numerics).filter(
        F.isnotnull("value")
    )
    categorical_df = unpivot_categorical_features(df, features.categoricals).filter(
        F.isnotnull("category")
    )
    slots_df = (
        categorical_df.unionByName(numeric_df.drop("value"), allowMissingColumns=True)
        .distinct()
        .withColumn("feature_no", _feature_index(features))
    )
    order = ["feature_no", "category"]
    return with_row_numbers(
        with_sorted_ranges(slots_df, order), [], order, "place"
    ).select(
        (F.col("place") - 1).cast("int").alias("slot"),
        F.concat_ws("_", "feature", "category").alias("slot_name"),
        "feature",
        "category",
    )


def fit_preprocessor_tables(
    df: DataFrame, features: FeatureColumns, subsets: Sequence[Column] | None = None
) -> PreprocessorTables:
    """Fit a preprocessor per subset without collecting any vocabulary to the driver."""
    counts_df = count_categories(df, features.categoricals, subsets)
    numeric_df = local_table(
        df.sparkSession,
        [
            (subset, "numeric", *astuple(scaling))
            for subset, scalings in enumerate(
                fit_scalings(df, features.numerics, subsets)
            )
            for scaling in scalings
        ],
        "subset int, feature_role string, feature string,"
        " fill_value double, center double, spread double",
    )
    categorical_df = compute_modes(counts_df).withColumn(
        "feature_role", F.lit("categorical")
    )
    stats_df = numeric_df.unionByName(categorical_df, allowMissingColumns=True)
    return PreprocessorTables(
        stats_df.withColumn("feature_no", _feature_index(features)), counts_df
    )


def fit_preprocessors(
    df: DataFrame, features: FeatureColumns, subsets: Sequence[Column] | None
) -> list[Preprocessor]:
    """Fit a ready-to-use `Preprocessor` per subset.

    Only each feature's most frequent categories are collected. That is enough to find its mode and
    determine whether its vocabulary fits within `SHORT_VOCABULARY`.
    """
    counts_df = count_categories(df, features.categoricals, subsets)
    by_count = [F.desc("n_rows"), "category"]
    scalings, top_rows = run_concurrently(
        df.sparkSession,
        lambda: fit_scalings(df, features.numerics, subsets),
        limit_per_group(
            counts_df, ["subset", "feature"], by_count, SHORT_VOCABULARY + 1
        ).collect,
    )
    top_categories = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: row.row_no):
        top_categories[row.subset, row.feature].append(row.category)

    def build_encoder(subset: int, name: str) -> CategoryEncoding:
        categories = top_categories[subset, name]
        if len(categories) <= SHORT_VOCABULARY:
            return CategoryEncoding(
                name, categories[0], len(categories), tuple(sorted(categories))
            )
        vocabulary_df = store_vocabulary(
            counts_df.filter((F.col("subset") == subset) & (F.col("feature") == name))
        )
        return CategoryEncoding(
            name, categories[0], vocabulary_df.count(), vocabulary_df
        )

    return [
        Preprocessor(
            numerics,
            tuple(
                build_encoder(subset, name)
                for name in features.categoricals
                if top_categories[subset, name]
            ),
        )
        for subset, numerics in enumerate(scalings)
    ]


def fit_preprocessor(df: DataFrame, features: FeatureColumns) -> Preprocessor:
    """Fit a preprocessor on all rows of `df`."""
    return fit_preprocessors(df, features, None)[0]


def store_vocabulary(categories_df: DataFrame, order: str = "category") -> DataFrame:
    """Write one feature's `category` to `index` mapping as a table, so Spark knows its size."""
    ranked_df = with_row_numbers(
        with_sorted_ranges(categories_df, [order]), [], [order], "place"
    )
    indexed_df = ranked_df.select(
        "category", (F.col("place") - 1).cast("int").alias("index")
    )
    return write_table(
        indexed_df, new_folder(categories_df.sparkSession, "vocabulary"), "categories"
    )


def _feature_index(features: FeatureColumns) -> Column:
    return F.array_position(string_array(features.names), F.col("feature")).cast("int")
