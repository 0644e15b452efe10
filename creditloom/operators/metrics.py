"""Binary classification metrics: confusion counts, rates, AUC and ROC curves.

Every operator takes a DataFrame with a 0/1 `label` and a finite `score`, and grouping columns `by`
that identify the model or fold. Tied scores are pre-aggregated before any shuffle, and scores are
ranked within range partitions, so the data may be heavily skewed towards one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.decisions import is_approved
from creditloom.operators.ranges import (
    RANGE_COLUMN,
    with_running_totals,
    with_value_ranges,
)
from creditloom.operators.sketches import sketch_groups

COUNTS = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "precision", "recall", "f1")

# Rounded scores are ranked in fixed-width ranges of at most this many distinct values.
_STEPS_PER_RANGE = 4_000_000

# Estimates approximate each class by this many quantiles from a sketch with this rank error. Each
# class's CDF is then accurate to within 1/2000 + 1/2000, and the AUC to within twice that.
_SKETCH_POINTS = 1000
_SKETCH_ERROR = 1 / 2000


def confusion_matrix(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count true and false negatives and positives per group. Supports streaming DataFrames."""
    is_positive = F.col("label") == 1
    predicted_positive = is_approved(F.col("score"))
    return df.groupBy(*by).agg(
        F.count_if(~is_positive & ~predicted_positive).alias("tn"),
        F.count_if(~is_positive & predicted_positive).alias("fp"),
        F.count_if(is_positive & ~predicted_positive).alias("fn"),
        F.count_if(is_positive & predicted_positive).alias("tp"),
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add `n_rows` and positive-class rates to confusion counts. A zero denominator gives 0."""
    tn, fp, fn, tp = map(F.col, COUNTS)
    n_rows = tn + fp + fn + tp
    fractions = {
        "accuracy": (tp + tn, n_rows),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    rates = {
        name: F.zeroifnull(F.try_divide(*operands))
        for name, operands in fractions.items()
    }
    return counts_df.withColumns({"n_rows": n_rows} | rates)


def evaluate(
    df: DataFrame, by: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Compute class sizes, confusion counts, rates and the exact `roc_auc` per group.

    The AUC is the probability that a positive row scores higher than a negative row, with ties
    counting half; it is null unless both classes are present. With `decimals`, scores must be
    probabilities and are rounded before ranking, which also skips the scan for range boundaries.
    """
    if decimals is None:
        ranged_df = with_value_ranges(
            _aggregate_by_score(df, by), F.col("score"), like=df
        )
    else:
        rounded_df = _aggregate_by_score(
            df, by, F.rint(F.col("score") * 10.0**decimals)
        )
        ranged_df = rounded_df.withColumn(
            RANGE_COLUMN, F.floor(F.col("score") / _STEPS_PER_RANGE)
        )

    # Count each positive/negative pair once, at the lowest level it shares: score, range or group.
    ties_df = ranged_df.withColumn("wins", F.col("n_pos") / 2 * F.col("n_neg"))
    totals_df = _merge_pair_counts(
        _merge_pair_counts(ties_df, [RANGE_COLUMN, *by], "score"), by, RANGE_COLUMN
    )
    n_neg, n_pos = F.col("n_neg"), F.col("n_pos")
    metrics = {
        "tn": n_neg - F.col("fp"),
        "fn": n_pos - F.col("tp"),
        "roc_auc": F.try_divide("wins", n_pos.cast("double") * n_neg),
    }
    return with_rates(
        totals_df.withColumns(metrics).select(*by, "n_neg", "n_pos", *COUNTS, "roc_auc")
    )


def roc_curve(
    df: DataFrame, by: Sequence[str], drop_intermediate: bool = True
) -> DataFrame:
    """Compute each group's exact ROC curve: the origin, then each distinct score, descending.

    With `drop_intermediate`, an interior point is dropped if the steps before and after it are
    equal, since it is then collinear with its neighbours.
    """
    order = [F.desc("score")]
    points_df = with_value_ranges(
        _aggregate_by_score(df, by).drop("fp", "tp"), -F.col("score"), like=df
    )
    if drop_intermediate:
        points_df = _mark_corners(points_df, by)
    else:
        points_df = points_df.withColumn("kept", F.lit(1))

    def build_point(*values: Column) -> Column:
        names = ("point_no", "threshold", "fp", "tp")
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    zero = F.lit(0).cast("long")
    origin = build_point(zero, F.lit(None).cast("double"), zero, zero)
    point = build_point(*map(F.col, ("kept_upto", "score", "n_neg_upto", "n_pos_upto")))
    row_points = F.when(F.col("kept_upto") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        with_running_totals(points_df, by, order, ["n_neg", "n_pos", "kept"])
        .filter("kept = 1")
        .select(*by, "n_neg_total", "n_pos_total", F.inline(row_points))
        .withColumn("fpr", F.try_divide("fp", "n_neg_total"))
        .withColumn("tpr", F.try_divide("tp", "n_pos_total"))
        .drop("n_neg_total", "n_pos_total")
    )


def threshold_tradeoff(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group for each `cutoff_percent` from 0 to 100.

    A row is approved if its score strictly exceeds the cutoff.
    """
    score = F.col("score")
    nearest_cutoff = F.rint(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * 100)
    min_reject_cutoff = nearest_cutoff.cast("int") + (
        score > nearest_cutoff / 100
    ).cast("int")
    counts_df = df.groupBy(*by, min_reject_cutoff.alias("cutoff_percent")).agg(
        *_class_sizes()
    )
    # 101 is an overflow bucket for scores that no cutoff rejects.
    cutoffs_df = _fill_missing_steps(
        counts_df, by, "cutoff_percent", 101, ["n_neg", "n_pos"]
    )
    group_window = Window.partitionBy(*by)
    rejected_window = _cumulative_window(group_window.orderBy("cutoff_percent"))
    tn, fn = (
        F.zeroifnull(F.sum(name).over(rejected_window)) for name in ("n_neg", "n_pos")
    )
    return cutoffs_df.select(
        *by,
        "cutoff_percent",
        tn.alias("tn"),
        (F.sum("n_neg").over(group_window) - tn).alias("fp"),
        fn.alias("fn"),
        (F.sum("n_pos").over(group_window) - fn).alias("tp"),
    ).filter("cutoff_percent <= 100")


def estimate_roc_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class sizes and `roc_auc` within 0.002, shuffling only a sketch per class."""
    cum_neg = F.sum("neg_points").over(
        _cumulative_window(Window.partitionBy(*by).orderBy("score"))
    )
    concordant_pairs = F.col("pos_points") * (cum_neg - F.col("neg_points") / 2)
    has_both_classes = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return (
        _sketch_points(df, by)
        .withColumn("wins", concordant_pairs)
        .groupBy(*by, "n_pos", "n_neg")
        .agg(
            F.when(has_both_classes, F.sum("wins") / _SKETCH_POINTS**2).alias("roc_auc")
        )
    )


def estimate_roc_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the maximum `tpr` at each `fpr_percent` from 0 to 100, for groups with both classes.

    Both rates are accurate to within 0.001. Only a sketch per class is shuffled.
    """
    group_window = Window.partitionBy(*by)
    approved_window = _cumulative_window(group_window.orderBy(F.desc("score")))
    fpr_percent = F.ceil(
        F.sum("neg_points").over(approved_window) * 100 / _SKETCH_POINTS
    )
    points_df = (
        _sketch_points(df, by)
        .filter("n_pos > 0 AND n_neg > 0")
        .select(
            *by,
            fpr_percent.cast("int").alias("fpr_percent"),
            (F.sum("pos_points").over(approved_window) / _SKETCH_POINTS).alias("tpr"),
        )
        .groupBy(*by, "fpr_percent")
        .agg(F.max("tpr").alias("tpr"))
    )
    max_tpr = F.max("tpr").over(_cumulative_window(group_window.orderBy("fpr_percent")))
    grid_df = _fill_missing_steps(points_df, by, "fpr_percent", 100, ["tpr"])
    return grid_df.withColumn("tpr", F.zeroifnull(max_tpr))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _class_sizes() -> list[Column]:
    is_positive = F.col("label") == 1
    return [
        F.count_if(~is_positive).alias("n_neg"),
        F.count_if(is_positive).alias("n_pos"),
    ]


def _aggregate_by_score(
    df: DataFrame, by: Sequence[str], rank_key: Column | None = None
) -> DataFrame:
    """Count total and approved rows of each class per group and distinct score."""
    score = F.col("score")
    is_positive = F.col("label") == 1
    return (
        df.groupBy(*by, (score if rank_key is None else rank_key).alias("_ranked_as"))
        .agg(
            *_class_sizes(),
            F.count_if(~is_positive & is_approved(score)).alias("fp"),
            F.count_if(is_positive & is_approved(score)).alias("tp"),
        )
        .withColumnRenamed("_ranked_as", "score")
    )


def _merge_pair_counts(
    partials_df: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Merge ordered partial counts, pairing each positive with negatives from earlier partials."""
    running_window = _cumulative_window(Window.partitionBy(*by).orderBy(order))
    n_neg_below = F.sum("n_neg").over(running_window) - F.col("n_neg")
    return (
        partials_df.withColumn(
            "wins", F.col("wins") + F.col("n_pos").cast("double") * n_neg_below
        )
        .groupBy(*by)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_neg", "n_pos", "fp", "tp", "wins")
            ]
        )
    )


def _mark_corners(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `kept`: 1 for a group's first and last point and wherever the curve's step changes."""
    step = F.struct("n_neg", "n_pos")
    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    # End each range with a sentinel row holding the next range's first step and a first-range flag.
    sentinels_df = (
        points_df.groupBy(*by, RANGE_COLUMN)
        .agg(*[F.max_by(name, "score").alias(name) for name in ("n_neg", "n_pos")])
        .select(
            *by,
            RANGE_COLUMN,
            *[
                F.lead(name).over(group_window).alias(name)
                for name in ("n_neg", "n_pos")
            ],
            (F.row_number().over(group_window) == 1).alias("_is_first_range"),
        )
    )
    score_window = Window.partitionBy(RANGE_COLUMN, *by).orderBy(
        F.asc_nulls_first("score")
    )
    is_range_max = F.isnull(F.lead("score").over(score_window))
    is_first = is_range_max & F.first("_is_first_range").over(
        _cumulative_window(score_window)
    )
    is_corner = is_first | ~step.eqNullSafe(F.lag(step).over(score_window))
    return (
        points_df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumn("kept", is_corner.cast("int"))
        .filter(F.isnotnull("score"))
        .drop("_is_first_range")
    )


def _sketch_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count how many of each class's evenly spaced quantiles equal each score, per group."""
    midpoints = [(point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)]
    score = F.col("score")
    is_positive = F.col("label") == 1
    class_scores = {
        "neg": F.when(~is_positive, score),
        "pos": F.when(is_positive, score),
    }
    points = F.posexplode_outer(F.concat("neg.quantiles", "pos.quantiles")).alias(
        "index", "score"
    )
    return (
        sketch_groups(df, by, class_scores, midpoints, _SKETCH_ERROR)
        .select(
            *by, F.col("neg.n").alias("n_neg"), F.col("pos.n").alias("n_pos"), points
        )
        .groupBy(*by, "n_neg", "n_pos", "score")
        .agg(
            F.count_if(F.col("index") < _SKETCH_POINTS).alias("neg_points"),
            F.count_if(F.col("index") >= _SKETCH_POINTS).alias("pos_points"),
        )
    )


def _fill_missing_steps(
    df: DataFrame,
    by: Sequence[str],
    step_col: str,
    max_step: int,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return a row per group and step from 0 to `max_step`, with nulls for missing steps."""
    values_by_step = F.map_from_entries(
        F.collect_list(F.struct(step_col, F.struct(*value_cols)))
    )
    return (
        df.groupBy(*by)
        .agg(values_by_step.alias("_by_step"))
        .withColumn(step_col, F.explode(F.sequence(F.lit(0), F.lit(max_step))))
        .select(*by, step_col, F.try_element_at("_by_step", step_col).alias("_values"))
        .select(*by, step_col, "_values.*")
    )
