"""Model evaluation and selection using the held-out scores logged by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, encode_label
from creditloom.learning.families import REGISTRY
from creditloom.operators import metrics, selection
from creditloom.schema import LOAN_LAYOUT
from creditloom.sources.tables import read_table

RUN_KEY = ("run_id",)
MODEL_KEY = (*RUN_KEY, "family", "candidate")
FOLD_KEY = (*MODEL_KEY, "fold")

# Metrics equal to this many decimals are tied, so that summation order cannot affect the ranking.
DECIMALS = 9


def labelled_scores(log_df: DataFrame) -> DataFrame:
    """Return the score log rows that have a finite score, with their encoded label."""
    label = encode_label(LOAN_LAYOUT.target, LOAN_LAYOUT.positive)
    return log_df.filter(finite_or_null("score").isNotNull()).select(
        *FOLD_KEY, label.alias("label"), "score"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per logged model, pooled across folds."""
    return metrics.confusion_matrix(_read_scores(spark, data_dir), MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, and the precision, recall and F1 of approvals, per logged model and fold."""
    counts_df = metrics.confusion_matrix(_read_scores(spark, data_dir), FOLD_KEY)
    return metrics.with_rates(counts_df).select(*FOLD_KEY, "n_rows", *metrics.RATES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per logged model and fold."""
    fold_metrics_df = metrics.evaluate(_read_scores(spark, data_dir), FOLD_KEY)
    return fold_metrics_df.select(*FOLD_KEY, "n_pos", "n_neg", "roc_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per logged model, dropping intermediate collinear points."""
    return metrics.roc_curve(_read_scores(spark, data_dir), MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's pooled AUC to within 0.002, without ranking its scores."""
    return metrics.estimate_roc_auc(_read_scores(spark, data_dir), MODEL_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per logged model, small enough to plot at any data size."""
    return metrics.estimate_roc_curve(_read_scores(spark, data_dir), MODEL_KEY)


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between false positives and false negatives at thresholds 1% apart."""
    return metrics.threshold_tradeoff(_read_scores(spark, data_dir), MODEL_KEY)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five metrics per logged model, each as the unweighted mean across folds."""
    return _build_leaderboard(_read_scores(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two families per run whose untuned models have the highest mean AUC."""
    leaderboard_df = _build_leaderboard(
        _read_scores(spark, data_dir).filter("candidate = 0")
    )
    return (
        selection.rank_families(leaderboard_df, RUN_KEY, list(REGISTRY), DECIMALS)
        .filter(F.col("family_place") <= selection.N_FINALISTS)
        .select(*RUN_KEY, F.col("family_place").alias("place"), "family", "mean_auc")
    )


def grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the grid search candidates of each run and family by mean AUC."""
    leaderboard_df = _build_leaderboard(
        _read_scores(spark, data_dir).filter("candidate > 0")
    )
    ranked_df = selection.rank_candidates(leaderboard_df, RUN_KEY, DECIMALS)
    return ranked_df.select(*MODEL_KEY, "n_folds", "mean_auc", "place", "is_best")


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best tuned model from its top two families, or else its best untuned model."""
    leaderboard_df = _build_leaderboard(_read_scores(spark, data_dir))
    ranked_df = selection.rank_families(
        leaderboard_df, RUN_KEY, list(REGISTRY), DECIMALS
    )
    return selection.select_model(ranked_df, RUN_KEY, DECIMALS).select(
        *MODEL_KEY, "mean_auc", "is_tuned"
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "validation_scores"))


def _build_leaderboard(scores_df: DataFrame) -> DataFrame:
    return selection.mean_over_folds(metrics.evaluate(scores_df, FOLD_KEY), MODEL_KEY)
