"""Validate, evaluate, explain and compare the saved model bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.decisions import predict_status
from creditloom.learning.examples import select_with_label
from creditloom.operators import metrics, scoring
from creditloom.operators.importance import bundle_importances
from creditloom.operators.reshape import unpivot_categorical_features
from creditloom.plans.evaluation import DECIMALS
from creditloom.schema import LOAN_FEATURES, LOAN_ID, LOAN_LAYOUT
from creditloom.sources import bundles
from creditloom.sources.tables import read_table


def check_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bundle's completeness, missing artifacts and whether it is used for scoring."""
    return bundles.check_bundles(read_table(spark, data_dir, "model_bundles"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important feature vector slots for each complete bundle."""
    return bundle_importances(read_table(spark, data_dir, "model_bundles"))


def evaluate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every complete bundle in a single scan of the labelled applications."""
    complete_bundles = bundles.collect_complete_bundles(
        read_table(spark, data_dir, "model_bundles")
    )
    scored = scoring.score_with_bundles(
        _read_labelled_applications(spark, data_dir), complete_bundles, ["label"]
    )
    return metrics.evaluate(scored, ["bundle_id", "family"], DECIMALS).select(
        "bundle_id", "family", "n_rows", *metrics.COUNTS, *metrics.RATES, "roc_auc"
    )


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's error rates and AUC for each categorical feature value."""
    bundle = bundles.get_current_bundle(read_table(spark, data_dir, "model_bundles"))
    scored = scoring.with_probability(
        _read_labelled_applications(spark, data_dir), bundle, "score"
    )
    segments = unpivot_categorical_features(
        scored, LOAN_FEATURES.categoricals, ["label", "score"]
    )
    return metrics.evaluate(segments, ["feature", "category"], DECIMALS).select(
        "feature",
        F.isnull("category").alias("is_missing"),
        F.coalesce("category", F.lit("")).alias("category"),
        *metrics.COUNTS,
        F.try_divide("fp", "n_neg").alias("fpr"),
        F.try_divide("fn", "n_pos").alias("fnr"),
        "roc_auc",
    )


def bundle_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming applications whose prediction differs between the two latest bundles."""
    latest_bundles = bundles.collect_complete_bundles(
        read_table(spark, data_dir, "model_bundles"), last=2
    )
    applications = read_table(spark, data_dir, "incoming_applications")
    probability_columns = ["old_probability", "new_probability"]
    if len(latest_bundles) < 2:
        applications = applications.withColumns(
            dict.fromkeys(probability_columns, F.lit(None).cast("double"))
        )
    else:
        for bundle, column in zip(latest_bundles, probability_columns):
            applications = scoring.with_probability(applications, bundle, column)
    old_pred, new_pred = (
        predict_status(F.col(column)) for column in probability_columns
    )
    change = F.struct(
        old_pred.alias("old_pred"), new_pred.alias("new_pred"), *probability_columns
    )
    # Avoid a filter here: predicate pushdown would cause every row to be scored twice.
    changes = applications.select(
        "application_id",
        LOAN_ID,
        F.inline(F.when(old_pred != new_pred, F.array(change))),
    )
    # Redelivered rows are exact duplicates, so deduplicate last and shuffle only the changed rows.
    return changes.distinct()


def score_as_of_sent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming application with the model that was active when it was sent."""
    complete_bundles = bundles.collect_complete_bundles(
        read_table(spark, data_dir, "model_bundles")
    )
    incoming = read_table(spark, data_dir, "incoming_applications")
    # Redelivered rows score identically, so deduplicate last to avoid shuffling wide feature rows.
    return (
        scoring.score_as_of(incoming, complete_bundles, "sent_at")
        .select("application_id", "bundle_id", scoring.PREDICTION, scoring.PROBABILITY)
        .distinct()
    )


def _read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_table(spark, data_dir, "loan_applications")
    return select_with_label(applications, LOAN_LAYOUT, LOAN_FEATURES.names)
