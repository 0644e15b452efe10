"""Data profiling reports for the training set and incoming branch applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import group_profile, profile
from creditloom.plans.workflow import correlations, write_profile
from creditloom.schema import LOAN_FEATURES, LOAN_ID, LOAN_LAYOUT
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import read_table

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.001


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full training set profile and return its per-column summary."""
    applications = read_table(spark, data_dir, "loan_applications")
    return write_profile(applications, output_dir or new_folder(spark, "profile"))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, role, feature position and missing value count of each training column."""
    return profile.column_overview(
        read_table(spark, data_dir, "loan_applications"), LOAN_LAYOUT
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incoming application columns that have missing values, highest count first."""
    return profile.missing_counts(read_table(spark, data_dir, "incoming_applications"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per raw status value to show class balance and label typos."""
    applications = read_table(spark, data_dir, "loan_applications")
    return profile.value_counts(applications, LOAN_LAYOUT.target)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences and outlier counts for the numeric training features that have outliers."""
    applications = read_table(spark, data_dir, "loan_applications")
    return (
        profile.describe_numeric(applications, LOAN_FEATURES.numerics)
        .filter(F.col("n_outliers") > 0)
        .select(
            "feature",
            "q1",
            "q3",
            "low_fence",
            "high_fence",
            "n_below",
            "n_above",
            "n_outliers",
        )
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric training feature."""
    applications = read_table(spark, data_dir, "loan_applications")
    return profile.histogram(applications, LOAN_FEATURES.numerics)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric training feature."""
    applications = read_table(spark, data_dir, "loan_applications")
    return profile.box_stats(
        profile.describe_numeric(applications, LOAN_FEATURES.numerics)
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training set outlier with its application's keys for manual review."""
    applications = read_table(spark, data_dir, "loan_applications")
    outliers = profile.outlier_rows(
        applications, LOAN_FEATURES.numerics, ["row_id", LOAN_ID]
    )
    return outliers.select("row_id", "feature", LOAN_ID, "feature_value", "side")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric training features and the approval label."""
    return correlations(read_table(spark, data_dir, "loan_applications"))


def describe_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, range and exact quartiles of each numeric feature per branch."""
    incoming = read_table(spark, data_dir, "incoming_applications")
    return group_profile.describe_groups(
        incoming, ["branch_id"], LOAN_FEATURES.numerics
    )


def branch_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and values outside the training distribution per branch and feature."""
    incoming = read_table(spark, data_dir, "incoming_applications")
    training = read_table(spark, data_dir, "loan_applications")
    return group_profile.profile_input_quality(
        incoming, training, ["branch_id"], LOAN_FEATURES
    )


def approx_quartiles_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric feature quartiles per branch, for when exact ones are too expensive."""
    incoming = read_table(spark, data_dir, "incoming_applications")
    return group_profile.estimate_group_quartiles(
        incoming, ["branch_id"], LOAN_FEATURES.numerics, RANK_ERROR
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of incoming values outside IQR fences based on approximate quartiles."""
    incoming = read_table(spark, data_dir, "incoming_applications")
    return (
        profile.describe_numeric(
            incoming, LOAN_FEATURES.numerics, rank_error=RANK_ERROR
        )
        .filter(F.col("n_present") > 0)
        .select(
            "feature", "n_present", "q1", "q3", "low_fence", "high_fence", "n_outliers"
        )
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality (one-hot width) to help spot IDs and free text."""
    incoming = read_table(spark, data_dir, "incoming_applications")
    return profile.estimate_distinct(incoming, [LOAN_ID, *LOAN_FEATURES.categoricals])
