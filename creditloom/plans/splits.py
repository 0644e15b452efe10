"""Class balance, oversampling and cross-validation folds of the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.learning.examples import select_with_label
from creditloom.operators import sampling
from creditloom.schema import LOAN_LAYOUT
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import local_table, read_table, write_table

KEY = LOAN_LAYOUT.key


def imbalance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether class imbalance requires oversampling, and how many rows to add."""
    class_sizes = sampling.compute_class_sizes(_read_labels(spark, data_dir))
    return local_table(
        spark,
        [
            (
                *class_sizes,
                class_sizes.is_imbalanced,
                class_sizes.shortfall if class_sizes.is_imbalanced else 0,
            )
        ],
        "n_neg bigint, n_pos bigint, resample boolean, n_to_add bigint",
    )


def oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class and write the balanced training set, one row per copy.

    Returns the copy count of each original row.
    """
    output_path = output_dir or new_folder(spark, "oversampled")
    copy_counts = write_table(
        sampling.oversample(_read_labels(spark, data_dir), KEY), output_path, "copies"
    )
    joined_df = read_table(spark, data_dir, "loan_applications").join(
        copy_counts.drop("label"), KEY
    )
    write_table(sampling.expand_copies(joined_df), output_path, "balanced_applications")
    return copy_counts


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to the five shuffled, stratified folds used to compare model families."""
    return sampling.assign_folds(
        _read_labels(spark, data_dir), KEY, sampling.SHUFFLED_FOLDS
    )


def ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to the five tuning folds: contiguous blocks of each class, in file order."""
    return sampling.assign_folds(
        _read_labels(spark, data_dir), KEY, sampling.ORDERED_FOLDS
    )


def fold_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validation flag and copy count for each tuning fold.

    Oversampling is done per fold and excludes validation rows.
    """
    labels_df = _read_labels(spark, data_dir)
    folds = sampling.ORDERED_FOLDS
    class_sizes = sampling.compute_class_sizes(labels_df)
    held_out_folds = range(folds.count)
    copy_counts = sampling.with_training_copy_counts(
        labels_df, KEY, folds, class_sizes, held_out_folds, class_sizes.is_imbalanced
    )
    return (
        copy_counts.withColumnRenamed("fold", "own_fold")
        .select("*", F.posexplode("copies").alias("fold", "n_copies"))
        .withColumn("is_validation", F.col("fold") == F.col("own_fold"))
        .select("fold", KEY, "label", "is_validation", "n_copies")
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_with_label(
        read_table(spark, data_dir, "loan_applications"), LOAN_LAYOUT
    )
