"""Feature preprocessing jobs, fitted on the training set or loaded from a saved bundle."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, named
from creditloom.learning.examples import select_with_label
from creditloom.operators import fitting, preprocessor
from creditloom.operators.preprocessor import impute
from creditloom.operators.quantiles import summarize
from creditloom.operators.reshape import unpivot_categorical_features
from creditloom.operators.sampling import ORDERED_FOLDS, assign_folds
from creditloom.plans.profiling import RANK_ERROR
from creditloom.schema import LOAN_FEATURES, LOAN_LAYOUT, FeatureColumns
from creditloom.sources.bundles import (
    get_current_bundle,
    load_preprocessor_tables,
    save_preprocessor,
)
from creditloom.sources.storage import materialize, new_folder
from creditloom.sources.tables import local_table, read_table

NUMERICS = LOAN_FEATURES.numerics
CATEGORICALS = LOAN_FEATURES.categoricals
_STATISTIC_COLUMNS = ("fill_value", "center", "spread", "fill_category", "n_categories")


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save medians, scales, modes and vocabularies, then return the reloaded statistics."""
    output_path = output_dir or new_folder(spark, "preprocessor")
    train_df = read_table(spark, data_dir, "loan_applications")
    fitted = fitting.fit_preprocessor_tables(train_df, LOAN_FEATURES)
    save_preprocessor(fitted, LOAN_FEATURES, output_path)
    loaded = load_preprocessor_tables(spark, output_path)
    return loaded.features.select("feature", "feature_role", *_STATISTIC_COLUMNS)


def fold_preprocessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor per tuning fold, using only the other folds to prevent data leakage."""
    train_df = read_table(spark, data_dir, "loan_applications")
    labelled_df = select_with_label(train_df, LOAN_LAYOUT, LOAN_FEATURES.names)
    folds_df = materialize(assign_folds(labelled_df, LOAN_LAYOUT.key, ORDERED_FOLDS))
    train_filters = [F.col("fold") != fold for fold in range(ORDERED_FOLDS.count)]
    fitted = fitting.fit_preprocessor_tables(folds_df, LOAN_FEATURES, train_filters)
    return fitted.features.select(
        F.col("subset").alias("fold"), "feature", *_STATISTIC_COLUMNS
    )


def approx_fit_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and compute the exact scales after imputing with them, usually in one scan."""
    train_df = read_table(spark, data_dir, "loan_applications")
    summaries = summarize(
        train_df, [finite_or_null(name) for name in NUMERICS], [0.5], RANK_ERROR
    )
    rows = []
    for name, summary in zip(NUMERICS, summaries):
        if summary.n_present:
            _, *scaling = astuple(fitting.scaling_from_summary(name, summary))
            rows.append((name, summary.n_present, summary.n_missing, *scaling))
    return local_table(
        spark,
        rows,
        "feature string, n_present bigint, n_missing bigint,"
        " fill_value double, center double, spread double",
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in incoming applications with the training medians."""
    (scalings,) = fitting.fit_scalings(
        read_table(spark, data_dir, "loan_applications"), NUMERICS
    )
    imputed_df = impute(
        read_table(spark, data_dir, "incoming_applications"),
        {name: finite_or_null(name) for name in NUMERICS},
        {scaling.feature: scaling.fill_value for scaling in scalings},
    )
    return imputed_df.select("application_id", *NUMERICS, "n_filled")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize numeric features of incoming applications using training statistics."""
    (scalings,) = fitting.fit_scalings(
        read_table(spark, data_dir, "loan_applications"), NUMERICS
    )
    scaled_cols = dict.fromkeys(NUMERICS, F.lit(None).cast("double"))
    scaled_cols |= {scaling.feature: scaling.scaled() for scaling in scalings}
    incoming_df = read_table(spark, data_dir, "incoming_applications")
    return incoming_df.withColumns(scaled_cols).select("application_id", *NUMERICS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in incoming applications with the training modes."""
    counts_df = fitting.count_categories(
        read_table(spark, data_dir, "loan_applications"), CATEGORICALS
    )
    imputed_df = impute(
        read_table(spark, data_dir, "incoming_applications"),
        {name: named(name) for name in CATEGORICALS},
        {
            row.feature: row.fill_category
            for row in fitting.compute_modes(counts_df).collect()
        },
    )
    return imputed_df.select("application_id", *CATEGORICALS, "n_filled")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical features of incoming applications using training vocabularies."""
    train_df = read_table(spark, data_dir, "loan_applications")
    fitted = fitting.fit_preprocessor(
        train_df, FeatureColumns(categoricals=CATEGORICALS)
    )
    indicators = dict.fromkeys(CATEGORICALS, F.array().cast("array<int>"))
    for encoder, index_col in zip(fitted.categoricals, fitted.encoding.columns):
        indicators[encoder.feature] = preprocessor.one_hot(
            F.col(index_col), encoder.size, "int"
        )
    encoded_df = fitted.encode(read_table(spark, data_dir, "incoming_applications"))
    return encoded_df.withColumns(indicators).select("application_id", *CATEGORICALS)


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the training set and return each row's feature vector and label."""
    train_df = read_table(spark, data_dir, "loan_applications")
    labelled_df = select_with_label(train_df, LOAN_LAYOUT, LOAN_FEATURES.names)
    vectors_df = fitting.fit_preprocessor(labelled_df, LOAN_FEATURES).transform(
        labelled_df
    )
    return vectors_df.select("row_id", "features", "label")


def transform_with_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for incoming applications with the current bundle, without refitting."""
    bundle = get_current_bundle(read_table(spark, data_dir, "model_bundles"))
    vectors_df = bundle.preprocessor.transform(
        read_table(spark, data_dir, "incoming_applications")
    )
    bundle_id = F.lit(bundle.bundle_id).cast("long").alias("bundle_id")
    return vectors_df.select("application_id", bundle_id, "features", "n_unknown")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each feature vector slot, for interpreting weights and importances."""
    return fitting.slot_names(
        read_table(spark, data_dir, "loan_applications"), LOAN_FEATURES
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's values and training counts, for use as form options."""
    train_df = read_table(spark, data_dir, "loan_applications")
    return fitting.build_category_vocabulary(train_df, CATEGORICALS)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen incoming categories, which the current bundle silently encodes as all zeros."""
    fitted = get_current_bundle(
        read_table(spark, data_dir, "model_bundles")
    ).preprocessor
    is_unknown = fitted.unknown_values(CATEGORICALS)
    unseen_df = fitted.encode(
        read_table(spark, data_dir, "incoming_applications")
    ).withColumns(
        {name: F.when(is_unknown[name], named(name)) for name in CATEGORICALS}
    )
    return (
        unpivot_categorical_features(unseen_df, CATEGORICALS, ["branch_id", "sent_at"])
        .filter(F.isnotnull("category"))
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("branch_id").alias("n_branches"),
            F.to_date(F.min("sent_at")).alias("first_day"),
        )
    )
