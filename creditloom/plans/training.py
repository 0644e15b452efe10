"""Model training, cross-validation and tuning on the labelled applications.

Unless a job says otherwise, its training rows are oversampled to balance the classes when the
minority class is under 40% of the table. Rows that are only scored are never resampled.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.decisions import is_approved
from creditloom.learning import validation
from creditloom.learning.examples import (
    FitSpec,
    TrainingSets,
    select_with_label,
    prepare_training_sets,
    prepare_per_fold,
)
from creditloom.learning.families import LOGISTIC, REGISTRY, Settings
from creditloom.operators import importance, metrics, scoring, selection
from creditloom.operators.sampling import (
    ORDERED_FOLDS,
    SHUFFLED_FOLDS,
    SINGLE_FOLD,
    FoldStrategy,
)
from creditloom.operators.scoring import PREDICTION, PROBABILITY
from creditloom.plans.workflow import ALL_ROWS, EACH_FOLD, ModelSelector, fit_bundle
from creditloom.schema import LOAN_FEATURES, LOAN_LAYOUT
from creditloom.session import run_concurrently
from creditloom.sources.bundles import load_bundle, save_bundle
from creditloom.sources.csv_files import read_csv, write_csv
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import local_table, read_table, write_table


def load_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training set as CSV and load it back by column name, typed and labelled."""
    applications = read_table(spark, data_dir, "loan_applications")
    path = write_csv(
        applications, output_dir or new_folder(spark, "export"), "training_export"
    )
    return select_with_label(
        read_csv(spark, path, applications.schema), LOAN_LAYOUT, LOAN_FEATURES.names
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all six logistic candidates without oversampling and return their converged weights.

    The intercept has slot -1.
    """
    training_sets = _prepare_training_sets(
        spark, data_dir, SINGLE_FOLD, ALL_ROWS, balance=False
    )
    models = validation.fit_models(training_sets, LOGISTIC.grid)
    grid_models = (models[FitSpec(params)] for params in LOGISTIC.grid)
    rows = [
        (i, [model.intercept, *model.weights], model.objective)
        for i, model in enumerate(grid_models, 1)
    ]
    weights = local_table(
        spark, rows, "candidate int, weights array<double>, objective double"
    )
    intercept = local_table(spark, [(-1, "intercept")], "slot int, slot_name string")
    slot_names = intercept.union(training_sets.preprocessor.slot_names(spark))
    return (
        weights.select(
            "candidate", "objective", F.posexplode("weights").alias("place", "weight")
        )
        .join(slot_names, F.col("slot") == F.col("place") - 1)
        .select("candidate", "slot", "slot_name", "weight", "objective")
    )


def fit_classifier(
    spark: SparkSession, data_dir: str, family: str = "logistic"
) -> DataFrame:
    """Train a family's untuned model on all rows and score the incoming applications with it."""
    with _prepare_training_sets(
        spark, data_dir, SINGLE_FOLD, ALL_ROWS
    ) as training_sets:
        bundle = fit_bundle(training_sets, REGISTRY[family].untuned)
        scored_df = scoring.score(
            read_table(spark, data_dir, "incoming_applications"), bundle
        )
    resampled_col = F.lit(training_sets.resampled).alias("resampled")
    return scored_df.select("application_id", resampled_col, PROBABILITY, PREDICTION)


def retrain_save_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model without oversampling, save it, and score with the reloaded model."""
    output_path = output_dir or new_folder(spark, "model")
    training_sets = _prepare_training_sets(
        spark, data_dir, SINGLE_FOLD, ALL_ROWS, balance=False
    )
    save_bundle(spark, fit_bundle(training_sets, LOGISTIC.untuned), output_path)
    incoming_df = read_table(spark, data_dir, "incoming_applications")
    scored_df = scoring.score(incoming_df, load_bundle(spark, output_path))
    return scored_df.select("application_id", PREDICTION, PROBABILITY)


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest; score the training set and a 20% holdout."""
    return hold_out(spark, data_dir, REGISTRY["forest"].untuned, output_dir)


def gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save first-order boosted trees; score the training set and a 20% holdout."""
    return hold_out(spark, data_dir, REGISTRY["gradient"].untuned, output_dir)


def boosting_depthwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save depthwise boosted trees; score the training set and a 20% holdout."""
    return hold_out(spark, data_dir, REGISTRY["depthwise"].untuned, output_dir)


def boosting_leafwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save leafwise boosted trees; score the training set and a 20% holdout."""
    return hold_out(spark, data_dir, REGISTRY["leafwise"].untuned, output_dir)


def hold_out(
    spark: SparkSession, data_dir: str, params: Settings, output_dir: str | None = None
) -> DataFrame:
    """Train on four shuffled folds, save the model, and score all five with the reloaded model."""
    output_path = output_dir or new_folder(spark, "model")
    with _prepare_training_sets(spark, data_dir, SHUFFLED_FOLDS, [0]) as training_sets:
        save_bundle(spark, fit_bundle(training_sets, params), output_path)
    scored_df = scoring.with_probability(
        training_sets.rows, load_bundle(spark, output_path), "probability"
    )
    return scored_df.select(
        training_sets.key,
        "label",
        (F.col("fold") == 0).alias("held_out"),
        "probability",
    )


def boosting_loss_by_round(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the depthwise model's training log-loss per boosting round, without oversampling.

    Trees are checkpointed during training, so rerunning with the same `output_dir` resumes the fit.
    """
    training_sets = _prepare_training_sets(
        spark, data_dir, SINGLE_FOLD, ALL_ROWS, balance=False
    )
    output_path = output_dir or new_folder(spark, "boosting")
    bundle = fit_bundle(training_sets, REGISTRY["depthwise"].untuned, output_path)
    return bundle.classifier.staged_log_loss(training_sets.encoded())


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's highest-gain split by searching all of its values."""
    applications = read_table(spark, data_dir, "loan_applications")
    labelled_df = select_with_label(applications, LOAN_LAYOUT, LOAN_FEATURES.names)
    return importance.best_splits(labelled_df, LOAN_FEATURES)


def train_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow depthwise model on all rows; return its 20 most important feature slots."""
    training_sets = _prepare_training_sets(spark, data_dir, SHUFFLED_FOLDS, ALL_ROWS)
    bundle = fit_bundle(training_sets, REGISTRY["depthwise"].grid[0])
    return importance.model_importances(spark, bundle).drop("family")


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "logistic",
) -> DataFrame:
    """Return the out-of-fold probability for every row and write `fold_metrics`."""
    candidates = validation.untuned([REGISTRY[family]])
    with _prepare_training_sets(
        spark, data_dir, SHUFFLED_FOLDS, EACH_FOLD
    ) as training_sets:
        models = validation.fit_models(training_sets, candidates.values())
        scores = validation.score_out_of_fold(training_sets, models, candidates)
    output_path = output_dir or new_folder(spark, "validation")
    write_table(metrics.evaluate(scores, ["fold"]), output_path, "fold_metrics")
    predicted_col = is_approved(F.col("score")).cast("int").alias("predicted")
    return scores.select(
        training_sets.key,
        "label",
        "fold",
        F.col("score").alias("probability"),
        predicted_col,
    )


def cross_validate_refit(
    spark: SparkSession, data_dir: str, family: str = "logistic"
) -> DataFrame:
    """Cross-validate without oversampling, refitting the preprocessor per fold to avoid leakage."""
    applications = read_table(spark, data_dir, "loan_applications")
    sets_per_fold = prepare_per_fold(
        applications, LOAN_LAYOUT, ORDERED_FOLDS, balance=False
    )
    candidates = validation.untuned([REGISTRY[family]])

    def fit_and_score(training_sets: TrainingSets) -> DataFrame:
        with training_sets:
            models = validation.fit_models(training_sets, candidates.values())
            return validation.score_out_of_fold(training_sets, models, candidates)

    scores = reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(fit_and_score, s) for s in sets_per_fold]),
    )
    fold_shapes = local_table(
        spark,
        [
            (
                fold,
                sum(training_sets.training_sizes(fold)),
                training_sets.preprocessor.encoding.n_slots,
            )
            for fold, training_sets in enumerate(sets_per_fold)
        ],
        "fold int, n_train bigint, n_slots int",
    )
    mean_scores = scores.groupBy("fold").agg(F.avg("score").alias("mean_probability"))
    return (
        metrics.evaluate(scores, ["fold"])
        .withColumnRenamed("n_rows", "n_validation")
        .join(mean_scores, "fold")
        .join(fold_shapes, "fold")
        .select(
            "fold", "n_train", "n_validation", "n_slots", "mean_probability", "roc_auc"
        )
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the five untuned model families on the same folds.

    Writes `model_comparison` and returns the per-fold metrics.
    """
    output_path = output_dir or new_folder(spark, "comparison")
    candidates = validation.untuned(REGISTRY.values())
    with _prepare_training_sets(
        spark, data_dir, SHUFFLED_FOLDS, EACH_FOLD
    ) as training_sets:
        models = validation.fit_models(
            training_sets, candidates.values(), f"{output_path}/progress"
        )
        metrics_df = validation.fold_metrics(training_sets, models, candidates)
    fold_metrics = write_table(metrics_df, output_path, "fold_metrics")
    write_table(
        selection.mean_over_folds(fold_metrics, ["family"]),
        output_path,
        "model_comparison",
    )
    return fold_metrics.select("family", "fold", *metrics.COUNTS, "roc_auc")


def training_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's in-sample confusion matrix and AUC to help diagnose overfitting."""
    return metrics.evaluate(_in_sample_scores(spark, data_dir), ["family"]).select(
        "family", "n_neg", "n_pos", *metrics.COUNTS, F.col("roc_auc").alias("train_auc")
    )


def training_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's in-sample ROC curve."""
    return metrics.roc_curve(_in_sample_scores(spark, data_dir), ["family"])


def grid_search_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune logistic regression by cross-validated AUC; save the best model refitted on all rows."""
    return _grid_search(
        spark,
        data_dir,
        output_dir,
        "logistic",
        c="double",
        penalize_intercept="boolean",
    )


def grid_search_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "depthwise",
) -> DataFrame:
    """Tune tree depth and count by cross-validated AUC; save the best model refit on all rows."""
    return _grid_search(
        spark, data_dir, output_dir, family, max_depth="int", n_trees="int"
    )


def _prepare_training_sets(
    spark: SparkSession,
    data_dir: str,
    folds: FoldStrategy,
    held_out_folds: Sequence[int | None],
    balance: bool = True,
) -> TrainingSets:
    applications = read_table(spark, data_dir, "loan_applications")
    return prepare_training_sets(
        applications, LOAN_LAYOUT, folds, held_out_folds, balance
    )


def _in_sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = validation.untuned(REGISTRY.values())
    with _prepare_training_sets(
        spark, data_dir, SHUFFLED_FOLDS, ALL_ROWS
    ) as training_sets:
        models = validation.fit_models(training_sets, candidates.values())
        return validation.score_in_sample(training_sets, models, candidates)


def _grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: str,
    **param_types: str,
) -> DataFrame:
    """Tune one model family and save the best model.

    `param_types` maps each hyperparameter to report to its Spark SQL type.
    """
    output_path = output_dir or new_folder(spark, "model")
    applications = read_table(spark, data_dir, "loan_applications")
    selector = ModelSelector(applications, LOAN_LAYOUT, f"{output_path}/progress")
    rows = []
    for row in selection.rank_candidates(
        selector.tune([REGISTRY[family]]), []
    ).collect():
        params = REGISTRY[family].grid[row.candidate - 1]
        if row.is_best:
            selector.save_refitted(params, row.candidate, output_path)
        param_values = [getattr(params, name) for name in param_types]
        rows.append((row.candidate, *param_values, row.mean_auc, row.is_best))
    param_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in param_types.items()
    )
    schema = f"candidate int, {param_schema}, mean_auc double, is_best boolean"
    return local_table(spark, sorted(rows), schema)
