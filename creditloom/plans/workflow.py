"""End-to-end training workflow and its stages, for any table with a binary target."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, encode_label
from creditloom.learning import validation
from creditloom.learning.examples import TrainingSets, prepare_training_sets
from creditloom.learning.families import (
    REGISTRY,
    ModelFamily,
    Settings,
    settings_to_dict,
)
from creditloom.learning.progress import content_hash, fingerprint
from creditloom.operators import metrics, profile, selection
from creditloom.operators.fitting import fit_preprocessor
from creditloom.operators.importance import model_importances
from creditloom.operators.preprocessor import Preprocessor
from creditloom.operators.sampling import (
    N_FOLDS,
    ORDERED_FOLDS,
    SHUFFLED_FOLDS,
    FoldStrategy,
)
from creditloom.schema import (
    LOAN_LAYOUT,
    LOAN_OUTPUTS,
    Layout,
    Outputs,
    require_columns,
)
from creditloom.session import run_concurrently
from creditloom.sources import storage
from creditloom.sources.bundles import Bundle, load_bundle, save_bundle
from creditloom.sources.csv_files import read_csv
from creditloom.sources.storage import Workspace, materialize, new_folder
from creditloom.sources.tables import local_table, read_table, write_tables
from creditloom.streaming.jobs import append_predictions

ALL_ROWS = (None,)
EACH_FOLD = tuple(range(N_FOLDS))
# Hyperparameters searched by the registered grids.
GRID_SETTINGS = {
    "c": "double",
    "penalize_intercept": "boolean",
    "max_depth": "int",
    "n_trees": "int",
}


def train_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `train` on the labeled applications, writing to the `report` and `model` subfolders."""
    folder = output_dir or new_folder(spark, "workflow")
    applications_df = read_table(spark, data_dir, "loan_applications")
    return train(spark, applications_df, f"{folder}/report", f"{folder}/model")


def train(
    spark: SparkSession,
    source: DataFrame | str,
    report_dir: str,
    model_dir: str,
    layout: Layout = LOAN_LAYOUT,
    families: Sequence[ModelFamily] | None = None,
    outputs: Outputs = LOAN_OUTPUTS,
) -> DataFrame:
    """Profile the data, compare families, tune the top two, then save and explain the best model.

    `source` is a DataFrame or the path to a CSV with a header. `families` defaults to all
    registered model families. The saved bundle records its hyperparameters and uses `outputs` as
    its output spec. Returns one row per family with its cross-validated metrics and tuning
    results; the report's `grid_scores` table lists every candidate evaluated.

    To resume an interrupted run, rerun with the same folders. Completed stages are skipped,
    boosting resumes from its saved trees, and the previous bundle stays in use until the new one
    is committed.
    """
    families = families or list(REGISTRY.values())
    family_names = [family.name for family in families]
    with Workspace(spark, "training-set") as workspace:
        training_df = load_training_table(spark, source, layout, workspace)
        write_profile(training_df, report_dir, layout)
        selector = ModelSelector(training_df, layout, f"{report_dir}/progress")
        report = selector.compare(families)
        cv_metrics_df = report.pop("means")
        ranked_df = selection.rank_families(cv_metrics_df, [], family_names)
        finalists_df = ranked_df.filter(F.col("family_place") <= selection.N_FINALISTS)
        finalists = {row.family for row in finalists_df.collect()}
        tunable = [
            family for family in families if family.name in finalists and family.grid
        ]
        if tunable:
            cv_metrics_df = cv_metrics_df.union(selector.tune(tunable))

        best_model = selection.select_model(
            selection.rank_families(cv_metrics_df, [], family_names), []
        ).first()
        candidates = validation.untuned(families) | validation.build_candidates(tunable)
        settings = candidates[best_model.family, best_model.candidate]
        selector.save_refitted(settings, best_model.candidate, model_dir, outputs)

    evaluated = [
        (*key, json.dumps(settings_to_dict(params)))
        for key, params in candidates.items()
    ]
    evaluated = local_table(
        spark, evaluated, "family string, candidate int, settings string"
    )
    report["grid_scores"] = selection.rank_candidates(cv_metrics_df, []).join(
        evaluated, list(validation.MODEL_KEY)
    )
    best_df = report["grid_scores"].filter("is_best")
    best_df = best_df.selectExpr(
        "family", "candidate AS best_candidate", "mean_auc AS tuned_auc"
    )
    report["model_comparison"] = ranked_df.join(best_df, "family", "left").select(
        "family",
        *metrics.RATES,
        F.col("mean_auc").alias("roc_auc"),
        F.col("family_place").alias("auc_rank"),
        "best_candidate",
        "tuned_auc",
        (F.col("family") == best_model.family).alias("selected"),
    )
    report["feature_importance"] = model_importances(
        spark, load_bundle(spark, model_dir)
    )
    return write_tables(report, report_dir)["model_comparison"]


def train_and_score_feed(
    source: DataFrame | str,
    stream_df: DataFrame,
    folder: str,
    layout: Layout = LOAN_LAYOUT,
    outputs: Outputs = LOAN_OUTPUTS,
    passthrough_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Run `train`, then score all available stream input using only the saved model.

    Returns `passthrough_cols` and the prediction for each input row, plus the selected model's
    `family`, `candidate` and `GRID_SETTINGS`. Rerunning with the same folder resumes with the
    model that has scored the stream so far.
    """
    spark = stream_df.sparkSession
    report_dir = f"{folder}/report"
    model_dir = f"{folder}/model"
    if not storage.is_committed(spark, report_dir):
        train(spark, source, report_dir, model_dir, layout, outputs=outputs)
        storage.commit(spark, report_dir)
    bundle = load_bundle(spark, model_dir)
    model_metadata = {"family": bundle.classifier.family, **bundle.settings}
    column_types = {"family": "string", "candidate": "int", **GRID_SETTINGS}
    predictions_df = append_predictions(
        stream_df, bundle, folder, passthrough_cols
    ).drain()
    return predictions_df.withColumns(
        {
            name: F.lit(model_metadata.get(name)).cast(column_types[name])
            for name in column_types
        }
    )


def load_training_table(
    spark: SparkSession, source: DataFrame | str, layout: Layout, workspace: Workspace
) -> DataFrame:
    """Load a DataFrame or a CSV with a header, adding a surrogate key in row order if needed."""
    is_csv = isinstance(source, str)
    df = (
        read_csv(spark, source, texts=[layout.target], key=layout.key)
        if is_csv
        else source
    )
    require_columns(df, [layout.target])
    if layout.key not in df.columns:
        df = df.withColumn(layout.key, F.monotonically_increasing_id())
    elif not is_csv:
        return df
    # Materialize once to avoid reparsing the CSV on every scan and to keep generated keys stable.
    return workspace.store(df)


def write_profile(
    df: DataFrame, report_dir: str, layout: Layout = LOAN_LAYOUT
) -> DataFrame:
    """Write or overwrite the profiling tables for a training set and return `column_profile`.

    The tables are `column_profile`, `class_counts`, `histograms`, `box_stats` and `correlations`.
    """
    numeric_cols = layout.features(df).numerics
    summary_df, class_counts_df, histograms_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(profile.describe_numeric(df, numeric_cols)),
        lambda: profile.value_counts(df, layout.target),
        lambda: profile.histogram(df, numeric_cols),
    )
    stat_cols = [
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
        "n_outliers",
    ]
    # Small enough to broadcast: one row per numeric column.
    stats_df = F.broadcast(
        summary_df.select(F.col("feature").alias("column_name"), *stat_cols)
    )
    column_profile_df = (
        profile.column_overview(df.drop(layout.key, *layout.ignored), layout)
        .join(stats_df, "column_name", "left")
        .select(
            "column_name", "column_role", "n_rows", "n_present", "n_missing", *stat_cols
        )
    )
    tables = {
        "column_profile": column_profile_df,
        "class_counts": class_counts_df,
        "histograms": histograms_df,
        "box_stats": profile.box_stats(summary_df),
        "correlations": correlations(df, layout),
    }
    return write_tables(tables, report_dir)["column_profile"]


def correlations(df: DataFrame, layout: Layout = LOAN_LAYOUT) -> DataFrame:
    """Return the correlation matrix of numeric features and the label (named after the target)."""
    variables = {name: finite_or_null(name) for name in layout.features(df).numerics}
    variables[layout.target] = encode_label(layout.target, layout.positive)
    return profile.correlation_matrix(df, variables)


def fit_bundle(
    datasets: TrainingSets, settings: Settings, progress_dir: str | None = None
) -> Bundle:
    """Fit and bundle one model. `datasets` must contain exactly one training set."""
    (classifier,) = validation.fit_models(datasets, [settings], progress_dir).values()
    return Bundle(
        datasets.features,
        datasets.preprocessor,
        classifier,
        settings=settings_to_dict(settings),
    )


@dataclass(frozen=True)
class ModelSelector:
    """Runs the model selection stages for a table with a shared preprocessor.

    Each completed stage caches its output tables in `progress_dir`, keyed by a fingerprint of the
    data and settings.
    """

    table: DataFrame
    layout: Layout
    progress_dir: str

    def compare(self, families: Sequence[ModelFamily]) -> dict[str, DataFrame]:
        """Cross-validate the untuned families on the same shuffled folds.

        Returns mean metrics as `means`, plus in-sample `confusion_matrices` and `roc_curves`: each
        family is also fitted on all rows, in the same passes, and evaluated on those rows.
        """
        candidates = validation.untuned(families)

        def run_stage(stage_dir: str) -> None:
            with self._sets(SHUFFLED_FOLDS, EACH_FOLD + ALL_ROWS) as datasets:
                models = validation.fit_models(
                    datasets, candidates.values(), self.progress_dir
                )
                in_sample_df = validation.score_in_sample(datasets, models, candidates)
                tables = {
                    "means": validation.build_leaderboard(datasets, models, candidates),
                    "confusion_matrices": metrics.confusion_matrix(
                        in_sample_df, ["family"]
                    ),
                    "roc_curves": metrics.roc_curve(in_sample_df, ["family"]),
                }
                write_tables(tables, stage_dir)

        return self._once(
            run_stage, candidates, ["means", "confusion_matrices", "roc_curves"]
        )

    def tune(self, families: Sequence[ModelFamily]) -> DataFrame:
        """Run a grid search on the same unshuffled folds and return mean metrics per candidate."""
        candidates = validation.build_candidates(families)

        def run_stage(stage_dir: str) -> None:
            with self._sets(ORDERED_FOLDS, EACH_FOLD) as datasets:
                models = validation.fit_models(
                    datasets, candidates.values(), self.progress_dir
                )
                write_tables(
                    {
                        "means": validation.build_leaderboard(
                            datasets, models, candidates
                        )
                    },
                    stage_dir,
                )

        return self._once(run_stage, candidates, ["means"])["means"]

    def save_refitted(
        self,
        settings: Settings,
        candidate: int,
        model_dir: str,
        outputs: Outputs = LOAN_OUTPUTS,
    ) -> None:
        """Refit the selected model on all rows and save it as the current bundle in `model_dir`."""
        with self._sets(ORDERED_FOLDS, ALL_ROWS) as datasets:
            bundle = fit_bundle(datasets, settings, self.progress_dir)
            bundle = replace(
                bundle,
                outputs=outputs,
                settings={"candidate": candidate, **bundle.settings},
            )
            save_bundle(self.table.sparkSession, bundle, model_dir)

    @cached_property
    def _preprocessor(self) -> Preprocessor:
        return fit_preprocessor(self.table, self.layout.features(self.table))

    @cached_property
    def _identity(self) -> tuple:
        return content_hash(self.table), self.table.dtypes, self.layout

    def _sets(
        self, folds: FoldStrategy, held_out: Sequence[int | None]
    ) -> TrainingSets:
        return prepare_training_sets(
            self.table, self.layout, folds, held_out, fitted=self._preprocessor
        )

    def _once(
        self,
        run_stage: Callable[[str], None],
        candidates: Mapping,
        table_names: Sequence[str],
    ) -> dict[str, DataFrame]:
        spark = self.table.sparkSession
        stage_dir = (
            f"{self.progress_dir}/stage-{fingerprint(self._identity, candidates)}"
        )
        if not storage.is_committed(spark, stage_dir):
            run_stage(stage_dir)
            storage.commit(spark, stage_dir)
        return {name: read_table(spark, stage_dir, name) for name in table_names}
