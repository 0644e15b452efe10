"""Tests that every job with an exact result matches its SQL on typical and edge-case data."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    predictions,
    predictions_sql,
    profiling,
    profiling_sql,
    saved_models,
    saved_models_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    profiling.profile_report: profiling_sql.PROFILE_REPORT,
    profiling.column_overview: profiling_sql.COLUMN_OVERVIEW,
    profiling.missing_counts: profiling_sql.MISSING_COUNTS,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.iqr_outliers: profiling_sql.IQR_OUTLIERS,
    profiling.histogram: profiling_sql.HISTOGRAM,
    profiling.box_stats: profiling_sql.BOX_STATS,
    profiling.outlier_rows: profiling_sql.OUTLIER_ROWS,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.describe_by_branch: profiling_sql.DESCRIBE_BY_BRANCH,
    profiling.branch_input_quality: profiling_sql.BRANCH_INPUT_QUALITY,
    features.fit_preprocessor: features_sql.FIT_PREPROCESSOR,
    features.fold_preprocessors: features_sql.FOLD_PREPROCESSORS,
    features.impute_median: features_sql.IMPUTE_MEDIAN,
    features.standardize: features_sql.STANDARDIZE,
    features.impute_mode: features_sql.IMPUTE_MODE,
    features.one_hot: features_sql.ONE_HOT,
    features.preprocess: features_sql.PREPROCESS,
    features.transform_with_bundle: features_sql.TRANSFORM_WITH_BUNDLE,
    features.feature_names: features_sql.FEATURE_NAMES,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    splits.imbalance_check: splits_sql.IMBALANCE_CHECK,
    splits.ordered_folds: splits_sql.ORDERED_FOLDS,
    training.load_training_csv: training_sql.LOAD_TRAINING_CSV,
    training.best_split_per_feature: training_sql.BEST_SPLIT_PER_FEATURE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.threshold_tradeoff: evaluation_sql.THRESHOLD_TRADEOFF,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.top_models: evaluation_sql.TOP_MODELS,
    evaluation.grid_scores: evaluation_sql.GRID_SCORES,
    evaluation.select_model: evaluation_sql.SELECT_MODEL,
    saved_models.check_bundles: saved_models_sql.CHECK_BUNDLES,
    saved_models.feature_importance: saved_models_sql.FEATURE_IMPORTANCE,
    saved_models.evaluate_bundles: saved_models_sql.EVALUATE_BUNDLES,
    saved_models.segment_error_rates: saved_models_sql.SEGMENT_ERROR_RATES,
    saved_models.bundle_decision_changes: saved_models_sql.BUNDLE_DECISION_CHANGES,
    saved_models.score_as_of_sent_time: saved_models_sql.SCORE_AS_OF_SENT_TIME,
    intake.validate_uploads: intake_sql.VALIDATE_UPLOADS,
    intake.read_csv_uploads: intake_sql.READ_CSV_UPLOADS,
    intake.preview_uploads: intake_sql.PREVIEW_UPLOADS,
    intake.infer_column_roles: intake_sql.INFER_COLUMN_ROLES,
    intake.parse_records: intake_sql.PARSE_RECORDS,
    intake.validate_fields: intake_sql.VALIDATE_FIELDS,
    predictions.score_applications: predictions_sql.SCORE_APPLICATIONS,
    predictions.decision_reasons: predictions_sql.DECISION_REASONS,
    predictions.preview_results: predictions_sql.PREVIEW_RESULTS,
    predictions.score_records: predictions_sql.SCORE_RECORDS,
    predictions.score_form_entries: predictions_sql.SCORE_FORM_ENTRIES,
    predictions.score_uploads_with_input: predictions_sql.SCORE_UPLOADS_WITH_INPUT,
    predictions.predict_csv_files: predictions_sql.PREDICT_CSV_FILES,
    predictions.intake_summary: predictions_sql.INTAKE_SUMMARY,
    streams.score_stream: streams_sql.APPENDED_PREDICTIONS,
    streams.stream_score_records: streams_sql.SCORED_RECORDS,
    streams.stream_score_uploads: streams_sql.UPLOAD_LEDGER,
    streams.stream_latest_decisions: streams_sql.LATEST_DECISIONS,
    streams.stream_daily_approvals: streams_sql.DAILY_APPROVALS,
    streams.stream_input_profile: streams_sql.WEEKLY_PROFILE,
    streams.stream_validation_metrics: streams_sql.RUNNING_METRICS,
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, REFERENCE_SQL[job])
    assert len(expected) > 0
    assert_same_rows(job(spark, data_dir), expected)


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    """A data directory with saved models but no applications, requests or scores."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    shutil.copy(f"{awkward_dir}/model_bundles.parquet", folder)
    return str(folder)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_handles_empty_tables(spark, empty_dir, job):
    fixed_row_counts = {
        profiling.profile_report: 12,
        profiling.column_overview: 14,
        profiling.correlation_matrix: 36,
    }
    result_df = job(spark, empty_dir)
    if job in fixed_row_counts:
        assert len(result_df.collect()) == fixed_row_counts[job]
    else:
        assert_same_rows(result_df, run_sql(empty_dir, REFERENCE_SQL[job]))
