"""Tests for the physical plan properties that job performance depends on at scale."""

import re
from types import SimpleNamespace

import pytest

from creditloom.operators import uploads
from creditloom.plans import (
    evaluation,
    features,
    intake,
    prediction_files,
    predictions,
    profiling,
    saved_models,
    splits,
)
from creditloom.sources.bundles import get_current_bundle
from creditloom.sources.storage import materialize, shared_folder
from creditloom.sources.tables import read_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        features.standardize,
        features.one_hot,
        features.preprocess,
        profiling.outlier_rows,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = get_final_plan(job(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan and "from_json" not in plan


@pytest.mark.parametrize(
    "job",
    [
        predictions.score_records,
        saved_models.evaluate_bundles,
        saved_models.bundle_decision_changes,
        saved_models.score_as_of_sent_time,
    ],
)
def test_scoring_uses_one_scan_and_one_python_udf_pass(spark, small_dir, job):
    plan = get_final_plan(job(spark, small_dir))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [evaluation.roc_curve, profiling.describe_by_branch])
def test_subtotals_reuse_shuffle_exchange(spark, small_dir, job):
    assert get_final_plan(job(spark, small_dir)).count("FileScan") == 1


def test_upload_validation_and_scoring_share_one_scan(spark, small_dir):
    bundle = get_current_bundle(read_table(spark, small_dir, "model_bundles"))
    chunks = uploads.split_uploads(read_table(spark, small_dir, "csv_uploads"))
    assert get_final_plan(uploads.score_uploads(chunks, bundle)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (intake, intake.read_csv_uploads),
        (prediction_files, predictions.predict_csv_files),
    ],
)
def test_records_and_rejected_files_share_one_scan(
    spark, small_dir, monkeypatch, module, job
):
    plans = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    plans.append(get_final_plan(job(spark, small_dir)))
    assert "record_no" in plans[0]
    assert len(re.findall(r"ReadSchema: \S*csv_text", "".join(plans))) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(candidate,0)" in get_final_plan(
        evaluation.top_models(spark, small_dir)
    )
    assert "LessThan(loan_amount," in get_final_plan(
        profiling.outlier_rows(spark, small_dir)
    )
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_final_plan(splits.stratified_folds(spark, small_dir))
    )
    assert set(read_schemas) == {"struct<row_id:bigint,loan_status:string>"}


def test_preview_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_final_plan(predictions.preview_results(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 20, Partial", plan)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
