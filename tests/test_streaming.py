"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import shutil
from dataclasses import replace

import pytest

from creditloom.plans import evaluation, streams, streams_sql
from creditloom.schema import LOAN_FEATURES
from creditloom.sources import bundles
from creditloom.sources.tables import read_table, table_path
from creditloom.streaming import jobs
from tests.support import assert_same_rows, run_sql


def weekly_profile(feed, bundle, folder):
    return jobs.weekly_profile(feed, LOAN_FEATURES.numerics, folder)


def running_metrics(feed, bundle, folder):
    return jobs.running_metrics(
        evaluation.labelled_scores(feed), evaluation.MODEL_KEY, folder
    )


JOBS = {
    jobs.append_predictions: (
        "incoming_applications",
        streams_sql.APPENDED_PREDICTIONS,
    ),
    jobs.latest_decisions: ("incoming_applications", streams_sql.LATEST_DECISIONS),
    jobs.daily_approvals: ("incoming_applications", streams_sql.DAILY_APPROVALS),
    jobs.answer_records: ("text_records", streams_sql.SCORED_RECORDS),
    jobs.score_uploads: ("csv_uploads", streams_sql.UPLOAD_LEDGER),
    weekly_profile: ("incoming_applications", streams_sql.WEEKLY_PROFILE),
    running_metrics: ("validation_scores", streams_sql.RUNNING_METRICS),
}


@pytest.fixture(scope="module")
def bundle(spark, awkward_dir):
    """The current bundle, with its trees and largest vocabulary treated as too large to collect."""
    bundles_df = read_table(spark, awkward_dir, "model_bundles")
    max_vocab_size = max(
        bundles.get_current_bundle(bundles_df).preprocessor.encoding.vocabulary_sizes
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bundles, "SHORT_VOCABULARY", max_vocab_size - 1)
        (large_bundle,) = bundles.collect_complete_bundles(
            bundles_df, last=1, max_nodes=10
        )
    limit = sum(large_bundle.classifier.tree_sizes.values()) * 2 // 3
    return replace(
        large_bundle,
        classifier=replace(large_bundle.classifier, max_broadcast_nodes=limit),
    )


@pytest.fixture(scope="module")
def small_bundle(spark, awkward_dir):
    """The same model as the `bundle` fixture, held in memory."""
    return bundles.get_current_bundle(read_table(spark, awkward_dir, "model_bundles"))


def test_multi_file_table_is_streamed_in_place_exactly_once(spark, small_dir, tmp_path):
    scores_df = read_table(spark, small_dir, "validation_scores")
    scores_df.repartition(6).write.parquet(
        table_path(str(tmp_path), "validation_scores")
    )
    original_conf = spark.conf.getAll
    for _ in range(2):
        result_df = streams.stream_validation_metrics(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert_same_rows(result_df, run_sql(small_dir, streams_sql.RUNNING_METRICS))
    assert len(list((tmp_path / "job" / "metrics").iterdir())) == 3
    assert not (tmp_path / "job" / "feed").exists()
    assert spark.conf.getAll == original_conf
