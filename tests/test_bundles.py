"""Tests for saving, loading and validating model bundles."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from creditloom.learning.validation import fit_models
from creditloom.operators import fitting
from creditloom.operators.scoring import score
from creditloom.schema import LOAN_FEATURES, MissingColumnsError
from creditloom.sources import bundles, storage
from creditloom.sources.bundles import MissingArtifactsError
from creditloom.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return read_table(spark, awkward_dir, "model_bundles")


@pytest.fixture(scope="module")
def by_family(table):
    return {
        bundle.classifier.family: bundle
        for bundle in bundles.collect_complete_bundles(table)
    }


@pytest.fixture(scope="module")
def incoming(spark, awkward_dir):
    return read_table(spark, awkward_dir, "incoming_applications")


def test_save_overwrites_bundle_and_preserves_scores(
    spark, by_family, incoming, tmp_path
):
    for family in ("forest", "logistic", "depthwise"):
        bundles.save_bundle(spark, by_family[family], str(tmp_path))
        loaded = bundles.load_bundle(spark, str(tmp_path))
        assert loaded.features == LOAN_FEATURES
        assert loaded.preprocessor == by_family[family].preprocessor
        assert_same_rows(
            score(incoming, loaded), score(incoming, by_family[family]), tolerance=0
        )


def test_uncommitted_bundle_is_never_loaded(spark, by_family, tmp_path, monkeypatch):
    bundles.save_bundle(spark, by_family["logistic"], str(tmp_path))
    monkeypatch.setattr(storage, "commit", lambda *_: None)
    bundles.save_bundle(spark, by_family["forest"], str(tmp_path))
    assert bundles.load_bundle(spark, str(tmp_path)).classifier.family == "logistic"


def test_load_bundle_reports_all_missing_artifacts(spark, by_family, tmp_path):
    assert bundles.missing_artifacts(spark, str(tmp_path)) == list(bundles.ARTIFACTS)
    bundles.save_bundle(spark, by_family["logistic"], str(tmp_path))
    (version_dir,) = tmp_path.iterdir()
    shutil.rmtree(version_dir / "preprocessor")
    shutil.rmtree(version_dir / "feature_columns")
    with pytest.raises(
        MissingArtifactsError, match="Missing: preprocessor, feature_columns$"
    ):
        bundles.load_bundle(spark, str(tmp_path))


def test_table_without_complete_bundle_reports_missing_artifacts(table):
    null_classifier = F.lit(None).cast(table.schema["classifier"].dataType)
    with pytest.raises(MissingArtifactsError, match="Missing: classifier$"):
        bundles.get_current_bundle(
            table.filter(bundles.is_complete()).withColumn(
                "classifier", null_classifier
            )
        )
    with pytest.raises(
        MissingArtifactsError, match="preprocessor, classifier, feature_columns"
    ):
        bundles.get_current_bundle(table.limit(0))


def test_trees_over_size_limit_are_scored_without_broadcast(table, incoming):
    (large_bundle,) = bundles.collect_complete_bundles(table, last=1, max_nodes=10)
    large_bundle = replace(
        large_bundle,
        classifier=replace(large_bundle.classifier, max_broadcast_nodes=60),
    )
    assert not large_bundle.classifier.fits_broadcast
    assert_same_rows(
        score(incoming, large_bundle),
        score(incoming, bundles.get_current_bundle(table)),
    )


def test_scoring_reports_all_missing_columns(by_family, incoming):
    incomplete_df = incoming.drop("married").withColumnRenamed(
        "loan_amount", "Loan_Amount"
    )
    with pytest.raises(MissingColumnsError, match="absent: loan_amount, married$"):
        score(incomplete_df, by_family["logistic"])


def test_preprocessor_saved_as_tables_round_trips(spark, awkward_dir, tmp_path):
    train_df = read_table(spark, awkward_dir, "loan_applications")
    tables = fitting.fit_preprocessor_tables(train_df, LOAN_FEATURES)
    bundles.save_preprocessor(tables, LOAN_FEATURES, str(tmp_path))
    loaded = bundles.load_preprocessor(spark, str(tmp_path))
    assert loaded == fitting.fit_preprocessor(train_df, LOAN_FEATURES)


def test_uncollected_vocabularies_produce_same_scores(table, incoming, monkeypatch):
    expected_df = score(incoming, bundles.get_current_bundle(table))
    monkeypatch.setattr(bundles, "SHORT_VOCABULARY", 3)
    bundle = bundles.get_current_bundle(table)
    assert not all(
        isinstance(feature.categories, tuple)
        for feature in bundle.preprocessor.categoricals
    )
    assert_same_rows(score(incoming, bundle), expected_df)


def test_max_nodes_limit_is_shared_across_bundles(table):
    def count_collected_nodes(max_nodes: int) -> list[int]:
        models = [
            bundle.classifier
            for bundle in bundles.collect_complete_bundles(table, max_nodes=max_nodes)
        ]
        return [sum(map(len, getattr(model, "trees", ()))) for model in models]

    full_counts = count_collected_nodes(10**9)
    limited_counts = count_collected_nodes(sum(full_counts) - 1)
    assert len(limited_counts) == len(full_counts) and 0 < sum(limited_counts) < sum(
        full_counts
    )
