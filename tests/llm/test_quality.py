"""Test boosted trees against a recursive traversal, and the classifier on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import quality, queries
from creditloom.llm.boosted_trees import fit_trees
from creditloom.llm.quality import fit_quality_model, quality_score
from creditloom.llm.text_statistics import STATISTICS, text_statistics
from creditloom.sources.tables import local_table, read_table, write_table
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import auc, collect_tuples


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, quality int")


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 4)).astype(np.float32)
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(float)
    model = fit_trees(features[:3000], targets[:3000])
    assert auc(targets[3000:], model.probabilities(features[3000:])) > 0.99

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_left = row[model.features[tree, node]] <= model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (1 if goes_left else 2))

    margins = [
        model.base + sum(traverse(row, tree) for tree in range(60))
        for row in features[:30]
    ]
    assert model.probabilities(features[:30]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_statistics_cover_the_whole_text():
    empty_stats, text_stats = text_statistics(
        ["", "Go go go go go.\nGo go go go go.\n$5"]
    )
    stats_by_name = dict(zip(STATISTICS, text_stats, strict=True))
    assert not empty_stats.any()
    assert stats_by_name["n_words"] == 11 and stats_by_name[
        "repeated_line_share"
    ] == pytest.approx(1 / 3)
    assert (
        stats_by_name["symbol_share"]
        == stats_by_name["digit_share"]
        == pytest.approx(1 / 34)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    texts = [
        (
            generate_text(50, i)
            if i % 3
            else generate_text(50, i).upper().replace(" ", "!! ")
        )
        for i in range(300)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(300)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    samples = []

    def fit_trees_spy(features, targets):
        samples.append(features)
        return fit_trees(features, targets)

    monkeypatch.setattr(quality, "fit_trees", fit_trees_spy)
    for n_partitions in (1, 5):
        docs_df = documents(spark, list(enumerate(texts)) * 2, n_partitions)
        model = fit_quality_model(docs_df, labels(spark, label_rows), max_examples=60)
    assert len(samples[0]) == 60 and np.array_equal(*samples)
    accepted = model.probabilities(text_statistics(texts)) >= 0.5
    assert accepted.tolist() == [i % 3 > 0 for i in range(300)]


def test_edge_case_rows_are_scored_even_without_labels(spark):
    docs_df = documents(spark, edge_case_rows())
    no_label_model = fit_quality_model(docs_df, labels(spark, []))
    assert collect_tuples(docs_df.select(quality_score(no_label_model))) == [
        (0.5,)
    ] * len(edge_case_rows())
    single_class_model = fit_quality_model(
        docs_df, labels(spark, [(doc_id, 1) for doc_id in range(-3, 5)])
    )
    assert all(
        0.5 < score <= 1
        for (score,) in collect_tuples(
            docs_df.select(quality_score(single_class_model))
        )
    )
    assert (
        documents(spark, []).select(quality_score(single_class_model)).collect() == []
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scored_pdf = (
        queries.quality_scores(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    hash_buckets = [
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in scored_pdf["doc_id"]
    ]
    assert scored_pdf["held_out"].tolist() == [bucket == 0 for bucket in hash_buckets]
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(labels_df.toPandas())
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() > 0.93

    is_held_out = F.col("doc_id").isin(held_out_pdf["doc_id"].tolist())
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    write_table(labels_df.withColumn("quality", flipped_label), str(tmp_path), "labels")
    write_table(read_table(spark, medium_dir, "documents"), str(tmp_path), "documents")
    rescored_pdf = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rescored_pdf["score"].tolist() == scored_pdf["score"].tolist()
