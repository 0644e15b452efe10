"""Random forest tests: per-node correctness and consistency across training and scoring paths."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.learning import blocks, classifiers, draws, forest, tiles
from creditloom.learning.bins import find_bins
from creditloom.learning.examples import FitSpec
from creditloom.learning.families import ForestSettings
from tests.support import assert_same_rows, auc

DEEP = FitSpec(ForestSettings(n_trees=12), 0)
SHALLOW = FitSpec(ForestSettings(n_trees=5, max_depth=3), 0)


@pytest.fixture(scope="module")
def forests(training_sets):
    return forest.fit_forests(
        training_sets, [DEEP, SHALLOW, FitSpec(DEEP.settings, None)]
    )


def score(training_sets, model):
    scored_df = model.with_probability(
        training_sets.encoded(), "score", F.col("fold") != 1
    )
    return scored_df.select("row_id", "label", "fold", "score")


def impurity(weight, label) -> np.ndarray:
    total = weight.sum(axis=-1)
    positive = weight @ label
    return 2 * positive * (total - positive) / np.maximum(total, 1)


def test_each_split_maximizes_gain_for_its_feature(training_sets, monkeypatch):
    # Disable bootstrap sampling so each tree's training rows are known.
    monkeypatch.setattr(
        forest._BootstrapSampler, "weights", lambda self, block, tree: block.copies[0]
    )
    fit = FitSpec(ForestSettings(n_trees=2), 0)
    nodes = (
        forest.fit_forests(training_sets, [fit])[fit].nodes.orderBy("node_no").collect()
    )
    pdf = training_sets.preprocessor.transform(training_sets.rows).toPandas()
    x = np.stack(pdf["features"]).T
    label = pdf["label"].to_numpy()
    bins = find_bins(training_sets)

    weights_by_node = {
        (tree_no, 0): np.stack(pdf["copies"])[:, 0] for tree_no in range(2)
    }
    for node in nodes:
        weight = weights_by_node.pop((node.tree_no, node.node_no))
        if node.slot is None:
            assert node.leaf_value == pytest.approx(weight @ label / weight.sum())
            assert node.leaf_value in (0, 1) or node.node_no >= 2**30 - 1
            continue
        thresholds = np.r_[node.threshold, bins.threshold[bins.slot == node.slot]]
        is_left = x[node.slot] <= thresholds[:, None]
        child_impurity = impurity(is_left * weight, label) + impurity(
            ~is_left * weight, label
        )
        gains = impurity(weight, label) - child_impurity
        assert [gains[0], gains.max()] == pytest.approx([node.gain] * 2, abs=1e-9)
        weights_by_node[node.tree_no, node.left_no] = weight * is_left[0]
        weights_by_node[node.tree_no, node.right_no] = weight * ~is_left[0]
    assert not weights_by_node


def test_trees_use_different_samples_and_features(forests):
    roots = forests[DEEP].nodes.where("node_no = 0").collect()
    assert len({root.gain for root in roots}) == 12
    assert len({root.slot for root in roots}) > 3


def test_distributed_training_matches_local_subtree_training(
    training_sets, forests, monkeypatch
):
    monkeypatch.setattr(forest, "TRUNK_NODES", 120_000)
    distributed = forest.fit_forests(training_sets, list(forests), subtree_rows=0)
    for fit in forests:
        assert_same_rows(
            *[models[fit].nodes.drop("subtree_no") for models in (distributed, forests)]
        )


def test_forest_is_independent_of_partitioning(training_sets, forests, monkeypatch):
    monkeypatch.setattr(blocks, "VISITS_PER_TASK", 1)
    expected = score(training_sets, forests[DEEP]).toArrow()
    for n_partitions in (2, 4, 16):
        repartitioned = replace(
            training_sets, rows=training_sets.rows.repartition(n_partitions)
        )
        model = forest.fit_forests(repartitioned, [DEEP])[DEEP]
        assert_same_rows(score(training_sets, model), expected, tolerance=0)


def test_per_node_feature_sampling_is_uniform():
    keys = draws.seeded_hash(np.arange(5000), 0)
    for n_slots in (30, 20_000):
        sampled = draws.sample_without_replacement(keys, math.isqrt(n_slots), n_slots)
        counts = np.bincount(sampled.ravel())
        expected = sampled.size / n_slots
        assert (np.diff(sampled) > 0).all() and len(np.unique(sampled, axis=0)) > 4800
        assert len(counts) == n_slots and np.abs(
            counts - expected
        ).max() < 5.5 * math.sqrt(expected)


@pytest.mark.parametrize("mean", [0, 1, 3, 1_000_000])
def test_bootstrap_counts_follow_poisson(mean):
    counts = draws.poisson_quantiles(mean)
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.002)


def test_shallow_forest_is_truncated_to_tree_count_and_max_depth(forests):
    nodes = forests[SHALLOW].nodes.toPandas()
    assert (nodes["tree_no"].max(), nodes["node_no"].max()) == (4, 14)
    assert nodes[nodes["node_no"] >= 7]["leaf_value"].notna().all()


@pytest.mark.parametrize("fit", [DEEP, SHALLOW], ids=["deep", "shallow"])
def test_shuffle_scoring_matches_broadcast_scoring(
    training_sets, forests, fit, monkeypatch
):
    monkeypatch.setattr(classifiers, "ROWS_PER_SUBTREE_TASK", 150)
    shuffle_model = replace(forests[fit], max_broadcast_nodes=45)
    assert not shuffle_model.fits_broadcast
    assert_same_rows(
        score(training_sets, shuffle_model), score(training_sets, forests[fit])
    )


def test_auc_is_near_perfect_only_on_training_rows(training_sets, forests):
    pdf = score(training_sets, forests[DEEP]).toPandas().dropna()
    train = pdf[pdf["fold"] != 0]
    validation = pdf[pdf["fold"] == 0]
    assert auc(train["label"], train["score"]) > 0.99
    assert 0.7 < auc(validation["label"], validation["score"]) < 0.9


def test_large_forest_is_scored_without_collecting_to_driver(
    training_sets, forests, monkeypatch
):
    expected = score(training_sets, forests[DEEP]).toArrow()
    broadcast_limit = 2 * max(forests[DEEP].tree_sizes.values())
    large_model = replace(forests[DEEP], max_broadcast_nodes=broadcast_limit)
    monkeypatch.delattr(classifiers.StoredTrees, "_collect")
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 300)
    monkeypatch.setattr(tiles, "FOREST_PARTS", 2)
    assert_same_rows(score(training_sets, large_model), expected)
    unscored_df = large_model.with_probability(
        training_sets.encoded(), "score", F.lit(False)
    )
    assert unscored_df.where("score IS NULL").count() == len(expected)
