"""Tests for scoring candidates during model comparison."""

from dataclasses import replace

from creditloom.learning import validation
from creditloom.learning.classifiers import StoredTrees
from creditloom.learning.examples import FitSpec
from creditloom.learning.families import ForestSettings
from creditloom.learning.forest import fit_forests
from tests.support import assert_same_rows


def test_trees_within_node_limit_skip_collect_and_large_tree_path(
    training_sets, monkeypatch
):
    fit = FitSpec(ForestSettings(n_trees=3))
    candidates = {("forest", 0): fit.settings}
    model = fit_forests(training_sets, [fit])[fit]
    expected = validation.score_in_sample(training_sets, {fit: model}, candidates)

    large = replace(model, max_broadcast_nodes=max(model.tree_sizes.values()))
    monkeypatch.delattr(StoredTrees, "_add_large_tree")
    monkeypatch.delattr(StoredTrees, "_collect")
    assert_same_rows(
        validation.score_in_sample(training_sets, {fit: large}, candidates), expected
    )
