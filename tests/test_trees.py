"""Tests for traversing a deep tree during prediction."""

import numpy as np

from creditloom.learning import trees


def test_predicts_leaf_values_without_filtering_rows_at_every_level(monkeypatch):
    # Build a chain of splits, each of which routes one of the 1,000 rows to a leaf.
    depth = 150
    is_split = np.array([True, *[False, True] * (depth - 1), False, False])
    node_ids = np.arange(len(is_split))
    tree = trees.build_tree(is_split, 0, False, node_ids // 2, node_ids)
    tree["equals"][-3], tree["cut"][-3] = True, 500
    x = np.arange(1000.0)
    expected = np.where(x == 500, 2 * depth, 2 * np.minimum(x, depth - 1) + 1)

    calls, flatnonzero = [], np.flatnonzero
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(1) or flatnonzero(mask)
    )
    assert np.array_equal(trees.predict_leaf_values(tree, x[None]), expected)
    assert len(calls) < 5
