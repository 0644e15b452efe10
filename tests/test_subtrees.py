"""Tests for training random forest subtrees locally within a single task."""

import numpy as np
import pytest

from creditloom.learning import subtrees
from creditloom.learning.bins import Bins
from creditloom.learning.gini import SplitFinder
from creditloom.operators.preprocessor import Encoding

CONSTANT = 3


@pytest.fixture
def grow():
    rng = np.random.default_rng(0)
    bins = Bins(Encoding(2, (4, 3)), [np.arange(200.0), np.arange(9.0)])
    records = np.zeros(2000, subtrees.get_record_dtype(bins))
    records["codes"][:, :CONSTANT] = rng.integers(
        bins.widths[:CONSTANT], size=(2000, CONSTANT)
    )
    records["label"], records["weight"] = rng.integers(2, size=2000), rng.integers(
        1, 4, 2000
    )

    def grow_subtree() -> np.ndarray:
        nodes = subtrees._finish_subtrees(
            {(0, 0): records}, bins, SplitFinder(bins, 42), 30
        )
        return np.sort(nodes, order="node_no")

    return grow_subtree


def test_split_search_skips_constant_features(grow, monkeypatch):
    counted_features = set()
    original_cells = subtrees._cells
    monkeypatch.setattr(
        subtrees,
        "_cells",
        lambda *args: counted_features.add(args[-2]) or original_cells(*args),
    )
    assert len(grow()) > 1000
    assert counted_features == set(range(CONSTANT))


def test_subtree_is_independent_of_batch_size(grow, monkeypatch):
    expected = grow()
    monkeypatch.setattr(subtrees, "_ROWS_IN_CACHE", 100)
    assert np.array_equal(grow(), expected)
