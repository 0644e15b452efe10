"""Tests that histograms computed from joint codes match per-feature counts."""

import numpy as np
import pytest

from creditloom.learning.bins import Bins
from creditloom.operators.preprocessor import Encoding


@pytest.mark.parametrize("vocabularies", [(2, 3, 5), (1, 3, 700), (1,) * 70])
def test_low_cardinality_features_are_counted_jointly(vocabularies):
    rng = np.random.default_rng(0)
    bins = Bins(Encoding(2, vocabularies), [np.linspace(-2, 2, 254), [0.0]])
    category_indexes = [rng.integers(size, size=900) for size in vocabularies]
    codes = bins.coder(np.array([*rng.normal(size=(2, 900)), *category_indexes]))
    assert len(codes) > len(bins.widths)

    rows = np.arange(0, 900, 3)
    nodes = rng.integers(4, size=300)
    weights = rng.random((3, 300))
    expected = np.zeros((4, 3, bins.offsets[-1]))
    for row, node, row_weights in zip(rows, nodes, weights.T):
        for offset, code in zip(bins.offsets[:-1], codes[:, row]):
            expected[node, :, offset + code] += row_weights
    packed_weights = [weights[0] + 1j * weights[1], weights[2]]
    assert bins.histograms.count(
        codes, rows, nodes, 4, packed_weights
    ) == pytest.approx(expected)
