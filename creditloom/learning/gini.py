"""Gini split selection for random forests, vectorized over a level of nodes.

Selection depends only on each node's weights per feature and bin code, so the result is the same
whether the histograms were aggregated across the cluster or within one task.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np

from creditloom.learning.bins import Bins
from creditloom.learning.draws import sample_without_replacement, seeded_hash

# The children of node n are 2n + 1 and 2n + 2, so tasks can number nodes without coordination.
# `tree` is a global index across all forests being trained; `positive` is the weight of label 1.
LEVEL_DTYPE = np.dtype(
    [
        ("tree", "i8"),
        ("node_no", "i8"),
        ("subtree_no", "i8"),
        ("weight", "f8"),
        ("positive", "f8"),
        ("cut_bin", "i8"),
        ("gain", "f8"),
        ("right_weight", "f8"),
        ("right_positive", "f8"),
    ]
)

# Maps a feature and node indices to their non-empty histogram entries: the node's position in the
# input, bin code, weight and positive weight, sorted by position and code.
HistogramLookup = Callable[
    [int, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]

_DRAWN = np.uint64(0)
_NO_TURN = np.uint64(2**64 - 1)
# Break ties between equal gains with a hash, scaled below their rounding error in a large node.
_TIE_BREAK = 1e-12 / 2**64


class SplitFinder:
    """Finds each node's best split among sqrt(n_slots) randomly sampled feature slots.

    Slots are sampled per node from a hash of the seed, tree and node number. If all sampled slots
    are constant in the node, the rest are ranked by hash and the first non-constant one is used.
    """

    def __init__(self, bins: Bins, seed: int):
        self._bins, self._seed = bins, seed
        self._n_slots = int(bins.slot[-1]) + 1
        first_slots = bins.slot[bins.offsets[:-1]]
        self._feature_of = (
            np.searchsorted(first_slots, np.arange(self._n_slots), "right") - 1
        )
        # Numeric features come first and have one slot each, so these are also their slot indices.
        self._numbers = np.flatnonzero(~bins.is_category[bins.offsets[:-1]])

    def choose(
        self, level: np.ndarray, lookup: HistogramLookup, varies: np.ndarray
    ) -> np.ndarray:
        """Return a copy of `level` with splits set. Nodes with only constant features get none.

        `varies` indicates, per feature and node, whether the node has more than one bin code.
        """
        bins, level, nodes = self._bins, level.copy(), np.arange(len(level))
        weights = level["weight"].copy()
        positives = level["positive"].copy()
        keys = seeded_hash(seeded_hash(level["tree"], self._seed), level["node_no"])
        sampled_slots = sample_without_replacement(
            keys, math.isqrt(self._n_slots), self._n_slots
        )
        feature_mask = np.zeros((len(bins.widths), len(level)), bool)
        feature_mask[self._feature_of.take(sampled_slots), nodes[:, None]] = True

        # Numeric features can be ranked without histograms, so only the top rank needs a lookup.
        ranks = np.where(
            feature_mask[self._numbers],
            _DRAWN,
            seeded_hash(~keys, self._numbers[:, None]),
        )
        best_rank = np.where(varies[self._numbers], ranks, _NO_TURN).min(
            axis=0, initial=_NO_TURN
        )
        best_score = np.full(len(level), -np.inf)
        for feature in np.argsort(bins.widths, kind="stable"):
            is_category = bins.is_category[bins.offsets[feature]]
            if is_category:
                is_eligible = feature_mask[feature] | (best_rank > _DRAWN)
            else:
                is_eligible = ranks[feature] == best_rank
            candidates = np.flatnonzero(is_eligible & varies[feature])
            if not len(candidates):
                continue
            position, code, weight, positive = lookup(feature, candidates)
            if not is_category:
                splits = np.flatnonzero(position[:-1] == position[1:])
                position = position[splits]
                code = (code[splits] + code[1:][splits] - 1) >> 1
                weight = (
                    np.cumsum(weights[candidates])[position] - np.cumsum(weight)[splits]
                )
                positive = (
                    np.cumsum(positives[candidates])[position]
                    - np.cumsum(positive)[splits]
                )
            node = candidates[position]
            total = weights[node]
            cut_bin = bins.offsets[feature] + code
            excess = positive - weight * positives[node] / total
            impurity_decrease = 2 * excess * excess / (weight * (total - weight))

            if is_category:
                slot = bins.slot[cut_bin]
                slot_hash = seeded_hash(~keys[node], slot)
                is_sampled = reduce(
                    or_, (draw[node] == slot for draw in sampled_slots.T)
                )
                rank = np.where(is_sampled, _DRAWN, slot_hash)
                best_score[node[rank < best_rank[node]]] = -np.inf
                np.minimum.at(best_rank, node, rank)
                score = np.where(
                    rank == best_rank[node],
                    impurity_decrease - slot_hash * _TIE_BREAK,
                    -np.inf,
                )
            else:
                score = (
                    impurity_decrease
                    - (seeded_hash(~keys[candidates], feature) * _TIE_BREAK)[position]
                )
            np.maximum.at(best_score, node, score)
            best_idx = np.flatnonzero((score == best_score[node]) & (score > -np.inf))
            updated_nodes = node[best_idx]
            level["cut_bin"][updated_nodes] = cut_bin[best_idx]
            level["gain"][updated_nodes] = impurity_decrease[best_idx] * total[best_idx]
            level["right_weight"][updated_nodes] = weight[best_idx]
            level["right_positive"][updated_nodes] = positive[best_idx]
        return level


def new_level(tree, node_no, subtree_no, weight, positive) -> np.ndarray:
    """Create a level of unsplit nodes."""
    level = np.zeros(len(tree), LEVEL_DTYPE)
    level["tree"], level["node_no"], level["subtree_no"] = tree, node_no, subtree_no
    level["weight"], level["positive"], level["cut_bin"] = weight, positive, -1
    return level


def children(level: np.ndarray) -> np.ndarray:
    """Return the next level: the left and right children of each split node."""
    parents = level[level["cut_bin"] >= 0]

    def compute_child_totals(field: str) -> np.ndarray:
        right = parents[f"right_{field}"]
        return np.column_stack([parents[field] - right, right]).ravel()

    return new_level(
        parents["tree"].repeat(2),
        (2 * parents["node_no"][:, None] + [1, 2]).ravel(),
        parents["subtree_no"].repeat(2),
        compute_child_totals("weight"),
        compute_child_totals("positive"),
    )


def can_split(level: np.ndarray, max_depth: int) -> np.ndarray:
    """Return a mask of nodes that contain both labels and have not reached `max_depth`."""
    is_impure = (level["positive"] > 0) & (level["positive"] < level["weight"])
    return is_impure & (level["node_no"] < 2**max_depth - 1)
