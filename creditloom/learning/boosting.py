"""Histogram-based gradient boosting with log loss, training multiple models in shared passes.

Each pass computes histograms for the next level of every unfinished model's current tree. Tasks
aggregate gradients, Hessians and row counts by node and bin, and only those aggregates leave the
executors. Only the smaller sibling's histogram is computed from the data; the other is derived by
histogram subtraction from the parent.

Follows Friedman (2001) for first-order boosting, Chen and Guestrin (2016) for second-order gains,
and Ke et al. (2017) for best-first (leaf-wise) growth.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np

from creditloom.learning.bins import Bins, Histograms, find_bins
from creditloom.learning.blocks import Block, Blocks
from creditloom.learning.classifiers import TreeEnsemble
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.families import BoostingSettings
from creditloom.learning.progress import TrainingCheckpoint
from creditloom.learning.trees import predict_leaf_indices, predict_leaf_values, sigmoid

# Trees added since the last update of the cached margins are re-evaluated on every pass.
PASSES_PER_UPDATE = 6
PASSES_PER_SAVE = 64

# Relative tolerance within which scores are treated as equal.
_ROUNDING_TOLERANCE = 1e-9
_EPSILON = 1e-12
GRADIENT, HESSIAN, ROWS = range(3)


@dataclass(eq=False)
class _Node:
    """A candidate tree node. Children are set once a split with positive gain is found."""

    sums: np.ndarray
    depth: int
    histogram: np.ndarray | None = None
    cut_bin: int = -1
    gain: float = 0.0
    children: tuple["_Node", ...] = ()


class _Booster:
    """Training state for one model: its completed trees and the current tree's pending histograms.

    Naive best-first growth would take one pass per leaf. Instead, histograms for all leaves that
    could still be selected are computed together, and best-first order is replayed over the known
    gains. This produces the same tree with one pass per level.
    """

    def __init__(
        self, sets: TrainingSets, fit: FitSpec, bins: Bins, trees: list[np.ndarray]
    ):
        self.settings: BoostingSettings = fit.settings
        self.bins, self.trees = bins, trees
        self.set_no = sets.set_no(fit.held_out)
        n_neg, n_pos = sets.training_sizes(fit.held_out)
        self.intercept = math.log(n_pos / n_neg)
        self._root: _Node | None = None
        self._splits: set[_Node] = set()
        self._unmeasured: list[_Node] = []

    @property
    def is_finished(self) -> bool:
        return len(self.trees) >= self.settings.n_trees

    @property
    def n_wanted(self) -> int:
        """Number of histograms to compute in the next pass."""
        return len(self._unmeasured) or 1

    def router(self) -> np.ndarray:
        """Build a routing tree whose leaves hold a histogram index, or -1 for rows to skip."""
        if self._root is None:
            return self.bins.tree([-1], [0])
        histogram_ids = {
            _smaller_child(parent): i for i, parent in enumerate(self._unmeasured)
        }
        # Prune splits that do not lead to a requested node.
        ancestors = set(self._unmeasured)
        for node in sorted(self._splits, key=lambda node: -node.depth):
            if not ancestors.isdisjoint(node.children):
                ancestors.add(node)
        return self._tree(ancestors, lambda node, _: histogram_ids.get(node, -1))

    def learn(self, node_histograms: np.ndarray) -> None:
        """Grow the tree from the histograms requested by `router`, finalizing it if complete."""
        if self._root is None:
            self._root = _Node(
                node_histograms[0, :, : self.bins.widths[0]].sum(axis=1),
                0,
                node_histograms[0],
            )
            self._find_cuts([self._root])
        else:
            for parent, smaller_hist in zip(self._unmeasured, node_histograms):
                for child in parent.children:
                    is_smaller = child is _smaller_child(parent)
                    child.histogram = (
                        smaller_hist if is_smaller else parent.histogram - smaller_hist
                    )
            self._find_cuts(
                [child for parent in self._unmeasured for child in parent.children]
            )
        self._choose_splits()
        if not self._unmeasured:
            self.trees.append(self._tree(self._splits, self._value))
            self._root = None

    def _find_cuts(self, nodes: list[_Node]) -> None:
        settings, bins = self.settings, self.bins
        node_histograms = np.array([node.histogram for node in nodes])
        # Histogram subtraction leaves floating-point error in empty bins, so zero them out.
        node_histograms *= node_histograms[:, ROWS:] > 0
        prefix_sums = node_histograms.cumsum(axis=2)
        suffix_sums = (
            prefix_sums.take(bins.offsets[bins.feature + 1] - 1, axis=2) - prefix_sums
        )
        right = np.where(bins.is_category, node_histograms, suffix_sums)
        parent_sums = np.array([node.sums for node in nodes])[:, :, None]
        left = parent_sums - right
        min_child_sums = np.minimum(left, right)
        is_valid = min_child_sums[:, ROWS] >= settings.min_child_rows
        if settings.min_child_hessian:
            is_valid &= min_child_sums[:, HESSIAN] >= settings.min_child_hessian
        parent_scores = self._score(parent_sums)
        gains = np.where(
            is_valid, (self._score(left) + self._score(right) - parent_scores) / 2, 0
        )
        # Break ties by lowest bin index so the result does not depend on summation order.
        is_best = gains >= gains.max(axis=1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
        for index, (node, best_bin) in enumerate(zip(nodes, is_best.argmax(axis=1))):
            if (
                gains[index, best_bin]
                > _ROUNDING_TOLERANCE * parent_scores[index, 0] + _EPSILON
            ):
                node.cut_bin, node.gain = best_bin, gains[index, best_bin]
                node.children = tuple(
                    _Node(side[index, :, best_bin].copy(), node.depth + 1)
                    for side in (left, right)
                )

    def _score(self, sums: np.ndarray) -> np.ndarray:
        weight = sums[:, HESSIAN if self.settings.second_order else ROWS]
        return sums[:, GRADIENT] ** 2 / np.maximum(
            weight + self.settings.leaf_penalty, _EPSILON
        )

    def _choose_splits(self) -> None:
        """Replay best-first growth and record the splits whose children still need histograms."""
        settings = self.settings
        max_splits = (settings.max_leaves or math.inf) - 1
        self._splits, self._unmeasured = set(), []
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self._root)] if self._root.children else []
        while heap and len(self._splits) < max_splits:
            *_, node = heapq.heappop(heap)
            self._splits.add(node)
            for child in node.children:
                if child.children:
                    heapq.heappush(heap, (-child.gain, next(tiebreaker), child))
            if (
                node.children[0].histogram is None
                and node.depth + 1 < settings.max_depth
                and len(self._splits) < max_splits
                and max(child.sums[ROWS] for child in node.children)
                >= 2 * settings.min_child_rows
            ):
                self._unmeasured.append(node)

    def _tree(self, splits: set[_Node], value_fn) -> np.ndarray:
        """Build a tree array from `splits`, with nodes in breadth-first order from the root."""
        nodes = [self._root]
        for node in nodes:
            nodes += node.children if node in splits else ()
        split_bins = [node.cut_bin if node in splits else -1 for node in nodes]
        return self.bins.tree(
            split_bins, [value_fn(node, node in splits) for node in nodes]
        )

    def _value(self, node: _Node, is_split: bool) -> float:
        """Return a split's gain, or a leaf's Newton step scaled by the learning rate."""
        if is_split:
            return node.gain
        regularized_hessian = max(
            node.sums[HESSIAN] + self.settings.leaf_penalty, _EPSILON
        )
        return -self.settings.rate * node.sums[GRADIENT] / regularized_hessian


def fit_boosting(
    sets: TrainingSets, fits: Sequence[FitSpec], progress_dir: str | None = None
) -> dict[FitSpec, TreeEnsemble]:
    """Train all fits together, sharing trees between fits that differ only in `n_trees`.

    If `progress_dir` is set, trees are checkpointed there during training, and a later call with
    the same data and fits resumes from the checkpoint.
    """

    def get_booster_key(fit: FitSpec) -> FitSpec:
        return FitSpec(replace(fit.settings, n_trees=0), fit.held_out)

    sorted_fits = sorted(fits, key=lambda fit: fit.settings.n_trees)
    largest_fits = list({get_booster_key(fit): fit for fit in sorted_fits}.values())
    checkpoint = (
        TrainingCheckpoint(sets, largest_fits, progress_dir) if progress_dir else None
    )
    restored = checkpoint.restore() if checkpoint else None
    bins, initial_trees = restored or (find_bins(sets), [[] for _ in largest_fits])
    boosters = {
        get_booster_key(fit): _Booster(sets, fit, bins, trees)
        for fit, trees in zip(largest_fits, initial_trees)
    }
    _boost(sets, bins, list(boosters.values()), checkpoint)

    def build_model(fit: FitSpec) -> TreeEnsemble:
        booster = boosters[get_booster_key(fit)]
        encoding = sets.preprocessor.encoding
        trees = [bins.decoded(tree) for tree in booster.trees[: fit.settings.n_trees]]
        return TreeEnsemble(fit.settings.family, encoding, booster.intercept, trees)

    return {fit: build_model(fit) for fit in fits}


def _boost(
    sets: TrainingSets,
    bins: Bins,
    boosters: list[_Booster],
    checkpoint: TrainingCheckpoint | None,
) -> None:
    """Run training passes until every booster has built all its trees."""
    intercepts = [booster.intercept for booster in boosters]
    n_cached = [0] * len(boosters)
    with Blocks(sets, len(boosters), bins.coder) as blocks:
        for pass_idx in count():
            active = {
                i: booster
                for i, booster in enumerate(boosters)
                if not booster.is_finished
            }
            if (
                checkpoint
                and pass_idx
                and (not active or pass_idx % PASSES_PER_SAVE == 0)
            ):
                checkpoint.save(bins, [booster.trees for booster in boosters])
            if not active:
                return
            new_trees = {
                i: booster.trees[n_cached[i] :] for i, booster in active.items()
            }
            if pass_idx % PASSES_PER_UPDATE == 0:
                blocks.update(partial(_update_margins, intercepts, new_trees))
                n_cached = [len(booster.trees) for booster in boosters]
                new_trees = dict.fromkeys(active, ())
            # With many bins, schedule only some of the models per pass to limit task result size.
            scheduled, requests = [], []
            for i, booster in active.items():
                if sum(b.n_wanted for b in scheduled) < bins.histograms_per_pass:
                    scheduled.append(booster)
                    requests.append((i, booster.set_no, new_trees[i], booster.router()))
            results = blocks.total(_gradient_histograms, bins.histograms, requests)
            for booster, node_histograms in zip(scheduled, results):
                booster.learn(node_histograms)


def _smaller_child(parent: _Node) -> _Node:
    return min(parent.children, key=lambda child: child.sums[ROWS])


def _update_margins(
    intercepts: list[float], newest: dict[int, list], block: Block
) -> dict:
    """Return each active model's margins (log-odds) for a block, updated with its new trees."""
    margins = block.state or [
        np.full(len(block.label), intercept, np.float32) for intercept in intercepts
    ]
    return {
        i: _add_tree_predictions(margins[i].copy(), trees, block.features)
        for i, trees in newest.items()
    }


def _add_tree_predictions(
    margin: np.ndarray, trees: Sequence[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    for tree in trees:
        margin += predict_leaf_values(tree, codes)
    return margin


def _gradient_histograms(
    block: Block, histograms: Histograms, questions: list
) -> list[np.ndarray]:
    """Sum a block's gradients, Hessians and row counts by node and bin for each request."""
    results = []
    for model_idx, set_idx, new_trees, router in questions:
        histogram_ids = router["value"].astype(np.int32)
        node_ids = histogram_ids.take(predict_leaf_indices(router, block.features))
        row_indices = np.flatnonzero((node_ids >= 0) & (block.copies[set_idx] > 0))
        margin = block.state[model_idx].take(row_indices)
        for tree in new_trees:
            margin += tree["value"].take(
                predict_leaf_indices(tree, block.features).take(row_indices)
            )
        p = sigmoid(margin.astype(np.float64))
        weights = block.copies[set_idx].take(row_indices).astype(np.float64)
        grad_hess = np.empty(len(row_indices), np.complex128)
        np.multiply(weights, p - block.label.take(row_indices), out=grad_hess.real)
        np.multiply(weights * p, 1 - p, out=grad_hess.imag)
        n_nodes = int(histogram_ids.max()) + 1
        stats = (grad_hess, weights)
        results.append(
            histograms.count(
                block.features, row_indices, node_ids.take(row_indices), n_nodes, stats
            )
        )
    return results
