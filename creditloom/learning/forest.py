"""Random forests of any depth, grown in two phases as in Panda et al. (2009).

The trunk (the top nodes, which cover many rows) grows level by level from histograms aggregated
across the cluster. Once a node is small enough, its rows are shuffled to one task, which builds
that subtree. The nodes are written to a table and never need to fit in one process.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.learning import subtrees
from creditloom.learning.bins import Bins, Histograms, find_bins
from creditloom.learning.blocks import Block, Blocks
from creditloom.learning.classifiers import StoredTrees
from creditloom.learning.draws import POISSON_BITS, seeded_hash, poisson_quantiles
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.families import ForestSettings
from creditloom.learning.gini import SplitFinder, children, can_split, new_level
from creditloom.learning.trees import predict_leaf_values

# Maximum subtree size, as a row count and as a fraction of the training set.
SUBTREE_ROWS = 2_000_000
SUBTREE_SHARE = 0.5
# Approximate number of trunk nodes held in memory at once.
TRUNK_NODES = 1_000_000

_TRUNK_NODES_PER_SUBTREE = 6
_ROWS_PER_TASK = 2_000_000


class _BootstrapSampler(NamedTuple):
    """Poisson bootstrap sampler. Global tree index t is tree t % n_trees of forest t // n_trees."""

    set_numbers: list[int]
    n_trees: int
    seed: int

    def weights(self, block: Block, tree: int) -> np.ndarray:
        """Return each row's bootstrap count, derived from a hash of the seed, tree and row key."""
        set_no = self.set_numbers[tree // self.n_trees]
        if set_no not in block.state:
            means, mean_idx = np.unique(block.copies[set_no], return_inverse=True)
            quantiles = np.concatenate(
                [poisson_quantiles(mean) for mean in means.tolist()]
            )
            block.state[set_no] = (
                quantiles,
                mean_idx << POISSON_BITS,
                seeded_hash(block.keys, self.seed),
            )
        quantiles, offsets, keys = block.state[set_no]
        random_bits = seeded_hash(keys, tree % self.n_trees) >> 64 - POISSON_BITS
        return quantiles.take(offsets + random_bits.view(np.int64))


def fit_forests(
    sets: TrainingSets, fits: Sequence[FitSpec], subtree_rows: int = SUBTREE_ROWS
) -> dict[FitSpec, StoredTrees]:
    """Train one forest per training set, pruning it for fits with fewer or shallower trees."""
    held_out = list(dict.fromkeys(fit.held_out for fit in fits))
    n_trees = max(fit.settings.n_trees for fit in fits)
    max_depth = max(fit.settings.max_depth for fit in fits)
    sampling = _BootstrapSampler(
        [sets.set_no(fold) for fold in held_out], n_trees, sets.folds.seed
    )
    n_rows = max(sum(sets.training_sizes(fold)) for fold in held_out)
    weight_limit = min(subtree_rows, SUBTREE_SHARE * n_rows, subtrees.MAX_WEIGHT - 1)
    trunk_size = min(
        _TRUNK_NODES_PER_SUBTREE * n_rows / max(weight_limit, 1), 2 ** (max_depth + 1)
    )
    trees = range(len(held_out) * n_trees)
    bins, path = find_bins(sets), sets.work.new_path()

    with Blocks(sets, len(trees), bins.coder, with_keys=True) as blocks:
        # Trees are independent, so train them in batches that shrink as the trunks get larger.
        for tree_batch in batched(trees, max(1, int(TRUNK_NODES // trunk_size))):
            nodes = _grow_trees(
                blocks, bins, sampling, tree_batch, max_depth, weight_limit
            )
            nodes = nodes.selectExpr(
                "* EXCEPT (tree)",
                f"tree % {n_trees} AS tree_no",
                f"int(tree div {n_trees}) AS forest_no",
            )
            nodes.write.mode("append").partitionBy("forest_no").parquet(path)
    all_nodes = nodes.sparkSession.read.schema(nodes.schema).parquet(path)

    def build_model(fit: FitSpec) -> StoredTrees:
        forest = all_nodes.filter(F.col("forest_no") == held_out.index(fit.held_out))
        return StoredTrees(
            "forest",
            sets.preprocessor.encoding,
            0.0,
            _prune_forest(forest, fit.settings),
        )

    return {fit: build_model(fit) for fit in fits}


def _prune_forest(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the first `n_trees` trees, truncated to `max_depth`, in the node storage schema."""
    node_no = F.col("node_no")
    is_split = F.isnotnull("slot") & (node_no < 2**settings.max_depth - 1)
    return nodes.filter(
        (F.col("tree_no") < settings.n_trees)
        & (node_no < 2 ** (settings.max_depth + 1) - 1)
    ).select(
        "tree_no",
        "node_no",
        F.when(is_split, F.col("slot")).alias("slot"),
        F.when(is_split, F.col("threshold")).alias("threshold"),
        F.when(is_split, 2 * node_no + 1).alias("left_no"),
        F.when(is_split, 2 * node_no + 2).alias("right_no"),
        F.when(is_split, F.col("gain")).alias("gain"),
        F.when(~is_split, F.col("share")).alias("leaf_value"),
        # A leaf in the trunk counts as a single-node subtree.
        F.coalesce("subtree_no", F.when(~is_split, node_no)).alias("subtree_no"),
    )


def _grow_trees(
    blocks: Blocks,
    bins: Bins,
    sampling: _BootstrapSampler,
    trees: Sequence[int],
    max_depth: int,
    weight_limit: float,
) -> DataFrame:
    """Grow trees and return their nodes. Each subtree within `weight_limit` grows in one task."""
    trunk = _grow_trunks(blocks, bins, sampling, trees, max_depth, weight_limit)
    # A node over the weight limit with no valid split has identical rows, so it stays a leaf.
    pending = (
        (trunk["cut_bin"] < 0)
        & can_split(trunk, max_depth)
        & (trunk["weight"] <= weight_limit)
    )
    finished = pa.Table.from_batches([subtrees.nodes_to_batch(trunk[~pending], bins)])
    nodes = blocks.spark.createDataFrame(finished, subtrees.GROWN_NODE_SCHEMA).coalesce(
        1
    )
    if not pending.any():
        return nodes
    return nodes.union(
        _grow_subtrees(blocks, bins, sampling, max_depth, trunk, pending)
    )


def _grow_trunks(
    blocks: Blocks,
    bins: Bins,
    sampling: _BootstrapSampler,
    trees: Sequence[int],
    max_depth: int,
    weight_limit: float,
) -> np.ndarray:
    """Split all nodes over `weight_limit` and return the nodes of all trees in level order."""
    split_finder = SplitFinder(bins, sampling.seed)
    nodes_per_pass = bins.histograms_per_pass
    trunk = new_level(trees, node_no=0, subtree_no=-1, weight=0, positive=0)
    frontier = np.arange(len(trunk))
    while len(frontier):
        for batch in np.split(
            frontier, range(nodes_per_pass, len(frontier), nodes_per_pass)
        ):
            requests = _build_histogram_requests(trunk, bins, batch)
            tree_histograms = blocks.total(
                _label_histograms, sampling, bins.histograms, requests
            )
            histograms = np.concatenate(tree_histograms)
            sums = histograms[:, :, : bins.widths[0]].sum(axis=2)
            trunk["weight"][batch], trunk["positive"][batch] = sums.T
            splittable = can_split(trunk[batch], max_depth)
            lookup = partial(
                _get_histogram_entries, histograms[splittable], bins.offsets
            )
            n_codes = np.add.reduceat(
                histograms[splittable, 0] > 0, bins.offsets[:-1], axis=1
            )
            trunk[batch[splittable]] = split_finder.choose(
                trunk[batch[splittable]], lookup, n_codes.T > 1
            )
        level = children(trunk[frontier])
        frontier = len(trunk) + np.flatnonzero(
            can_split(level, max_depth) & (level["weight"] > weight_limit)
        )
        trunk = np.concatenate([trunk, level])
    return trunk


def _build_histogram_requests(
    trunk: np.ndarray, bins: Bins, leaf_idx: np.ndarray
) -> list[tuple]:
    """Return (tree index, router to leaf positions, node numbers) per tree with selected leaves."""
    is_selected = np.zeros(len(trunk), bool)
    is_selected[leaf_idx] = True
    requests = []
    for tree in np.unique(trunk["tree"][leaf_idx]).tolist():
        node_idx = np.flatnonzero(trunk["tree"] == tree)
        mask = is_selected[node_idx]
        router = bins.tree(
            trunk["cut_bin"][node_idx], np.where(mask, np.cumsum(mask) - 1, -1)
        )
        requests.append((tree, router, trunk["node_no"][node_idx[mask]]))
    return requests


def _sampled_rows(
    sampling: _BootstrapSampler, block: Block, tree: int, router: np.ndarray
) -> tuple:
    """Return the index, leaf position and weight of each sampled row reaching a selected leaf."""
    weight = sampling.weights(block, tree)
    leaf = predict_leaf_values(router, block.features)
    rows = np.flatnonzero((weight > 0) & (leaf >= 0))
    return rows, leaf[rows].astype(np.intp), weight[rows].astype(np.float64)


def _label_histograms(
    block: Block,
    sampling: _BootstrapSampler,
    histograms: Histograms,
    questions: list[tuple],
) -> list[np.ndarray]:
    results = []
    for tree, router, node_numbers in questions:
        rows, leaf, weight = _sampled_rows(sampling, block, tree, router)
        row_stats = [weight * np.array([1, 1 + 1j]).take(block.label.take(rows))]
        results.append(
            histograms.count(block.features, rows, leaf, len(node_numbers), row_stats)
        )
    return results


def _get_histogram_entries(
    measured: np.ndarray, offsets: np.ndarray, feature: int, wanted: np.ndarray
) -> tuple:
    weight, positive = measured[
        wanted, :, offsets[feature] : offsets[feature + 1]
    ].swapaxes(0, 1)
    position, code = np.nonzero(weight > 0)
    return position, code, weight[position, code], positive[position, code]


def _grow_subtrees(
    blocks: Blocks,
    bins: Bins,
    sampling: _BootstrapSampler,
    max_depth: int,
    trunk: np.ndarray,
    pending: np.ndarray,
) -> DataFrame:
    """Shuffle each pending leaf's rows to one task and grow the subtree rooted at that leaf."""
    requests = _build_histogram_requests(trunk, bins, np.flatnonzero(pending))
    record_dtype = subtrees.get_record_dtype(bins)

    def pack_block(block: Block) -> Iterator[pa.RecordBatch]:
        records = np.empty(len(block.label), record_dtype)
        records["codes"], records["label"] = (
            block.features[: len(bins.widths)].T,
            block.label,
        )
        for tree, router, node_numbers in requests:
            rows, leaf, weight = _sampled_rows(sampling, block, tree, router)
            sample = records.take(rows)
            sample["weight"] = weight
            yield subtrees.pack_records(tree, node_numbers, leaf, sample)

    packed_records = blocks.flat_map(pack_block, subtrees.PACKED_RECORDS_SCHEMA)
    n_tasks = max(
        2 * blocks.spark.sparkContext.defaultParallelism,
        math.ceil(trunk["weight"][pending].sum() / _ROWS_PER_TASK),
    )
    grow = partial(subtrees.grow, bins, sampling.seed, max_depth)
    return (
        packed_records.repartition(n_tasks, "tree", "node_no")
        .sortWithinPartitions("tree", "node_no")
        .mapInArrow(grow, subtrees.GROWN_NODE_SCHEMA)
    )
