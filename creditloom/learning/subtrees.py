"""The second phase of forest training: shuffle rows by subtree and grow each subtree in one task.

Rows are shuffled as packed binary chunks, one per block and subtree, using a few bytes per row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa

from creditloom.learning.bins import Bins
from creditloom.learning.gini import SplitFinder, children, can_split, new_level

PACKED_RECORDS_SCHEMA = "tree int, node_no int, records binary"
GROWN_NODE_SCHEMA = "tree int, node_no int, subtree_no int, slot int, threshold double, gain double, share double"

# Exclusive limit on a subtree's weight, so its total and positive weights pack into one integer.
MAX_WEIGHT = 2**26
_SUBTREE_BATCH_ROWS = 100_000
# A level with more rows than this is processed in halves to fit in the CPU cache.
_ROWS_IN_CACHE = 200_000


def get_record_dtype(bins: Bins) -> np.dtype:
    code_type = np.min_scalar_type(bins.widths.max())
    return np.dtype(
        [("codes", code_type, len(bins.widths)), ("label", "u1"), ("weight", "u4")]
    )


def pack_records(
    tree: int, node_numbers: np.ndarray, node_indices: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one chunk per node. `node_indices` are positions in `node_numbers`."""
    order = np.argsort(
        node_indices.astype(np.min_scalar_type(len(node_numbers))), kind="stable"
    )
    sizes = np.bincount(node_indices, minlength=len(node_numbers))
    non_empty = np.flatnonzero(sizes)
    offsets = np.cumsum([0, *sizes[non_empty]], dtype=np.int32) * np.int32(
        records.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    return pa.record_batch(
        {
            "tree": np.full(len(non_empty), tree, np.int32),
            "node_no": node_numbers[non_empty].astype(np.int32),
            "records": pa.Array.from_buffers(pa.binary(), len(non_empty), buffers),
        }
    )


def grow(
    bins: Bins, seed: int, max_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Grow subtrees from packed records sorted by tree and node, and yield their nodes."""
    split_finder = SplitFinder(bins, seed)
    for samples in _unpack_records(batches, get_record_dtype(bins)):
        yield nodes_to_batch(
            _finish_subtrees(samples, bins, split_finder, max_depth), bins
        )


def nodes_to_batch(nodes: np.ndarray, bins: Bins) -> pa.RecordBatch:
    """Convert nodes to a record batch. `share` is the fraction of label 1, also set for splits."""
    is_leaf = nodes["cut_bin"] < 0
    weight = nodes["weight"]
    return pa.record_batch(
        {
            "tree": pa.array(nodes["tree"], pa.int32()),
            "node_no": pa.array(nodes["node_no"], pa.int32()),
            "subtree_no": pa.array(
                nodes["subtree_no"], pa.int32(), mask=nodes["subtree_no"] < 0
            ),
            "slot": pa.array(bins.slot[nodes["cut_bin"]], pa.int32(), mask=is_leaf),
            "threshold": pa.array(bins.threshold[nodes["cut_bin"]], mask=is_leaf),
            "gain": pa.array(nodes["gain"], mask=is_leaf),
            # A bootstrap sample of a tiny dataset can be empty; its tree predicts a neutral 0.5.
            "share": np.where(
                weight > 0, nodes["positive"] / np.maximum(weight, 1), 0.5
            ),
        }
    )


def _unpack_records(
    batches: Iterator[pa.RecordBatch], record: np.dtype
) -> Iterator[dict]:
    """Yield records keyed by tree and root node, in batches of complete subtrees."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    samples, n_rows = {}, 0
    for key, group in groupby(chunks, lambda chunk: (chunk["tree"], chunk["node_no"])):
        samples[key] = np.frombuffer(
            b"".join(chunk["records"] for chunk in group), record
        )
        n_rows += len(samples[key])
        if n_rows >= _SUBTREE_BATCH_ROWS:
            yield samples
            samples, n_rows = {}, 0
    if samples:
        yield samples


def _finish_subtrees(
    samples: dict, bins: Bins, split_finder: SplitFinder, max_depth: int
) -> np.ndarray:
    """Grow a batch of subtrees level by level and return all their nodes.

    Each node's rows are contiguous, so a feature is read only for the nodes that may split on it.
    """
    records = np.concatenate(list(samples.values()))
    sizes = np.array([len(sample) for sample in samples.values()])
    # Pad each row's bin codes to whole 64-bit words to copy and compare several at a time.
    codes = np.pad(records["codes"], [(0, 0), (0, -len(bins.widths) % 8)])
    packed_weights = records["weight"] * (
        1 + records["label"].astype(np.int64) * MAX_WEIGHT
    )
    tree_numbers, roots = np.array(list(samples)).T
    sums = np.add.reduceat(packed_weights, np.cumsum(sizes) - sizes)
    level = new_level(tree_numbers, roots, roots, *_unpack_weight_sums(sums))
    finished = []
    stack = [(level, sizes, codes, packed_weights)]
    while stack:
        level, sizes, codes, packed_weights = stack.pop()
        starts = np.cumsum(sizes) - sizes
        if len(level) > 1 and len(packed_weights) > _ROWS_IN_CACHE:
            mid = min(np.searchsorted(starts, len(packed_weights) // 2), len(level) - 1)
            node_halves = [np.split(arr, [mid]) for arr in (level, sizes)]
            stack += zip(
                *node_halves,
                *[np.split(arr, [starts[mid]]) for arr in (codes, packed_weights)],
            )
            continue
        build_histogram = partial(
            _cells, bins.widths, starts, sizes, codes, packed_weights
        )
        level = split_finder.choose(
            level, build_histogram, _non_constant_mask(codes, starts)
        )
        split_bin = level["cut_bin"]
        row_starts = np.arange(0, codes.size, codes.shape[1])
        code = codes.take(row_starts + bins.feature[split_bin].repeat(sizes))
        split_code = bins.code[split_bin].astype(code.dtype).repeat(sizes)
        is_category = bins.is_category[split_bin].repeat(sizes)
        goes_right = is_category & (code == split_code) | ~is_category & (
            code > split_code
        )
        n_right = np.add.reduceat(goes_right, starts, dtype=np.int32)

        # Order all left children first to keep each child's rows contiguous without sorting.
        child_nodes = children(level).reshape(-1, 2).T
        splittable = can_split(child_nodes, max_depth)
        is_active = np.zeros((2, len(level)), bool)
        is_active[:, split_bin >= 0] = splittable
        finished += [level, child_nodes[~splittable]]
        if splittable.any():
            side_masks = is_active.repeat(sizes, axis=1) & [~goes_right, goes_right]
            rows = np.concatenate([np.flatnonzero(mask) for mask in side_masks])
            sizes = np.array([sizes - n_right, n_right])[is_active]
            stack.append(
                (
                    child_nodes[splittable],
                    sizes,
                    codes.take(rows, axis=0),
                    packed_weights.take(rows),
                )
            )
    return np.concatenate(finished)


def _non_constant_mask(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a (feature, node) mask, true where the node's rows have more than one bin code."""
    differing_bits = [
        np.bitwise_or.reduceat(word, starts) ^ np.bitwise_and.reduceat(word, starts)
        for word in codes.view(np.uint64).T
    ]
    return np.ascontiguousarray(np.column_stack(differing_bits).view(codes.dtype).T) > 0


def _cells(
    widths: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    codes: np.ndarray,
    amount: np.ndarray,
    feature: int,
    wanted: np.ndarray,
) -> tuple:
    code_bits = int(widths[feature] - 1).bit_length()
    sizes = sizes[wanted]
    rows = (starts[wanted] + sizes - np.cumsum(sizes)).repeat(sizes)
    rows += np.arange(len(rows))
    amount = amount.take(rows)
    keys = (np.arange(len(wanted)) << code_bits).repeat(sizes)
    keys += codes[:, feature][rows]
    histogram_size = len(wanted) << code_bits
    # Use a dense histogram for a few large nodes, and sort-based aggregation for many small ones.
    if histogram_size <= 4 * len(rows):
        sums = np.zeros(histogram_size, np.int64)
        np.add.at(sums, keys, amount)
        unique_keys = np.flatnonzero(sums > 0)
        sums = sums.take(unique_keys)
    else:
        keys, order = _sort_with_indices(keys, histogram_size)
        run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        unique_keys = keys.take(run_ends)
        sums = np.cumsum(amount.take(order)).take(run_ends)
        sums[1:] -= sums[:-1]
    return (
        unique_keys >> code_bits,
        unique_keys & (1 << code_bits) - 1,
        *_unpack_weight_sums(sums),
    )


def _sort_with_indices(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices. All values must be below `bound`."""
    index_bits = len(values).bit_length()
    if bound << index_bits >= 2**63:
        return np.sort(values), np.argsort(values)
    # Sorting values with their indices packed into the low bits is faster than `argsort`.
    keys = np.sort(values << index_bits | np.arange(len(values)))
    return keys >> index_bits, keys & (1 << index_bits) - 1


def _unpack_weight_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return sums & MAX_WEIGHT - 1, sums // MAX_WEIGHT
