"""Decision trees stored as NumPy structured arrays, with vectorised traversal.

Nodes are ordered so that the children of the k-th split are at 2k + 1 and 2k + 2. A row goes to the
right child if its `feature` exceeds `cut` or, for an `equals` split, is equal to it. Leaves have
`left` set to 0. `value` holds the output for a leaf and the gain for a split.
"""

import numpy as np
import pyarrow as pa

from creditloom.operators.preprocessor import Encoding

NODE_DTYPE = np.dtype(
    [
        ("cut", "f8"),
        ("value", "f8"),
        ("left", "i4"),
        ("feature", "u2"),
        ("equals", "?"),
    ],
    align=True,
)

# Storage schema for trees. A row goes to `left_no` if its value at `slot` is at most `threshold`.
NODE_SCHEMA = (
    "tree_no int, node_no int, slot int, threshold double,"
    " left_no int, right_no int, gain double, leaf_value double"
)


def build_tree(
    is_split: np.ndarray,
    feature: np.ndarray,
    equals: np.ndarray,
    cut: np.ndarray,
    value,
) -> np.ndarray:
    """Build a tree from per-node arrays, ordered as described in the module docstring."""
    tree = np.zeros(len(is_split), NODE_DTYPE)
    tree["left"] = np.where(is_split, 2 * np.cumsum(is_split) - 1, 0)
    tree["feature"], tree["equals"], tree["cut"], tree["value"] = (
        feature,
        equals,
        cut,
        value,
    )
    return tree


def feature_matrix(columns) -> np.ndarray:
    """Convert encoded Arrow columns to a matrix of shape (n_features, n_rows)."""
    return np.array([column.to_numpy() for column in columns], np.float64)


def predict_leaf_values(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row. `features` has shape (n_features, n_rows)."""
    return tree["value"].take(predict_leaf_indices(tree, features))


def predict_leaf_indices(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the node index of the leaf that each row reaches."""
    traverse = _descend_by_split if len(tree) < 256 else _descend_by_level
    return traverse(tree, features)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def tree_from_nodes(nodes: pa.Table, encoding: Encoding, root: int = 0) -> np.ndarray:
    """Build the tree rooted at `root` from one tree's stored nodes, which may be in any order."""
    node_numbers = nodes["node_no"].to_numpy()
    sort_indices = np.argsort(node_numbers)
    sorted_numbers = node_numbers[sort_indices]
    slot, left, right = (
        nodes[n].fill_null(-1).to_numpy() for n in ("slot", "left_no", "right_no")
    )
    levels, frontier = [], np.array([root])
    while len(frontier):
        levels.append(sort_indices[np.searchsorted(sorted_numbers, frontier)])
        if len(levels) > len(nodes):
            raise ValueError("The nodes do not form a tree")
        splits = levels[-1][slot[levels[-1]] >= 0]
        frontier = np.column_stack([left[splits], right[splits]]).ravel()
    order = np.concatenate(levels)

    slot = slot[order]
    threshold, gain, leaf_value = (
        nodes[name].fill_null(0.0).to_numpy()[order]
        for name in ("threshold", "gain", "leaf_value")
    )
    first_slots = _first_slots(encoding)
    feature = np.searchsorted(first_slots, slot.clip(0), side="right") - 1
    is_one_hot = feature >= encoding.n_numerics
    equals = is_one_hot & (threshold >= 0) & (threshold < 1)
    # A threshold outside [0, 1) sends both values of a one-hot column to the same child.
    degenerate_cut = np.where(threshold < 0, -np.inf, np.inf)
    cut = np.select(
        [equals, is_one_hot], [slot - first_slots[feature], degenerate_cut], threshold
    )
    return build_tree(
        slot >= 0, feature, equals, cut, np.where(slot >= 0, gain, leaf_value)
    )


def trees_from_nodes(nodes: pa.Table, encoding: Encoding) -> list[np.ndarray]:
    """Build all trees from a table of stored nodes, in ascending `tree_no` order."""
    tree_no = nodes["tree_no"].to_numpy()
    sorted_nodes = nodes.take(np.argsort(tree_no, kind="stable"))
    _, sizes = np.unique(tree_no, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    return [
        tree_from_nodes(sorted_nodes.slice(*span), encoding)
        for span in zip(starts, sizes)
    ]


def nodes_from_tree(tree: np.ndarray, tree_no: int, encoding: Encoding) -> pa.Table:
    """Convert a tree to a table of nodes matching `NODE_SCHEMA`."""
    is_leaf = tree["left"] == 0
    category = np.where(tree["equals"], tree["cut"], 0).astype(int)
    slot = _first_slots(encoding)[tree["feature"]] + category
    return pa.table(
        {
            "tree_no": np.full(len(tree), tree_no, np.int32),
            "node_no": np.arange(len(tree), dtype=np.int32),
            "slot": pa.array(slot, pa.int32(), mask=is_leaf),
            "threshold": pa.array(
                np.where(tree["equals"], 0.5, tree["cut"]), mask=is_leaf
            ),
            "left_no": pa.array(tree["left"], mask=is_leaf),
            "right_no": pa.array(tree["left"] + 1, mask=is_leaf),
            "gain": pa.array(tree["value"], mask=is_leaf),
            "leaf_value": pa.array(tree["value"], mask=~is_leaf),
        }
    )


def _first_slots(encoding: Encoding) -> np.ndarray:
    return np.cumsum([0, *encoding.slots_per_feature[:-1]])


def _descend_by_split(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Traverse a small tree one split at a time, using a few uint8 operations on whole columns."""
    node_indices = np.zeros(features.shape[1], np.uint8)
    cut_type = int if features.dtype.kind == "u" else float
    for index, (cut, _, left, feature, equals) in enumerate(tree.tolist()):
        if left:
            compare = np.equal if equals else np.greater
            child = compare(features[feature], cut_type(cut)).view(np.uint8)
            child += left
            child *= (node_indices == index).view(np.uint8)
            np.maximum(node_indices, child, out=node_indices)
    return node_indices


def _descend_by_level(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Traverse a large tree one level at a time, advancing all rows not yet at a leaf."""
    n_rows = features.shape[1]
    leaf_indices = np.zeros(n_rows, np.intp)
    rows = np.arange(n_rows)
    node_indices = leaf_indices
    while len(rows):
        nodes = tree.take(node_indices)
        left = nodes["left"].copy()
        cut = nodes["cut"].copy()
        equals = nodes["equals"].copy()
        x = features.take(nodes["feature"].astype(np.intp) * n_rows + rows)
        is_split = left > 0
        left += is_split & ((x > cut) ^ (equals & (x >= cut)))
        node_indices = np.maximum(node_indices, left)
        # Filter out finished rows only once enough have reached a leaf to justify the cost.
        if np.count_nonzero(is_split) < 0.8 * len(rows):
            leaf_indices[rows] = node_indices
            active = np.flatnonzero(is_split)
            rows = rows.take(active)
            node_indices = node_indices.take(active)
    return leaf_indices
