"""Feature binning and candidate splits for tree training.

Each feature is encoded as a small integer code: a quantile bin if numeric, or the category index
if categorical. The bins of all features share one flat index, and each bin defines a candidate
split: greater than its code for numeric features, equal to its code for categorical ones. A node's
best split is computed from its histogram.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np

from creditloom.learning.examples import TrainingSets
from creditloom.learning.trees import build_tree
from creditloom.operators.preprocessor import Encoding
from creditloom.operators.quantiles import summarize

MAX_BINS = 255

_BINS_PER_PASS = 500_000
_MAX_JOINT_CODES = 256


class Bins:
    """Bin layout for encoded rows, built from the ascending thresholds of each numeric feature.

    `widths` and `offsets` are indexed by feature. `feature`, `code`, `is_category`, `slot` and
    `threshold` are indexed by bin; the last two express its split in terms of the feature vector.
    """

    def __init__(self, encoding: Encoding, thresholds: Sequence[Sequence[float]]):
        self.thresholds = [list(edges) for edges in thresholds]
        numeric_widths = [len(edges) + 1 for edges in thresholds]
        self.widths = np.array([*numeric_widths, *encoding.vocabulary_sizes])
        self.offsets = np.cumsum([0, *self.widths])
        self.feature = np.repeat(np.arange(len(self.widths)), self.widths)
        self.code = np.arange(self.offsets[-1]) - self.offsets[self.feature]
        self.is_category = self.feature >= encoding.n_numerics
        slot_offsets = np.cumsum([0, *encoding.slots_per_feature])
        self.slot = slot_offsets[self.feature] + self.code * self.is_category
        one_hot_thresholds = np.full(sum(encoding.vocabulary_sizes), 0.5)
        self.threshold = np.concatenate(
            [*([*edges, np.inf] for edges in thresholds), one_hot_thresholds]
        )
        self.histograms = Histograms(self.widths)

    @property
    def histograms_per_pass(self) -> int:
        """Number of node histograms to compute per pass, keeping each task result near 10 MB."""
        return max(1, _BINS_PER_PASS // len(self.feature))

    @property
    def coder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function that maps encoded features to bin codes."""
        dtype = np.min_scalar_type(self.widths.max())
        return partial(_bin_features, self.thresholds, dtype, self.histograms)

    def tree(self, split_bins: Sequence[int], values: Sequence[float]) -> np.ndarray:
        """Build a tree over bin codes from each node's split bin (-1 for a leaf) and value."""
        bin_idx = np.asarray(split_bins)
        return build_tree(
            bin_idx >= 0,
            self.feature[bin_idx],
            self.is_category[bin_idx],
            self.code[bin_idx],
            values,
        )

    def decoded(self, tree: np.ndarray) -> np.ndarray:
        """Convert a tree over bin codes to the equivalent tree over encoded feature values."""
        bin_idx = self.offsets[tree["feature"]] + tree["cut"].astype(int)
        decoded = tree.copy()
        decoded["cut"] = np.where(tree["equals"], tree["cut"], self.threshold[bin_idx])
        return decoded


def find_bins(sets: TrainingSets, max_bins: int = MAX_BINS) -> Bins:
    """Bin each numeric feature at its quantile midpoints, which do not depend on partitioning."""
    scalers = sets.preprocessor.numerics
    probabilities = np.linspace(0, 1, max_bins).tolist()
    summaries = summarize(
        sets.rows, [scaler.filled() for scaler in scalers], probabilities, 2 / max_bins
    )
    thresholds = []
    for scaler, summary in zip(scalers, summaries):
        quantiles = (np.unique(summary.quantiles) - scaler.center) / scaler.spread
        thresholds.append((quantiles[:-1] / 2 + quantiles[1:] / 2).tolist())
    return Bins(sets.preprocessor.encoding, thresholds)


class Histograms:
    """Aggregates statistics by node and bin.

    Low-cardinality features are bundled into one column of joint codes and aggregated together.
    A block's code matrix has one row per feature, followed by one row per bundle.
    """

    def __init__(self, widths: np.ndarray):
        self._widths = widths
        self._offsets = np.cumsum([0, *widths])
        groups: list[list[int]] = []
        # Count constant features as two bins to bound the number of features per bundle.
        padded_widths = widths.clip(2)
        for feature in np.argsort(-widths, kind="stable").tolist():
            candidates = (
                g
                for g in groups
                if padded_widths[[*g, feature]].prod() <= _MAX_JOINT_CODES
            )
            if (group := next(candidates, None)) is None:
                groups.append([feature])
            else:
                group.append(feature)
        self._single = [group[0] for group in groups if len(group) == 1]
        self._shared = [group for group in groups if len(group) > 1]

    def with_joint_codes(self, codes: np.ndarray) -> np.ndarray:
        # Clipping is safe: unseen categories only occur in held-out rows, which are never counted.
        joint_codes = [
            np.ravel_multi_index(codes[group], self._widths[group], "clip")
            for group in self._shared
        ]
        return np.vstack([codes, *joint_codes], dtype=codes.dtype, casting="unsafe")

    def count(
        self,
        codes: np.ndarray,
        row_indices: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
        stats: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Sum `stats` for the selected rows into an array of shape (node, statistic, bin).

        A complex array packs two statistics so that both are summed in a single operation.
        """

        def sum_by_code(column: int, width: int) -> np.ndarray:
            flat_indices = (node_ids * width + codes[column].take(row_indices)).astype(
                np.intp
            )
            parts = []
            for stat in stats:
                bin_sums = np.zeros(n_nodes * width, stat.dtype)
                np.add.at(bin_sums, flat_indices, stat)
                parts.append(
                    bin_sums.view(np.float64).reshape(n_nodes, width, -1).swapaxes(1, 2)
                )
            return np.concatenate(parts, axis=1)

        node_ids = node_ids.astype(
            np.min_scalar_type(n_nodes * max(self._widths.max(), _MAX_JOINT_CODES))
        )
        n_stats = len(stats) + sum(map(np.iscomplexobj, stats))
        sums = np.empty((n_nodes, n_stats, self._offsets[-1]))
        for feature in self._single:
            start, stop = self._offsets[feature : feature + 2].tolist()
            sums[:, :, start:stop] = sum_by_code(feature, stop - start)
        for column, (group_bins, membership) in enumerate(
            self._memberships, len(self._widths)
        ):
            sums[:, :, group_bins] = sum_by_code(column, len(membership)) @ membership
        return sums

    @cached_property
    def _memberships(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Bin indices of each bundle, with an indicator matrix mapping joint codes to bins."""
        memberships = []
        for group in self._shared:
            widths = self._widths[group]
            codes = np.unravel_index(np.arange(widths.prod()), widths)
            group_bins = [
                np.arange(*self._offsets[feature : feature + 2]) for feature in group
            ]
            indicators = [np.eye(width)[code] for width, code in zip(widths, codes)]
            memberships.append((np.concatenate(group_bins), np.hstack(indicators)))
        return memberships


def _bin_features(
    thresholds: list[list[float]],
    dtype: np.dtype,
    histograms: Histograms,
    features: np.ndarray,
) -> np.ndarray:
    binned = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, features)
    ]
    codes = np.array([*binned, *features[len(thresholds) :]]).astype(dtype)
    return histograms.with_joint_codes(codes)
