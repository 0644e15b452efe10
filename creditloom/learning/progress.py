"""Checkpoint the trees of a boosting run so that an interrupted job can resume."""

import hashlib
import json
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import named
from creditloom.learning.bins import Bins
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.trees import NODE_DTYPE
from creditloom.sources import storage


def content_hash(df: DataFrame) -> int | None:
    """Return an order-independent hash of all rows. The DataFrame must have a unique key."""
    # Spark's hash skips nulls, so also hash a null flag for each column.
    string_cols = [named(name).cast("string") for name in df.columns]
    return df.agg(
        F.bit_xor(F.xxhash64(*string_cols, *map(F.isnull, string_cols)))
    ).first()[0]


def fingerprint(*values: object) -> str:
    """Return a short hash of the values' `repr`, for use as a directory name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


class TrainingCheckpoint:
    """An incremental log of one run's trees.

    The log's subdirectory is named after a fingerprint of the data and settings, so trees trained
    on other data are never restored by mistake. Each entry holds only the trees added since the
    previous entry.
    """

    def __init__(
        self, sets: TrainingSets, fits: Sequence[FitSpec], checkpoint_dir: str
    ):
        self._spark = sets.rows.sparkSession
        self._encoding = sets.preprocessor.encoding
        run_key = (
            content_hash(sets.rows),
            sets.sizes,
            sets.features,
            sets.held_out,
            list(fits),
        )
        self._folder = f"{checkpoint_dir}/{fingerprint(*run_key)}"
        self._last_entry: str | None = None
        self._n_saved = [0] * len(fits)

    def save(self, bins: Bins, ensembles: list[list[np.ndarray]]) -> None:
        """Save each model's new trees, along with the bins they refer to."""
        name = f"trees-{sum(map(len, ensembles)):08d}-{uuid.uuid4().hex[:8]}"
        entry = {
            "follows": self._last_entry,
            "thresholds": bins.thresholds,
            "trees": [
                [tree.tolist() for tree in trees[n:]]
                for trees, n in zip(ensembles, self._n_saved)
            ],
        }
        storage.write_text(
            self._spark, f"{self._folder}/{name}/entry.json", json.dumps(entry)
        )
        storage.commit(self._spark, f"{self._folder}/{name}")
        self._last_entry, self._n_saved = name, [len(trees) for trees in ensembles]

    def restore(self) -> tuple[Bins, list[list[np.ndarray]]] | None:
        """Return the saved bins and each model's trees, or None if there is no checkpoint."""
        bins = None
        ensembles = [[] for _ in self._n_saved]
        for name in storage.list_child_names(self._spark, self._folder):
            if not storage.is_committed(self._spark, f"{self._folder}/{name}"):
                continue
            entry = json.loads(
                storage.read_text(self._spark, f"{self._folder}/{name}/entry.json")
            )
            if entry["follows"] == self._last_entry:
                self._last_entry, bins = name, Bins(self._encoding, entry["thresholds"])
                for trees, new_trees in zip(ensembles, entry["trees"]):
                    trees += [
                        np.array([tuple(node) for node in tree], NODE_DTYPE)
                        for tree in new_trees
                    ]
        self._n_saved = [len(trees) for trees in ensembles]
        return (bins, ensembles) if bins else None
