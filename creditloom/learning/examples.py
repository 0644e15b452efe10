"""Encode, split and balance a labelled table into the training sets used by all model families."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import encode_label, named
from creditloom.learning.families import Settings
from creditloom.operators.fitting import fit_preprocessor, fit_preprocessors
from creditloom.operators.preprocessor import Preprocessor
from creditloom.operators.sampling import (
    ClassSizes,
    FoldStrategy,
    compute_class_sizes,
    with_training_copy_counts,
)
from creditloom.schema import FeatureColumns, Layout, require_columns
from creditloom.session import run_concurrently
from creditloom.sources.storage import Workspace, materialize

ROWS_PER_PARTITION = 2_000_000
RESERVED_NAMES = ("label", "fold", "copies")


class TooFewRowsError(ValueError):
    """Raised when a class has too few rows to train on."""


class FitSpec(NamedTuple):
    """One model to train: its hyperparameters and held-out fold (None to train on all rows)."""

    settings: Settings
    held_out: int | None = None


@dataclass(frozen=True)
class TrainingSets:
    """Multiple training sets backed by one materialized DataFrame.

    `rows` has the key, the raw features, `label`, `fold` and `copies`, an array with the row's copy
    count in the training set for each entry of `held_out`. Use this class as a context manager:
    forests trained on it store their nodes in `work` and must be saved before it closes.
    """

    rows: DataFrame
    key: str
    features: FeatureColumns
    preprocessor: Preprocessor
    folds: FoldStrategy
    held_out: tuple[int | None, ...]
    sizes: ClassSizes
    resampled: bool
    work: Workspace

    def __enter__(self) -> "TrainingSets":
        return self

    def __exit__(self, *_) -> None:
        self.work.close()

    def encoded(self) -> DataFrame:
        return self.preprocessor.encode(self.rows)

    def set_no(self, held_out: int | None) -> int:
        return self.held_out.index(held_out)

    def training_sizes(self, held_out: int | None) -> ClassSizes:
        """Return the class sizes of one training set, including oversampled rows."""
        sizes = self.folds.sizes_without(self.sizes, held_out)
        return ClassSizes(max(sizes), max(sizes)) if self.resampled else sizes


def select_with_label(
    df: DataFrame, layout: Layout, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the key, the given columns and the target encoded as a 0/1 `label`."""
    require_columns(df, [layout.key, layout.target])
    conflicts = [
        name for name in (layout.key, *columns) if name.lower() in RESERVED_NAMES
    ]
    if conflicts:
        raise ValueError(
            f"Rename these columns, whose names training uses: {', '.join(conflicts)}"
        )
    label = encode_label(layout.target, layout.positive).alias("label")
    return df.select(named(layout.key), *map(named, columns), label)


def prepare_training_sets(
    df: DataFrame,
    layout: Layout,
    folds: FoldStrategy,
    held_out: Sequence[int | None],
    balance: bool = True,
    fitted: Preprocessor | None = None,
) -> TrainingSets:
    """Build a training set per `held_out` entry, fitting a preprocessor unless `fitted` is given.

    With `balance`, the sets are oversampled if the full dataset is imbalanced. Each class needs
    at least one row per fold.
    """
    return _build_training_sets(
        df, layout, folds, held_out, balance, per_fold=False, given=fitted
    )[0]


def prepare_per_fold(
    df: DataFrame, layout: Layout, folds: FoldStrategy, balance: bool = True
) -> list[TrainingSets]:
    """Like `prepare_training_sets`, but fit each fold's preprocessor on the other folds only."""
    return _build_training_sets(
        df, layout, folds, range(folds.count), balance, per_fold=True
    )


def _build_training_sets(
    df: DataFrame,
    layout: Layout,
    folds: FoldStrategy,
    held_out: Sequence[int | None],
    balance: bool,
    per_fold: bool,
    given: Preprocessor | None = None,
) -> list[TrainingSets]:
    spark = df.sparkSession
    key = layout.key
    features = layout.features(df)
    rows = select_with_label(df, layout, features.names)
    sizes = compute_class_sizes(rows)
    if min(sizes) < folds.count:
        raise TooFewRowsError(
            f"Each label needs at least {folds.count} row(s), but {sizes.n_pos} are "
            f"'{layout.positive}' and {sizes.n_neg} are not"
        )
    resampled = balance and sizes.is_imbalanced

    def materialize_rows() -> DataFrame:
        weighted = with_training_copy_counts(
            rows, key, folds, sizes, held_out, resampled
        )
        n_partitions = max(
            ceil(sum(sizes) / ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism
        )
        # Evenly sized, sorted partitions keep later passes balanced and deterministic.
        return materialize(
            weighted.repartition(n_partitions, named(key)).sortWithinPartitions(
                named(key)
            )
        )

    def create_sets(
        materialized: DataFrame, preprocessor: Preprocessor, held_out_folds: Sequence
    ) -> TrainingSets:
        if not preprocessor.features:
            raise ValueError("The table has no numeric or text feature with a value")
        workspace = Workspace(spark, "training")
        return TrainingSets(
            materialized,
            key,
            features,
            preprocessor,
            folds,
            tuple(held_out_folds),
            sizes,
            resampled,
            workspace,
        )

    if not per_fold:
        materialized, shared_preprocessor = run_concurrently(
            spark, materialize_rows, lambda: given or fit_preprocessor(rows, features)
        )
        return [create_sets(materialized, shared_preprocessor, held_out)]
    materialized = materialize_rows()
    fitted = fit_preprocessors(
        materialized, features, [F.col("fold") != fold for fold in held_out]
    )
    return [
        create_sets(
            materialized.withColumn("copies", F.slice("copies", fold + 1, 1)),
            fitted[fold],
            [fold],
        )
        for fold in held_out
    ]
