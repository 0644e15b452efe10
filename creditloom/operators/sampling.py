"""Stratified folds and oversampling with exact counts.

Both use each row's position within its class, ordered by key or by a seeded hash of the key. A fold
is a contiguous range of positions, and sampling with replacement picks positions by hash. Results
are independent of partitioning and task retries, and copies are counted rather than materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditloom.functions.values import named
from creditloom.operators import ranges

SEED = 42
N_FOLDS = 5
IMBALANCE_THRESHOLD = 0.4

_SAMPLES_PER_TASK = 2_000_000


class ClassSizes(NamedTuple):
    """Row count per class, indexed by label."""

    n_neg: int
    n_pos: int

    @property
    def is_imbalanced(self) -> bool:
        """Whether the minority class is strictly under 40% of the rows."""
        return sum(self) > 0 and min(self) / sum(self) < IMBALANCE_THRESHOLD

    @property
    def shortfall(self) -> int:
        return max(self) - min(self)


def compute_class_sizes(labelled_df: DataFrame) -> ClassSizes:
    is_positive = F.col("label") == 1
    return ClassSizes(
        *labelled_df.agg(F.count_if(~is_positive), F.count_if(is_positive)).first()
    )


@dataclass(frozen=True)
class FoldStrategy:
    """Strategy for splitting each class into `count` folds whose sizes differ by at most one.

    Shuffled folds are assigned randomly, and their total sizes also differ by at most one.
    Unshuffled folds are contiguous ranges in key order, with the larger folds first.
    """

    count: int = N_FOLDS
    shuffled: bool = True
    seed: int = SEED

    def edges(self, sizes: ClassSizes, label: int) -> list[int]:
        """Return the start position of each fold within a class, followed by the class size."""
        base_size, remainder = divmod(sizes[label], self.count)
        fold_sizes = [base_size + (fold < remainder) for fold in range(self.count)]
        if self.shuffled and label == 1:
            fold_sizes.reverse()
        return list(accumulate(fold_sizes, initial=0))

    def block(self, sizes: ClassSizes, label: int, fold: int | None) -> range:
        """Return a fold's zero-based positions within a class, or an empty range for None."""
        return (
            range(0)
            if fold is None
            else range(*self.edges(sizes, label)[fold : fold + 2])
        )

    def sizes_without(self, sizes: ClassSizes, fold: int | None) -> ClassSizes:
        return ClassSizes(
            *[sizes[label] - len(self.block(sizes, label, fold)) for label in (0, 1)]
        )


SHUFFLED_FOLDS = FoldStrategy()
ORDERED_FOLDS = FoldStrategy(shuffled=False)
SINGLE_FOLD = FoldStrategy(count=1)


def assign_folds(
    labelled_df: DataFrame,
    key: str,
    folds: FoldStrategy,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Add a zero-based `fold` column. Pass the class sizes, if known, to avoid an extra scan."""
    return _assign_fold_positions(
        labelled_df, key, folds, sizes or compute_class_sizes(labelled_df)
    ).drop("_place")


def with_training_copy_counts(
    labelled_df: DataFrame,
    key: str,
    folds: FoldStrategy,
    sizes: ClassSizes,
    held_out_folds: Sequence[int | None],
    balance: bool,
) -> DataFrame:
    """Add `fold` and `copies`, an array of the row's occurrence count in each training set.

    Each entry of `held_out_folds` defines a training set that excludes that fold; None excludes
    nothing. With `balance`, each set that contains both labels oversamples its own minority class,
    uniformly with replacement, until the classes are the same size.
    """
    if folds.count == 1 and not balance:
        df = labelled_df.withColumn("fold", F.lit(0))
    else:
        df = _assign_fold_positions(labelled_df, key, folds, sizes)
    copy_counts = [
        (~F.col("fold").eqNullSafe(fold)).cast("long") for fold in held_out_folds
    ]
    if balance:
        spark = labelled_df.sparkSession
        sample_dfs = [
            _sample_minority_positions(spark, folds, sizes, fold).withColumn(
                "set_no", F.lit(i)
            )
            for i, fold in enumerate(held_out_folds)
        ]
        counts_per_set = [
            F.count_if(F.col("set_no") == i) for i in range(len(held_out_folds))
        ]
        sample_counts_df = (
            reduce(DataFrame.union, sample_dfs)
            .groupBy("label", "_place")
            .agg(F.array(*counts_per_set).alias("_drawn"))
        )
        df = df.join(sample_counts_df, ["label", "_place"], "left")
        copy_counts = [
            count + F.zeroifnull(F.get("_drawn", i))
            for i, count in enumerate(copy_counts)
        ]
    return df.select(
        *map(named, labelled_df.columns), "fold", F.array(*copy_counts).alias("copies")
    )


def oversample(labelled_df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add `n_copies`, each row's occurrence count after oversampling to balance the classes."""
    sizes = compute_class_sizes(labelled_df)
    counts_df = with_training_copy_counts(
        labelled_df, key, FoldStrategy(1, seed=seed), sizes, [None], balance=True
    )
    return counts_df.withColumn("n_copies", F.get("copies", 0)).drop("fold", "copies")


def expand_copies(df: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Replicate each row `n_copies` times, adding a one-based `copy_no`.

    A very small minority class can require millions of copies of one row, so rows are exploded in
    batches, which are rebalanced across tasks to avoid skew.
    """
    total, start = F.col("n_copies"), F.col("_start")
    return (
        df.filter(total > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), total, F.lit(batch_size))))
        .hint("rebalance")
        .withColumn(
            "copy_no",
            F.explode(F.sequence(start, F.least(total, start + batch_size - 1))),
        )
        .drop("_start", "n_copies")
    )


def _assign_fold_positions(
    labelled_df: DataFrame, key: str, folds: FoldStrategy, sizes: ClassSizes
) -> DataFrame:
    """Add `_place`, the row's one-based position within its class, and the matching `fold`."""
    order_by = [named(key)]
    if folds.shuffled:
        order_by.insert(0, F.xxhash64(F.lit(folds.seed), named(key)))
        ranged_df = ranges.with_hash_ranges(labelled_df, order_by[0])
    elif isinstance(labelled_df.schema[key].dataType, NumericType):
        ranged_df = ranges.with_value_ranges(labelled_df, named(key))
    else:
        ranged_df = ranges.with_sorted_ranges(labelled_df, order_by)

    def fold_for_label(label: int) -> Column:
        edges_passed = [
            (F.col("_place") > edge).cast("int")
            for edge in folds.edges(sizes, label)[1:-1]
        ]
        return sum(edges_passed, F.lit(0))

    fold = F.when(F.col("label") == 1, fold_for_label(1)).otherwise(fold_for_label(0))
    return ranges.with_row_numbers(ranged_df, ["label"], order_by, "_place").withColumn(
        "fold", fold
    )


def _sample_minority_positions(
    spark: SparkSession, folds: FoldStrategy, sizes: ClassSizes, fold: int | None
) -> DataFrame:
    """Sample the (label, position) pairs that balance the training set with `fold` held out."""
    train_sizes = folds.sizes_without(sizes, fold)
    minority_label = train_sizes.index(min(train_sizes))
    held_out = folds.block(sizes, minority_label, fold)
    sample_hash = F.xxhash64(F.lit(f"{folds.seed}:draw:{fold}"), "id")
    sampled = F.pmod(sample_hash, F.lit(max(min(train_sizes), 1))) + 1
    position = F.when(sampled > held_out.start, sampled + len(held_out)).otherwise(
        sampled
    )
    n_samples = train_sizes.shortfall if min(train_sizes) else 0
    samples_df = spark.range(
        n_samples, numPartitions=n_samples // _SAMPLES_PER_TASK + 1
    )
    return samples_df.select(
        F.lit(minority_label).alias("label"), position.alias("_place")
    )
