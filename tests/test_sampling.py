"""Fold and oversampling tests: exact counts, randomness and independence from partitioning."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators import sampling
from creditloom.operators.sampling import ClassSizes
from creditloom.plans import splits
from creditloom.sources.tables import local_table, read_table
from tests.support import assert_same_rows, read_pandas_table, collect_tuples


def make_labelled_df(spark, n_neg: int, n_pos: int):
    label = (F.col("id") >= n_neg).cast("int").alias("label")
    return spark.range(n_neg + n_pos).select((F.col("id") * 7).alias("key"), label)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [((4, 6), False), ((14, 21), False), ((7, 3), True), ((0, 0), False)],
)
def test_imbalanced_only_when_minority_class_is_below_40_percent(sizes, expected):
    assert ClassSizes(*sizes).is_imbalanced == expected


@pytest.mark.parametrize("sizes", [(13, 24), (6, 6), (3, 0)])
def test_shuffled_folds_are_stratified_and_evenly_sized(spark, sizes):
    folds = sampling.assign_folds(
        make_labelled_df(spark, *sizes), "key", sampling.SHUFFLED_FOLDS
    ).toPandas()
    counts = pd.crosstab(folds["fold"], folds["label"]).reindex(range(5), fill_value=0)
    counts["total"] = counts.sum(axis=1)
    assert counts["total"].sum() == sum(sizes)
    assert (counts.max() - counts.min() <= 1).all()


def test_shuffled_folds_do_not_follow_file_order(spark, medium_dir):
    folds = splits.stratified_folds(spark, medium_dir).toPandas().sort_values("row_id")
    expected = read_pandas_table(medium_dir, "loan_applications").sort_values("row_id")
    assert folds["label"].tolist() == expected["label"].tolist()
    assert 0.18 < (folds.groupby("label")["fold"].diff() == 0).mean() < 0.22


def test_ordered_folds_accept_string_key(spark):
    df = local_table(
        spark, [(key, 1) for key in "lkjihgfedcba"], "key string, label int"
    )
    folds = (
        sampling.assign_folds(df, "key", sampling.ORDERED_FOLDS)
        .orderBy("key")
        .toPandas()
    )
    assert folds["fold"].tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    def add_copy_counts(df):
        folds = sampling.SHUFFLED_FOLDS
        sizes = ClassSizes(900, 200)
        return sampling.with_training_copy_counts(
            df, "key", folds, sizes, [1, None], balance=True
        )

    df = make_labelled_df(spark, 900, 200)
    repartitioned_df = df.repartition(7).sortWithinPartitions(F.desc("key"))
    assert_same_rows(add_copy_counts(df.coalesce(1)), add_copy_counts(repartitioned_df))


@pytest.mark.parametrize(
    ("sizes", "expected"), [((5, 5), [5, 5]), ((0, 4), [4]), ((900, 1), [900, 900])]
)
def test_oversampling_edge_cases(spark, sizes, expected):
    copies = sampling.oversample(make_labelled_df(spark, *sizes), "key").toPandas()
    assert len(copies) == sum(sizes)
    assert copies.groupby("label")["n_copies"].sum().tolist() == expected


def test_expand_copies_replicates_rows_in_batches(spark):
    df = local_table(
        spark, [("a", 7), ("b", 0), ("c", 1)], "key string, n_copies bigint"
    )
    expected = [("a", copy_no) for copy_no in range(1, 8)] + [("c", 1)]
    assert sorted(collect_tuples(sampling.expand_copies(df, batch_size=3))) == expected


def test_oversamples_with_replacement_and_writes_every_copy(
    spark, medium_dir, tmp_path
):
    copies = (
        splits.oversample(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    minority, majority = (
        copies[copies["label"] == label]["n_copies"] for label in (0, 1)
    )
    assert (
        (majority == 1).all()
        and minority.min() == 1
        and minority.sum() == len(majority)
    )
    expected_unsampled_fraction = math.exp(
        -(len(majority) - len(minority)) / len(minority)
    )
    assert (minority == 1).mean() == pytest.approx(
        expected_unsampled_fraction, abs=0.03
    )

    original_df = read_table(spark, medium_dir, "loan_applications")
    balanced_df = read_table(spark, str(tmp_path), "balanced_applications").select(
        original_df.columns
    )
    assert_same_rows(balanced_df.distinct(), original_df)
    assert (
        balanced_df.toPandas()["row_id"].value_counts().to_dict()
        == copies["n_copies"].to_dict()
    )


def test_training_sets_are_balanced_and_exclude_validation_rows(spark, awkward_dir):
    training_sets_df = splits.fold_training_sets(spark, awkward_dir)
    validation_df = training_sets_df.where("is_validation").select(
        "row_id", "label", "fold"
    )
    assert_same_rows(validation_df, splits.ordered_folds(spark, awkward_dir))
    pdf = training_sets_df.toPandas()
    assert (pdf.groupby("row_id").size() == 5).all()
    assert ((pdf["n_copies"] == 0) == pdf["is_validation"]).all()
    totals = pdf.pivot_table("n_copies", "fold", "label", "sum")
    assert (totals[0] == totals[1]).all()
