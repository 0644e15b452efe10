"""Tests for logistic regression and its training jobs against a NumPy reference solver."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.learning import logistic
from creditloom.learning.blocks import Blocks
from creditloom.learning.examples import FitSpec, TooFewRowsError, prepare_training_sets
from creditloom.learning.families import LOGISTIC
from creditloom.learning.logistic import fit_logistic
from creditloom.operators.sampling import SHUFFLED_FOLDS, SINGLE_FOLD
from creditloom.plans import splits_sql, training
from creditloom.schema import LOAN_LAYOUT
from creditloom.sources.bundles import load_bundle
from creditloom.sources.tables import read_table
from tests.support import (
    auc,
    balancing_weights,
    predict_logistic,
    read_pandas_table,
    run_sql,
    solve_logistic,
    reference_feature_vectors,
)


def read_with_ordered_folds(data_dir: str):
    folds = run_sql(data_dir, splits_sql.ORDERED_FOLDS).to_pandas()
    return read_pandas_table(data_dir, "loan_applications").merge(folds)


def weighted_out_of_fold(pdf, **settings) -> np.ndarray:
    """Return out-of-fold probabilities, using class weights in place of random oversampling."""
    x = reference_feature_vectors(pdf, pdf)
    probability = np.zeros(len(pdf))
    for fold in range(5):
        held_out = pdf["fold"] == fold
        label = pdf["label"][pdf["fold"] != fold]
        beta, _ = solve_logistic(
            x[~held_out], label, balancing_weights(label), **settings
        )
        probability[held_out] = predict_logistic(beta, x[held_out])
    return probability


def test_all_candidates_converge_to_reference_solution(spark, awkward_dir):
    pdf = read_pandas_table(awkward_dir, "loan_applications")
    fitted = (
        training.logistic_regression(spark, awkward_dir).toPandas().sort_values("slot")
    )
    for candidate, settings in enumerate(LOGISTIC.grid, 1):
        beta, objective = solve_logistic(
            reference_feature_vectors(pdf, pdf), pdf["label"], **vars(settings)
        )
        actual = fitted[fitted["candidate"] == candidate]
        assert actual["weight"].to_numpy() == pytest.approx(np.roll(beta, 1), abs=1e-6)
        assert actual["objective"].to_numpy() == pytest.approx(objective, rel=1e-9)


@pytest.mark.parametrize(("sizes", "most_passes"), [((20, 9), 10), ((200, 90, 9), 40)])
def test_narrow_and_wide_fits_converge_within_pass_limit(
    spark, monkeypatch, sizes, most_passes
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=3000)
    codes = [rng.permutation(3000) % size for size in sizes]
    label = x + sum(rng.normal(size=3000)[col] / 2 for col in codes) > rng.logistic(
        size=3000
    )
    columns = {f"c{i}": [f"{code:03}" for code in col] for i, col in enumerate(codes)}
    columns |= {"row_id": range(3000), "x": x, "loan_status": np.where(label, "Y", "N")}
    train_sets = prepare_training_sets(
        spark.createDataFrame(pd.DataFrame(columns)),
        LOAN_LAYOUT,
        SINGLE_FOLD,
        [None],
        False,
    )

    passes, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    models = fit_logistic(train_sets, [FitSpec(settings) for settings in LOGISTIC.grid])
    assert len(passes) <= most_passes
    dense_features = np.column_stack(
        [(x - x.mean()) / x.std(), *(np.eye(n)[col] for n, col in zip(sizes, codes))]
    )
    for settings in (LOGISTIC.grid[1], LOGISTIC.grid[4]):
        model, (beta, objective) = models[FitSpec(settings)], solve_logistic(
            dense_features, label, **vars(settings)
        )
        assert [*model.weights, model.intercept] == pytest.approx(beta, abs=1e-4)
        assert model.objective == pytest.approx(objective)


def test_raises_when_fit_does_not_converge(training_sets, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(training_sets, [FitSpec(LOGISTIC.untuned)])


def test_saved_model_scores_new_applications(spark, awkward_dir):
    train = read_pandas_table(awkward_dir, "loan_applications")
    incoming = read_pandas_table(awkward_dir, "incoming_applications").sort_values(
        "application_id"
    )
    beta, _ = solve_logistic(reference_feature_vectors(train, train), train["label"])
    expected = predict_logistic(beta, reference_feature_vectors(train, incoming))
    scored = training.retrain_save_and_score(spark, awkward_dir)
    scored = scored.orderBy("application_id").toPandas()
    assert scored["probability_approved"].to_numpy() == pytest.approx(
        expected, rel=1e-6
    )
    assert ((scored["loan_status_pred"] == "Y") == (expected > 0.5)).all()


def test_oversampling_approximates_class_weights(spark, medium_dir):
    train = read_pandas_table(medium_dir, "loan_applications")
    incoming = read_pandas_table(medium_dir, "incoming_applications").sort_values(
        "application_id"
    )
    beta, _ = solve_logistic(
        reference_feature_vectors(train, train),
        train["label"],
        balancing_weights(train["label"]),
    )
    scored = (
        training.fit_classifier(spark, medium_dir).orderBy("application_id").toPandas()
    )
    difference = scored["probability_approved"] - predict_logistic(
        beta, reference_feature_vectors(train, incoming)
    )
    assert scored["resampled"].all() and difference.abs().mean() < 0.02


def test_cross_validation_scores_each_row_out_of_fold(spark, medium_dir, tmp_path):
    scored = training.cross_validate(spark, medium_dir, str(tmp_path)).toPandas()
    pdf = read_pandas_table(medium_dir, "loan_applications").merge(
        scored, validate="one_to_one"
    )
    assert len(pdf) == len(scored)
    assert (pdf["probability"] - weighted_out_of_fold(pdf)).abs().mean() < 0.02
    for metrics in read_table(spark, str(tmp_path), "fold_metrics").collect():
        fold = pdf[pdf["fold"] == metrics.fold]
        assert metrics.roc_auc == pytest.approx(auc(fold["label"], fold["probability"]))
        assert metrics.accuracy == pytest.approx(
            (fold["label"] == fold["predicted"]).mean()
        )


def test_per_fold_refit_excludes_validation_fold(spark, awkward_dir):
    pdf = read_with_ordered_folds(awkward_dir)
    results = (
        training.cross_validate_refit(spark, awkward_dir).orderBy("fold").collect()
    )
    assert [result.fold for result in results] == [0, 1, 2, 3, 4]
    for result in results:
        train = pdf[pdf["fold"] != result.fold]
        validation = pdf[pdf["fold"] == result.fold]
        beta, _ = solve_logistic(
            reference_feature_vectors(train, train), train["label"]
        )
        probability = predict_logistic(
            beta, reference_feature_vectors(train, validation)
        )
        assert result[1:4] == (len(train), len(validation), len(beta) - 1)
        assert result.mean_probability == pytest.approx(probability.mean())
        assert result.roc_auc == pytest.approx(
            auc(validation["label"], probability), abs=1e-3
        )


def test_grid_search_refits_and_saves_best_candidate(spark, medium_dir, tmp_path):
    pdf = read_with_ordered_folds(medium_dir)
    grid = training.grid_search_logistic(spark, medium_dir, str(tmp_path)).collect()
    assert [(row.c, row.penalize_intercept) for row in grid] == [
        (c, penalized) for c in (0.1, 1, 10) for penalized in (False, True)
    ]
    assert [row for row in grid if row.is_best] == [
        max(grid, key=lambda row: row.mean_auc)
    ]
    pdf["score"] = weighted_out_of_fold(pdf, c=0.1)
    expected = np.mean(
        [auc(fold["label"], fold["score"]) for _, fold in pdf.groupby("fold")]
    )
    assert grid[0].mean_auc == pytest.approx(expected, abs=0.003)
    assert load_bundle(spark, str(tmp_path)).classifier.family == "logistic"


@pytest.mark.parametrize(
    ("n_rejected", "folds"), [(0, SINGLE_FOLD), (4, SHUFFLED_FOLDS)]
)
def test_raises_when_minority_class_has_too_few_rows(spark, n_rejected, folds):
    status = F.when(F.col("row_id") < n_rejected, "N").otherwise("Y")
    df = (
        spark.range(30)
        .toDF("row_id")
        .withColumns({"x": F.lit(1.0), "loan_status": status})
    )
    with pytest.raises(TooFewRowsError):
        prepare_training_sets(df, LOAN_LAYOUT, folds, [None])
