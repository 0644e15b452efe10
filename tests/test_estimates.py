"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from creditloom.plans import evaluation, features, profiling
from creditloom.schema import LOAN_FEATURES
from tests.support import auc, read_pandas_table


@pytest.fixture(scope="module")
def large_dir(small_dir, tmp_path_factory) -> str:
    """Tables large enough for sketches to compress, with a hot key and tightly clustered scores."""
    folder = tmp_path_factory.mktemp("large")
    rng = np.random.default_rng(4)
    n_rows = 150_000
    for name in ("loan_applications", "incoming_applications", "validation_scores"):
        pdf = read_pandas_table(small_dir, name).sample(
            n_rows, replace=True, random_state=4
        )
        group_ids = rng.choice(3, n_rows, p=[0.9, 0.0999, 0.0001])
        if name == "validation_scores":
            clustered_scores = 0.5 + 1e-9 * (rng.normal(size=n_rows) + pdf["label"])
            score = np.where(rng.random(n_rows) < 0.3, 0.5, clustered_scores)
            pdf = pdf.assign(
                run_id=group_ids, family="forest", candidate=0, score=score
            )
        else:
            pdf["applicant_income"] *= rng.lognormal(sigma=1e-4, size=n_rows)
            pdf = pdf.assign(
                branch_id=group_ids, loan_id=rng.integers(0, 90_000, n_rows).astype(str)
            )
        pdf = pdf.drop(columns="label", errors="ignore")
        pdf.to_parquet(folder / f"{name}.parquet", index=False)
    return str(folder)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + 0.001) * len(values) + 1


def read_scores_by_model(data_dir: str) -> dict[tuple, pd.DataFrame]:
    scores = read_pandas_table(data_dir, "validation_scores").dropna(subset="score")
    return dict(iter(scores.groupby(list(evaluation.MODEL_KEY))))


def test_quartiles_by_branch(spark, data_dir):
    branches = read_pandas_table(data_dir, "incoming_applications").groupby("branch_id")
    rows = profiling.approx_quartiles_by_branch(spark, data_dir).collect()
    assert len(rows) == branches.ngroups * len(LOAN_FEATURES.numerics)
    for row in rows:
        values = branches.get_group(row.branch_id)[row.feature].dropna()
        assert row.n_present == len(values)
        if values.empty:
            assert row[3:] == (None,) * 5
            continue
        assert (
            values.min() == row.min_value <= row.q1 <= row.q2 <= row.q3 <= row.max_value
        )
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, values, probability)


def test_outlier_counts_are_exact_for_estimated_fences(spark, data_dir):
    incoming = read_pandas_table(data_dir, "incoming_applications")
    rows = profiling.approx_iqr_outliers(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(LOAN_FEATURES.numerics)
    for row in rows:
        values = incoming[row.feature].dropna()
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert row.high_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.n_outliers == (~values.between(row.low_fence, row.high_fence)).sum()


def test_scaling_is_exact_for_estimated_median(spark, data_dir):
    training = read_pandas_table(data_dir, "loan_applications")
    rows = features.approx_fit_scaling(spark, data_dir).collect()
    assert [r.feature for r in rows] == [
        n for n in LOAN_FEATURES.numerics if training[n].count()
    ]
    for row in rows:
        column = training[row.feature]
        imputed = column.fillna(row.fill_value)
        assert (row.n_present, row.n_missing) == (column.count(), column.isna().sum())
        assert_near_quantile(row.fill_value, column.dropna(), 0.5)
        assert row.center == pytest.approx(imputed.mean())
        assert row.spread == pytest.approx(
            imputed.std(ddof=0) if imputed.nunique() > 1 else 1
        )


def test_vocabulary_sizes(spark, data_dir):
    incoming = read_pandas_table(data_dir, "incoming_applications")
    rows = profiling.approx_vocabulary_sizes(spark, data_dir).collect()
    assert len(rows) == 7
    for row in rows:
        assert row.n_present == incoming[row.column_name].count()
        assert row.n_distinct == pytest.approx(
            incoming[row.column_name].nunique(), rel=0.03
        )


def test_auc(spark, data_dir):
    scores_by_model = read_scores_by_model(data_dir)
    rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(rows) == len(scores_by_model)
    for row in rows:
        label = scores_by_model[row[:3]]["label"]
        score = scores_by_model[row[:3]]["score"]
        assert (row.n_pos, row.n_neg) == (label.sum(), len(label) - label.sum())
        expected = auc(label, score) if label.nunique() == 2 else None
        assert row.roc_auc == pytest.approx(expected, abs=0.002)


def test_roc_curve(spark, data_dir):
    scores_by_model = {
        key: pdf
        for key, pdf in read_scores_by_model(data_dir).items()
        if pdf["label"].nunique() == 2
    }
    curves = (
        evaluation.approx_roc_curve(spark, data_dir)
        .toPandas()
        .sort_values("fpr_percent")
    )
    assert len(curves) == 101 * len(scores_by_model)
    for key, curve in curves.groupby(list(evaluation.MODEL_KEY)):
        counts = pd.crosstab(
            scores_by_model[key]["score"] + 0.0, scores_by_model[key]["label"]
        ).iloc[::-1]
        fpr, tpr = (
            np.r_[0, counts[label].cumsum() / counts[label].sum()] for label in (0, 1)
        )
        x = curve["fpr_percent"] / 100
        min_tpr, max_tpr = (
            tpr[np.searchsorted(fpr, (x + delta).clip(0), "right") - 1]
            for delta in (-0.002, 0.002)
        )
        assert curve["tpr"].between(min_tpr - 0.002, max_tpr + 0.002).all()
        assert curve["tpr"].is_monotonic_increasing and curve["tpr"].iloc[-1] == 1
