"""Result comparison helpers and local reference implementations of the Spark computations."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from creditloom.schema import LOAN_FEATURES


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def shuffled(df, metric: str) -> int:
    """Execute the DataFrame and sum the given Spark metric over all shuffle exchanges."""

    def sum_metric(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan().executedPlan())


def auc(label, score) -> float:
    label = np.asarray(label) == 1
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    n_pos, n_neg = label.sum(), (~label).sum()
    return (ranks[label].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into pandas with infinities as NaN, adding `label` if it has `loan_status`."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    if "loan_status" in pdf:
        pdf["label"] = (pdf["loan_status"] == "Y").astype(int)
    return pdf


def reference_feature_vectors(
    train_pdf: pd.DataFrame, input_pdf: pd.DataFrame
) -> np.ndarray:
    """Return the feature vectors for `input_pdf`, with preprocessing fitted on `train_pdf`."""
    feature_columns = []
    for name in LOAN_FEATURES.numerics:
        if train_pdf[name].notna().any():
            median = train_pdf[name].median()
            imputed = train_pdf[name].fillna(median)
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            feature_columns.append(
                (input_pdf[name].fillna(median) - imputed.mean()) / scale
            )
    for name in LOAN_FEATURES.categoricals:
        # Use plain Python because pandas compares strings only up to a NUL character.
        counts = Counter(train_pdf[name].dropna())
        mode = max(sorted(counts), key=counts.get, default=None)
        imputed = [mode if value is None else value for value in input_pdf[name]]
        feature_columns += [
            [value == category for value in imputed] for category in sorted(counts)
        ]
    return np.array(feature_columns, float).T


def solve_logistic(x, label, weight=1.0, c=1.0, penalize_intercept=False) -> tuple:
    """Fit L2 logistic regression; return the coefficients (intercept last) and final objective."""
    x = np.c_[x, np.ones(len(x))]
    label = np.asarray(label)
    weight = c * np.asarray(weight)
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [float(penalize_intercept)])
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty
        beta -= (
            np.linalg.solve(hessian, x.T @ (weight * (p - label)) + penalty @ beta) / 4
        )
    loss = np.sum(weight * (np.logaddexp(0, x @ beta) - label * (x @ beta)))
    return beta, loss + beta @ penalty @ beta / 2


def predict_logistic(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(x @ beta[:-1] + beta[-1])))


def balancing_weights(label: pd.Series) -> np.ndarray:
    """Return sample weights that upweight the minority class to match the majority class."""
    class_counts = np.bincount(label)
    return class_counts.max() / class_counts[label]


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [repr(value) for value in row]

    float_mask = ["double" in str(field.type) for field in table.schema]
    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
