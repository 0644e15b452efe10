"""Tests for quantiles and running totals on distributions that naive bucketing handles poorly."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null
from creditloom.operators import ranges
from creditloom.operators.quantiles import summarize

N_ROWS = 30_000
QUANTILE_PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=N_ROWS),
        "crowded.tightly": 1e9 + rng.integers(0, 5000, N_ROWS) * 2.0**-20,
        "tiny": rng.normal(size=N_ROWS) * 1e-100,
        "every magnitude": rng.choice([-1, 1], N_ROWS)
        * 10 ** rng.uniform(-12, 30, N_ROWS),
        "one third equal": np.where(
            rng.random(N_ROWS) < 1 / 3, 0.5, rng.random(N_ROWS)
        ),
        "constant": np.full(N_ROWS, 0.1),
    }


def test_summaries_are_exact(spark, columns):
    df = spark.createDataFrame(pa.table(columns))
    summaries = summarize(
        df, [finite_or_null(name) for name in columns], QUANTILE_PROBABILITIES
    )
    for values, actual in zip(columns.values(), summaries):
        assert actual.quantiles == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-14, abs=0
        )
        assert (actual.minimum, actual.maximum) == (values.min(), values.max())
        assert actual.mean == pytest.approx(values.mean(), rel=1e-9, abs=0)
        assert actual.sample_deviation == pytest.approx(values.std(ddof=1), rel=1e-4)


@pytest.mark.parametrize("kind", ["value", "sorted"])
def test_running_totals_handle_skewed_and_null_group_keys(spark, kind):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(
                np.array(["hot", "cold", None]), N_ROWS, p=[0.9, 0.05, 0.05]
            ),
            "x": 0.5 + rng.permutation(N_ROWS) * 1e-15,
            "amount": rng.integers(0, 9, N_ROWS),
        }
    ).sort_values("x", ignore_index=True)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)
    if kind == "value":
        bucketed_df = ranges.with_value_ranges(df, F.col("x"))
        max_bucket_size = (
            bucketed_df.groupBy("group", ranges.RANGE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_bucket_size < N_ROWS / 10
    else:
        bucketed_df = ranges.with_sorted_ranges(df, ["x"])

    totals = (
        ranges.with_running_totals(bucketed_df, ["group"], ["x"], ["amount"])
        .orderBy("x")
        .toPandas()
    )
    amounts = pdf.groupby("group", dropna=False)["amount"]
    assert totals["amount_upto"].tolist() == amounts.cumsum().tolist()
    assert totals["amount_total"].tolist() == amounts.transform("sum").tolist()
