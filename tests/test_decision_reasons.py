"""Decision reasons deduplicate redelivered applications. The edge-case rows are synthetic."""

import math
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.operators import scoring
from creditloom.plans.predictions import decision_reasons
from creditloom.schema import LOAN_FEATURES
from creditloom.sources import bundles
from creditloom.sources.tables import read_table, table_path
from tests.support import assert_same_rows, shuffled


def read_distinct_applications(spark, data_dir: str):
    incoming_df = read_table(spark, data_dir, "incoming_applications")
    return incoming_df.select("application_id", *LOAN_FEATURES.names).distinct()


def test_shuffles_fewer_bytes_than_distinct_on_raw_strings(spark, small_dir):
    baseline_bytes = shuffled(read_distinct_applications(spark, small_dir), "dataSize")
    assert (
        shuffled(decision_reasons(spark, small_dir), "dataSize") < 0.8 * baseline_bytes
    )


@pytest.mark.parametrize("short_vocabulary", [bundles.SHORT_VOCABULARY, 3, 0])
def test_removes_only_exact_duplicates(
    spark, small_dir, tmp_path, monkeypatch, short_vocabulary
):
    monkeypatch.setattr(bundles, "SHORT_VOCABULARY", short_vocabulary)
    genders = [None, "Male", "Female", "male", "", " ", "0", "-1", "a\0", "a"]
    pairs = [("a,b", "c"), ("a", "b,c"), ("", ","), (",", ""), ("x", None), (None, "x")]
    cases = [
        *[{"gender": gender} for gender in genders],
        *[{"gender": gender, "married": married} for gender, married in pairs],
        *[{"loan_amount": amount} for amount in (None, math.nan, math.inf, 0.0)],
        dict.fromkeys(LOAN_FEATURES.names),
    ]
    incoming = pq.read_table(table_path(small_dir, "incoming_applications"))
    base_row = incoming.drop_null().to_pylist()[0]
    rows = [
        base_row | case | {"application_id": key}
        for case in cases
        for key in (1, None) * 2
    ]
    data_dir = str(tmp_path)
    edge_case_table = pa.Table.from_pylist(rows, incoming.schema)
    pq.write_table(edge_case_table, table_path(data_dir, "incoming_applications"))
    shutil.copy(table_path(small_dir, "model_bundles"), data_dir)

    reasons = decision_reasons(spark, data_dir).toArrow()
    bundle = bundles.get_current_bundle(read_table(spark, data_dir, "model_bundles"))
    expected_df = scoring.explain(read_distinct_applications(spark, data_dir), bundle)
    assert len(reasons) == 2 * len(cases)
    assert_same_rows(reasons, expected_df.select(reasons.column_names), tolerance=0)
