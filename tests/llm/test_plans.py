"""Tests for the physical plan properties that the operators rely on to scale."""

import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pytest

from creditloom.llm import linking, queries
from creditloom.llm.embedding_dedup import near_duplicate_vectors
from creditloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from creditloom.sources.storage import Workspace
from creditloom.sources.tables import local_table
from tests.llm.corpora import documents, generate_text


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate table that a job materializes."""
    captured_plans = []
    original_store = Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda self, df: captured_plans.append(get_executed_plan(df))
        or original_store(self, df),
    )
    return captured_plans


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def join_inputs(plan: str) -> Iterator[tuple[str, str]]:
    """Yield (first join key, input operator) for each side of each shuffle join, skipping sorts."""
    nodes = [
        (len(indent), node)
        for indent, node in re.findall(r"(?m)^([ :+-]*)(\w.*)", plan)
    ]
    for node_idx, (depth, node) in enumerate(nodes):
        if join_match := re.match(r"(?:SortMerge|ShuffledHash)Join \[(\w+)", node):
            descendants = list(
                takewhile(lambda entry: entry[0] > depth, nodes[node_idx + 1 :])
            )
            for child_idx, (child_depth, child) in enumerate(descendants):
                if child_depth == descendants[0][0]:
                    yield join_match[1], descendants[
                        child_idx + child.startswith("Sort ")
                    ][1].split()[0]


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_texts,
        queries.line_dedup,
        queries.url_verdicts,
        queries.personal_data,
    ],
)
def test_joins_on_skew_prone_keys_allow_skew_join_optimization(
    spark, small_dir, monkeypatch, plans, without_broadcasts, job
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 1)
    plans.append(get_executed_plan(job(spark, small_dir)))
    # Spark splits a skewed partition only if both join sides read directly from a shuffle.
    inputs = [
        entry for plan in plans for entry in join_inputs(plan) if entry[0] != "id"
    ]
    assert inputs and [entry for entry in inputs if entry[1] != "Exchange"] == []


@pytest.mark.parametrize(
    "job", [queries.line_dedup, queries.url_verdicts, queries.personal_data]
)
def test_native_dataframe_jobs_use_no_python_udfs(spark, small_dir, plans, job):
    plans.append(get_executed_plan(job(spark, small_dir)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    # Keeping the full text on every exploded row makes the cost quadratic in document length.
    assert not re.search(r"Generate .*, \[[^]]*text#[^]]*\], false, \[", "".join(plans))


@pytest.mark.parametrize("job", [queries.quality_scores, queries.byte_bpe_round_trip])
def test_scoring_and_encoding_use_one_python_operator_and_no_shuffle(
    spark, small_dir, job
):
    plan = get_executed_plan(job(spark, small_dir))
    assert (
        "Exchange" not in plan and len(re.findall("EvalPython|MapInArrow", plan)) == 1
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Capture the row count of each similarity join tile, using blocks of about 100 rows."""
    sizes, original_tiles = [], linking._tiles

    def tiles_spy(*args):
        grouped = original_tiles(*args)
        sizes.extend(row["count"] for row in grouped.count().collect())
        return grouped

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 100)
    return sizes


def test_tile_size_stays_bounded_with_many_duplicates(spark, monkeypatch, tile_sizes):
    monkeypatch.setattr(linking, "CLIQUE_RADIUS", 0)
    text = generate_text(100, 1)
    rows = list(enumerate([text] * 3000 + [f"{text} {i}" for i in range(600)]))
    result_df = jaccard_join(documents(spark, rows + rows[-1:] * 1000))
    assert result_df.select("n_links", "class_id").distinct().collect() == [(3599, 0)]
    assert max(tile_sizes) < 260 and sum(tile_sizes) == 601 * 7


def test_dense_text_cluster_is_linked_without_tiles(spark, tile_sizes):
    text = generate_text(100, 1)
    texts = [text] * 3000 + [f"{text} {i}" for i in range(600)]
    result_df = jaccard_join(documents(spark, list(enumerate(texts))))
    assert result_df.select("n_links", "class_id").distinct().collect() == [(3599, 0)]
    assert tile_sizes == []


def test_dense_vector_cluster_is_linked_without_tiles(spark, tile_sizes):
    vectors = 1 + np.random.default_rng(1).normal(size=(600, 16)) * 0.02
    vectors_df = local_table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    result_df = near_duplicate_vectors(vectors_df)
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (599, 0)
    ]
    assert tile_sizes == []


def test_sparse_cluster_needs_no_tiles_when_links_are_not_counted(spark, tile_sizes):
    text = generate_text(100, 1)
    texts = [f"{text} {generate_text(15, seed)}" for seed in range(2, 600)] + [text]
    deduplicated_df = drop_near_duplicates(documents(spark, list(enumerate(texts))))
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert tile_sizes == []
