"""Test that pruned top-k search matches brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import top_k
from creditloom.sources.tables import local_table
from tests.support import collect_tuples


def table(spark, rows):
    vectors_df = local_table(spark, rows, "vec_id long, weights array<long>")
    return vectors_df.selectExpr("*", "'own' AS id", "'own' AS shard", "'own' AS score")


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        ranked_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return sorted(hits)


def test_tiled_search_matches_brute_force_with_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 100)
    monkeypatch.setattr(top_k, "BATCH_QUERIES", 40)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (300, 4)).tolist(), -20)
    )
    vectors |= dict.fromkeys(range(400, 550), [2, 2, 2, 2])
    vectors |= {
        600: [],
        603: [0] * 4,
        606: [1, -1],
        609: [1] * 6,
        612: [2**31 - 1, -(2**30), 1, 0],
    }
    vectors |= {615: [2**31 - 2, -(2**30), 128, -128]}
    invalid_rows = [(None, [9] * 4), (700, None), (702, [1, None]), (705, [2**40] * 4)]
    vectors_df = table(
        spark, [*vectors.items(), *invalid_rows, (0, vectors[0]), (3, [9] * 4)]
    )
    result_df = top_k.search(
        top_k.build_index(vectors_df, block_size=4),
        vectors_df.filter("vec_id % 3 = 0"),
        k=5,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        vectors, [i for i in vectors if i % 3 == 0], 5
    )


def test_search_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    weights = rng.integers(-100, 100, (20, 16)).repeat(64, axis=0)
    weights += rng.integers(4, size=(1280, 16))
    index = top_k.build_index(table(spark, list(enumerate(weights.tolist())))).toArrow()
    shard = top_k.Shard(index)
    query_ids = np.arange(0, 1280, 64)
    hits = shard.best(query_ids, weights[query_ids], k=5, skip_own_id=True)
    expected = brute_force_top_k(
        dict(enumerate(weights.tolist())), query_ids.tolist(), 5
    )
    assert hits.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert shard.n_visits < 0.2 * len(index) * len(query_ids)


def test_external_score_threshold_prunes_shard_of_unrelated_clusters(spark):
    rng = np.random.default_rng(3)
    weights = 100 * np.eye(16, dtype=int).repeat(64, axis=0) + rng.integers(
        4, size=(1024, 16)
    )
    other_cluster_rows = list(enumerate(weights.tolist()))[64:]
    shard = top_k.Shard(top_k.build_index(table(spark, other_cluster_rows)).toArrow())
    query_ids = np.arange(8)
    min_scores = np.sort(weights[query_ids] @ weights[:64].T)[:, -5]
    assert (
        shard.best(query_ids, weights[query_ids], 5, False, min_scores).size
        == shard.n_visits
        == 0
    )


def test_search_supports_unindexed_queries_and_k_above_shard_size(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 8)
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-9, 9, (61, 3)).tolist())
    )
    indexed = dict(list(vectors.items())[:60])
    index = top_k.build_index(table(spark, list(indexed.items())), block_size=2)
    result_df = top_k.search(
        index, table(spark, [(i, vectors[i]) for i in (7, 60)]), k=30
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        indexed, [7], 30
    ) + brute_force_top_k(vectors, [60], 30)


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, n_vectors):
    vectors = {i: [i + 1, -i] for i in range(n_vectors)}
    vectors_df = table(spark, list(vectors.items()))
    result_df = top_k.search(top_k.build_index(vectors_df), vectors_df, k=5)
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(vectors, vectors, 5)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = local_table(spark, [(values,)], "v array<float>")
    assert df.select(top_k.quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
