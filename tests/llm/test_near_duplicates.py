"""Tests for similarity joins against brute-force comparison, and for connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from creditloom.llm import linking
from creditloom.llm.components import connected_components
from creditloom.llm.embedding_dedup import near_duplicate_vectors
from creditloom.llm.jaccard_join import LshForest, ShingleSets, jaccard_join
from creditloom.sources.storage import Workspace
from creditloom.sources.tables import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_tuples


def reference_connected_components(ids, edges) -> list[tuple]:
    """Return (ID, degree, minimum ID in its component, whether it is that minimum) per node."""
    components, degrees = {node: {node} for node in ids}, dict.fromkeys(ids, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return [
        (node, degrees[node], min(components[node]), node == min(components[node]))
        for node in sorted(ids)
    ]


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(texts: dict) -> list[tuple[int, int]]:
    sets = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text))
    }
    pairs = combinations(sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("count_links", [True, False])
def test_jaccard_join_matches_brute_force_across_blocks(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 25)
    base_text = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    long_text = generate_text(30_000, 3)
    texts = [
        *[apply_random_edits(base_text, 1 + seed % 3, seed) for seed in range(90)],
        *[base_text.upper()] * 60,
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[
            long_text,
            apply_random_edits(long_text, 100, 1),
            long_text[:1000] + generate_text(30_000, 4),
        ],
        *["a b c d e f g h", "a b c d e f g h i", "x y", "X  y", "x y z"],
        *[generate_text(40, seed) for seed in range(10, 40)],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(random.Random(1).sample(range(-100, 900), len(texts)), texts))
    rows = [*texts.items(), *list(texts.items())[:5], (None, base_text)]
    expected = reference_connected_components(texts, find_similar_pairs(texts))
    if not count_links:
        expected = [
            (doc_id, component_id, is_canonical)
            for doc_id, _, component_id, is_canonical in expected
        ]
    assert (
        sorted(
            collect_tuples(
                jaccard_join(documents(spark, rows), count_links=count_links)
            )
        )
        == expected
    )


def test_lsh_collision_rate_at_threshold_matches_expected_probability():
    forest = LshForest(threshold=0.8, shingle_words=5, recall=0.5, n_trees=4, depth=8)
    prefix_length = forest.shortest_prefix
    n_collisions = 0
    for seed in range(1000):
        words = [f"{seed}-{i}" for i in range(104)]
        matches = forest.labels(words[:94]) == forest.labels(words[10:])
        n_collisions += matches[:, :prefix_length].all(axis=1).any()
    assert n_collisions / 1000 == pytest.approx(
        forest.chance_to_meet(prefix_length), abs=0.04
    )


def test_higher_recall_shortens_prefixes():
    lengths = [
        LshForest(0.8, 5, recall, 32, 8).shortest_prefix
        for recall in (0.9, 0.998, 0.9998)
    ]
    assert lengths == [8, 7, 6]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(0.1, 5, 0.99, 2, 8)


def test_shingle_sets_compute_exact_jaccard_similarity():
    texts = [
        apply_random_edits(generate_text(300, 1), n_edits, n_edits)
        for n_edits in range(12)
    ]
    texts += ["a a a a a a", "a"]
    left, right = np.triu_indices(len(texts))
    sets = [shingles(text) for text in texts]
    expected = [
        len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in zip(left, right)
    ]
    assert ShingleSets(texts, 5).similarity(left, right).tolist() == expected


def embeddings(spark, rows):
    df = local_table(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.selectExpr(
        "*", "'own' AS id", "'own' AS content", "'own' AS kept"
    ).repartition(3)


def test_near_duplicate_vectors_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 25)
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    angles = np.arange(0, 3, 0.15)
    vectors = np.vstack(
        [
            centroid + rng.normal(size=(120, 16)) * 0.09,
            np.tile(centroid, (60, 1)),
            np.column_stack(
                [np.cos(angles), np.sin(angles), np.zeros((20, 14))]
            ).repeat(2, axis=0),
            rng.normal(size=(50, 16)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    vectors[:2] *= [[1e200], [1e-200]]
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))

    singletons = [
        None,
        [],
        [0.0] * 16,
        [*centroid[1:], None],
        [*centroid[1:], np.nan],
        [np.inf] * 16,
    ] * 2
    singletons = (
        [(vector, 0) for vector in singletons]
        + [(list(centroid), None)] * 2
        + [([*centroid, 0.0], 0)]
    )
    singletons = [(vec_id, *row) for vec_id, row in enumerate(singletons, 1000)]
    df = embeddings(spark, [*rows, *rows[:5], *singletons, (None, list(centroid), 0)])
    assert sorted(
        collect_tuples(near_duplicate_vectors(df, label_col="label"))
    ) == reference_connected_components(
        ids + [row[0] for row in singletons],
        [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_connected_components_converges_quickly_on_long_paths(spark):
    shuffled = random.Random(3).sample(range(1000, 1040), 40)
    edges = [
        *zip(range(128), range(1, 129)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (2000, 2000),
    ]
    stored_dfs = []

    class CountingWorkspace(Workspace):
        def store(self, df):
            stored_dfs.append(df)
            return super().store(df)

    with CountingWorkspace(spark, "test") as workspace:
        actual = dict(
            collect_tuples(
                connected_components(
                    local_table(spark, edges, "a long, b long"), workspace
                )
            )
        )
    assert actual == dict.fromkeys(range(1, 129), 0) | dict.fromkeys(
        range(1001, 1040), 1000
    )
    assert len(stored_dfs) <= 2 * 10
