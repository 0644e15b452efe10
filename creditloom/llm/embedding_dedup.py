"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Two vectors at angle t lie on the same side of a random hyperplane with probability 1 - t / pi. Each
hash table buckets vectors by their signs against several hyperplanes, and the number of tables is
chosen to meet the target recall. Vectors that share a bucket are linked if their exact cosine
similarity meets the threshold.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from creditloom.llm.arrays import from_lists, pad_rows
from creditloom.llm.linking import MAX_TABLES, Pairs, Tile, compare_pairs, link_similar


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    n_bits: int = 24,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id, n_links, component_id, kept` for each.

    A link requires a cosine similarity of at least `threshold` in double precision, equal
    dimensions and, if `label_col` is set, equal labels. A pair exactly at the threshold is found
    with probability `recall`; exact duplicates are always found. `component_id` is the smallest id
    in the connected component, and that vector is marked `kept`. Each additional bit in `n_bits`
    roughly halves the random collisions in a table.

    Vectors that are null, empty or zero, contain a null or non-finite element or have a null label
    are never linked. Rows with a null id are dropped, and rows with the same id count once. Empty
    input returns no rows; other columns are ignored.
    """
    tables = SimHashTables(threshold, recall, n_bits)
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    content = F.struct(label.alias("label"), F.col(vector_col).alias("vector"))
    links = link_similar(vectors, F.col(id_col), content, tables)
    links = links.toDF("vec_id", "n_links", "component_id")
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


class SimHashTables:
    """SimHash LSH tables, with exact verification of candidate pairs within a tile."""

    def __init__(self, threshold: float, recall: float, n_bits: int) -> None:
        if not (0 < threshold < 1 and 0 < recall < 1 and 1 <= n_bits <= 64):
            raise ValueError(
                "Give a threshold and recall between 0 and 1, and 1 to 64 bits"
            )
        self._threshold, self._n_bits = threshold, n_bits
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
        self.n_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if self.n_tables > MAX_TABLES:
            raise ValueError(
                f"Recall {recall} needs over {MAX_TABLES} tables; use fewer bits"
            )

    def sketch(self, content: pa.StructArray) -> list[pa.Array]:
        """Return each vector's fingerprint, dimension and bucket key in every table."""
        labels = content.field("label").to_pylist()
        lists = content.field("vector")
        dimensions = from_lists(lists)[1].astype(np.int64)
        fingerprints = [None] * len(content)
        bucket_keys = [None] * len(content)
        for dimension in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == dimension)
            vectors = _to_matrix(lists.take(rows))
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            rows = rows[is_valid]
            vectors = _rescale_rows(vectors[is_valid])
            for row, vector, signatures in zip(rows, vectors, self._signs(vectors)):
                if labels[row] is not None:
                    group_hash = xxh3_128_digest(f"{dimension} {labels[row]}".encode())
                    fingerprints[row] = xxh3_128_digest(group_hash + vector.tobytes())
                    bucket_keys[row] = (
                        signatures ^ xxh3_64_intdigest(group_hash)
                    ).tobytes()
        binary = pa.binary()
        return [
            pa.array(fingerprints, binary),
            pa.array(dimensions),
            pa.array(bucket_keys, binary),
        ]

    def is_near(
        self, content: pa.StructArray, centre: int, radius: float
    ) -> np.ndarray:
        """Return a mask of vectors within `radius` times the threshold angle of row `centre`."""
        cosines = _cosine_similarities(
            content, np.arange(len(content)), np.full(len(content), centre)
        )
        return cosines >= math.cos(radius * math.acos(self._threshold))

    def links(self, tile: Tile) -> Pairs:
        """Return the pairs in the tile that share a bucket and meet the cosine threshold."""
        items, tables = tile.entries()
        _, key_indices = np.unique(tile.keys[items, tables], return_inverse=True)
        buckets = key_indices * self.n_tables + tables
        order = np.argsort(buckets)
        bucket_ends = np.searchsorted(buckets[order], buckets[order], "right")
        left, right = tile.candidates(
            items[order], np.arange(1, len(items) + 1), bucket_ends
        )
        is_match = _cosine_similarities(tile.content, left, right) >= self._threshold
        return left[is_match], right[is_match]

    def _signs(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a signature per vector and table, with one sign bit per hyperplane."""
        shape = self.n_tables, vectors.shape[1], self._n_bits
        normals = np.random.default_rng(0).standard_normal(shape)
        bit_weights = 1 << np.arange(self._n_bits, dtype=np.uint64)
        return np.column_stack(
            [(vectors @ planes > 0) @ bit_weights for planes in normals]
        )


def _cosine_similarities(
    content: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's cosine similarity, or -1 if its labels or dimensions differ."""
    lists = content.field("vector")
    vectors = _rescale_rows(_to_matrix(lists))
    dimensions = from_lists(lists)[1]
    labels = content.field("label").dictionary_encode().indices.to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    cosines = compare_pairs(vectors, left, right, np.vecdot) / (
        norms[left] * norms[right]
    )
    is_comparable = (labels[left] == labels[right]) & (
        dimensions[left] == dimensions[right]
    )
    return np.where(is_comparable, cosines, -1)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values, dimensions = from_lists(lists)
    return pad_rows(values.astype(float), dimensions, width=1)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring, leaving cosines unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
