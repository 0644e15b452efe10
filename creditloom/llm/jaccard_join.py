"""Self-join documents on the Jaccard similarity of their word n-grams, using an LSH forest.

Each tree in the forest (Bawa, Condie and Ganesan, 2005) labels a document with a MinHash signature.
A tree is stored as a sorted list of signatures: a prefix trie whose nodes are contiguous ranges of
the list. A document's first candidates are those that match its full signature. The matched prefix
is then shortened in all trees at once until the target recall is reached. Every candidate pair is
verified exactly.

The search stops when the links found meet the target recall even if every uncompared neighbour is a
match, or at the latest at the prefix length where a pair exactly at the threshold collides in some
tree with that probability. Shorter prefixes are never searched, so Spark distributes the subtrees
rooted at that depth.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from creditloom.llm.documents import sanitize_text
from creditloom.llm.linking import MAX_TABLES, Pairs, Tile, compare_pairs, link_similar

_SHINGLES_PER_BATCH = 256


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9998,
    n_trees: int = 32,
    depth: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id, n_links, class_id, kept` for each.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. There are no false positives, and exact duplicates are always linked. `class_id` is
    the smallest id in the connected component, and that document is marked `kept`. Disabling
    `count_links` omits `n_links` and needs far fewer comparisons for large near-duplicate clusters.

    The full text is lower-cased and split on whitespace. A text shorter than a shingle is treated
    as one shingle. Null and blank texts are never linked. Rows with a null id are dropped, and rows
    with the same id count once. Empty input returns no rows; other columns are ignored.
    """
    forest = LshForest(threshold, shingle_words, recall, n_trees, depth)
    links = link_similar(
        docs, F.col(id_col), sanitize_text(text_col), forest, count_links
    )
    links = links.withColumnRenamed("id", "doc_id")
    return links.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **join_options
) -> DataFrame:
    """Drop the documents that `jaccard_join` does not mark `kept`, preserving all columns."""
    duplicates = jaccard_join(
        docs, id_col=id_col, count_links=False, **join_options
    ).filter(~F.col("kept"))
    return docs.join(duplicates, docs[id_col] == duplicates["doc_id"], "left_anti")


def words_of(text: str) -> list[str]:
    return text.lower().split()


class LshForest:
    """A MinHash LSH forest that hashes documents and finds similar pairs within a tile."""

    def __init__(
        self,
        threshold: float,
        shingle_words: int,
        recall: float,
        n_trees: int,
        depth: int,
    ) -> None:
        if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= n_trees <= MAX_TABLES):
            raise ValueError(
                f"Give a threshold and recall within 0 to 1, and 1 to {MAX_TABLES} trees"
            )
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._n_trees, self._depth = n_trees, depth
        # Split the false-negative budget between the two stopping criteria.
        self._recall = math.sqrt(recall)
        valid_lengths = [
            n for n in range(1, depth + 1) if self.chance_to_meet(n) >= self._recall
        ]
        if not valid_lengths:
            raise ValueError(
                f"{n_trees} trees cannot reach recall {recall} at threshold {threshold}"
            )
        self.shortest_prefix = valid_lengths[-1]

        rng = np.random.default_rng(0)
        self._word_factors = (
            rng.integers(2**64, size=shingle_words, dtype=np.uint64) | 1
        )
        self._prefix_factors = (
            rng.integers(2**64, size=valid_lengths[-1], dtype=np.uint64) | 1
        )
        self._permutations = (
            rng.integers(2**32, size=n_trees * depth, dtype=np.uint32) | 1
        )

    def chance_to_meet(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold collides in at least one tree."""
        return 1 - (1 - self._threshold**prefix_length) ** self._n_trees

    def labels(self, words: Sequence[str]) -> np.ndarray:
        """Compute a document's MinHash signatures, one row per tree."""
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        shingles = np.correlate(hashes, self._word_factors[: len(words)])
        shingles = (shingles >> 32).astype(np.uint32)[:, None]
        minhashes = np.full_like(self._permutations, 2**32 - 1)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH] * self._permutations
            )
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return minhashes.reshape(self._n_trees, self._depth)

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's fingerprint, word count and subtree key in every tree."""
        fingerprints, word_counts, subtrees = [], [], []
        for words in map(words_of, texts.to_pylist()):
            word_counts.append(len(words))
            fingerprints.append(
                xxh3_128_digest(" ".join(words).encode()) if words else None
            )
            subtrees.append(self._subtrees(words) if words else None)
        binary = pa.binary()
        return [
            pa.array(fingerprints, binary),
            pa.array(word_counts),
            pa.array(subtrees, binary),
        ]

    def is_near(self, texts: pa.Array, centre: int, radius: float) -> np.ndarray:
        """Return a mask of texts within Jaccard distance `radius * (1 - threshold)` of `centre`."""
        shingle_sets = ShingleSets(texts.to_pylist(), self._shingle_words)
        similarity = shingle_sets.similarity(
            np.arange(len(texts)), np.full(len(texts), centre)
        )
        return 1 - similarity <= radius * (1 - self._threshold)

    def links(self, tile: Tile) -> Pairs:
        """Traverse the tile's tries bottom-up and return candidate pairs that meet the threshold."""
        texts = tile.content.to_pylist()
        shingle_sets = ShingleSets(texts, self._shingle_words)
        docs, common_prefix_lengths = self._sorted_tries(tile, texts)
        positions = np.arange(len(docs))
        is_active = np.ones(len(texts), bool)
        links = np.zeros((2, 0), np.int64)
        prev_ends = positions + 1
        for prefix_length in range(self._depth, self.shortest_prefix - 1, -1):
            node_ends = np.flatnonzero(common_prefix_lengths < prefix_length) + 1
            nodes = np.searchsorted(node_ends, positions, "right")
            visited = np.bincount(nodes, is_active[docs]) > 0
            ends = np.where(visited[nodes], node_ends[nodes], prev_ends)
            pairs = np.stack(tile.candidates(docs, prev_ends, ends))
            links = np.hstack(
                [links, pairs[:, shingle_sets.similarity(*pairs) >= self._threshold]]
            )
            prev_ends = ends

            n_found = np.bincount(links.ravel(), minlength=len(texts))
            is_active = n_found < self._recall * (n_found + tile.n_unmet())
            if not is_active.any():
                break
        return links[0], links[1]

    def _subtrees(self, words: Sequence[str]) -> bytes:
        return (
            self.labels(words)[:, : self.shortest_prefix] @ self._prefix_factors
        ).tobytes()

    def _sorted_tries(
        self, tile: Tile, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents sorted by tree and signature, with adjacent common prefix lengths."""
        docs, trees = tile.entries()
        signatures = np.stack([self.labels(words_of(text)) for text in texts])
        paths = np.column_stack([trees, signatures[docs, trees]])
        order = np.lexsort(paths.T[::-1])
        matches_next = paths[order[1:]] == paths[order[:-1]]
        return docs[order], np.append(matches_next.cumprod(axis=1).sum(axis=1) - 1, -1)


class ShingleSets:
    """Word shingles stored as one bitset per text, for exact Jaccard similarity."""

    def __init__(self, texts: Sequence[str], shingle_words: int) -> None:
        word_to_id: dict[str, int] = defaultdict(count(1).__next__)
        shingles = []
        for words in map(words_of, texts):
            word_ids = [
                *map(word_to_id.__getitem__, words),
                *[0] * (shingle_words - len(words)),
            ]
            shingles.append(
                sliding_window_view(np.array(word_ids, np.int32), shingle_words)
            )
        text_ids = np.repeat(
            np.arange(len(texts)), [len(windows) for windows in shingles]
        )
        buffers = [None, pa.py_buffer(np.concatenate(shingles).tobytes())]
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(4 * shingle_words), len(text_ids), buffers
        )
        shingle_ids = (
            shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )

        cells = np.sort(shingle_ids * len(texts) + text_ids)
        shingle_ids, text_ids = np.divmod(
            cells[np.diff(cells, prepend=-1) > 0], len(texts)
        )
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        # Only shingles shared by multiple texts can be in an intersection, so only they need a bit.
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        bit_idx = is_shared.cumsum()[shingle_ids[is_shared[shingle_ids]]]
        self._bits = np.zeros((len(texts), bit_idx.max(initial=0) // 64 + 1), np.uint64)
        cells = text_ids * self._bits.shape[1] + bit_idx // 64
        np.add.at(self._bits.ravel(), cells, 1 << (bit_idx % 64).astype(np.uint64))

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = compare_pairs(
            self._bits, left, right, lambda a, b: np.bitwise_count(a & b).sum(axis=1)
        )
        intersection = np.where(left == right, self._sizes[left], intersection)
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
