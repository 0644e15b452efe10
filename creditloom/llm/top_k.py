"""Exact top-k search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Vectors are lists of integer term weights. The index groups them into blocks of consecutive ids and
stores, per block, each term's maximum and minimum weight and a forward index of its vectors. A
query uses those extrema to compute a score upper bound per block, visits blocks in descending bound
order, and terminates early once a bound falls below its k-th best score.

Blocks are hash-partitioned into shards. A query first searches its home shard, which contains its
own id, and uses the k-th best score there as the pruning threshold for all other shards. A shard
scores no vectors if none of its block bounds reaches that threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import from_lists, pad_rows
from creditloom.sources.storage import materialize

# Target number of indexed vectors and queries per task.
SHARD_VECTORS = 2**14
BATCH_QUERIES = 2**14

_QUERIES_PER_BATCH = 256
_MAX_SQUARED_LENGTH = 9e18
_ROUNDING_TOLERANCE = 1e-12
_NO_SCORE = -np.iinfo(np.int64).max
_BLOCK_SCHEMA = "ids array<long>, maxima array<long>, minima array<long>, item_type string, forward binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if non-finite or outside int64."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "weights",
    block_size: int = 16,
) -> DataFrame:
    """Build and materialize the index of all valid vectors (see `search`), one row per block."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            weights = pad_rows(*from_lists(batch["weights"]), width=1)
            starts = np.arange(0, len(batch), block_size)
            dtype = np.min_scalar_type(-np.abs(weights).max() - 1)
            forward_index = np.split(weights.astype(dtype), starts[1:])
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([*starts, len(batch)], batch["id"]),
                    "maxima": list(np.maximum.reduceat(weights, starts)),
                    "minima": list(np.minimum.reduceat(weights, starts)),
                    "item_type": [dtype.str] * len(starts),
                    "forward": [block.tobytes() for block in forward_index],
                }
            )

    partitioned = _filter_valid_vectors(vectors, id_col, vector_col).repartitionByRange(
        "id"
    )
    return materialize(
        _deduplicate_by_id(partitioned)
        .sortWithinPartitions("id")
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "weights",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id, rank, vec_id, score`.

    Ties are broken by the smaller id, and a query with fewer than `k` candidates returns them all.
    Rows with a null id, vector or weight, or a norm large enough to overflow a 64-bit inner product,
    are excluded from both the queries and the index. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Empty input produces no
    rows; other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    n_vectors = index.agg(F.sum(F.size("ids"))).first()[0]
    n_shards = math.ceil((n_vectors or 1) / SHARD_VECTORS)
    blocks = index.withColumn("shard", _hash_bucket(n_shards, F.col("ids")[0]))
    home_shards = blocks.select(
        F.explode("ids").alias("id"), F.col("shard").alias("home")
    )
    queries = _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col))
    queries = materialize(queries.join(home_shards, "id", "left"))
    n_batches = math.ceil((queries.count() or 1) / BATCH_QUERIES)

    def search_shard(query_table: pa.Table, block_table: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(query_table) and len(block_table):
            shard = Shard(block_table)
            for batch in query_table.combine_chunks().to_batches(_QUERIES_PER_BATCH):
                weights = pad_rows(*from_lists(batch["weights"]), shard.n_terms)[
                    :, : shard.n_terms
                ]
                min_scores = batch["floor"].fill_null(_NO_SCORE).to_numpy()
                hits.append(
                    shard.best(
                        batch["id"].to_numpy(), weights, k, skip_own_id, min_scores
                    )
                )
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    def cogroup_and_search(
        keys: list[str], query_df: DataFrame, block_df: DataFrame
    ) -> DataFrame:
        return (
            query_df.groupBy(keys)
            .cogroup(block_df.groupBy(keys))
            .applyInArrow(search_shard, _HITS_SCHEMA)
        )

    home_queries = queries.dropna(subset="home").withColumnRenamed("home", "shard")
    home_queries = home_queries.withColumn("floor", F.lit(_NO_SCORE))
    home_hits = materialize(cogroup_and_search(["shard"], home_queries, blocks))
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    fanout_queries = (
        queries.join(
            home_hits.groupBy(F.col("query_id").alias("id")).agg(kth_score),
            "id",
            "left",
        )
        .withColumn("batch", _hash_bucket(n_batches, F.col("id")))
        .withColumn("shard", _explode_buckets(n_shards))
        .filter(~F.col("shard").eqNullSafe(F.col("home")))
    )
    replicated_blocks = blocks.withColumn("batch", _explode_buckets(n_batches))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home_hits.unionByName(
            cogroup_and_search(["shard", "batch"], fanout_queries, replicated_blocks)
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class Shard:
    """An index shard loaded into NumPy arrays. `n_visits` counts blocks scored across queries."""

    def __init__(self, blocks: pa.Table) -> None:
        ids, sizes = from_lists(blocks["ids"].combine_chunks())
        self._ids = pad_rows(ids, sizes)
        self._empty = np.arange(sizes.max()) >= sizes[:, None]
        self._maxima = pad_rows(*from_lists(blocks["maxima"].combine_chunks())).astype(
            float
        )
        self._minima = pad_rows(*from_lists(blocks["minima"].combine_chunks())).astype(
            float
        )
        self._largest = max(self._maxima.max(), -self._minima.min())
        self.n_terms = self._maxima.shape[1]
        self.n_visits = 0

        dtypes = blocks["item_type"].to_pylist()
        self._forward = np.zeros(
            (*self._ids.shape, self.n_terms), np.result_type(*set(dtypes))
        )
        for block_idx, buffer in enumerate(blocks["forward"].to_pylist()):
            weights = np.frombuffer(buffer, dtypes[block_idx]).reshape(
                sizes[block_idx], -1
            )
            self._forward[block_idx, : len(weights), : weights.shape[1]] = weights

    def best(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        skip_own_id: bool,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> np.ndarray:
        """Return each query's top `k` hits in this shard as three rows: query id, vector id, score.

        `min_scores` holds each query's initial pruning threshold, a score that `k` vectors already
        reach in another shard. Hits below it are skipped.
        """
        # For a negative query weight, the upper bound comes from the term's minimum weight.
        upper_bounds = (
            weights.clip(min=0) @ self._maxima.T + weights.clip(max=0) @ self._minima.T
        )
        max_abs_scores = np.abs(weights).sum(axis=1, keepdims=True) * max(
            self._largest, 1
        )
        upper_bounds += max_abs_scores * _ROUNDING_TOLERANCE
        block_order = np.argsort(-upper_bounds, axis=1)
        weights = weights.astype(np.int32 if max_abs_scores.max() < 2**31 else np.int64)

        top_scores = np.full((len(ids), k), _NO_SCORE)
        top_ids = np.zeros((len(ids), k), np.int64)
        active = np.arange(len(ids))
        thresholds = np.full(len(ids), min_scores)
        for next_blocks in block_order.T:
            should_visit = (
                upper_bounds[active, next_blocks[active]] >= thresholds[active]
            )
            active = active[should_visit]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.n_visits += len(blocks)
            products = np.einsum("qvt,qt->qv", self._forward[blocks], weights[active])
            is_self_match = skip_own_id & (self._ids[blocks] == ids[active, None])
            scores = np.where(
                self._empty[blocks] | is_self_match,
                _NO_SCORE,
                products.astype(np.int64),
            )

            has_candidates = scores.max(axis=1) >= thresholds[active]
            rows = active[has_candidates]
            scores = np.hstack([top_scores[rows], scores[has_candidates]])
            candidate_ids = np.hstack(
                [top_ids[rows], self._ids[blocks[has_candidates]]]
            )
            top_indices = np.lexsort((candidate_ids, -scores))[:, :k]
            top_scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
            top_ids[rows] = np.take_along_axis(candidate_ids, top_indices, axis=1)
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])
        query_idx, rank_idx = np.nonzero(
            (top_scores != _NO_SCORE) & (top_scores >= thresholds[:, None])
        )
        return np.stack(
            [
                ids[query_idx],
                top_ids[query_idx, rank_idx],
                top_scores[query_idx, rank_idx],
            ]
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("weights"),
    )
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))


def _hash_bucket(n: int, key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(n))


def _explode_buckets(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("weights").alias("weights"))
