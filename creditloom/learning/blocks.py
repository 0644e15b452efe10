"""Training data cached as NumPy blocks for iterative algorithms.

Blocks are stored in RDDs because boosting makes about a thousand passes and updates per-row state
between them; planning and caching a DataFrame each time would take longer than the pass itself.
The rows are cached once. Their state is kept in a second, narrow RDD that is zipped with them.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from operator import add
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import named
from creditloom.learning.examples import TrainingSets

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_ROWS = 70_000
# Below this many row visits, task scheduling overhead outweighs the extra parallelism.
VISITS_PER_TASK = 100_000
# Maximum number of partial aggregates merged by any one task or by the driver.
FAN_IN = 32
UPDATES_PER_CHECKPOINT = 10

Block = SimpleNamespace


class Blocks:
    """Training sets stored as a cached RDD of blocks. Use as a context manager.

    Each block has `features` (`convert` applied to the feature-by-row matrix), `label`, `copies`
    (a set-by-row matrix of sample weights) and a `state` dict that `update` replaces. `with_keys`
    adds `keys`, a hash of each row's key. `visits` estimates how many times each row is processed
    per pass.
    """

    def __init__(
        self,
        sets: TrainingSets,
        visits: int,
        convert: Callable = np.asarray,
        with_keys: bool = False,
    ):
        key_cols = [F.xxhash64(named(sets.key)).alias("key")] if with_keys else []
        columns = sets.preprocessor.encoding.columns
        n_tasks = max(2, math.ceil(sum(sets.sizes) * visits / VISITS_PER_TASK))
        blocks_df = (
            sets.encoded()
            .select(*columns, "label", "copies", *key_cols)
            .coalesce(min(n_tasks, sets.rows.rdd.getNumPartitions()))
            .mapInArrow(partial(_pack_blocks, columns, convert), "block binary")
        )
        self.spark = blocks_df.sparkSession
        self._superseded: list[RDD] = []
        self._n_updates = 0
        # Pickle each aggregation function once; only its arguments change between passes.
        self._pickled = cache(
            lambda measure: cloudpickle.dumps(partial(_aggregate_partition, measure))
        )
        self._rows = persist_rdd(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))
        self._rows.checkpoint()
        self._blocks, self._states = self._rows, []
        self._depth = max(
            1, math.ceil(math.log(self._blocks.getNumPartitions(), FAN_IN))
        )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._superseded += [self._rows, *self._states]
        self._release()

    def total(
        self, measure: Callable[..., list[np.ndarray]], *arguments
    ) -> list[np.ndarray]:
        """Sum each array returned by `measure(block, *arguments)` across all blocks in one pass."""
        aggregate_fn = partial(_call_pickled, self._pickled(measure), arguments)
        partial_sums = self._blocks.mapPartitions(aggregate_fn)
        if self._depth == 1:
            totals = _sum_sparse(*partial_sums.collect())
        else:
            totals = _sum_sparse(partial_sums.treeReduce(_add, self._depth))
        self._release()
        return totals

    def update(self, update_fn: Callable[[Block], dict]) -> None:
        """Replace each block's `state`. The update is evaluated lazily during the next pass."""
        state_rdd = persist_rdd(self._blocks.map(update_fn))
        self._n_updates += 1
        # Reliable checkpoints bound the cost of recomputing state after an executor is lost.
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            state_rdd.checkpoint()
        self._superseded += self._states
        self._blocks, self._states = self._rows.zip(state_rdd).map(_with_state), [
            state_rdd
        ]

    def flat_map(
        self, map_fn: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `map_fn` to each block and return the resulting rows as a DataFrame."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized in batch.column(0):
                    yield from map_fn(pickle.loads(serialized.as_buffer()))

        serialized = self._blocks.map(lambda block: (pickle.dumps(block),))
        return self.spark.createDataFrame(serialized, "block binary").mapInArrow(
            map_batches, schema
        )

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def _pack_blocks(
    columns: list[str], convert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        weights = (
            table["copies"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T
        )
        block = Block(
            features=convert(
                np.array([table[name].to_numpy() for name in columns], np.float64)
            ),
            label=table["label"].to_numpy().astype(np.uint8),
            copies=np.ascontiguousarray(weights, np.min_scalar_type(weights.max())),
            keys=table["key"].to_numpy() if "key" in table.column_names else None,
            state={},
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield build_block(buffer)
            buffer = []
    if buffer:
        yield build_block(buffer)


def persist_rdd(
    rdd: RDD, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> RDD:
    """Persist an RDD of large elements, serializing one element per batch."""
    # With a batch size of 1 on both sides, Spark can zip cached RDDs without reserializing them.
    reserialized_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return reserialized_rdd.persist(storage_level)


def _with_state(zipped: tuple[Block, dict]) -> Block:
    block, block.state = zipped
    return block


def _call_pickled(function: bytes, *arguments):
    return pickle.loads(function)(*arguments)


def _aggregate_partition(
    measure: Callable, arguments: tuple, blocks: Iterator[Block]
) -> Iterator[tuple]:
    sums = None
    for block in blocks:
        block_sums = measure(block, *arguments)
        sums = block_sums if sums is None else list(map(add, sums, block_sums))
    if sums is not None:
        yield _to_sparse(sums)


def _to_sparse(arrays: list[np.ndarray]) -> tuple:
    """Sparse-encode arrays for network transfer, as histograms of small nodes are mostly zero."""
    values = np.concatenate(arrays, axis=None)
    nonzero_mask = values != 0
    return (
        [array.shape for array in arrays],
        np.packbits(nonzero_mask),
        values.compress(nonzero_mask),
    )


def _sum_sparse(*partial_sums: tuple) -> list[np.ndarray]:
    """Sum sparse-encoded arrays, using one dense accumulator regardless of the number of inputs."""
    shapes = partial_sums[0][0]
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    values = np.zeros(end_offsets[-1])
    for _, nonzero_mask, nonzero_values in partial_sums:
        values[np.flatnonzero(np.unpackbits(nonzero_mask).view(bool))] += nonzero_values
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(values, end_offsets), shapes)
    ]


def _add(left: tuple, right: tuple) -> tuple:
    return _to_sparse(_sum_sparse(left, right))
