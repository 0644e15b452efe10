"""Distributed scoring for a forest that is too large to collect to the driver.

Executors assemble the stored nodes into batches of trees and pack the rows into blocks. Each task
scores one (tree batch, row block) pair at a time, so no process holds more than one pair in memory.
The pairs come from `RDD.cartesian`, because a DataFrame cross join buffers one side in each task.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.values import named
from creditloom.learning.blocks import persist_rdd
from creditloom.learning.trees import (
    feature_matrix,
    predict_leaf_values,
    tree_from_nodes,
)
from creditloom.operators.preprocessor import Encoding
from creditloom.session import run_concurrently
from creditloom.sources.storage import materialize

BLOCK_ROWS = 500_000
# Maximum partial sums per row. They are added in order, so scores do not depend on partitioning.
FOREST_PARTS = 24

_SCORING_BATCH_ROWS = 16_000


def add_leaf_values(
    rows: DataFrame,
    output: str,
    nodes: DataFrame,
    batches: Sequence[Sequence[int]],
    encoding: Encoding,
) -> DataFrame:
    """Add each encoded row's leaf values, summed over the trees in `batches`, to `output`.

    Rows whose `output` is null are not scored.
    """
    indexed_df = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    features_df = indexed_df.filter(named(output).isNotNull()).select(
        "_row", *encoding.columns
    )
    n_blocks = max(2, math.ceil(features_df.count() / BLOCK_ROWS))
    # Sort so that a lost block is recomputed with the same row order.
    partitioned_df = features_df.repartition(n_blocks, "_row").sortWithinPartitions(
        "_row"
    )
    packed_df = partitioned_df.mapInArrow(_pack_block, "rows binary")
    blocks = persist_rdd(packed_df.rdd.map(itemgetter(0)), StorageLevel.DISK_ONLY)
    trees = persist_rdd(
        _build_tree_batches(nodes, batches, encoding), StorageLevel.DISK_ONLY
    )
    try:
        run_concurrently(rows.sparkSession, blocks.count, trees.count)
        subtotals = trees.cartesian(blocks).mapPartitions(_score_blocks)
        totals = subtotals.groupByKey(n_blocks).values().map(_total)
        leaf_sums_df = materialize(
            rows.sparkSession.createDataFrame(totals, "sums binary").mapInArrow(
                _unpack_blocks, "_row bigint, _leaves double"
            )
        )
    finally:
        blocks.unpersist()
        trees.unpersist()
    return (
        indexed_df.join(leaf_sums_df.hint("merge"), "_row", "left")
        .withColumn(output, named(output) + F.col("_leaves"))
        .select(*map(named, rows.columns))
    )


def _build_tree_batches(
    nodes: DataFrame, batches: Sequence[Sequence[int]], encoding: Encoding
) -> RDD:
    """Build an RDD of (batch number, trees) pairs.

    Nodes are shuffled as serialised chunks, one per tree and input record batch.
    """
    batch_by_tree = {
        tree_no: batch_no for batch_no, batch in enumerate(batches) for tree_no in batch
    }

    def pack_nodes(node_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in node_batches:
            for tree_no in batch_by_tree.keys() & batch["tree_no"].unique().to_pylist():
                packed = _to_bytes(
                    pa.table(batch.filter(pc.equal(batch["tree_no"], tree_no)))
                )
                yield pa.record_batch(
                    {
                        "batch": [batch_by_tree[tree_no]],
                        "tree_no": [tree_no],
                        "nodes": [packed],
                    }
                )

    def unpack_tree(chunks: Iterable[Row]) -> np.ndarray:
        table = pa.concat_tables([_from_bytes(chunk.nodes) for chunk in chunks])
        return tree_from_nodes(
            table.append_column("gain", pa.nulls(len(table), "double")), encoding
        )

    def assemble_batches(chunks: Iterator[Row]) -> Iterator[tuple]:
        for batch_no, batch in groupby(chunks, itemgetter("batch")):
            yield batch_no, [
                unpack_tree(group) for _, group in groupby(batch, itemgetter("tree_no"))
            ]

    return (
        nodes.drop("gain", "subtree_no")
        .mapInArrow(pack_nodes, "batch bigint, tree_no bigint, nodes binary")
        .repartitionById(min(len(batches), FOREST_PARTS), F.col("batch").cast("int"))
        .sortWithinPartitions("batch", "tree_no")
        .rdd.mapPartitions(assemble_batches)
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield pa.record_batch({"rows": [_to_bytes(pa.Table.from_batches(batch_list))]})


def _score_blocks(pairs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield this task's (first batch number, leaf value sums, row IDs), keyed by block.

    Row IDs are included only when the first batch number is 0.
    """
    subtotals = {}
    for (batch_no, trees), packed in pairs:
        block, sums = _from_bytes(packed), []
        for row_batch in block.drop_columns("_row").to_batches(_SCORING_BATCH_ROWS):
            features = feature_matrix(row_batch.columns)
            sums.append(sum(predict_leaf_values(tree, features) for tree in trees))
        row_ids = block["_row"].to_numpy()
        initial = batch_no, np.zeros(len(row_ids)), None if batch_no else row_ids
        _, subtotal, _ = subtotals.setdefault(int(row_ids[0]), initial)
        subtotal += np.concatenate(sums)
    yield from subtotals.items()


def _total(subtotals: Iterable[tuple]) -> tuple[bytes]:
    _, sums, row_ids = zip(*sorted(subtotals, key=itemgetter(0)))
    return (_to_bytes(pa.table({"_row": row_ids[0], "_leaves": sum(sums)})),)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            yield from _from_bytes(packed.as_buffer()).to_batches()


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _from_bytes(packed: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()
