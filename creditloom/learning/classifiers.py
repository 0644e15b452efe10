"""Trained classifiers and their scoring logic for DataFrames of encoded rows.

Linear models are scored with a column expression. Small ensembles are broadcast and evaluated in
Arrow batches. Larger ones are loaded from their table directly by the scoring tasks; see `tiles`.
Rows are shuffled only when a single tree is too large for a task: once, by the subtree they reach.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import named, double_array
from creditloom.learning import tiles
from creditloom.learning.trees import (
    NODE_SCHEMA,
    feature_matrix,
    predict_leaf_values,
    nodes_from_tree,
    tree_from_nodes,
    trees_from_nodes,
)
from creditloom.operators.preprocessor import Encoding
from creditloom.sources.storage import materialize
from creditloom.sources.tables import local_table

# At 24 bytes per node, this keeps the trees sent to a task under 200 MB.
MAX_BROADCAST_NODES = 8_000_000
# Collecting needs many times more memory, since nodes arrive as rows and are copied in transit.
MAX_COLLECTED_NODES = 500_000
# Small trees are evaluated in batches of up to this many nodes.
BATCH_NODES = 1_000_000
ROWS_PER_SUBTREE_TASK = 500_000


class Classifier(Protocol):
    """A trained model. Tree models have no `weights`; other models have no nodes."""

    family: str
    intercept: float
    weights: tuple[float, ...]

    def with_probability(
        self, rows: DataFrame, output: str, where: Column
    ) -> DataFrame:
        """Add the probability of label 1 for encoded rows matching `where`, and null otherwise."""

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the model's tree nodes in the storage schema."""


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression, with one weight per feature slot."""

    family: ClassVar[str] = "logistic"
    encoding: Encoding
    intercept: float
    weights: tuple[float, ...]
    objective: float | None = None

    def with_probability(
        self, rows: DataFrame, output: str, where: Column
    ) -> DataFrame:
        weights = iter(self.weights)
        margin = F.lit(float(self.intercept))
        names = self.encoding.columns
        n_numerics = self.encoding.n_numerics
        for name in names[:n_numerics]:
            margin += F.col(name) * float(next(weights))
        for name, size in zip(names[n_numerics:], self.encoding.vocabulary_sizes):
            margin += double_array([0.0, *islice(weights, size)])[F.col(name) + 1]
        return rows.withColumn(output, F.when(where, _sigmoid(margin)))

    def node_table(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, [], NODE_SCHEMA)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees small enough to broadcast. Forests average leaf values; other families sum them."""

    weights: ClassVar[tuple[float, ...]] = ()
    family: str
    encoding: Encoding
    intercept: float
    trees: list[np.ndarray]
    _broadcasts: dict[SparkContext, Broadcast] = field(
        default_factory=dict, init=False, repr=False
    )

    def with_probability(
        self, rows: DataFrame, output: str, where: Column
    ) -> DataFrame:
        leaf_sum = self.leaf_sum(rows.sparkSession, where)
        return rows.withColumn(
            output, _leaf_sum_to_probability(self, leaf_sum, len(self.trees))
        )

    def leaf_sum(self, spark: SparkSession, where: Column) -> Column:
        """Return the sum of leaf values for encoded rows matching `where`, and null otherwise."""
        trees = self._broadcast(spark)

        @F.arrow_udf("double")
        def sum_leaf_values(condition: pa.Array, *columns: pa.Array) -> pa.Array:
            selected = condition.fill_null(False).to_numpy(zero_copy_only=False)
            features = feature_matrix(columns).compress(selected, axis=1)
            sums = np.zeros(len(selected))
            if selected.any():
                sums[selected] = sum(
                    predict_leaf_values(tree, features) for tree in trees.value
                )
            return pa.array(sums, mask=~selected)

        return sum_leaf_values(where, *self.encoding.columns)

    def release(self) -> None:
        """Destroy the broadcast variables. Query plans that reference them can no longer run."""
        while self._broadcasts:
            self._broadcasts.popitem()[1].destroy()

    def node_table(self, spark: SparkSession) -> DataFrame:
        nodes = [
            nodes_from_tree(tree, i, self.encoding) for i, tree in enumerate(self.trees)
        ]
        return spark.createDataFrame(
            pa.concat_tables(nodes).combine_chunks(), NODE_SCHEMA
        )

    def staged_log_loss(self, rows: DataFrame) -> DataFrame:
        """Return the mean log-loss of labelled rows after each boosting round, from round 0."""
        trees = self._broadcast(rows.sparkSession)
        intercept = self.intercept

        def compute_losses(batches):
            for batch in batches:
                label, features = batch["label"].to_numpy(), feature_matrix(
                    batch.columns[1:]
                )
                margin, loss_sums = np.zeros(len(batch)), []
                for step in [
                    intercept,
                    *(predict_leaf_values(tree, features) for tree in trees.value),
                ]:
                    margin += step
                    loss_sums.append(np.sum(np.logaddexp(0, margin) - label * margin))
                yield pa.record_batch({"n_rows": [len(batch)], "losses": [loss_sums]})

        leaf_counts = F.lit([0, *(len(tree) // 2 + 1 for tree in self.trees)])
        return (
            rows.select("label", *self.encoding.columns)
            .mapInArrow(compute_losses, "n_rows bigint, losses array<double>")
            .select("n_rows", F.posexplode("losses").alias("round_no", "loss"))
            .groupBy("round_no")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
            )
            .withColumn("n_leaves", F.get(leaf_counts, "round_no"))
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the trees once per SparkContext, for reuse across DataFrames and batches."""
        context = spark.sparkContext
        if context not in self._broadcasts:
            self._broadcasts[context] = context.broadcast(self.trees)
        return self._broadcasts[context]


@dataclass(frozen=True, eq=False)
class StoredTrees:
    """A table-backed ensemble, since the size of a deep forest scales with its training data.

    `nodes` has the standard node columns plus `subtree_no`, which is null in the trunk (the top
    levels of a tree). Every other node belongs to a subtree that fits in one task and is identified
    by its root's node number.
    """

    weights: ClassVar[tuple[float, ...]] = ()
    family: str
    encoding: Encoding
    intercept: float
    nodes: DataFrame
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @cached_property
    def tree_sizes(self) -> dict[int, int]:
        """The node count of each tree, ordered by `tree_no`."""
        return dict(sorted(self.nodes.groupBy("tree_no").count().collect()))

    @property
    def fits_broadcast(self) -> bool:
        return sum(self.tree_sizes.values()) <= min(
            self.max_broadcast_nodes, MAX_COLLECTED_NODES
        )

    def collected(self) -> TreeEnsemble:
        """Collect the trees to the driver. Check `fits_broadcast` first."""
        return self._collect(self.nodes)

    def with_probability(
        self, rows: DataFrame, output: str, where: Column
    ) -> DataFrame:
        """Score rows eagerly, in batches of trees. Streaming queries must use `foreachBatch`."""
        total, spark = named(output), rows.sparkSession
        rows = rows.withColumn(output, F.when(where, 0.0))
        if self.fits_broadcast:
            ensemble = self.collected()
            rows = materialize(
                rows.withColumn(output, ensemble.leaf_sum(spark, total.isNotNull()))
            )
            ensemble.release()
        elif batches := list(self._batches()):
            rows = tiles.add_leaf_values(
                rows, output, self.nodes, batches, self.encoding
            )
        large_trees = [
            i for i, size in self.tree_sizes.items() if size > self.max_broadcast_nodes
        ]
        for tree_no in large_trees:
            rows = self._add_large_tree(
                rows, self.nodes.filter(F.col("tree_no") == tree_no), output
            )
        # Each large tree materializes the previous tree's result, leaving only the last one lazy.
        rows = materialize(rows) if large_trees else rows
        return rows.withColumn(
            output, _leaf_sum_to_probability(self, total, len(self.tree_sizes))
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return self.nodes

    def _collect(self, nodes: DataFrame) -> TreeEnsemble:
        trees = trees_from_nodes(nodes.drop("subtree_no").toArrow(), self.encoding)
        return TreeEnsemble(self.family, self.encoding, self.intercept, trees)

    def _batches(self) -> Iterator[list[int]]:
        """Yield batches of tree numbers to score together, skipping trees too large for a task."""
        batch, n_nodes = [], 0
        for tree_no, size in self.tree_sizes.items():
            if size > self.max_broadcast_nodes:
                continue
            if batch and n_nodes + size > min(self.max_broadcast_nodes, BATCH_NODES):
                yield batch
                batch, n_nodes = [], 0
            batch.append(tree_no)
            n_nodes += size
        if batch:
            yield batch

    def _add_large_tree(
        self, rows: DataFrame, nodes: DataFrame, output: str
    ) -> DataFrame:
        """Route rows through the trunk, shuffle by subtree and add the leaf values to `output`."""
        in_trunk = F.isnull("subtree_no")
        encoding = self.encoding
        routing_columns = {
            "slot": F.when(in_trunk, F.col("slot")),
            "leaf_value": F.col("subtree_no").cast("double"),
        }
        is_subtree_root = F.col("node_no") == F.col("subtree_no")
        trunk = self._collect(
            nodes.filter(in_trunk | is_subtree_root).withColumns(routing_columns)
        )
        subtree_no = trunk.leaf_sum(rows.sparkSession, F.lit(True)).cast("int")
        routed_rows = materialize(
            rows.withColumns(
                {"_subtree": subtree_no, "_share": F.monotonically_increasing_id()}
            )
        )
        trunk.release()

        # Salt skewed subtrees: spread their rows over buckets and replicate their nodes to each.
        n_buckets = F.ceil(F.count("*") / ROWS_PER_SUBTREE_TASK).alias("_n_shares")
        bucket_counts = routed_rows.groupBy("_subtree").agg(n_buckets).collect()

        def with_bucket_counts(df: DataFrame) -> DataFrame:
            # Small enough to broadcast: at most one row per trunk node.
            lookup = local_table(
                df.sparkSession, bucket_counts, "_subtree int, _n_shares bigint"
            )
            return df.join(F.broadcast(lookup), "_subtree")

        salted_rows = with_bucket_counts(routed_rows).withColumn(
            "_share", F.pmod(F.xxhash64("_share"), "_n_shares")
        )
        replicated_nodes = with_bucket_counts(
            nodes.withColumnRenamed("subtree_no", "_subtree")
        )
        replicated_nodes = replicated_nodes.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), F.col("_n_shares") - 1))
        )

        def score_subtree(
            key: tuple, group: pa.Table, subtree_nodes: pa.Table
        ) -> pa.Table:
            tree = tree_from_nodes(subtree_nodes, encoding, root=key[0].as_py())
            leaf_values = predict_leaf_values(
                tree, feature_matrix(group.select(encoding.columns).columns)
            )
            return group.append_column("_leaf", pa.array(leaf_values))

        return (
            salted_rows.groupBy("_subtree", "_share")
            .cogroup(replicated_nodes.groupBy("_subtree", "_share"))
            .applyInArrow(
                score_subtree, salted_rows.withColumn("_leaf", F.lit(0.0)).schema
            )
            .withColumn(output, named(output) + F.col("_leaf"))
            .select(*map(named, rows.columns))
        )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _leaf_sum_to_probability(
    model: Classifier, leaf_sum: Column, n_trees: int
) -> Column:
    return (
        leaf_sum / n_trees
        if model.family == "forest"
        else _sigmoid(leaf_sum + model.intercept)
    )
