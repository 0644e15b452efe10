"""The distributed part of a similarity self-join using locality-sensitive hashing (LSH).

1. Items are sketched into one bucket key per hash table, and exact duplicates are removed.
2. A bucket with several items is assigned to the neighbourhood of its smallest id, and mostly
   overlapping neighbourhoods are merged. Similar items collide in many tables, but are shuffled
   about once.
3. The members of a large neighbourhood are compared with its most central one. Those within half
   the distance threshold form a clique: by the triangle inequality, all their pairs are links.
4. The other members are split into blocks. Two blocks, or one of them and a block of the clique,
   form a tile of bounded size.
5. A candidate pair is verified in just one tile, in the neighbourhood of its first shared bucket.
6. Tiles return link counts and a spanning forest, never pairs. Connected components then give the
   clusters.

No bucket is capped or dropped. A clique takes time linear in its size. Counting the links among
near duplicates that are too far apart for a clique takes quadratic time, distributed across tiles.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import from_binary, slice_by_size, expand_spans
from creditloom.llm.components import connected_components
from creditloom.llm.documents import map_arrow_columns
from creditloom.sources.storage import Workspace, materialize
from creditloom.sources.tables import local_table

MAX_TABLES = 63
BLOCK_ITEMS = 512
BLOCK_WEIGHT = 2**20
# A fraction of the distance threshold. Just under half, so rounding cannot create a false link.
CLIQUE_RADIUS = 0.499999

_SKETCH_SCHEMA = "fingerprint binary, weight long, keys binary"
_LINKS_SCHEMA = "id long, root long, n_links long"
_CELLS_PER_BATCH = 2**19

Pairs = tuple[np.ndarray, np.ndarray]


class Tile:
    """The items of one or two blocks of a neighbourhood, indexed in id order."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
        rows = rows.take(first_indices)
        self.content = rows["content"].combine_chunks()
        self.copies = rows["copies"].to_numpy()
        self.keys = from_binary(rows["keys"].combine_chunks(), np.int64)[0].reshape(
            len(rows), -1
        )
        self._here = (
            rows["tables"].to_numpy()[:, None] >> np.arange(self.keys.shape[1]) & 1 == 1
        )

        cliques = rows["clique"].to_numpy()
        self._open = (self.ids[:, None] < self.ids) & (cliques[:, None] != cliques)
        if rows["low_block"][0] != rows["high_block"][0]:
            blocks = rows["block"].to_numpy()
            self._open &= blocks[:, None] != blocks

    def entries(self) -> Pairs:
        """Return the item and hash table indices of each bucket entry in this neighbourhood."""
        return np.nonzero(self._here)

    def n_unmet(self) -> np.ndarray:
        """Count, for each item, the other items that `candidates` could still pair it with."""
        return self._open.sum(axis=0) + self._open.sum(axis=1)

    def candidates(
        self, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Pairs:
        """Pair each `items[p]` with `items[starts[p]:ends[p]]`.

        Excludes pairs that were already returned, are in one clique or belong to another tile.
        """
        paired = np.zeros_like(self._open)
        lengths = ends - starts
        for batch in slice_by_size(lengths, _CELLS_PER_BATCH):
            partners = items[expand_spans(starts[batch], lengths[batch])]
            paired[np.repeat(items[batch], lengths[batch]), partners] = True
        left, right = np.nonzero((paired | paired.T) & self._open)
        self._open[left, right] = False
        first_tables = compare_pairs(
            self.keys, left, right, lambda a, b: (a == b).argmax(axis=1)
        )
        in_tile = self._here[left, first_tables]
        return left[in_tile], right[in_tile]

    def summary(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Return each linked item's link count and the smallest id reachable within this tile."""
        n_links = np.zeros(len(self.ids), np.int64)
        np.add.at(n_links, left, self.copies[right])
        np.add.at(n_links, right, self.copies[left])
        root = np.arange(len(self.ids))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            unmerged = root[left] != root[right]
            left = root[left[unmerged]]
            right = root[right[unmerged]]
        linked = n_links > 0
        columns = [self.ids[linked], self.ids[root[linked]], n_links[linked]]
        return pa.table(columns, ["id", "root", "n_links"])


class LshScheme(Protocol):
    """The content-specific operations of the join. The distance must be a metric."""

    def sketch(self, content: pa.Array) -> Sequence[pa.Array]:
        """Return each item's fingerprint, memory weight, and eight-byte bucket key per table.

        Only exact duplicates share a fingerprint. An item with a null fingerprint is never linked.
        """

    def is_near(self, content: pa.Array, centre: int, radius: float) -> np.ndarray:
        """Flag the items within `radius` times the distance threshold of the item at `centre`."""

    def links(self, tile: Tile) -> Pairs:
        """Return the linked pairs among a tile's candidates."""


def compare_pairs(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute `compare(matrix[left], matrix[right])` in batches of a bounded number of cells."""
    batch_size = max(1, _CELLS_PER_BATCH // matrix.shape[1])
    batches = [
        slice(start, start + batch_size)
        for start in range(0, max(len(left), 1), batch_size)
    ]
    return np.concatenate(
        [compare(matrix[left[batch]], matrix[right[batch]]) for batch in batches]
    )


def link_similar(
    rows: DataFrame,
    item_id: Column,
    content: Column,
    scheme: LshScheme,
    count_links: bool = True,
) -> DataFrame:
    """Return `id`, `n_links` and `class_id` (the smallest reachable id) for each distinct id.

    Rows with a null id are dropped. For duplicate ids, the content with the smallest hash is used.
    If `count_links` is false, `n_links` is omitted. The clusters are the same but cheaper to find:
    two items linked to the same centre share a cluster and need not be compared.
    """
    items = rows.select(item_id.cast("long").alias("id"), content.alias("content"))
    items = items.filter(F.col("id").isNotNull()).withColumn(
        "version", F.xxhash64("content")
    )
    radius = CLIQUE_RADIUS if count_links else 2 * CLIQUE_RADIUS

    def link_tile(members: pa.Table) -> pa.Table:
        tile = Tile(members)
        return tile.summary(*scheme.links(tile))

    with Workspace(rows.sparkSession, "links") as work:
        sketches = map_arrow_columns(
            items, ["id", "version"], ["content"], scheme.sketch, _SKETCH_SCHEMA
        )
        sketches = work.store(_deduplicate_by_key(sketches, "id"))
        # Deduplicate to avoid skew: all duplicates of a row would hash to the same block.
        if not sketches.filter(F.col("copies") > 1).isEmpty():
            items = items.dropDuplicates(["id", "version"])
        linkable = sketches.drop("copies").dropna(subset="fingerprint")
        unique_sketches = work.store(_deduplicate_by_key(linkable, "fingerprint"))

        members = _assign_neighbourhoods(unique_sketches, work)
        cliques = _find_cliques(members, items, scheme, radius, work)
        verified = work.store(
            _tiles(members, cliques, items, work).applyInArrow(link_tile, _LINKS_SCHEMA)
        )
        clusters = work.store(
            _assign_clusters(unique_sketches, verified.unionByName(cliques), work)
        )
        n_links = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        class_id = F.coalesce("class_id", "id").alias("class_id")
        clustered = sketches.join(clusters, "fingerprint", "left")
        return materialize(clustered.select("id", *n_links, class_id))


def _deduplicate_by_key(sketches: DataFrame, key: str) -> DataFrame:
    values = F.struct(*[name for name in sketches.columns if name != key])
    deduplicated = sketches.groupBy(key).agg(
        F.min(values).alias("first"), F.count("*").alias("copies")
    )
    return deduplicated.select(key, "first.*", "copies")


def _assign_neighbourhoods(unique_sketches: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per item and neighbourhood (`home`).

    `tables` is a bitmask of the hash tables whose buckets assign the item to that neighbourhood.
    `collisions` sums the sizes of those buckets, and is highest for the most central members.
    """
    tables = F.sequence(F.lit(0), (F.length("keys") / 8).cast("int") - 1)
    entries = unique_sketches.select("id", "keys", F.explode(tables).alias("table"))
    key = F.substring("keys", 8 * F.col("table") + 1, F.lit(8))
    entries = entries.select("id", "table", F.xxhash64("table", key).alias("bucket"))

    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("home"), F.count("*").alias("size")
    )
    shared_buckets = work.store(buckets.filter(F.col("size") > 1))
    table_bits = F.bit_or(F.expr("shiftleft(1L, table)")).alias("tables")
    members = entries.join(shared_buckets, "bucket").groupBy("id", "home")
    members = members.agg(table_bits, F.sum("size").alias("collisions"))
    return work.store(
        _merge_neighbourhoods(work.store(members), work).join(
            unique_sketches.drop("fingerprint"), "id"
        )
    )


def _merge_neighbourhoods(members: DataFrame, work: Workspace) -> DataFrame:
    """Merge each neighbourhood into the one that is the minimum `home` of over half its members."""
    min_home = F.min("home").over(Window.partitionBy("id")).alias("target")
    overlaps = members.select("home", min_home).groupBy("home", "target").count()
    majority = F.when(2 * F.max("count") > F.sum("count"), F.max_by("target", "count"))
    merges = overlaps.groupBy("home").agg(majority.alias("target"))
    return (
        members.join(
            work.store(merges.filter(F.col("target") < F.col("home"))), "home", "left"
        )
        .groupBy("id", F.coalesce("target", "home").alias("home"))
        .agg(
            F.bit_or("tables").alias("tables"), F.sum("collisions").alias("collisions")
        )
    )


def _find_cliques(
    members: DataFrame,
    items: DataFrame,
    scheme: LshScheme,
    radius: float,
    work: Workspace,
) -> DataFrame:
    """Return the items within `radius` of a large neighbourhood's centre, as `id, root, n_links`.

    An item is compared only in the neighbourhood where it collides most, so cliques are disjoint.
    Aggregates are materialized before being joined back, or Spark could not split a skewed group.
    """
    sizes = members.groupBy("home").agg(
        _n_blocks(F.count("*"), F.sum("weight")).alias("n_blocks")
    )
    multi_block = work.store(sizes.filter(F.col("n_blocks") > 1))
    if multi_block.isEmpty():
        return local_table(members.sparkSession, [], _LINKS_SCHEMA)
    best_home = F.max(F.struct("collisions", "home", "n_blocks")).alias("fullest")
    candidates = (
        members.join(multi_block, "home")
        .groupBy("id", "version", "copies")
        .agg(best_home)
    )
    candidates = work.store(candidates.select("id", "version", "copies", "fullest.*"))
    centres = candidates.groupBy("home").agg(
        F.max_by("id", F.struct("collisions", "id")).alias("root")
    )

    def filter_near_centre(block: pa.Table) -> pa.Table:
        centre = block["id"].index(block["root"][0]).as_py()
        is_near = scheme.is_near(block["content"].combine_chunks(), centre, radius)
        return block.select(["id", "root", "copies"]).filter(is_near)

    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("n_blocks")))
    blocks = F.when(F.col("id") == F.col("root"), all_blocks).otherwise(assigned_block)
    clique_members = work.store(
        work.store(candidates.join(work.store(centres), "home"))
        .join(items, ["id", "version"])
        .select("id", "root", "copies", "content", F.explode(blocks).alias("block"))
        .groupBy("root", "block")
        .applyInArrow(filter_near_centre, "id long, root long, copies long")
        .distinct()
    )
    totals = work.store(
        clique_members.groupBy("root").agg(F.sum("copies").alias("total"))
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return work.store(
        clique_members.join(totals, "root")
        .select("id", "root", n_links)
        .filter("n_links > 0")
    )


def _tiles(
    members: DataFrame, cliques: DataFrame, items: DataFrame, work: Workspace
) -> GroupedData:
    """Join members to their content and group by tile. Core blocks are never paired together."""
    members = members.join(cliques.select("id", "root"), "id", "left")
    layouts = _plan_block_layouts(members).filter(
        (F.col("n_outer") > 1) | (F.col("n_core") > 0)
    )
    n_outer = F.coalesce("n_outer", F.lit(1))
    n_core = F.zeroifnull("n_core")
    in_core = F.col("root") == F.col("core")
    block = F.when(in_core, n_outer + _assign_block(n_core)).otherwise(
        _assign_block(n_outer)
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        members.join(work.store(layouts), "home", "left")
        .filter(n_outer > 0)
        .withColumns(
            {
                "block": block,
                "n_partners": n_partners,
                "clique": F.coalesce("root", "id"),
            }
        )
        .join(items, ["id", "version"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .select(
            *("home", "id", "content", "copies", "keys", "tables", "block", "clique"),
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        )
        .groupBy("home", "low_block", "high_block")
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Find each neighbourhood's largest clique (`core`) and its core and non-core block counts."""
    groups = members.groupBy("home", "root")
    groups = groups.agg(F.count("*").alias("size"), F.sum("weight").alias("weight"))
    core = F.max(F.when(F.isnotnull("root"), F.struct("size", "weight", "root")))
    size = F.zeroifnull(core["size"])
    weight = F.zeroifnull(core["weight"])
    return groups.groupBy("home").agg(
        core["root"].alias("core"),
        _n_blocks(size, weight).alias("n_core"),
        _n_blocks(F.sum("size") - size, F.sum("weight") - weight).alias("n_outer"),
    )


def _n_blocks(size: Column, weight: Column) -> Column:
    return F.least(F.ceil(F.greatest(size / BLOCK_ITEMS, weight / BLOCK_WEIGHT)), size)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _assign_clusters(
    unique_sketches: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """Return `n_links` and `class_id` for each fingerprint that has duplicates or links."""
    components = connected_components(links.select("id", "root"), work)
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return (
        unique_sketches.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("component", "id").alias("class_id"),
        )
        .filter(F.col("n_links") > 0)
    )
