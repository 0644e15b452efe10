"""Distributed connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.sources.storage import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `id` and `component` (the smallest reachable id, or root) for every non-root node.

    `edges` has two id columns. Each edge is directed from the larger id (child) to the smaller
    (parent). In each iteration, every node links its parents to the smallest of them and shortcuts
    to its grandparent (Liu and Tarjan, 2019), halving path lengths until every component is a star.
    Adjacency lists are never collected: minima use partial aggregation, and Spark splits skewed
    joins.
    """
    edges = workspace.store(_orient_edges(edges, edges[0], edges[1]))
    while not (
        unconverged := workspace.store(_find_unconverged_nodes(edges))
    ).isEmpty():
        joined = edges.join(unconverged.toDF("child", "first_parent"), "child", "left")
        joined = joined.join(
            unconverged.toDF("parent", "grandparent"), "parent", "left"
        )
        has_smaller_parent = F.col("first_parent") < F.col("parent")
        src = F.when(has_smaller_parent, F.col("first_parent")).otherwise(
            F.col("child")
        )
        edges = workspace.store(
            _orient_edges(joined, src, F.coalesce("grandparent", "parent"))
        )
    return edges.toDF("id", "component")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    child = F.greatest(src, dst)
    parent = F.least(src, dst)
    return (
        edges.filter(child > parent)
        .select(child, parent)
        .toDF("child", "parent")
        .distinct()
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each child that has multiple parents or is a parent too, with its smallest parent."""
    parents = edges.select(F.col("parent").alias("id"), F.lit(None).alias("parent"))
    endpoints = edges.select(F.col("child").alias("id"), "parent").unionByName(parents)
    nodes = endpoints.groupBy("id").agg(
        F.min("parent").alias("parent"), F.count("*").alias("n_edges")
    )
    return nodes.filter(F.col("parent").isNotNull() & (F.col("n_edges") > 1)).drop(
        "n_edges"
    )
