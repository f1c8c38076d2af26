"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
The edge count never grows, and no step collects all neighbours of a node in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.operators.skew import find_hot_keys, salted_join
from starmere.storage.scratch import ScratchDirectory


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per `node` with an edge to another node. `component` is the smallest node in its component."""
    parent_edges = (
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("child"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    previous_scratch = None
    while True:
        scratch = ScratchDirectory(edges.sparkSession)
        parent_edges, metrics = scratch.keep_measured(parent_edges)
        if previous_scratch:
            previous_scratch.remove()
        if _is_star_forest(parent_edges):
            break
        parent_edges = _contract_edges(parent_edges, metrics["rows"])
        previous_scratch = scratch

    members = parent_edges.select(
        F.col("child").alias("node"), F.col("parent").alias("component")
    )
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _contract_edges(edges: DataFrame, row_count: int) -> DataFrame:
    """Point each edge at its smallest grandparent, then connect each node and its parents to its smallest parent."""
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    redirected = salted_join(
        edges, grandparents, ["parent"], "left", row_count=row_count
    ).select("child", F.coalesce("grandparent", "parent").alias("parent"))
    min_parents = redirected.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        find_hot_keys(edges, ["child"], row_count)
        .join(redirected, min_parents)
        .select(new_child.alias("child"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has no parent, or has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("as_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("as_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()
