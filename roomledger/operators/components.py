"""Connected components of a graph given as pairs, by alternating large-star and small-star.

Both steps are joins and grouped minima, so no task ever holds a component, and
a node with very many neighbours is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.intermediate import materialize_at, remove_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = edges.select("child", "parent").union(edges.select("parent", "child")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("child"), F.col("low").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("child").agg(F.min("parent").alias("low"))
    moved = edges.join(lowest, "child").where("parent > low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    return moved.union(lowest.select("child", F.col("low").alias("parent"))).distinct()


def _is_finished(edges: DataFrame) -> bool:
    """Whether every node below another one hangs on that one only, and has none below itself."""
    ends = edges.selectExpr("child as node", "1 as above", "0 as below").union(edges.selectExpr("parent", "0", "1"))
    return ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above + below > 1").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) for every linked node; component is its smallest reachable node.

    Self-links and repeated links are ignored, as are links with a null end.
    Nodes without a link do not appear.
    """
    edges = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("child"), F.least(left, right).alias("parent"))
        .distinct()
    )
    edges, folder = materialize_at(edges, "links")
    while not _is_finished(edges):
        new_edges, new_folder = materialize_at(_small_star(_large_star(edges)), "links")
        remove_folder(edges.sparkSession, folder)
        edges, folder = new_edges, new_folder
    roots = edges.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(roots)
