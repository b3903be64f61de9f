"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: every node's neighbours (larger ones, or smaller ones and itself) move to its
    smallest neighbour. The minimum is pre-aggregated and joined back, so a node with very many
    neighbours is a skewed join that Spark splits, not one large group."""
    links = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    Returns ``(node, component)`` for the nodes of ``links``; nodes without a link are absent, and
    links with a null end or between a node and itself count as none. Alternating large-star and
    small-star steps rewrite the edge table until every node points at its component's minimum, in a
    number of steps logarithmic in the component size. The edges stay on the executors.
    """
    edges = links.select(
        F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"), F.col(a).isNull().alias("x"), F.col(b).isNull().alias("y")
    ).where("a > b and not x and not y").select("a", "b").distinct()
    edges = saved(edges, "edges")

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = mark(edges)
    while before[0]:
        edges = saved(_star(_star(edges, True), False), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
