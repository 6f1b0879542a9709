"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    ``component`` is the smallest node reachable. Two steps alternate until
    each node has one edge, to its component: the large star ties each node's larger
    neighbours to its smallest one, the small star ties the smaller ones.
    Both keep a component connected and never add edges, and the number of
    rounds grows with the logarithm of a chain's length. A node's smallest
    neighbour is found by partial aggregation and joined back; in that join all
    neighbours of a node meet in one task, as narrow rows.

    NULL nodes take no part. A node whose only edge is to itself is its own
    component. An empty edge list gives no rows.
    """
    whole = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    current = stored(_directed(whole).distinct(), "edges")
    while not _only_stars(current):
        current = stored(_small_star(_large_star(current)), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = whole.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(stars, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end, without loops."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).unionByName(moved).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node is either a centre or has one edge, to a centre."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(2).alias("weight")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("weight")))).alias("end")).select("end.*")
    roles = ends.groupBy("node").agg(F.sum("weight").alias("upward"),
                                     F.min("weight").alias("least"))
    return roles.where("upward > 2 OR upward > 0 AND least = 0").isEmpty()
