"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.store import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest and largest among its smaller neighbours, itself included if it has larger ones."""
    ends = F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), "b"))
    return (
        edges.select(F.explode(ends).alias("end"))
        .groupBy("end.node")
        .agg(F.min("end.b").alias("label"), F.max("end.b").alias("most"))
    )


def _large_star(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    return edges.join(nearest.select(F.col("node").alias("b"), "label"), "b").select("a", F.col("label").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "small-star")
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a, b) with the smallest node it can reach: (node, label), as a stored table.

    `links` is read several times, so it should be a stored table itself. Each pass is two groupings
    and joins over the links; a node with many neighbours is reduced to its minimum in every task
    before the shuffle. Passes end when every node has one smaller neighbour, or larger ones only,
    which takes about the logarithm of the longest path. Links from a node to itself or with a null
    end are ignored; a node without another link has no row.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        nearest = stored(_nearest(edges), "labels")
        if nearest.where("label <> most").isEmpty():
            return nearest.select("node", "label")
        edges = stored(_small_star(_large_star(edges, nearest)), "links")
