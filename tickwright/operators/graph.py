"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwright.operators.sequence import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it.

    Like the next step, it expects every edge to lead from the larger to the smaller node.  The
    minimum is pre-aggregated before the shuffle and joined back, so adaptive execution can split
    the rows of a node with very many neighbours over several tasks.
    """
    ends = F.array(F.struct(F.col("node").alias("at"), F.col("near").alias("low")),
                   F.struct(F.col("near").alias("at"), F.col("near").alias("low")))
    low = edges.select(F.inline(ends)).groupBy("at").agg(F.min("low").alias("low"))
    return edges.join(low, edges["near"] == low["at"]).select("node", F.col("low").alias("near"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("node").agg(F.min("near").alias("low"))
    # The row of the smallest neighbour stands for the node itself.
    moved = F.when(F.col("near") == F.col("low"), F.col("node")).otherwise(F.col("near"))
    return (edges.join(low, "node").select(moved.alias("node"), F.col("low").alias("near"))
            .distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other edge."""
    ends = F.array(F.struct(F.col("node").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("near").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counted = (edges.select(F.inline(ends)).groupBy("at")
               .agg(F.sum("up").alias("up"), F.max("down").alias("down")))
    return counted.where("up > 0 and up + down > 1").isEmpty()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component``: the smallest node id that can be reached from the node.

    Covers the nodes that have an edge to another node; self edges and edges with a null end
    are ignored.  Large-star and small-star steps alternate until the edges form stars around
    the smallest nodes, so the number of steps grows with the logarithm of a component's size,
    not with its diameter.  Each step is written to the checkpoint folder.
    """
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.where(a != b).select(F.greatest(a, b).alias("node"),
                                                   F.least(a, b).alias("near")).distinct())
    while not _are_stars(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return links.select("node", F.col("near").alias("component")).unionByName(roots)
