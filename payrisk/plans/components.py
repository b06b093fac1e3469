"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.plans.materialize import materialize


def _are_stars(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, and that one to none."""
    roles = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                  .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"),
                                            F.lit(1).alias("down"))))
    return (roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .where("up > 1 or (up = 1 and down = 1)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Large-star and small-star steps link nodes ever more directly to the
    smallest one they reach, until all do so at once. A node's links are never
    gathered: its smallest neighbour is found by an aggregation and joined back.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a <> b").distinct(), "links")
    smallest = F.min("b").alias("m")
    while not _are_stars(links):
        # Large star: larger neighbours go to the smallest neighbour, or the node itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(smallest).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        # Small star: smaller neighbours, and the node itself, go to the smallest of them.
        least = large.groupBy("a").agg(smallest)
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(least.select("a", F.col("m").alias("b"))))
        links = materialize(small.where("a <> b").distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                                   .distinct()))
