"""Exact grouped quantiles without holding a group in one task.

``percentile`` keeps a counter per distinct value of a group in one task. Here the
counted values get their positions in (group, value) order, in balanced ranges, so
a large group is spread over many tasks; a group's start and size locate the ranks
that bracket each quantile, and only those rows are picked out.

Interpolation matches Spark's ``percentile``: position (n - 1) * p between the
two nearest ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.plans.broadcast import broadcast_if_small
from payrisk.plans.ids import range_blocks
from payrisk.plans.materialize import materialize


def _needed_ranks(groups: DataFrame, keys: list[str], probs: dict[str, float],
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Per group and quantile: the two positions (from ``__start``) that bracket it."""
    wanted = [F.struct(F.lit(name).alias("q"),
                       ((F.col("__all") - 1).cast("double") * F.lit(float(p)) - F.col("__below")).alias("h"))
              for name, p in probs.items()]
    ranks = groups.select(*keys, *carry, "__start", F.explode(F.array(*wanted)).alias("__w")) \
                  .select(*keys, *carry, "__start", F.col("__w.q").alias("q"),
                          F.col("__w.h").alias("h"))
    return ranks.select(*keys, *carry, "q", "h", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), (F.col("__start") + F.floor("h")).alias("__pos")),
        F.struct(F.lit("hi").alias("side"), (F.col("__start") + F.ceil("h")).alias("__pos")),
    )).alias("__r")).select(*keys, *carry, "q", "h", "__r.side",
                            F.col("__r.__pos").cast("long").alias("__pos"))


def _interpolated(picked: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """From the picked (keys, q, h, side, __v) rows: one row per group, a column per quantile."""
    pairs = picked.groupBy(*keys, "q", "h").agg(
        F.max(F.when(F.col("side") == "lo", F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("side") == "hi", F.col("__v"))).alias("__hi"))
    lower = F.floor("h")
    frac = F.col("h") - lower
    interp = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(
        frac * F.col("__hi") + (F.lit(1.0) - frac) * F.col("__lo"))
    return (pairs.withColumn("__q", interp)
                 .groupBy(*keys).pivot("q", names).agg(F.first("__q")))


def grouped_quantiles_counted(df: DataFrame, keys: list[str], value: str | Column,
                              probs: dict[str, float], max_side_rows: int = 2_000_000,
                              part_of: DataFrame | None = None) -> DataFrame:
    """Exact grouped quantiles for values that repeat a lot (such as whole amounts).

    Equal values of a group are counted first (combined map-side), so the work
    follows the distinct (group, value) pairs rather than the rows. The pairs
    are cut into balanced ranges in (group, value) order; each pair's first
    position is its range's offset plus the counts before it in the range. A
    quantile's bracketing positions are looked up in the range that holds them
    and matched to the pair covering them, by (range, group) and a position
    test, so no group is held in one task. Null values are ignored and a group with no
    value gets no row.

    ``part_of``: for a ``df`` with only the values around the quantiles, each group's number of
    values in all (``__all``) and of those below the ones in ``df`` (``__below``).
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = (df.select(*keys, v.cast("double").alias("__v")).where(F.col("__v").isNotNull())
                 .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))
    tagged = range_blocks(counted, [*keys, "__v"], "__blk", "__seq")
    sizes = tagged.groupBy("__blk").agg(F.sum("__c").alias("__size"))
    # One row per range (a bound we choose): safe to order in one task and broadcast.
    ranges = sizes.select("__blk", "__size", F.coalesce(
        F.sum("__size").over(Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__off"))
    ranges = materialize(ranges, "quantile-ranges")
    before = Window.partitionBy("__blk").orderBy("__seq") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    placed = materialize(
        tagged.join(F.broadcast(ranges.select("__blk", "__off")), "__blk")
              .select(*keys, "__v", "__c", "__blk",
                      (F.col("__off") + F.coalesce(F.sum("__c").over(before), F.lit(0)))
                      .alias("__first")), "quantile-positions")
    groups = placed.groupBy(*keys).agg(F.min("__first").alias("__start"),
                                       F.sum("__c").alias("__n"),
                                       F.min("__blk").alias("__b0"), F.max("__blk").alias("__b1"))
    groups = groups.select("*", F.col("__n").alias("__all"), F.lit(0).alias("__below")) if part_of is None \
        else groups.join(part_of.select(*keys, "__all", "__below"), keys)
    needed = _needed_ranks(groups, keys, probs, ("__b0", "__b1"))
    # Each wanted position is tried against the ranges its group spans: at
    # most (ranges + groups) rows per quantile in all.
    located = (needed.select("*", F.explode(F.sequence("__b0", "__b1")).alias("__blk"))
                     .join(F.broadcast(ranges), "__blk")
                     .where((F.col("__pos") >= F.col("__off"))
                            & (F.col("__pos") < F.col("__off") + F.col("__size")))
                     .select(*keys, "q", "h", "side", "__pos", "__blk"))
    side = broadcast_if_small(located, max_side_rows)
    picked = (placed.join(side, [*keys, "__blk"])
                    .where((F.col("__first") <= F.col("__pos"))
                           & (F.col("__pos") < F.col("__first") + F.col("__c")))
                    .select(*keys, "q", "h", "side", "__v"))
    return _interpolated(picked, keys, list(probs))
