"""Group sources by their quality figures: k-means over one row per source.

The table is bounded by the number of sources. Distances and means are Spark
aggregations over it; only the k group centres are held by the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import safe_div
from payrisk.plans.materialize import materialize
from payrisk.schemas import SRC

MEASURES = ["records_per_entity", "outlier_pct", "amount_missing_pct", "ontime_pct",
            "delay_stddev", "roc_auc"]
# Distances closer than this are equal: float noise must not move a source back and forth.
NEARER_BY = 1e-9


def quality_measures(overview: DataFrame, auc: DataFrame) -> DataFrame:
    """The six measures of each source in ``auc`` (source, roc_auc)."""
    usable = F.col("records_wo_outliers")
    return overview.join(auc.select(SRC, "roc_auc"), SRC).select(
        SRC,
        safe_div(usable, "entities").alias("records_per_entity"),
        (F.lit(100.0) * safe_div(F.col("records") - usable, "records")).alias("outlier_pct"),
        (F.lit(100.0) * safe_div("amount_missing", usable)).alias("amount_missing_pct"),
        (F.lit(100.0) * safe_div("ontime_count", usable)).alias("ontime_pct"),
        "delay_stddev", "roc_auc")


def _standardised(df: DataFrame, columns: list[str]) -> list[Column]:
    stats = df.agg(*[f(c).alias(f"{n}_{c}") for c in columns
                     for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    out = []
    for c in columns:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        value = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        out.append(F.coalesce(value, F.lit(0.0)))  # an unknown measure counts as average
    return out


def _distance(centre: list[float]) -> Column:
    return F.sqrt(sum((F.pow(F.col("__z")[i] - F.lit(x), 2) for i, x in enumerate(centre)),
                      F.lit(0.0)))


def _nearest(centres: list[list[float]]) -> Column:
    """Struct (distance, index) of the nearest centre; ties go to the first."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("far"), F.lit(i).alias("group"))
                                 for i, c in enumerate(centres)]))


def _farthest(points: DataFrame, distance: Column) -> tuple[float, list[float]]:
    row = points.select(distance.alias("far"), SRC, "__z").orderBy(F.desc("far"), SRC).first()
    return row["far"], list(row["__z"])


def group_rows(df: DataFrame, columns: list[str], k: int) -> DataFrame:
    """Add ``__group``: k groups in which every source is nearest to its own group's mean.

    The first centres are far-apart sources. Sources then move to the nearest
    mean until none has a nearer one; a group that runs empty restarts at the
    source farthest from its mean. Fewer than k distinct rows of measures give
    one group each.
    """
    points = materialize(df.withColumn("__z", F.array(*_standardised(df, columns))), "measures")
    first = points.orderBy(SRC).first()
    if first is None:
        return df.withColumn("__group", F.lit(None).cast("int"))
    centres = [list(first["__z"])]
    while len(centres) < k:
        far, point = _farthest(points, _nearest(centres)["far"])
        if far <= NEARER_BY:
            break
        centres.append(point)
    grouped = points.withColumn("__group", _nearest(centres)["group"])
    while True:
        grouped = materialize(grouped, "source-groups")
        means = {r["__group"]: [r[f"m{i}"] for i in range(len(columns))]
                 for r in grouped.groupBy("__group").agg(
                     *[F.avg(F.col("__z")[i]).alias(f"m{i}") for i in range(len(columns))]).collect()}
        own = F.element_at(F.array(*[_distance(means.get(i, c)) for i, c in enumerate(centres)]),
                           F.col("__group") + 1)
        empty = [i for i in range(len(centres)) if i not in means]
        if empty:
            means[empty[0]] = _farthest(grouped, own)[1]
        known = sorted(means)
        best = _nearest([means[i] for i in known])
        target = F.element_at(F.array(*[F.lit(i) for i in known]), best["group"] + 1)
        moves = best["far"] < own - F.lit(NEARER_BY)
        if grouped.where(moves).isEmpty():
            return grouped.drop("__z")
        grouped = grouped.withColumn("__group", F.when(moves, target).otherwise(F.col("__group")))


def group_sources(measures: DataFrame, k: int = 3) -> DataFrame:
    """Sources with their group, numbered from 1 by falling mean ROC AUC."""
    grouped = group_rows(measures, MEASURES, k)
    order = Window.orderBy(F.desc("__auc"), "__lowest")  # one row per group
    ranks = (grouped.groupBy("__group").agg(F.avg("roc_auc").alias("__auc"),
                                            F.min(SRC).alias("__lowest"))
             .select("__group", F.row_number().over(order).alias("group_id")))
    return grouped.join(ranks, "__group").select(SRC, "group_id", *MEASURES)
