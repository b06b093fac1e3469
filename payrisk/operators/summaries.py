"""Tables that answer many questions at once: subtotals, stored summaries, compared deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.plans.broadcast import broadcast_if_small
from payrisk.schemas import ENT, PAYMENTS_RAW, SRC

SUBTOTAL_COLUMNS = ["industry", SRC, "year", "bills", "entities", "entities_with_later_debt",
                    "later_debt_pct", "delay_mean", "late_pct"]
PERIOD_COLUMNS = [SRC, "first_month", "last_month", "bills", "payers", "delay_median", "delay_p90"]

#: Registers of a distinct-payer sketch, as a power of two: 16 KB at most, with a standard error of 0.8 %.
SKETCH_SIZE = 14


def industry_name(column: str = "industry") -> Column:
    """An industry's name without case and outer blanks."""
    return F.upper(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def industry_subtotals(usable: DataFrame, industries: DataFrame) -> DataFrame:
    """Delays and later debts of each source, each industry and the whole, per year and over all years.

    ``usable`` has the usable bills with their debt situation, ``industries`` the
    industry of each source. Bills are combined per payer before any subtotal, and
    each payer is counted once per group by a second aggregation, so no group's payers
    are held in one place.
    """
    per_payer = (usable.groupBy(SRC, F.year("due_date").alias("year"), ENT)
                 .agg(F.count(F.lit(1)).alias("bills"), F.sum("delay_days").alias("delay"),
                      F.count_if(F.col("delay_days") > 0).alias("late"),
                      F.max(F.col("later_debts_count").isNotNull()).alias("later"))
                 .join(broadcast_if_small(industries, 100_000), SRC))
    groups = [["industry", SRC], ["industry"], []]
    sets = [[F.col(c) for c in [*group, *year, ENT]] for group in groups for year in (["year"], [])]
    once = per_payer.groupingSets(sets, "industry", SRC, "year", ENT).agg(
        F.grouping_id().alias("level"), F.sum("bills").alias("bills"), F.sum("delay").alias("delay"),
        F.sum("late").alias("late"), F.max("later").alias("later"))
    total = once.groupBy("level", "industry", SRC, "year").agg(
        F.sum("bills").alias("bills"), F.count(F.lit(1)).alias("entities"),
        F.count_if("later").alias("entities_with_later_debt"), F.sum("delay").alias("delay"),
        F.sum("late").alias("late"))
    return (total.withColumn("later_debt_pct", 100 * F.col("entities_with_later_debt") / F.col("entities"))
                 .withColumn("delay_mean", F.col("delay") / F.col("bills"))
                 .withColumn("late_pct", 100 * F.col("late") / F.col("bills")).select(SUBTOTAL_COLUMNS))


def month_summaries(usable: DataFrame) -> DataFrame:
    """One summary per source and month: bills, a sketch of the payers, and bills per delay.

    Usable delays are whole days within fixed limits, so their counts are exact and
    yet as small as a sketch.
    """
    month = F.trunc("due_date", "month").cast("date").alias("month")
    rows = usable.select(SRC, month, ENT, "delay_days")
    payers = rows.groupBy(SRC, "month").agg(F.count(F.lit(1)).alias("bills"),
                                            F.hll_sketch_agg(ENT, SKETCH_SIZE).alias("payers"))
    delays = (rows.groupBy(SRC, "month", "delay_days").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy(SRC, "month").agg(F.map_from_entries(F.collect_list(
                      F.struct("delay_days", "n"))).alias("delays")))
    return payers.join(delays, [SRC, "month"])


def calendar_years(summaries: DataFrame) -> DataFrame:
    """Every calendar year with a summary, as first_month and last_month."""
    first = F.trunc("month", "year").cast("date")
    return summaries.select(first.alias("first_month")).distinct().withColumn(
        "last_month", F.add_months("first_month", 11))


def summarise_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Bills, payers and typical delays per source in each period of whole months.

    Only ``month_summaries`` are read. A payer counts once however many months it
    appears in (estimated); the median and the 90th percentile are delays that occur.
    """
    span = ["first_month", "last_month"]
    months = periods.select(*span).distinct().withColumn(
        "month", F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))))
    parts = summaries.join(months, "month")
    counts = parts.groupBy(SRC, *span).agg(
        F.sum("bills").alias("bills"), F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"))
    delays = (parts.select(SRC, *span, F.explode("delays").alias("delay", "n"))
                   .groupBy(SRC, *span, "delay").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy(SRC, *span)
    reached = (F.sum("n").over(whole.orderBy("delay")) / F.sum("n").over(whole)).alias("reached")
    at = lambda share: F.min(F.when(F.col("reached") >= share, F.col("delay")))
    typical = delays.select(SRC, *span, "delay", reached).groupBy(SRC, *span).agg(
        at(0.5).alias("delay_median"), at(0.9).alias("delay_p90"))
    return counts.join(typical, [SRC, *span]).select(PERIOD_COLUMNS)


def compare_deliveries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct bills whose number of copies differs between two deliveries, and how.

    Bills are the same if all columns agree; null agrees with null.
    """
    copies = lambda df, a, b: df.select(*PAYMENTS_RAW.names, F.lit(a).alias("a"), F.lit(b).alias("b"))
    counted = (copies(earlier, 1, 0).unionByName(copies(later, 0, 1)).groupBy(*PAYMENTS_RAW.names)
               .agg(F.sum("a").alias("earlier_copies"), F.sum("b").alias("later_copies")))
    change = F.when(F.col("earlier_copies") == 0, "added").when(F.col("later_copies") == 0, "removed") \
              .otherwise("recounted")
    return counted.where("earlier_copies <> later_copies").withColumn("change", change)
