"""Debts beyond one bill: groups of entities that answer for each other, and time until a debt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.plans.components import connected_components
from payrisk.plans.materialize import materialize
from payrisk.schemas import DAYS_TO_DEBT, ENT, SRC

GROUP_COLUMNS = [ENT, "group_id", "group_entities", "group_debts", "group_status_max", "group_bills",
                 "group_delay_mean"]


def liability_groups(debts: DataFrame, usable: DataFrame) -> DataFrame:
    """Every entity named in a debt record with its group's size, debts and bills.

    The owner and the debtor of a record are tied, and a group is everyone reachable
    through ties. Debts and bills are summed per entity before they are summed per
    group, so neither a busy payer nor a large group is gathered anywhere.
    """
    owner = F.col("liability_owner")
    named = debts.select(owner.alias(ENT)).union(debts.select(ENT)).distinct()
    groups = connected_components(debts.select(owner.alias("a"), F.col(ENT).alias("b")))
    members = materialize(
        named.join(groups, F.col(ENT) == F.col("node"), "left")
             .select(ENT, F.coalesce("component", ENT).alias("group_id")), "liability-groups")
    owed = debts.groupBy(owner.alias(ENT)).agg(F.count(F.lit(1)).alias("debts"),
                                               F.max("credit_status").alias("status"))
    billed = usable.groupBy(ENT).agg(F.count(F.lit(1)).alias("bills"), F.sum("delay_days").alias("delay"))
    bills = F.coalesce(F.sum("bills"), F.lit(0))
    figures = (members.join(owed, ENT, "left").join(billed, ENT, "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_entities"), F.sum("debts").alias("group_debts"),
        F.max("status").alias("group_status_max"), bills.alias("group_bills"),
        F.when(bills > 0, F.sum("delay") / bills).alias("group_delay_mean")))
    return members.join(figures, "group_id").select(GROUP_COLUMNS)


def debt_free_curves(enriched: DataFrame, debts: DataFrame, max_days: int = 730) -> DataFrame:
    """The share of payers still without a new debt, by days since a late, on-time or prepaid bill.

    This is the Kaplan-Meier estimate per source and timing. ``enriched`` has the usable
    bills with the days to their payers' next debts. A bill without a later debt is
    watched until the last debt record begins and then no longer counts. Bills are
    counted by day first, so a window holds no more rows than the calendar has days.
    """
    last = debts.agg(F.max("valid_from")).first()[0]
    timing = F.when(F.col("delay_days") > 0, "late").when(F.col("delay_days") < 0, "prepaid").otherwise("ontime")
    to_debt = F.least(*DAYS_TO_DEBT)
    watched = F.datediff(F.lit(last).cast("date"), "due_date")
    curve = [SRC, "timing"]
    daily = (enriched.select(SRC, timing.alias("timing"), F.coalesce(to_debt, watched).alias("day"),
                             to_debt.isNotNull().cast("long").alias("debt"))
                     .groupBy(*curve, "day").agg(F.count(F.lit(1)).alias("cases"), F.sum("debt").alias("debts")))
    from_day = Window.partitionBy(*curve).orderBy(F.desc("day"))
    until_day = Window.partitionBy(*curve).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("at_risk", F.sum("cases").over(from_day))
                 .where(F.col("day").between(1, max_days) & (F.col("debts") > 0))
                 .withColumn("debt_free_share", F.product(1 - F.col("debts") / F.col("at_risk")).over(until_day))
                 .select(*curve, "day", "at_risk", "debts", "debt_free_share"))
