"""Attach each bill's debt situation: debts held at the due date and debts to come.

A bill's debts are all records whose ``liability_owner`` is the bill's payer,
whatever source reported the bill. Date tests are strict: a debt starting on
the due date is neither held nor later, and an expired or open-ended debt is
not held.

The answer depends only on (payer, due date), so enrichment works on distinct
(payer, due date) keys: a payer with a tenth of all bills has a few thousand
distinct due dates. The keys and the debt events, counted by day, are put on one
timeline per owner and no key is paired with a debt, so an owner with a third of all
debt records costs a few rows a day, not the product of its keys and its debts. The
per-key summary is joined back to the bills on (payer, due date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.plans.broadcast import broadcast_if_small
from payrisk.schemas import DAYS_TO_DEBT, DEBT_STATUSES, ENT, days_to_debt_col
from payrisk.session import shuffle_partitions

ENRICHMENT_COLUMNS = ["prior_credit_status_max", "later_credit_status_max", "later_debts_count",
                      *DAYS_TO_DEBT]


#: A payer with more pairs of a bill and a debt than this is paired in several parts.
PART_PAIRS = 1_000_000
_PART = "__part"


def _parts_per_payer(payments: DataFrame, debts: DataFrame, part_pairs: int) -> DataFrame:
    """Payers with more than ``part_pairs`` pairs, and in how many parts their bills are dealt."""
    bills = payments.groupBy(ENT).agg(F.count(F.lit(1)).alias("__bills"))
    owed = debts.groupBy(F.col("liability_owner").alias(ENT)).agg(F.count(F.lit(1)).alias("__debts"))
    parts = F.ceil(F.col("__bills") * F.col("__debts") / F.lit(part_pairs))
    # Each part gets a copy of the payer's debts, so it holds some bills at least.
    few = F.greatest(F.ceil(F.col("__bills") / 100), F.lit(1))
    return (bills.join(owed, ENT).where(F.col("__bills") * F.col("__debts") > part_pairs)
                 .select(ENT, F.least(parts, few).cast("int").alias("__parts")))


def payment_debt_pairs(payments: DataFrame, debts: DataFrame, part_pairs: int = PART_PAIRS) -> DataFrame:
    """Every bill with every debt record of its payer; bills without debts once,
    with null debt columns.

    A payer's pairs are as many as its bills times its debts, which the size of
    neither table shows. The bills of a payer with many pairs are therefore dealt
    into parts that meet the payer's debts in different tasks.
    """
    heavy = broadcast_if_small(_parts_per_payer(payments, debts, part_pairs), 1_000_000)
    parts = F.coalesce("__parts", F.lit(1))
    p = payments.select("pd_id", ENT).join(heavy, ENT, "left") \
                .select("pd_id", ENT, F.pmod("pd_id", parts).cast("int").alias(_PART))
    d = (debts.withColumnRenamed(ENT, "__debtor").withColumnRenamed("liability_owner", ENT).join(heavy, ENT, "left")
              .select(F.col(ENT).alias("__owner"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("__at"),
                      "debt_id", "credit_status", "valid_from", "valid_to"))
    # A fixed number of tasks: small inputs would be put together however much they give.
    tasks = max(shuffle_partitions(payments.sparkSession),
                (heavy.agg(F.sum("__parts")).first()[0] or 0) // 16)
    return (p.repartition(tasks, ENT, _PART)
            .join(d, (F.col(ENT) == F.col("__owner")) & (F.col(_PART) == F.col("__at")), "left")
            .select("pd_id", "debt_id", "credit_status", "valid_from", "valid_to"))


# Event kinds, in the order they take on the same owner and date: a debt's end
# (held debts ending on the due date are no longer held), its start as a later
# debt (a debt starting on the due date is not later), the key itself, its
# start as a held debt (a debt starting on the due date is not yet held).
END, LATER, KEY, HELD = 0, 1, 2, 3
OWNER, DATE, KIND, ST, TOP, N = "__owner", "__date", "__kind", "__st", "__top", "__n"


def counted_events(debts: DataFrame) -> DataFrame:
    """Debt events per owner, day, kind and status, with equal events counted."""
    status = F.col("credit_status")
    holdable = (F.col("valid_to").isNotNull() & (F.col("valid_from") < F.col("valid_to"))
                & status.isin(*DEBT_STATUSES))

    def event(date: str, kind: int) -> Column:
        return F.struct(F.col(date).alias(DATE), F.lit(kind).alias(KIND))

    happened = F.when(holdable, F.array(event("valid_from", LATER), event("valid_from", HELD),
                                        event("valid_to", END))) \
                .otherwise(F.array(event("valid_from", LATER)))
    return (debts.select(F.col("liability_owner").alias(OWNER), status.alias(TOP),
                         F.when(status.isin(*DEBT_STATUSES), status).alias(ST), F.inline(happened))
                 .groupBy(OWNER, DATE, KIND, ST)
                 .agg(F.max(TOP).alias(TOP), F.count(F.lit(1)).alias(N)))


def _events(keys: DataFrame, debts: DataFrame) -> DataFrame:
    """Keys and debt events on one timeline per owner, with equal events counted.

    A timeline holds at most one key and a few events a day, however many bills and
    debts its owner has.
    """
    asked = keys.select(F.col(ENT).alias(OWNER), F.col("due_date").alias(DATE)).distinct() \
                .withColumn(KIND, F.lit(KEY))
    return asked.unionByName(counted_events(debts), allowMissingColumns=True)


def situation_by_timeline(keys: DataFrame, debts: DataFrame,
                          other_statuses: bool = True) -> DataFrame:
    """Debt summary per distinct (legal_entity_id, due_date) key, for any skew.

    Keys and debt events are put on one timeline per owner, ordered by date and
    event kind. For a key, later debts are the later-start events after it and held
    debts the balance of held-starts minus ends before it. No key is paired with a
    debt, and as events are counted by day, the calendar bounds the longest timeline.
    ``other_statuses``: whether debts with a status outside DEBT_STATUSES may
    occur (they are then handled separately).
    """
    kind, st, n = F.col(KIND), F.col(ST), F.col(N)
    before = Window.partitionBy(OWNER).orderBy(DATE, KIND) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Read backwards, "after" is a running frame: one step a row, where a frame that
    # ends at the last row would be computed anew for each.
    after = Window.partitionBy(OWNER).orderBy(F.desc(DATE), F.desc(KIND)) \
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = kind == LATER
    change = F.when(kind == HELD, n).when(kind == END, -n)
    placed = _events(keys, debts).select(
        OWNER, DATE, KIND,
        *[F.sum(F.when(st == k, change)).over(before).alias(f"__held{k}") for k in DEBT_STATUSES],
        F.sum(F.when(later, n)).over(after).alias("__later"),
        F.max(F.when(later, F.col(TOP))).over(after).alias("__highest"),
        *[F.min(F.when(later & (st == k), F.col(DATE))).over(after).alias(f"__first{k}")
          for k in DEBT_STATUSES])
    due = F.col(DATE)
    out = placed.where(kind == KEY).select(
        F.col(OWNER).alias(ENT), due.alias("due_date"),
        F.greatest(*[F.when(F.col(f"__held{k}") > 0, F.lit(k)) for k in DEBT_STATUSES])
        .alias("prior_credit_status_max"),
        F.col("__highest").alias("later_credit_status_max"),
        F.col("__later").alias("later_debts_count"),
        *[F.datediff(F.col(f"__first{k}"), due).alias(days_to_debt_col(k)) for k in DEBT_STATUSES])
    return _with_other_statuses(out, keys, debts) if other_statuses else out


def _with_other_statuses(out: DataFrame, keys: DataFrame, debts: DataFrame) -> DataFrame:
    """Raise the held status by debts whose status lies outside DEBT_STATUSES.

    Each (owner, status) pair of such debts gets a timeline of its own, with the
    owner's keys on it, so no key is paired with a debt here either.
    """
    owner = F.struct(F.col("liability_owner").alias("id"), F.col("credit_status").alias("status"))
    other = debts.where(~F.col("credit_status").isin(*DEBT_STATUSES)).select(
        owner.alias("liability_owner"), F.lit(DEBT_STATUSES[0]).alias("credit_status"),
        "valid_from", "valid_to")
    asked = (other.select(F.col("liability_owner").alias("__pair")).distinct()
             .join(keys, F.col("__pair.id") == F.col(ENT))
             .select(F.col("__pair").alias(ENT), "due_date"))
    held = (situation_by_timeline(asked, other, other_statuses=False)
            .where(F.col("prior_credit_status_max").isNotNull())
            .groupBy(F.col(ENT)["id"].alias(ENT), "due_date")
            .agg(F.max(F.col(ENT)["status"]).alias("__other")))
    return (out.join(held, [ENT, "due_date"], "left")
               .withColumn("prior_credit_status_max",
                           F.greatest("prior_credit_status_max", "__other"))
               .drop("__other"))


def debt_situation(keys: DataFrame, debts: DataFrame) -> DataFrame:
    """Debt summary per distinct (legal_entity_id, due_date) key."""
    others = not debts.where(~F.col("credit_status").isin(*DEBT_STATUSES)).isEmpty()
    return situation_by_timeline(keys, debts, other_statuses=others)


def enrich_payments(payments: DataFrame, debts: DataFrame) -> DataFrame:
    """Every bill (outliers included) with its debt situation; row count unchanged."""
    summary = debt_situation(payments.select(ENT, "due_date"), debts)
    # Bills without a match get the same nulls.
    summary = summary.where(F.coalesce("prior_credit_status_max", "later_credit_status_max").isNotNull())
    return payments.join(summary, [ENT, "due_date"], "left")
