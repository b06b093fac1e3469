"""The story table straight from the raw bills, each payer's history in a source cut in one place.

Bills and the debts of their payers are dealt out once, by source and payer, and put
on one timeline per history. Everything a story needs (debts held and to come, the next
bill, the story's end and first day, its figures) then follows where the rows lie, so
no bill is sent or stored again. Bills are not numbered one by one either: the number of
a history's last bill, from a count per payer, gives those of its other bills.

A history with more bills than one task should hold takes the way of ``build_grouped``,
which cuts it into blocks, as do payers with a debt of an unknown status.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import clean_amount, is_outlier
from payrisk.operators.debts import (DATE, END, HELD, KEY, KIND, LATER, N, OWNER, ST, counted_events,
                                     enrich_payments)
from payrisk.operators.features import add_scaled_values, story_table
from payrisk.operators.prepare import drop_outliers
from payrisk.operators.stories import block_rows_for, build_grouped, mark_dividers, mark_stories
from payrisk.plans.broadcast import broadcast_if_small
from payrisk.plans.ids import with_dense_ids, with_running_total
from payrisk.plans.materialize import materialize
from payrisk.schemas import DAYS_TO_DEBT, DEBT_STATUSES, ENT, SRC, days_to_debt_col
from payrisk.session import shuffle_partitions

#: A payer with more bills than this in one source has them cut in blocks.
HISTORY_ROWS = 1_000_000
HISTORY = [SRC, ENT]
GROUPED = ["pd_id", *HISTORY, "due_date", "delay_days", "invoiced_amount", "prior_credit_status_max", "story_id",
           "dividing_credit_status", "dividing_days_to_debt", "days_since_story_begins"]
_LAST = "__last_id"
_HEAD = 4  # the row with the number of a history's last bill; the other kinds are those of debt events


def number_histories(bills: DataFrame, id_offset: int = 0) -> DataFrame:
    """One row per source and payer: its bills and the number of the last one."""
    # Every bill has an industry; to count them by it checks that, too.
    return _numbered(bills.groupBy(*HISTORY).agg(F.count("industry").alias("__bills")), id_offset)


def join_histories(histories: DataFrame) -> DataFrame:
    """``histories`` with a payer's bills of all sources in one, under source 0."""
    return _numbered(histories.groupBy(F.lit(0).alias(SRC), ENT).agg(F.sum("__bills").alias("__bills")))


def _numbered(counted: DataFrame, id_offset: int = 0) -> DataFrame:
    return materialize(with_running_total(counted, HISTORY, "__bills", _LAST)
                       .withColumn(_LAST, F.col(_LAST) + id_offset), "histories")


def cut_histories(bills: DataFrame, histories: DataFrame, debts: DataFrame, tasks: int,
                  carried: tuple[str, ...] = ()) -> DataFrame:
    """Usable bills with their story, like ``build_grouped``, dealt out by source and payer.

    ``carried``: more columns of the bills to keep."""
    rows = bills.select(*HISTORY, "due_date", F.lit(KEY).alias(KIND), "delay_days",
                        "invoiced_amount", *carried)
    heads = histories.select(*HISTORY, F.lit(_HEAD).alias(KIND), F.col(_LAST).alias(N))
    events = histories.select(*HISTORY).join(counted_events(debts).withColumnRenamed(OWNER, ENT), ENT) \
                      .select(*HISTORY, F.col(DATE).alias("due_date"), KIND, ST, N)
    timeline = rows.unionByName(events, allowMissingColumns=True) \
                   .unionByName(heads, allowMissingColumns=True).repartition(tasks, *HISTORY)
    # Read backwards, what is yet to come has been seen, and a running frame tells it.
    backwards = Window.partitionBy(ENT, SRC).orderBy(
        F.desc_nulls_first("due_date"), F.desc(KIND), F.desc_nulls_first("delay_days"),
        F.desc_nulls_first("invoiced_amount"))
    seen = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind, st, n, due = F.col(KIND), F.col(ST), F.col(N), F.col("due_date")
    # Debts held on a day are those that end later but do not begin later.
    change = F.when(kind == END, n).when(kind == HELD, -n)
    placed = timeline.select(
        *HISTORY, "due_date", KIND, "delay_days", "invoiced_amount", *carried,
        (F.max(F.when(kind == _HEAD, n)).over(seen) + 1 - F.count(F.when(kind == KEY, 1)).over(seen)).alias("pd_id"),
        *[F.sum(F.when(st == k, change)).over(seen).alias(f"__held{k}") for k in DEBT_STATUSES],
        *[F.min(F.when((kind == LATER) & (st == k), due)).over(seen).alias(f"__first{k}") for k in DEBT_STATUSES])
    known = placed.where(kind == KEY).select(
        *HISTORY, "due_date", KIND, "delay_days", "invoiced_amount", *carried, "pd_id",
        is_outlier("delay_days").alias("is_outlier"),
        F.greatest(*[F.when(F.col(f"__held{k}") > 0, F.lit(k)) for k in DEBT_STATUSES])
        .alias("prior_credit_status_max"),
        *[F.datediff(F.col(f"__first{k}"), due).alias(days_to_debt_col(k)) for k in DEBT_STATUSES])
    following = F.lag(F.struct("pd_id", "is_outlier", *DAYS_TO_DEBT)).over(backwards)
    linked = drop_outliers(known.withColumn("__next", following)) \
        .withColumn("__next", F.when(F.col("__next.is_outlier") == F.lit(False), F.col("__next")))
    marked = mark_stories(mark_dividers(linked), HISTORY, backwards)
    return marked.select(
        "pd_id", *HISTORY, "due_date", "delay_days", clean_amount("invoiced_amount").alias("invoiced_amount"),
        "prior_credit_status_max", *carried,
        F.col("__local.sid").alias("story_id"), F.col("__local.st").alias("dividing_credit_status"),
        F.col("__local.dd").alias("dividing_days_to_debt"),
        F.datediff(due, F.col("__lf")).alias("days_since_story_begins"))


def _cut_in_blocks(bills: DataFrame, histories: DataFrame, debts: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """``cut_histories`` for histories of any length."""
    columns = [*HISTORY, "due_date", "delay_days", "invoiced_amount", *carried]
    numbered = with_dense_ids(bills.select(columns), columns, "__id")
    # From the place among these bills to the place among all.
    shift = (numbered.groupBy(*HISTORY).agg(F.max("__id").alias("__last")).join(histories, HISTORY)
             .select(*HISTORY, (F.col(_LAST) - F.col("__last")).alias("__shift")))
    placed = (numbered.join(broadcast_if_small(shift, 1_000_000), HISTORY)
              .withColumn("pd_id", F.col("__id") + F.col("__shift")).drop("__id", "__shift")
              .withColumn("invoiced_amount", clean_amount("invoiced_amount")))
    usable = enrich_payments(drop_outliers(placed.withColumn("is_outlier", is_outlier("delay_days"))), debts)
    total = histories.agg(F.max(_LAST)).first()[0]
    cut = build_grouped(usable.drop("is_outlier"), block_rows_for(total, shuffle_partitions(bills.sparkSession)))
    return cut.select(*GROUPED, *carried)


def cut_bills(bills: DataFrame, histories: DataFrame, debts: DataFrame,
              history_rows: int = HISTORY_ROWS, carried: tuple[str, ...] = ()) -> list[DataFrame]:
    """Usable bills of the given ``histories`` with their story, in one or two tables.

    Each table has whole stories. The first is dealt out by source and payer, so what
    is worked out per story from it needs no further exchange.
    """
    unknown = debts.where(~F.col("credit_status").isin(*DEBT_STATUSES)).select(F.col("liability_owner").alias(ENT))
    long = histories.where(F.col("__bills") > history_rows)
    long = materialize(long.unionByName(histories.join(unknown.distinct(), ENT, "left_semi")).distinct(),
                       "long-histories")
    in_blocks = []
    if not long.isEmpty():
        keys = broadcast_if_small(long.select(*HISTORY), 1_000_000)
        in_blocks = [_cut_in_blocks(bills.join(keys, HISTORY, "left_semi"), long, debts, carried)]
        bills, histories = (df.join(keys, HISTORY, "left_anti") for df in (bills, histories))
    total = histories.agg(F.sum("__bills")).first()[0] or 0
    tasks = max(shuffle_partitions(bills.sparkSession), math.ceil(total / HISTORY_ROWS))
    return [cut_histories(bills, histories, debts, tasks, carried), *in_blocks]


def bills_of_payers(bills: DataFrame, histories: DataFrame, debts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Usable bills with their story, of the sources and payers in ``chosen`` only."""
    keys = broadcast_if_small(chosen.select(*HISTORY).distinct(), 1_000_000)
    mine = [df.join(keys, HISTORY, "left_semi") for df in (bills, histories)]
    return reduce(DataFrame.unionByName, cut_bills(*mine, debts))


def stories_of(bills: DataFrame, histories: DataFrame, debts: DataFrame, params: DataFrame,
               history_rows: int = HISTORY_ROWS) -> DataFrame:
    """The story table of raw ``bills``, scaled by the constants ``params`` of their sources."""
    return reduce(DataFrame.unionByName, [story_table(add_scaled_values(cut, params))
                                          for cut in cut_bills(bills, histories, debts, history_rows)])
