"""Stories of payers' bills from several sources, cut as if one source had sent them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.features import add_scaled_values, story_table
from payrisk.operators.histories import cut_bills, join_histories
from payrisk.operators.prepare import drop_outliers
from payrisk.operators.stories import build_grouped, default_block_rows
from payrisk.plans.ids import with_dense_ids
from payrisk.schemas import DAYS_TO_DEBT, ENT, SRC

_SENDER = "__sender"


def joined_stories(bills: DataFrame, params: DataFrame, histories: DataFrame | None = None,
                   debts: DataFrame | None = None) -> DataFrame:
    """The story table of ``bills`` with a payer's bills of all sources in one history.

    The bills are enriched ones or, with their ``histories`` and all ``debts``, raw ones:
    these are dealt out by payer once and neither numbered one by one nor stored.

    Bills are numbered anew by payer, due date and delay. Their earlier numbers settle
    ties: bills of one payer, day and delay are all in one story, in whatever order they
    come. Delays and amounts stay scaled by the constants of each bill's own source.
    """
    one = F.lit(0).alias(SRC)
    if histories is not None:
        mine = bills.select("*", F.col(SRC).alias(_SENDER)).withColumn(SRC, one)
        cuts = cut_bills(mine, join_histories(histories), debts, carried=(_SENDER,))
        return reduce(DataFrame.unionByName, [story_table(add_scaled_values(cut, params, _SENDER)) for cut in cuts])
    numbered = with_dense_ids(bills.withColumnRenamed("pd_id", "__tie"),
                              [ENT, "due_date", "delay_days", "__tie"], "pd_id")
    usable = drop_outliers(numbered).select(
        "pd_id", one, F.col(SRC).alias(_SENDER), ENT, "due_date", "delay_days",
        "invoiced_amount", "prior_credit_status_max", *DAYS_TO_DEBT)
    return story_table(add_scaled_values(build_grouped(usable, default_block_rows(numbered)), params, _SENDER))
