"""One nested record per payer: all stories, each with its bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.schemas import ENT, SRC

STORY = [SRC, "story_id", "dividing_credit_status", "dividing_days_to_debt"]
BILL = ["pd_id", "due_date", "delay_days", "invoiced_amount", "prior_credit_status_max"]


def payer_files(grouped: DataFrame, max_bills: int = 10_000) -> DataFrame:
    """Nest the usable bills of ``grouped`` into records of at most ``max_bills`` bills.

    A payer has one record, part 0, if that holds all the bills. The bills of a busier
    payer go into a record for each run of ``max_bills`` bill numbers in which the payer
    has any; a story may then go on in the next part. Stories and bills are in the order
    of their numbers.
    """
    busy = (grouped.groupBy(ENT).agg(F.count(F.lit(1)).alias("__bills"))
                   .where(F.col("__bills") > max_bills).select(ENT, F.lit(True).alias("__busy")))
    run = F.floor((F.col("pd_id") - 1) / max_bills) + 1
    parts = (grouped.join(busy, ENT, "left")
                    .withColumn("part", F.when(F.col("__busy"), run).otherwise(0).cast("long")))
    # Both steps work on the rows as dealt out here.
    stories = (parts.repartition(ENT, "part").groupBy(ENT, "part", *STORY)
                    .agg(F.array_sort(F.collect_list(F.struct(*BILL))).alias("bills")))
    by_number = F.struct("story_id", F.struct(*STORY, "bills").alias("story"))
    return (stories.groupBy(ENT, "part")
                   .agg(F.sum(F.size("bills")).alias("bills_count"),
                        F.array_sort(F.collect_list(by_number)).alias("__stories"))
                   .select(ENT, "part", "bills_count", F.col("__stories.story").alias("stories")))


def unpack_payer_files(files: DataFrame) -> DataFrame:
    """The bills of ``payer_files``, one row each, as they were before nesting."""
    return (files.select(ENT, F.explode("stories").alias("s"))
                 .select(ENT, *[F.col(f"s.{c}") for c in STORY], F.explode("s.bills").alias("b"))
                 .select(ENT, *STORY, "b.*"))
