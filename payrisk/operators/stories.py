"""Cut each payer's bill history within a source into debt-delimited stories.

A usable (non-outlier) bill ends a story when a debt of some status follows it
and the payer's next bill does not see that debt coming as near or nearer, or
when the payer's chain of bills ends. "Next bill" is the bill numbered
``pd_id + 1`` if it is usable and has the same source and payer, so an outlier
breaks the chain. A story is named by its last bill's ``pd_id``.

Scale design. Bills are numbered densely in (source, payer, due date) order, so
the stories of all payers are runs of consecutive ids. Instead of a window
per (source, payer), whose hottest group would land in one task, the work is
windowed per *block* of ``block_rows`` consecutive ids: every block has at most
that many rows, whatever the payer mix. What crosses a block edge is fixed up
with one small row per block:

* the next bill of a block's last row: the next block's first row is copied
  into the block as a ghost row before ``lead``;
* the story of rows after a block's last divider: carried from the first
  divider of the nearest later block;
* the first due date of a story that began in an earlier block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from payrisk.plans.materialize import materialize
from payrisk.schemas import DAYS_TO_DEBT, DEBT_STATUSES, ENT, SRC
from payrisk.session import shuffle_partitions

BLK = "__blk"
_GHOST = "__ghost"


def block_rows_for(total_rows: int, partitions: int) -> int:
    """Block size: about four blocks per shuffle partition, within [4096, 2**20]."""
    target = math.ceil(max(total_rows, 1) / (4 * max(partitions, 1)))
    return int(min(max(target, 4096), 1 << 20))


def default_block_rows(payments: DataFrame) -> int:
    """Block size from the highest bill id of the (checkpointed) payments."""
    top = payments.agg(F.max("pd_id")).first()[0] or 0
    return block_rows_for(int(top), shuffle_partitions(payments.sparkSession))


def _block_of(pd_id: Column, block_rows: int) -> Column:
    return F.floor((pd_id - 1) / F.lit(block_rows)).cast("long")


def with_next_payment(usable: DataFrame, block_rows: int) -> DataFrame:
    """Add ``__next``: the usable bill numbered pd_id + 1 if it has the same
    source and payer, else null; plus the block column."""
    carried = ["pd_id", SRC, ENT, *DAYS_TO_DEBT]
    own = _block_of(F.col("pd_id"), block_rows)
    first_of_block = ((F.col("pd_id") - 1) % block_rows == 0) & (own > 0)
    # One pass over the bills: they may still have to be worked out.
    both = usable.select("*", F.explode(F.when(first_of_block, F.array(own, own - 1))
                                         .otherwise(F.array(own))).alias(BLK)) \
                 .withColumn(_GHOST, F.col(BLK) != own)
    w = Window.partitionBy(BLK).orderBy("pd_id")
    nxt = F.lead(F.struct(*carried)).over(w)
    linked = both.withColumn("__lead", nxt).where(~F.col(_GHOST)).drop(_GHOST)
    lead = F.col("__lead")
    same = ((lead["pd_id"] == F.col("pd_id") + 1) & (lead[SRC] == F.col(SRC))
            & (lead[ENT] == F.col(ENT)))
    return linked.withColumn("__next", F.when(F.coalesce(same, F.lit(False)), lead)).drop("__lead")


def mark_dividers(linked: DataFrame) -> DataFrame:
    """Add next_pd_id, is_divider and the bill's own divider_status and divider_days.

    Status k fires when the bill has a later debt of status k and the next
    bill is missing, has none, or has it strictly farther away. The highest
    firing status divides (a distant status 4 outranks a near status 1).
    """
    nxt = F.col("__next")
    has_next = nxt.isNotNull()
    fires = {}
    for k in DEBT_STATUSES:
        d = F.col(DAYS_TO_DEBT[k - 1])
        nd = nxt[DAYS_TO_DEBT[k - 1]]
        fires[k] = d.isNotNull() & (~has_next | nd.isNull() | (nd > d))
    status = F.coalesce(F.greatest(*[F.when(fires[k], F.lit(k)) for k in reversed(DEBT_STATUSES)]),
                        F.lit(0))
    days = F.when(status == 4, F.col(DAYS_TO_DEBT[3]))
    for k in (3, 2, 1):
        days = days.when(status == k, F.col(DAYS_TO_DEBT[k - 1]))
    return (linked.withColumn("divider_status", status)
                  .withColumn("divider_days", days)
                  .withColumn("is_divider", (F.col("divider_status") > 0) | ~has_next)
                  .withColumn("next_pd_id", nxt["pd_id"])
                  .drop("__next"))


def mark_stories(marked: DataFrame, within: list[str], backwards: WindowSpec) -> DataFrame:
    """Add what the bills around a bill tell of its story: the nearest divider at or after
    it (null after the last one) and the first due date of the story's bills.

    ``within``: the columns that the bills are dealt out by; ``backwards``: those, last bill first."""
    marker = F.when(F.col("is_divider"), F.struct(
        F.col("pd_id").alias("sid"),
        F.col("divider_status").alias("st"),
        F.col("divider_days").alias("dd")))
    down = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("__local", F.last(marker, ignorenulls=True).over(down))
                  .withColumn("__sid", F.col("__local.sid"))
                  .withColumn("__lf", F.min("due_date").over(Window.partitionBy("__sid", *within)))
                  .drop("__sid"))


def mark_stories_in_blocks(marked: DataFrame) -> DataFrame:
    """``mark_stories`` with what a bill's own block tells."""
    return mark_stories(marked, [BLK], Window.partitionBy(BLK).orderBy(F.col("pd_id").desc()))


def _block_edges(local: DataFrame) -> DataFrame:
    """One row per block: the story that goes on after its last divider, and the story
    of its first bill with that story's first due date.

    Bills after a block's last divider belong to the first divider of the nearest
    later block. A story crossing block edges is the last story of the block it starts
    in and the first story of the blocks it continues into.
    """
    entry = F.struct("pd_id", F.col("__local").alias("story"), F.col("__lf").alias("lf"))
    edges = materialize(local.groupBy(BLK).agg(
        F.min(F.when(F.col("is_divider"), F.col("__local"))).alias("__head"),
        F.min(entry).alias("__first"), F.max(entry).alias("__last")), "block-ends")
    later = Window.orderBy(F.col(BLK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("__carry", F.last("__head", ignorenulls=True).over(later))
    ends = edges.select(BLK, "__carry", *[
        F.struct(F.coalesce(F.col(f"{end}.story.sid"), F.col("__carry.sid")).alias("sid"),
                 F.col(f"{end}.lf").alias("lf")).alias(end) for end in ("__first", "__last")])
    starts = (ends.select(F.explode(F.array("__first", "__last")).alias("e"))
                  .groupBy(F.col("e.sid").alias("__head_sid")).agg(F.min("e.lf").alias("__true_first")))
    return (ends.select(BLK, "__carry", F.col("__first.sid").alias("__head_sid"))
                .join(starts, "__head_sid").select(BLK, "__carry", "__head_sid", "__true_first"))


def build_grouped(usable: DataFrame, block_rows: int) -> DataFrame:
    """Usable enriched bills with next-bill link, divider marks, story ids,
    the story's dividing status and days, and the story timeline.

    The bills are dealt out by block once and written; what crosses block edges is
    joined to that table as it is read, so the result need not be written again.
    """
    linked = with_next_payment(usable, block_rows)
    local = materialize(mark_stories_in_blocks(mark_dividers(linked)), "stories-in-blocks")
    story = F.coalesce(F.col("__local"), F.col("__carry"))
    first = F.when(F.col("story_id") == F.col("__head_sid"), F.col("__true_first")).otherwise(F.col("__lf"))
    # The number of blocks is bounded by the choice of their size.
    edges = materialize(_block_edges(local), "story-edges")
    return (local.join(F.broadcast(edges), BLK)
                 .withColumn("__story", story)
                 .withColumn("story_id", F.col("__story.sid"))
                 .withColumn("dividing_credit_status", F.col("__story.st"))
                 .withColumn("dividing_days_to_debt", F.col("__story.dd"))
                 .withColumn("days_since_story_begins", F.datediff(F.col("due_date"), first))
                 .drop("__local", "__carry", "__story", "__lf", "__head_sid", "__true_first"))


def timeline_check(grouped: DataFrame) -> DataFrame:
    """Per source: stories checked and stories whose timeline does not start at 0."""
    per_story = grouped.groupBy(SRC, "story_id").agg(
        F.min("days_since_story_begins").alias("__x0"))
    return per_story.groupBy(SRC).agg(
        F.count(F.lit(1)).alias("stories_checked"),
        F.count(F.when(F.col("__x0") != 0, F.lit(1))).alias("stories_failing"))
