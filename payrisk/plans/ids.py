"""Dense row numbers 1..N in a global order, without a single-task window.

``row_number()`` over an unpartitioned window sorts everything in one task,
and ``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the full sort key (sampling balances the ranges, so a hot key
prefix is split across many tasks), sorted within each range, and tagged with
their range and position. A table written to the checkpoint folder pins that
assignment; each range's count then gives an offset, and the offsets table
(one row per range, a bound we choose) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.plans.materialize import materialize
from payrisk.session import checkpoint_dir, shuffle_partitions

_PART = "__range_part"
_SEQ = "__range_seq"


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def range_blocks(df: DataFrame, order_cols: list[str | Column], block_col: str, seq_col: str,
                 num_ranges: int | None = None) -> DataFrame:
    """Tag rows with their range (``block_col``) and an increasing position
    within it (``seq_col``) in ``order_cols`` order (ascending, nulls last).

    Ranges are consecutive slices of the global order whose sizes are balanced
    by sampling, so a block never holds more than about 1/num_ranges of the
    rows, however skewed the keys' leading columns are (rows with fully equal
    keys cannot be split: give the order a unique last column). The result is
    backed by a written table, so the tags do not change when re-evaluated.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or shuffle_partitions(spark)
    order = _order(order_cols)
    return materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn(block_col, F.spark_partition_id())
                         .withColumn(seq_col, F.monotonically_increasing_id()), "ranges")


def with_dense_ids(df: DataFrame, order_cols: list[str | Column], id_col: str,
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in ``order_cols`` order.

    Ascending, nulls last. Ties (identical keys) take consecutive ids in an
    arbitrary order. The result is backed by a written table, so the ids do not
    change when it is evaluated again.
    """
    tagged = range_blocks(df, order_cols, _PART, _SEQ, num_ranges)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__offset"))
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
                  .withColumn(id_col, (F.col("__offset") + local + 1).cast("long"))
                  .drop(_PART, _SEQ, "__offset"))


def with_running_total(df: DataFrame, order_cols: list[str | Column], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows up to this one in ``order_cols`` order."""
    tagged = range_blocks(df, order_cols, _PART, _SEQ)
    # One row per range, as above.
    before = tagged.groupBy(_PART).agg(F.sum(value).alias("__sum")).select(_PART, F.coalesce(
        F.sum("__sum").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    within = Window.partitionBy(_PART).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (tagged.withColumn("__within", F.sum(value).over(within)).join(F.broadcast(before), _PART)
                  .withColumn(total, F.col("__before") + F.col("__within"))
                  .drop(_PART, _SEQ, "__before", "__within"))
