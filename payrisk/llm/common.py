"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a snapshot folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a text under a byte vocabulary: its UTF-8 bytes and one end token."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def with_slots(df: DataFrame, group: str, order: list[str], slot: str = "slot",
               cells: int = 256, cell: Column | None = None) -> DataFrame:
    """Number the rows of each ``group`` value 0, 1, 2, ... without gaps.

    A group may hold most of the table. Its rows are therefore spread over
    ``cells`` by a hash of ``order``; each cell numbers its own rows, and the
    counts of the cells before it (``cells`` rows a group) give its offset.
    ``df`` is evaluated twice, so it must be deterministic. Rows that tie on
    ``order`` take neighbouring numbers in any order. To number a group in
    ``order`` throughout, give each row's ``cell``, rising with ``order``.
    """
    hashed = F.pmod(F.xxhash64(*order), F.lit(cells))
    placed = df.withColumn("__cell", hashed if cell is None else cell)
    before = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(group, "__cell").agg(F.count(F.lit(1)).alias("__n"))
                     .select(F.col(group).alias("__group"), F.col("__cell").alias("__at"),
                             F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")))
    within = Window.partitionBy(group, "__cell").orderBy(*order)
    return (placed.join(offsets, (F.col(group) == F.col("__group"))
                        & (F.col("__cell") == F.col("__at")))
                  .withColumn(slot, F.col("__offset") + F.row_number().over(within) - 1)
                  .drop("__cell", "__group", "__at", "__offset"))
