"""A reproducible sample of payers with all their bills and debts.

About ``picks`` bill rows are chosen by the smallest values of a seeded hash of
the row's content, so busy payers (more rows) are likelier to be chosen and the
choice depends only on the seed and the data, never on file order or
partitioning. Every bill and debt of the chosen payers is kept, so histories
stay whole. The top-n pick keeps at most n rows per task before the final
merge, and the picked payers (at most n) are broadcast into a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.schemas import ENT, PAYMENTS_RAW


def picked_payers(bills: DataFrame, seed: int = 2023, picks: int = 1000) -> DataFrame:
    """Distinct payers of the ``picks`` rows with the smallest seeded row hash."""
    cols = [f.name for f in PAYMENTS_RAW.fields]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).alias("__h")
    order = [F.col("__h")] + [F.col(c).asc_nulls_last() for c in cols]
    return bills.select(*cols, h).orderBy(*order).limit(picks).select(ENT).distinct()


def sample_bills(bills: DataFrame, payers: DataFrame) -> DataFrame:
    """Every bill of the picked payers, unchanged and with repeats."""
    return bills.join(F.broadcast(payers), ENT, "left_semi")


def sample_debts(debts: DataFrame, payers: DataFrame) -> DataFrame:
    """Every debt record whose liability owner was picked."""
    owners = payers.select(F.col(ENT).alias("liability_owner"))
    return debts.join(F.broadcast(owners), "liability_owner", "left_semi")
