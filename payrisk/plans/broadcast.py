"""Broadcast a side table only after measuring it.

Per-source and per-group tables (scaling constants, threshold grids) are small
by construction, but "by construction" is a promise about the data. This
helper materialises the table once, counts it, and hints a broadcast only when
the count is within the bound; otherwise the join stays a shuffle join that
AQE may still convert at runtime from its own measurements.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_kept: list[DataFrame] = []


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when df has at most ``max_rows`` rows, else df itself.

    The table is persisted (memory and disk) so that counting it and joining
    it do not compute it twice.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _kept.append(kept)
    rows = kept.count()
    return F.broadcast(kept) if rows <= max_rows else kept


def kept_tables() -> int:
    """How many tables ``broadcast_if_small`` keeps in this process."""
    return len(_kept)


def release_kept(all_but: int = 0) -> None:
    """Free the tables that ``broadcast_if_small`` has kept, but for the first ``all_but``."""
    while len(_kept) > all_but:
        _kept.pop().unpersist()
