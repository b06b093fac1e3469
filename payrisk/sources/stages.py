"""Stage tables: Parquet outputs of one pipeline step, optionally split by source.

A stage is complete when Spark's ``_SUCCESS`` marker is present, which lets a
rerun skip finished stages. Per-source stages are partitioned by
``data_source_id`` so that readers prune to the sources they need and a
refresh can replace one source's partition alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.schemas import SRC


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A short name for what lies at ``paths``: it changes when a file is added, removed or rewritten."""
    files = []
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        found = fs.listFiles(hpath, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when a stage was written to the end (Spark left its success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_stage(df: DataFrame, path: str, partition_by: Iterable[str] | None = None,
                in_order: bool = False) -> None:
    """Write a stage, replacing an earlier run's output at the same path.

    A stage split by source is first clustered by (source, row key), unless its rows are
    ``in_order``: in runs of consecutive bills, which hold few sources each."""
    parts = list(partition_by or [])
    if parts == [SRC] and not in_order:
        df = clustered_by_source(df)
    # Static: sources that have left the input must not survive from an earlier run.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


# Row keys that follow the source order, used to cluster rows before a
# per-source write.
SOURCE_ORDERED_KEYS = ("pd_id", "story_id")


def clustered_by_source(df: DataFrame) -> DataFrame:
    """Range-partition rows on (source, row key) so that each write task holds
    one or two sources: few files per source partition, and a source with a
    third of the rows is still spread evenly over many tasks."""
    key = next((k for k in SOURCE_ORDERED_KEYS if k in df.columns), None)
    if key is None:
        return df
    return df.repartitionByRange(F.col(SRC), F.col(key))


def write_by_source(df: DataFrame, path: str, in_order: bool = False) -> None:
    """Write one partition per source, replacing the earlier run's output."""
    write_stage(df, path, partition_by=[SRC], in_order=in_order)


def scan_sources(spark: SparkSession, path: str, sources: list[int] | None = None) -> DataFrame:
    """Read a per-source stage, pruned to the given source ids when provided."""
    df = spark.read.parquet(path)
    if sources is not None:
        df = df.where(F.col(SRC).isin(list(sources)))
    return df


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV export (one folder of part files); text keeps its
    outer blanks, quotes and line breaks.

    Files stay small: one whose texts hold line breaks is read by a single task."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("maxRecordsPerFile", 1_000_000)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
