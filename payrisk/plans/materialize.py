"""Cut a long lineage by writing a table into the shared checkpoint folder.

The table is written as Parquet into a fresh folder under the session's
``spark.checkpoint.dir`` and read back. Compared with ``Dataset.checkpoint``
the rows are stored columnar and compressed, later reads prune columns and
push filters into the scan, and a lost executor re-reads the files instead of
recomputing the lineage.

Such work tables are needed until the result that reads them is written. A job
that writes its result runs inside ``work_tables``, which then deletes them.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from payrisk.plans.broadcast import kept_tables, release_kept
from payrisk.session import new_work_dir

_made: list[str] = []
_jobs = threading.local()


def _lists() -> list[list[str]]:
    """The work tables of each running job of this thread, the innermost last."""
    if not hasattr(_jobs, "lists"):
        _jobs.lists = []
    return _jobs.lists


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    (_lists()[-1] if _lists() else _made).append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, paths: list[str]) -> None:
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside, also after a failure, and free cached ones.

    Everything that reads them must have been written by then. Jobs in other
    threads keep theirs.
    """
    _lists().append([])
    before = kept_tables()
    try:
        yield
    finally:
        release_kept(before)
        _delete(spark, _lists().pop())


def discard_work(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` has written outside ``work_tables``, and free cached ones.

    Call it once a job's result is stored: results that have not been written
    yet may still read them.
    """
    release_kept()
    _delete(spark, _made)
