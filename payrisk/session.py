"""Session helpers: recommended settings and the shared work folder.

Jobs cut long lineages with reliable checkpoints and write their stage tables
into the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be shared storage visible to every executor; it is read from the session and
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the plans in this package are designed for. AQE re-plans joins
# at runtime (broadcasts only what it has measured), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the plans rely on (runtime-settable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when none is configured: a machine-local fallback would break on a
    cluster, so the caller (or the test harness) must name one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    conf_path = spark.conf.get("spark.checkpoint.dir", None)
    if conf_path:
        sc.setCheckpointDir(conf_path)
        return sc.getCheckpointDir() or conf_path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage visible to all executors")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; unlike ``checkpoint_dir`` the same in every session."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stage tables, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/payrisk-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
