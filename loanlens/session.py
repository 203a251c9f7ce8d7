"""Spark session settings and the shared work folder.

Jobs that store tables (the clean table, dashboard tables, models, stream
checkpoints) write below one shared folder. On a cluster that folder is the one
named by ``spark.checkpoint.dir``; it must be visible to every executor.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

# Settings every loanlens job relies on: UTC timestamps, adaptive execution
# (runtime coalescing and skew-join splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "loanlens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the loanlens defaults.

    The launcher's master and number of shuffle partitions hold unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session on one machine uses its warehouse folder; a
    cluster must name a folder, as its machines don't share that one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<shared_dir>/loanlens``."""
    return posixpath.join(shared_dir(spark), "loanlens", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = work_path(spark, "checkpoints")
    sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder.

    Plans and tasks that use it start at its rows. A persisted table brings its whole
    history along instead, which fills the driver's memory in long jobs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized to the input volume for a cluster run.

    The initial shuffle partition count gives about ``target_partition_bytes``
    per task for a full-table shuffle (adaptive execution then coalesces small
    ones and splits skewed ones); scans are cut at the same size.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        **{k: v for k, v in DEFAULT_CONF.items() if k != "spark.ui.showConsoleProgress"},
    }
