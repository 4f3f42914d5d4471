"""Spark session settings the jobs rely on.

On a cluster the session comes from the platform; ``configure`` only adds the
settings the jobs need (AQE, UTC session time, legacy Java charsets for
Shift-JIS CSV).  ``local_session`` builds a single-machine session for tests
and command-line runs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Windows Shift-JIS (windows-31j) is only accepted by the CSV source with this on.
    "spark.sql.legacy.javaCharsets": "true",
    # A reviewer file with bytes its encoding cannot decode gets replacement
    # characters instead of failing the load of every other file.
    "spark.sql.legacy.codingErrorAction": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a live session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hiyari") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off.

    A checkpoint folder is created only when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hiyari-checkpoint-"))
    checkpoint_root(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage there (``DataFrame.checkpoint`` or written tables), so it
    must be storage every executor can reach; it is never invented here.
    """
    folder = _configured_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for a table a job writes to cut lineage."""
    return os.path.join(checkpoint_root(spark), name)
