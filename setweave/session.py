"""Session settings the jobs are tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# SQL settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for Python steps.
#
# Broadcast joins are chosen only from measured sizes. Static planning
# estimates a table from its compressed Parquet files, and the export records
# (arrays of short strings) expand many times when decoded, so an estimate
# under the threshold can still be far too large to broadcast. Adaptive
# execution instead sees the bytes each shuffle stage actually wrote and
# broadcasts a side only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Session-level settings: the above plus no web UI or console progress.
JOB_CONF = {
    **SQL_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_sql_conf(spark: SparkSession) -> None:
    """Set ``SQL_CONF`` on a running session (all are runtime SQL settings)."""
    for key, value in SQL_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with ``JOB_CONF``; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("setweave")
    for key, value in {**JOB_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a shared file system folder and is used as
    it is; a cluster session without it is an error, since checkpoints on a
    machine-local folder would not survive the loss of that machine. Only a
    local-mode session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="setweave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared checkpoint folder for outputs of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"
