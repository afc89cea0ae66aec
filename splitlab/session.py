"""Spark session settings and the shared work folder.

The jobs rely on UTC session time (all stored timestamps are UTC), ANSI SQL, and adaptive query execution:
AQE coalesces the small shuffle partitions of the dimension-sized results, converts joins to broadcast
joins once a side is measured small at runtime, and splits skewed join partitions (one experiment may carry
a large share of all events).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # coalesce shuffle output to ~advisory-size partitions (not to the core count): on a large cluster this
    # keeps task counts proportional to data, and small aggregated results run as a few tasks
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # the size is that of compressed rows: sorted or aggregated in memory they take up to 25 times as much
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "splitlab", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and materialised intermediate tables live below it so that they survive the loss
    of an executor. Nothing machine-local is used.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext handle expose only the conf
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (e.g. on HDFS or an object store) "
            "for checkpoints and job outputs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job (never reused, never deleted here)."""
    return f"{checkpoint_root(spark)}/splitlab/{name}/{uuid.uuid4().hex}"
