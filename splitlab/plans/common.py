"""Shared setup for the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import apply_runtime_conf
from ..sources.tables import Tables

# Reporting date of the jobs' date windows (the day after the last full day of data).
DEFAULT_AS_OF = "2025-04-01"


def open_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Pin the session settings the jobs rely on (UTC, AQE) and return the table accessor."""
    apply_runtime_conf(spark)
    return Tables(spark, base_dir)


def output_dir(spark: SparkSession, name: str, path: str | None) -> str:
    """``path`` when given, else a fresh folder for this run below ``spark.checkpoint.dir``."""
    from ..session import new_work_dir

    return path or new_work_dir(spark, name)


def store(df, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None):
    """Write ``df`` below ``path`` (one commit) and return the stored table."""
    from ..sources.sinks import write_table

    write_table(df, path, partition_by, sort_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)
