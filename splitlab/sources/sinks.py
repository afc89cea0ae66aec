"""Writing job outputs.

Tables are written as Parquet below a folder the caller names. ``write_table`` hands over a complete table, so a rerun
replaces the stored one as a whole; ``write_partitions`` replaces the partitions it has rows for; ``merging`` keeps a
table up to date batch by batch. Rows are sorted by partition and key columns inside each task so that scans can skip
row groups. A write that fails while its rows are computed leaves the stored table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _file_system(spark, path)
    return fs.exists(jvm_path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself during this run."""
    fs, jvm_path = _file_system(spark, path)
    fs.delete(jvm_path, True)


def _write(df: DataFrame, path: str, partition_by: list[str] | None, sort_by: list[str] | None, mode: str) -> None:
    # No repartition by the partition column: that would funnel a whole month into one task. Each task sorts
    # its own rows by (partition, key) and writes one file per partition value it holds.
    order = [*(partition_by or []), *(sort_by or [])]
    out = df.sortWithinPartitions(*order) if order else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` by ``df``.

    Spark removes the old files of a table before it computes the new ones. A stored table is therefore replaced from a
    finished copy beside it, which is only left behind if that last step fails.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        _write(df, path, partition_by, sort_by, "static")
        return path
    copy = f"{path.rstrip('/')}-new-{uuid.uuid4().hex}"
    try:
        df.write.parquet(copy)
    except Exception:
        remove_made(spark, copy)
        raise
    _write(spark.read.schema(df.schema).parquet(copy), path, partition_by, sort_by, "static")
    remove_made(spark, copy)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> str:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for; all others keep their files."""
    _write(df, path, partition_by, sort_by, "dynamic")
    return path
