"""Settings that the jobs rely on."""

from pyspark.sql import functions as F


def test_shuffled_rows_are_spread_over_tasks(spark):
    """Rows that take over 40 MB when shuffled are not all aggregated by one task."""
    keys = spark.range(2_000_000).select(F.md5(F.col("id").cast("string")).alias("key")).distinct()
    assert keys.select(F.spark_partition_id().alias("task")).distinct().count() > 1
