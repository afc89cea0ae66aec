"""Tables kept up to date by partition: untouched files stay, and stops at any point change nothing. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from splitlab.plans import rollup_jobs as ROJ
from splitlab.plans.common import open_tables
from splitlab.sources.sinks import write_table

from .helpers import canon


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def rows(df):
    return canon([tuple(r) for r in df.collect()])


def batch(spark, *changes):
    return spark.createDataFrame(changes, "id string, at long, value string, month string")


def test_failed_write_leaves_the_stored_table(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(5), path)
    with pytest.raises(Exception, match="made up"):
        write_table(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id"))), path)
    assert spark.read.parquet(path).count() == 5 and os.listdir(scratch) == ["table"]
    write_table(spark.read.parquet(path).filter("id > 2"), path)  # also from itself
    assert spark.read.parquet(path).count() == 2


def test_daily_stats_of_one_month_leave_the_others(spark, sf001, scratch):
    events = open_tables(spark, sf001).exp_events
    month = F.date_format("timestamp", "yyyy-MM")
    whole = rows(ROJ.build_daily_stats(spark, sf001, path=f"{scratch}/daily"))
    events.filter(month == "2025-03").write.parquet(f"{scratch}/march/exp_events.parquet")
    ROJ.hourly_state_table(spark, f"{scratch}/march", f"{scratch}/hours", f"{scratch}/numbers")
    assert rows(ROJ.build_daily_stats(spark, sf001, f"{scratch}/hours", f"{scratch}/daily")) == whole
    # another month, numbered further by the same table, adds up with the first
    events.filter(month != "2025-03").write.parquet(f"{scratch}/rest/exp_events.parquet")
    ROJ.hourly_state_table(spark, f"{scratch}/rest", f"{scratch}/hours", f"{scratch}/numbers")
    assert rows(ROJ.build_daily_stats(spark, sf001, f"{scratch}/hours")) == whole


def message(k, ident, hours, topic="t"):
    return topic, 0, k, dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours), ident, '{"user_id": "u", "profile": {}}'


MESSAGE = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"
