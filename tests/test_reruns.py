"""Input in several files, late messages, repeated runs and loosely typed messages."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from splitlab.functions.vectors import HashTables
from splitlab.operators import rollups as R
from splitlab.operators.members import new_numbers
from splitlab.plans import maintenance_jobs as MJ
from splitlab.plans import rollup_jobs as ROJ
from splitlab.sources import cdc as C
from splitlab.sources.tables import SCHEMAS


def test_second_run_leaves_no_old_partitions(spark, sf001, scratch):
    MJ.tier_events(spark, sf001, "2025-04-01", scratch)
    tiers = MJ.tier_events(spark, sf001, "2025-06-01", scratch)
    stored = spark.read.parquet(scratch)
    assert stored.count() == stored.select("id").distinct().count() == tiers.where("tier != 'expired'").count()


def test_numbers_written_as_text_are_accepted(spark):
    def message(offset, **ids):  # made up for the test
        row = {"id": f"e{offset}", "user_id": "u", "event_type": "click", "timestamp": "2025-01-01T00:00:00Z", **ids}
        value = json.dumps({"after": row, "op": "c", "source": {"table": "events", "ts_ms": "1"}})
        return {"topic": C.EVENTS_TOPIC, "kafka_partition": 0, "kafka_offset": offset, "kafka_ts": datetime(2025, 1, 1), "value": value}

    rows = [message(1, experiment_id="1", variant_id="2"), message(2, experiment_id=1, variant_id=2.0)]
    messages = spark.createDataFrame(rows, SCHEMAS["cdc_messages"])
    assert {(r.id, r.experiment_id, r.variant_id) for r in C.cdc_events(messages).collect()} == {("e1", 1, 2), ("e2", 1, 2)}
    assert C.cdc_quarantine(messages).count() == 0


def test_distinct_counts_are_exact_in_large_groups(spark):
    users = 70_000
    at = F.lit(datetime(2025, 1, 5)) + F.make_interval(secs=F.col("id") % 7200)
    events = spark.range(2 * users).select(
        F.col("id").cast("string").alias("id"), F.lit(1).cast("long").alias("experiment_id"), F.lit(1).cast("long").alias("variant_id"),
        (F.col("id") % users).cast("string").alias("user_id"), F.lit("click").alias("event_type"), at.alias("timestamp"),
        F.lit(datetime(2025, 1, 5) - timedelta(days=1)).alias("assignment_at"), F.lit("{}").alias("properties"),
        F.col("id").cast("string").alias("session_id"), F.lit(None).cast("string").alias("request_id"),
    )
    visits = R.hourly_visits(events)
    day = R.daily_from_hourly(R.hourly_state(visits, new_numbers(visits))).first()
    assert (day.unique_users, day.unique_sessions) == (users, 2 * users)


def test_signatures_grow_with_the_corpus():
    small, large = HashTables(1000, 0.7), HashTables(10**8, 0.7)
    assert large.bits > small.bits and large.tables * 2**large.flips < 3000


def test_weeks_are_merged_from_stored_sketches(spark, sf001, scratch):
    ROJ.unique_user_sketches(spark, sf001, f"{scratch}/days")
    stored = ROJ.weekly_unique_users_approx(spark, f"{scratch}/no-tables", sketches_path=f"{scratch}/days")
    assert sorted(stored.collect()) == sorted(ROJ.weekly_unique_users_approx(spark, sf001).collect())
