"""Streaming jobs end with the same tables as their batch counterparts, also across a restart."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from splitlab.operators import rollups as R
from splitlab.operators.members import new_numbers
from splitlab.plans.common import open_tables

from .helpers import canon


def rows(df, cols=None):
    cols = cols or df.columns
    return canon([tuple(r[c] for c in cols) for r in df.collect()])


def brute_dedup(pdf, window=dt.timedelta(hours=24)):
    pdf = pdf.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    kept = {}
    last = {}
    for r in pdf.sort_values(["kafka_ts", "topic", "kafka_partition", "kafka_offset"]).itertuples(index=False):
        key = (r.topic, r.kafka_partition, r.kafka_offset)
        if r.msg_key is None:
            kept[key] = True
            continue
        ok = r.msg_key not in last or r.kafka_ts - last[r.msg_key] >= window
        kept[key] = ok
        if ok:
            last[r.msg_key] = r.kafka_ts
    return kept


def _split_source(spark, df, order_col, folder, name):
    """Two input files of ``df`` split at the median of ``order_col``; yields the folder after each file."""
    df = df.withColumn("_o", F.unix_micros(order_col) if dict(df.dtypes)[order_col] == "timestamp"
                       else F.col(order_col))
    cut = df.approxQuantile("_o", [0.5], 0.0)[0]
    os.makedirs(os.path.join(folder, "in"), exist_ok=True)
    halves = [df.filter(F.col("_o") <= cut).drop("_o"), df.filter(F.col("_o") > cut).drop("_o")]
    for i, part in enumerate(halves, start=1):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        f = [x for x in os.listdir(os.path.join(folder, f"part{i}")) if x.endswith(".parquet")][0]
        os.link(os.path.join(folder, f"part{i}", f), os.path.join(folder, "in", f"{name}_{i}.parquet"))
        yield os.path.join(folder, "in")


def test_hourly_state_merges_like_direct(spark, sf001):
    ev = open_tables(spark, sf001).exp_events
    visits = R.hourly_visits(ev)
    merged = R.daily_from_hourly(R.hourly_state(visits, new_numbers(visits)))
    assert rows(merged) == rows(R.daily_stats_direct(ev), merged.columns)
