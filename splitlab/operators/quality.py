"""Data-quality checks of the change-capture path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles


def data_quality_report(raw_events: DataFrame) -> DataFrame:
    """One-row health summary of event rows as captured (before clean-up)."""
    epoch = F.col("timestamp") < F.to_timestamp(F.lit("1971-01-01 00:00:00"))
    empty_user = F.col("user_id").isNull() | (F.trim(F.col("user_id")) == "")
    zero_exp = F.col("experiment_id").isNull() | (F.col("experiment_id") == 0)
    agg = raw_events.agg(
        F.count("*").alias("total_events"), F.count_if(epoch).alias("epoch_timestamps"),
        F.count_if(empty_user).alias("empty_user_ids"), F.count_if(zero_exp).alias("zero_experiment_ids"),
        F.count_if(~(epoch | empty_user | zero_exp)).alias("valid_events"),
        F.max("timestamp").alias("latest_event"),
    )
    pct = F.round(F.try_divide(F.col("valid_events") * 100.0, F.col("total_events")), 2)
    return agg.select(
        *[F.col(c).cast("long") for c in ("total_events", "epoch_timestamps", "empty_user_ids",
                                           "zero_experiment_ids", "valid_events")],
        pct.alias("valid_pct"), "latest_event",
        F.when(pct >= 99, "healthy").when(pct >= 90, "degraded").otherwise("unhealthy").alias("health"),
    )


def reconcile_source_sink(source_events: DataFrame, sink_events: DataFrame) -> DataFrame:
    """Per experiment: stored vs captured event ids, missing, extra and loss percentage."""
    src = source_events.select("id", F.col("experiment_id").alias("s_exp"), F.lit(True).alias("_s")) \
        .dropDuplicates(["id"])
    snk = sink_events.select("id", F.col("experiment_id").alias("k_exp"), F.lit(True).alias("_k")) \
        .dropDuplicates(["id"])
    both = src.join(snk, "id", "full")
    in_s, in_k = F.col("_s").isNotNull(), F.col("_k").isNotNull()
    both = both.withColumn("experiment_id", F.when(in_s, F.col("s_exp")).otherwise(F.col("k_exp")))
    agg = both.groupBy("experiment_id").agg(
        F.count_if(in_s).alias("source_events"), F.count_if(in_k).alias("sink_events"),
        F.count_if(in_s & ~in_k).alias("missing"), F.count_if(in_k & ~in_s).alias("extra"),
    )
    return agg.select(
        "experiment_id", *[F.col(c).cast("long") for c in ("source_events", "sink_events", "missing", "extra")],
        F.when(F.col("source_events") > 0, F.round(F.col("missing") * 100.0 / F.col("source_events"), 2))
        .alias("loss_pct"),
    )


def cdc_lag(change_times: DataFrame, alert_seconds: float = 300.0) -> DataFrame:
    """Capture delay per source table and broker day (exact p95, linear interpolation)."""
    ok = change_times.filter(F.col("change_ts").isNotNull()
                             & (F.col("change_ts") >= F.to_timestamp(F.lit("2000-01-01 00:00:00"))))
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("change_ts")) / F.lit(1e6)
    keys = ["source_table", "day"]
    lags = ok.select("source_table", F.to_date("kafka_ts").alias("day"), lag.alias("lag_s"))
    agg = lags.groupBy(*keys).agg(
        F.count("*").alias("messages"), F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > alert_seconds).alias("late_messages"),
    ).withColumn("_key", F.struct(*keys)).join(exact_quantiles(lags, keys, "lag_s", [0.95]), "_key", "left")
    agg = agg.withColumn("p95_lag_s", F.col("q")[0])
    return agg.select("source_table", "day", F.col("messages").cast("long"), "max_lag_s", "p95_lag_s",
                      F.col("late_messages").cast("long"), (F.col("max_lag_s") > alert_seconds).alias("alert"))
