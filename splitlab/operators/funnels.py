"""Ordered funnels, user journeys and assignment-date retention cohorts.

A user goes through an ordered funnel by taking each step at or after the time of the one before. What a minute of events
does is a small table: how far a user gets who entered it with 0, 1, 2 ... steps behind them. Minutes are summed up in
parallel, also those of one very active user, and then applied in order of time. Funnels of any length take the same
two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.events import norm_type, parsed_properties, post_assignment

DEFAULT_STEPS = ("exposure", "click", "conversion")
KEY = ["experiment_id", "variant_id", "user_id"]


def steps_reached(events: DataFrame, steps=DEFAULT_STEPS) -> DataFrame:
    """For each (experiment, variant, user) with qualifying events, how many of ``steps`` were taken in order."""
    kinds = [F.when(F.col("etype") == s, F.struct("timestamp", F.lit(i).alias("step"))) for i, s in enumerate(steps)]
    taken = F.explode_outer(F.array_compact(F.array(*kinds)))  # a row without a step for other events, so that every user stays
    minutes = events.select(*KEY, taken.alias("e")).groupBy(*KEY, F.date_trunc("minute", "e.timestamp").alias("minute"))
    # sorted, so that steps taken at the same time count in their order
    in_order = F.transform(F.sort_array(F.collect_list("e")), lambda e: e["step"])
    onward = F.aggregate(in_order, F.sequence(F.lit(0), F.lit(len(steps))),
                         lambda reached, step: F.transform(reached, lambda n: F.when(n == step, n + 1).otherwise(n)))
    users = minutes.agg(onward.alias("onward")).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("minute", "onward"))).alias("m"))
    return users.select(*KEY, F.aggregate("m", F.lit(0), lambda n, m: F.get(m["onward"], n)).alias("reached"))


def funnel_counts(events: DataFrame, steps=DEFAULT_STEPS, ordered: bool = True) -> DataFrame:
    """Per (experiment, variant) with qualifying events: users who reached each step (r1..rn). Without ``ordered``, a step
    counts whenever it was taken."""
    q = events.filter(F.col("variant_id").isNotNull() & post_assignment()).select(
        *KEY, "timestamp", norm_type("event_type").alias("etype"))
    if ordered:
        reach = steps_reached(q, steps)
        taken = [F.col("reached") > i for i in range(len(steps))]
    else:
        reach = q.groupBy(*KEY).agg(*[F.max(F.col("etype") == s).alias(f"s{i}") for i, s in enumerate(steps)])
        taken = [F.col(f"s{i}") for i in range(len(steps))]
    return reach.groupBy("experiment_id", "variant_id").agg(*[F.count_if(t).alias(f"r{i}") for i, t in enumerate(taken, start=1)])


def funnel_metrics(events: DataFrame, variants: DataFrame, steps=DEFAULT_STEPS, ordered: bool = True) -> DataFrame:
    counts = funnel_counts(events, steps, ordered)
    per_step = F.array(*[F.struct(F.lit(i).alias("step_order"), F.lit(s).alias("step"),
                                  F.col(f"r{i}").alias("users_reached"))
                         for i, s in enumerate(steps, start=1)])
    rows = counts.select("experiment_id", "variant_id", F.col("r1").alias("first"), F.explode(per_step).alias("s"))
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    out = rows.join(v, "variant_id", "left")
    reached = F.col("s.users_reached").cast("long")
    rate = F.when(F.col("first") > 0, F.round(reached * 100.0 / F.col("first"), 2)).otherwise(0.0)
    return out.select("experiment_id", "variant_id", "variant_key", F.col("s.step_order").cast("int").alias("step_order"),
                      F.col("s.step").alias("step"), reached.alias("users_reached"), rate.alias("conversion_rate"))


def funnel_summary(events: DataFrame, steps=DEFAULT_STEPS, ordered: bool = True) -> DataFrame:
    counts = funnel_counts(events, steps, ordered)
    ent = F.col("r1").cast("long")
    comp = F.col(f"r{len(steps)}").cast("long")
    return counts.select("experiment_id", "variant_id", ent.alias("entered"), comp.alias("completed"),
                         F.when(ent > 0, F.round(comp * 100.0 / ent, 2)).otherwise(0.0).alias("overall_rate"))


def user_journeys(events: DataFrame, variants: DataFrame, min_len: int = 3) -> DataFrame:
    """Per (experiment, user) with >= min_len events: ordered event types, count, value, sessions."""
    props = parsed_properties("properties")
    ev = events.select(
        "experiment_id", "user_id", "variant_id", "session_id",
        F.struct(F.col("timestamp").alias("ts"), F.col("id"), norm_type("event_type").alias("t")).alias("e"),
        F.coalesce(props["value"], F.lit(0.0)).alias("value"),
    )
    agg = ev.groupBy("experiment_id", "user_id").agg(
        F.count("*").alias("event_count"),
        F.collect_list("e").alias("events"),
        F.sum("value").alias("total_value"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("variant_id").alias("variant_id"),
    ).filter(F.col("event_count") >= min_len)
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    out = agg.join(v, "variant_id", "left")
    return out.select(
        "experiment_id", "user_id", "variant_key",
        F.transform(F.array_sort("events"), lambda x: x["t"]).alias("journey"),
        F.col("event_count").cast("long"), F.col("total_value").cast("double"), F.col("sessions").cast("long"),
    )


def cohort_retention(assignments: DataFrame, events: DataFrame) -> DataFrame:
    cohorts = assignments.select("experiment_id", "user_id", F.to_date("assigned_at").alias("cohort_date"))
    sizes = cohorts.groupBy("experiment_id", "cohort_date").agg(F.count("*").alias("cohort_size"))
    activity = events.select("experiment_id", "user_id", F.to_date("timestamp").alias("d")).distinct()
    active = (cohorts.join(activity, ["experiment_id", "user_id"])
              .filter(F.col("d") >= F.col("cohort_date"))
              .select("experiment_id", "cohort_date", "user_id",
                      F.date_diff(F.col("d"), F.col("cohort_date")).alias("day_offset")))
    counts = active.groupBy("experiment_id", "cohort_date", "day_offset").agg(
        F.count_distinct("user_id").alias("active_users"))
    out = counts.join(sizes, ["experiment_id", "cohort_date"])
    return out.select("experiment_id", "cohort_date", F.col("day_offset").cast("int"),
                      F.col("cohort_size").cast("long"), F.col("active_users").cast("long"),
                      F.round(F.col("active_users") * 100.0 / F.col("cohort_size"), 2).alias("retention_pct"))
