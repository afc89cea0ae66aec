"""Event rollups: hourly and daily statistics, per-user statistics, type/day breakdowns and quantiles.

Scale notes
* Counts and sums aggregate partially on the map side, so a hot experiment or a bot user only adds rows to
  the partial aggregation buffers, not to one reducer.
* The hourly state holds users and sessions as bitmaps. Days, weeks or any period are answered by adding up stored
  hours without rereading events, and distinct counts stay exact at any size.
* Exact distinct counts straight from events use ``count_distinct`` (Spark plans them as a two-level
  aggregation keyed by the distinct value, which spreads a hot group over all reducers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.events import CONVERSION, norm_type, post_assignment, prepare_events, ratio_or_null, share
from ..functions.quantiles import exact_quantiles
from .members import KINDS, by_group, count_members, member_bits, united_members

HLL_LG_K = 16
BOUNCE_MS = 5000
GROUP = ["experiment_id", "variant_id"]


# --------------------------------------------------------------------------------------------- hourly / daily
_SUMS = ["total_events", "exposures", "conversions", "clicks", "pageviews", "total_value", "total_score",
         "session_duration_sum", "bounces"]
HOUR = ["event_date", "event_hour"]
STATE_KEYS = ["event_month", *GROUP, *HOUR, "kind", "bucket"]


def hourly_visits(events: DataFrame) -> DataFrame:
    """Valid events summed up per (experiment, variant, UTC date, hour, user, session), which spreads a hot group."""
    ev = prepare_events(events).filter(F.col("is_valid"))
    return ev.groupBy(*GROUP, *HOUR, "user_id", "session_id").agg(
        F.count("*").alias("total_events"),
        F.count_if("is_exposure").alias("exposures"),
        F.count_if("is_conversion").alias("conversions"),
        F.count_if("is_click").alias("clicks"),
        F.count_if("is_pageview").alias("pageviews"),
        F.sum("value").alias("total_value"),
        F.sum("score").alias("total_score"),
        F.sum("session_duration").alias("session_duration_sum"),
        F.count_if(F.col("duration") <= BOUNCE_MS).alias("bounces"),
    )


def hourly_state(visits: DataFrame, numbers: DataFrame) -> DataFrame:
    """Mergeable hourly state: for each (experiment, variant, date, hour) a row of sums, and a bitmap of its users and of
    its sessions for each bucket of their ``numbers``, so that distinct counts over any period stay exact."""
    sums = visits.groupBy(*GROUP, *HOUR).agg(*[F.sum(c).alias(c) for c in _SUMS])
    sums = sums.withColumns({"kind": F.lit("sums"), "bucket": F.lit(0).cast("long")})
    state = sums.unionByName(member_bits(visits, numbers, [*GROUP, *HOUR]), allowMissingColumns=True)
    return state.withColumn("event_month", F.date_format("event_date", "yyyy-MM"))


def add_states(state: DataFrame, keys: list[str] = STATE_KEYS) -> DataFrame:
    """One row for each of ``keys``: sums added up, bitmaps united."""
    return by_group(state, keys).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS], united_members().alias("members"))


def _totals(state: DataFrame, *period: str) -> DataFrame:
    """Sums and exact distinct users and sessions of each period; ``state`` has one bitmap for each of its buckets."""
    return state.groupBy(*GROUP, *period).agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[count_members(k).alias(f"unique_{k}") for k in KINDS])


def finalize_hourly(state: DataFrame) -> DataFrame:
    n = F.col("total_events").cast("double")
    return _totals(state, *HOUR).select(
        *GROUP, "event_date", "event_hour",
        F.col("total_events").cast("long"), F.col("exposures").cast("long"), F.col("conversions").cast("long"),
        F.col("clicks").cast("long"), F.col("pageviews").cast("long"), "unique_users", "unique_sessions",
        F.col("total_value").cast("double"), (F.col("total_value") / n).alias("avg_value"),
        F.col("total_score").cast("long"), (F.col("total_score") / n).alias("avg_score"),
        (F.col("session_duration_sum") / n).alias("avg_session_duration"),
        (F.col("bounces") / n).alias("bounce_rate"),
    )


def daily_from_hourly(state: DataFrame) -> DataFrame:
    """Daily report rows by merging the stored hourly state (no event reread)."""
    return _finalize_daily(_totals(add_states(state, [*GROUP, "event_date", "kind", "bucket"]), "event_date"))


def _finalize_daily(day: DataFrame) -> DataFrame:
    n = F.col("total_events").cast("double")
    return day.select(
        *GROUP, "event_date",
        F.col("total_events").cast("long"), F.col("exposures").cast("long"), F.col("conversions").cast("long"),
        F.col("clicks").cast("long"), F.col("pageviews").cast("long"),
        F.col("unique_users").cast("long"), F.col("unique_sessions").cast("long"),
        share(F.col("conversions"), F.col("exposures")).alias("conversion_rate"),
        share(F.col("clicks"), F.col("pageviews")).alias("click_through_rate"),
        F.col("total_value").cast("double"),
        ratio_or_null(F.col("total_value"), F.col("unique_users")).alias("avg_value_per_user"),
        share(F.col("total_value"), F.col("conversions")).alias("avg_value_per_conversion"),
        (F.col("session_duration_sum") / n).alias("avg_session_duration"),
        ratio_or_null(F.col("total_events"), F.col("unique_users")).alias("avg_events_per_user"),
        (F.col("bounces") / n).alias("bounce_rate"),
    )


def daily_stats_direct(events: DataFrame) -> DataFrame:
    """The daily rollup straight from events in one pass, with exact distinct counts."""
    ev = prepare_events(events).filter(F.col("is_valid"))
    day = ev.groupBy(*GROUP, "event_date").agg(
        F.count("*").alias("total_events"),
        F.count_if("is_exposure").alias("exposures"),
        F.count_if("is_conversion").alias("conversions"),
        F.count_if("is_click").alias("clicks"),
        F.count_if("is_pageview").alias("pageviews"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.sum("value").alias("total_value"),
        F.sum("session_duration").alias("session_duration_sum"),
        F.count_if(F.col("duration") <= BOUNCE_MS).alias("bounces"),
    )
    return _finalize_daily(day)


# ------------------------------------------------------------------------------------------------ per user
def user_experiment_stats(events: DataFrame, as_of: str, active_days: int = 7) -> DataFrame:
    """Per (experiment, variant, user) over valid events: first times, counts by type, sessions, days, value."""
    ev = prepare_events(events).filter(F.col("is_valid"))
    agg = ev.groupBy(*GROUP, "user_id").agg(
        F.min("timestamp").alias("first_event"),
        F.min(F.when(F.col("is_exposure"), F.col("timestamp"))).alias("first_exposure"),
        F.count("*").alias("total_events"),
        F.count_if("is_conversion").alias("total_conversions"),
        F.count_if("is_click").alias("total_clicks"),
        F.count_if("is_pageview").alias("total_pageviews"),
        F.count_distinct("session_id").alias("session_count"),
        F.sum("session_duration").alias("total_session_duration"),
        F.count_distinct("event_date").alias("days_active"),
        F.sum("value").alias("total_value"),
        F.max("event_date").alias("last_date"),
    )
    return agg.select(
        *GROUP, "user_id", "first_event", "first_exposure",
        *[F.col(c).cast("long") for c in ("total_events", "total_conversions", "total_clicks", "total_pageviews",
                                           "session_count", "total_session_duration", "days_active")],
        F.col("total_value").cast("double"),
        (F.col("total_value") / F.col("total_events")).alias("avg_event_value"),
        (F.col("total_conversions") > 0).alias("has_converted"),
        (F.col("last_date") >= F.date_sub(F.to_date(F.lit(as_of)), active_days)).alias("is_active"),
    )


def user_journey_analysis(user_stats: DataFrame) -> DataFrame:
    """Per (experiment, variant) from user statistics: assigned/exposed/converted users and averages."""
    agg = user_stats.groupBy(*GROUP).agg(
        F.count("*").alias("total_assigned_users"),
        F.count("first_exposure").alias("exposed_users"),
        F.count_if("has_converted").alias("converted_users"),
        F.avg("total_events").alias("avg_events_per_user"),
        F.avg("session_count").alias("avg_sessions_per_user"),
        F.avg("total_session_duration").alias("avg_total_session_duration"),
        F.avg("days_active").alias("avg_days_active"),
        F.avg("total_value").alias("avg_total_value"),
        F.avg(F.when(F.col("has_converted"), F.col("total_value"))).alias("avg_value_per_converter"),
    )
    return agg.select(
        *GROUP, F.col("total_assigned_users").cast("long"), F.col("exposed_users").cast("long"),
        F.col("converted_users").cast("long"),
        (F.col("exposed_users") / F.col("total_assigned_users")).alias("exposure_rate"),
        ratio_or_null(F.col("converted_users"), F.col("exposed_users")).alias("conversion_rate"),
        "avg_events_per_user", "avg_sessions_per_user", "avg_total_session_duration", "avg_days_active",
        "avg_total_value", "avg_value_per_converter",
    )


# --------------------------------------------------------------------------------------- type / time groups
def hourly_type_metrics(events: DataFrame) -> DataFrame:
    ev = prepare_events(events).withColumn("hour", F.date_trunc("hour", "timestamp"))
    return ev.groupBy(*GROUP, F.col("etype").alias("event_type"), "hour").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if("is_valid").alias("valid_events"),
        F.avg("value").alias("avg_value"),
    )


def daily_type_quantiles(events: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Value quantiles per (experiment, variant, type, UTC day) of valid events.

    Exact mode ranks the values of a group in parallel (linear interpolation between closest ranks). Approximate mode
    uses ``percentile_approx``, whose rank error is at most n / accuracy, in a single aggregation.
    """
    keys = [*GROUP, "event_type", "day"]
    ev = prepare_events(events).filter(F.col("is_valid")).select(
        *GROUP, F.col("etype").alias("event_type"), F.col("event_date").alias("day"), "user_id", "value")
    qs = [0.5, 0.95, 0.99]
    counts = [F.count("*").alias("event_count"), F.count_distinct("user_id").alias("unique_users"), F.avg("value").alias("avg_value")]
    if approximate:
        found = ev.groupBy(*keys).agg(*counts, F.percentile_approx("value", qs, accuracy).alias("q"))
    else:
        found = ev.groupBy(*keys).agg(*counts).withColumn("_key", F.struct(*keys)).join(
            exact_quantiles(ev, keys, "value", qs), "_key", "left")
    return found.select(*keys, "event_count", "unique_users", "avg_value", *[
        F.col("q")[k].cast("double").alias(c) for k, c in enumerate(["median_value", "p95_value", "p99_value"])])


def daily_score_stats(events: DataFrame) -> DataFrame:
    ev = prepare_events(events)
    return ev.groupBy(*GROUP, "event_date").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("score").cast("long").alias("total_score"),
        F.avg("score").alias("avg_score"),
        F.avg(F.col("is_conversion").cast("double")).alias("conversion_rate"),
        F.avg("session_duration").alias("avg_session_duration"),
    )


def daily_unique_users_state(events: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Per (experiment, UTC day): exact event count and an HLL sketch of user ids (mergeable)."""
    return events.groupBy("experiment_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("user_id", lg_config_k).alias("users_hll"),
    )


def finalize_unique_users(state: DataFrame) -> DataFrame:
    return state.select("experiment_id", "event_date", F.col("events").cast("long"),
                        F.hll_sketch_estimate("users_hll").cast("long").alias("unique_users_est"))


def merge_unique_users(state: DataFrame, unit: str = "week") -> DataFrame:
    """Distinct-user estimates for longer periods (``week`` / ``month``) by merging daily sketches."""
    period = F.date_trunc(unit, F.col("event_date")).cast("date").alias("period_start")
    return state.groupBy("experiment_id", period).agg(
        F.sum("events").cast("long").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users_hll")).cast("long").alias("unique_users_est"),
    )


def bucketed_event_counts(events: DataFrame, granularity: str = "day", min_sample: int = 100) -> DataFrame:
    """Post-assignment events per (experiment, variant, time bucket, type), groups with >= min_sample users."""
    ev = events.filter(post_assignment()).select(
        *GROUP, "user_id", norm_type("event_type").alias("event_type"),
        (F.col("timestamp") if granularity == "realtime" else F.date_trunc(granularity, "timestamp")).alias("time_bucket"),
    )
    return ev.groupBy(*GROUP, "time_bucket", "event_type").agg(
        F.count("*").alias("event_count"), F.count_distinct("user_id").alias("unique_users")
    ).filter(F.col("unique_users") >= min_sample)


def daily_metrics(variants: DataFrame, events: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per (experiment, date, variant key) over the last ``days`` days before as_of."""
    end = F.to_date(F.lit(as_of))
    ev = events.filter(F.col("variant_id").isNotNull() & post_assignment()).select(
        "experiment_id", "variant_id", "user_id", F.to_date("timestamp").alias("date"),
        (norm_type("event_type") == CONVERSION).alias("conv"),
    ).filter((F.col("date") >= F.date_sub(end, days)) & (F.col("date") < end))
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    per_user = ev.groupBy("experiment_id", "variant_id", "date", "user_id").agg(
        F.count("*").alias("n"), F.max(F.col("conv").cast("int")).alias("conv")
    )
    agg = per_user.groupBy("experiment_id", "variant_id", "date").agg(
        F.count("*").alias("unique_users"), F.sum("n").alias("total_events"), F.sum("conv").alias("conversions")
    )
    out = agg.join(v, "variant_id", "left").groupBy("experiment_id", "date", "variant_key").agg(
        F.sum("unique_users").alias("unique_users"), F.sum("total_events").alias("total_events"),
        F.sum("conversions").alias("conversions"),
    )
    return out.select("experiment_id", "date", "variant_key",
                      *[F.col(c).cast("long") for c in ("unique_users", "total_events", "conversions")])


def experiment_stats(experiments: DataFrame, assignments: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    a = assignments.groupBy("experiment_id").agg(
        F.count("*").alias("total_users"), F.count("enrolled_at").alias("enrolled_users")
    )
    e = events.groupBy("experiment_id").agg(F.count("*").alias("total_events"))
    x = experiments.select(F.col("id").alias("experiment_id"), "status", "starts_at")
    out = x.join(a, "experiment_id", "left").join(e, "experiment_id", "left")
    users = F.coalesce(F.col("total_users"), F.lit(0)).cast("long")
    enrolled = F.coalesce(F.col("enrolled_users"), F.lit(0)).cast("long")
    n_events = F.coalesce(F.col("total_events"), F.lit(0)).cast("long")
    days = F.floor((F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("starts_at")) / F.lit(86400e6))
    return out.select(
        "experiment_id", "status", users.alias("total_users"), enrolled.alias("enrolled_users"),
        n_events.alias("total_events"),
        F.when(users > 0, F.round(n_events / users, 2)).otherwise(0.0).alias("avg_events_per_user"),
        days.cast("long").alias("days_running"),
        F.when(users > 0, F.round(enrolled * 100.0 / users, 2)).otherwise(0.0).alias("enrollment_rate"),
    )


def experiment_stats_simple(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Per experiment: distinct assigned users, events of assigned users, and events per user x 100
    (rounded to 2). Events are counted per (experiment, user) before the join, so the join is 1:1."""
    users = assignments.select("experiment_id", "user_id").distinct()
    per_user = events.groupBy("experiment_id", "user_id").agg(F.count("*").alias("n"))
    j = users.join(per_user, ["experiment_id", "user_id"], "left")
    agg = j.groupBy("experiment_id").agg(F.count("*").alias("total_assignments"),
                                         F.sum(F.coalesce("n", F.lit(0))).alias("total_events"))
    return agg.select("experiment_id", F.col("total_assignments").cast("long"), F.col("total_events").cast("long"),
                      F.when(F.col("total_assignments") > 0,
                             F.round(F.col("total_events") * 100.0 / F.col("total_assignments"), 2))
                      .otherwise(0.0).alias("events_per_user_pct"))


def event_type_stats(events: DataFrame, event_type: str = CONVERSION) -> DataFrame:
    ev = events.filter(post_assignment() & (norm_type("event_type") == F.lit(event_type)))
    return ev.groupBy("experiment_id").agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("unique_users")
    ).select("experiment_id", F.lit(event_type).alias("event_type"), "total_events", "unique_users")


def event_type_distribution(events: DataFrame) -> DataFrame:
    return events.groupBy(norm_type("event_type").alias("event_type")).agg(
        F.count("*").alias("event_count"), F.count_distinct("user_id").alias("unique_users")
    )


def daily_event_trends(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
        F.count_if(norm_type("event_type") == CONVERSION).alias("conversions"),
    )


def hourly_breakdown(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "experiment_id", F.to_date("timestamp").alias("event_date"), F.hour("timestamp").alias("event_hour"),
        norm_type("event_type").alias("event_type"),
    ).agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))


def _with_variant_key(events: DataFrame, variants: DataFrame) -> DataFrame:
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    return events.join(v, "variant_id", "left")


def variant_event_counts(events: DataFrame, variants: DataFrame) -> DataFrame:
    """Per (experiment, variant key) events and distinct users; events without a known variant form the NULL
    key group. The variant lookup is a broadcast join, so events are shuffled only by the aggregation."""
    ev = _with_variant_key(events.select("experiment_id", "variant_id", "user_id"), variants)
    return ev.groupBy("experiment_id", "variant_key").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


def variant_performance(events: DataFrame, variants: DataFrame) -> DataFrame:
    ev = prepare_events(events)
    agg = ev.groupBy("experiment_id", "variant_id").agg(
        F.count("*").alias("events"), F.count_if("is_exposure").alias("exposures"),
        F.count_if("is_conversion").alias("conversions"), F.sum("value").alias("total_revenue"),
        F.sum(F.when(F.col("is_conversion"), F.col("score"))).alias("conv_score_sum"),
    )
    keyed = _with_variant_key(agg, variants).groupBy("experiment_id", "variant_key").agg(
        *[F.sum(c).alias(c) for c in ("events", "exposures", "conversions", "total_revenue", "conv_score_sum")]
    )
    return keyed.select(
        "experiment_id", "variant_key", F.col("events").cast("long"), F.col("exposures").cast("long"),
        F.col("conversions").cast("long"),
        F.round(F.col("conversions") * 100.0 / F.col("events"), 2).alias("conversion_rate"),
        F.col("total_revenue").cast("double"),
        F.try_divide(F.col("conv_score_sum").cast("double"), F.col("conversions").cast("double")).alias("avg_score_converters"),
    )
