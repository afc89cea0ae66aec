"""Rollup and metrics jobs: hourly/daily/user statistics and event breakdowns."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollups as R
from ..operators.members import NUMBERS_SCHEMA, new_numbers
from ..sources.sinks import path_exists, write_partitions, write_table
from .common import DEFAULT_AS_OF, open_tables, output_dir, store


def hourly_state_table(spark: SparkSession, base_dir: str, path: str | None = None,
                       numbers_path: str | None = None) -> DataFrame:
    """Compute the mergeable hourly state and write it partitioned by event month; returns the stored table.

    ``numbers_path`` keeps the numbers of users and sessions. States that are to be added up must share it: a run with the
    same one goes on numbering and replaces only the months it has events for.
    """
    out, numbers = output_dir(spark, "hourly_stats", path), output_dir(spark, "member_numbers", numbers_path)
    visits = R.hourly_visits(open_tables(spark, base_dir).exp_events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = spark.read.schema(NUMBERS_SCHEMA).parquet(numbers) if path_exists(spark, numbers) else None
        new_numbers(visits, known).write.mode("append").parquet(numbers)
        state = R.hourly_state(visits, spark.read.schema(NUMBERS_SCHEMA).parquet(numbers))
        write_partitions(state, out, ["event_month"], ["experiment_id", "variant_id", "event_date"])
    finally:
        visits.unpersist()
    return spark.read.parquet(out)


def build_hourly_stats(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Hourly rollup of valid events (written as mergeable state, read back and finalised)."""
    return R.finalize_hourly(hourly_state_table(spark, base_dir, path))


def build_daily_stats(spark: SparkSession, base_dir: str, hourly_path: str | None = None,
                      path: str | None = None) -> DataFrame:
    """Daily rollup merged from hourly state; the months it holds are written, other stored months stay.

    ``hourly_path`` names state that ``hourly_state_table`` stored earlier; then no event is reread.
    """
    state = spark.read.parquet(hourly_path) if hourly_path else hourly_state_table(spark, base_dir)
    daily = R.daily_from_hourly(state)
    out = output_dir(spark, "daily_stats", path)
    write_partitions(daily.withColumn("event_month", F.date_format("event_date", "yyyy-MM")), out, ["event_month"],
                     ["experiment_id", "variant_id", "event_date"])
    return spark.read.parquet(out).drop("event_month")


def daily_stats_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_stats_direct(open_tables(spark, base_dir).exp_events)


def build_user_experiment_stats(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                                path: str | None = None) -> DataFrame:
    t = open_tables(spark, base_dir)
    out = output_dir(spark, "user_experiment_stats", path)
    write_table(R.user_experiment_stats(t.exp_events, as_of), out, sort_by=["experiment_id", "variant_id", "user_id"])
    return spark.read.parquet(out)


def user_journey_analysis(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.user_journey_analysis(R.user_experiment_stats(t.exp_events, as_of))


def hourly_type_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hourly_type_metrics(open_tables(spark, base_dir).exp_events)


def daily_type_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_type_quantiles(open_tables(spark, base_dir).exp_events)


def daily_type_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_type_quantiles(open_tables(spark, base_dir).exp_events, approximate=True)


def daily_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_score_stats(open_tables(spark, base_dir).exp_events)


def unique_user_sketches(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Mergeable sketches of the distinct users per experiment and day, written for longer periods to build on."""
    state = R.daily_unique_users_state(open_tables(spark, base_dir).exp_events)
    return store(state, output_dir(spark, "daily_unique_users", path), sort_by=["experiment_id", "event_date"])


def daily_unique_users_approx(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return R.finalize_unique_users(unique_user_sketches(spark, base_dir, path))


def bucketed_event_counts(spark: SparkSession, base_dir: str, granularity: str = "day",
                          min_sample: int = 100) -> DataFrame:
    return R.bucketed_event_counts(open_tables(spark, base_dir).exp_events, granularity, min_sample)


def daily_metrics(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.daily_metrics(t.variants, t.exp_events, as_of, days)


def experiment_stats(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.experiment_stats(t.experiments, t.assignments, t.exp_events, as_of)


def event_type_stats(spark: SparkSession, base_dir: str, event_type: str = "conversion") -> DataFrame:
    return R.event_type_stats(open_tables(spark, base_dir).exp_events, event_type)


def event_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.event_type_distribution(open_tables(spark, base_dir).exp_events)


def daily_event_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_event_trends(open_tables(spark, base_dir).exp_events)


def hourly_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hourly_breakdown(open_tables(spark, base_dir).exp_events)


def variant_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.variant_event_counts(t.exp_events, t.variants)


def variant_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.variant_performance(t.exp_events, t.variants)


def experiment_stats_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return R.experiment_stats_simple(t.assignments, t.exp_events)


def weekly_unique_users_approx(spark: SparkSession, base_dir: str, unit: str = "week",
                               sketches_path: str | None = None) -> DataFrame:
    """Distinct users per experiment and week, merged from daily sketches. ``sketches_path`` names those that
    ``unique_user_sketches`` stored earlier; then no event is reread."""
    sketches = spark.read.parquet(sketches_path) if sketches_path else unique_user_sketches(spark, base_dir)
    return R.merge_unique_users(sketches, unit)
