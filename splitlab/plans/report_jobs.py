"""Dashboard, report, listing and journey jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import funnels as FN
from ..operators import reports as RP
from ..operators import revenue as RV
from ..operators import rollups as R
from ..sources import cdc as C
from ..sources.sinks import write_partitions, write_table
from .common import DEFAULT_AS_OF, open_tables, output_dir

log = logging.getLogger(__name__)

LAST_DAY = "2025-03-31"
HOT_FROM = "2025-03-01"


def experiments_with_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.experiments_with_variants(t.experiments, t.variants)


def assignments_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.assignments_enriched(t.assignments, t.experiments, t.variants)


def experiment_performance(spark: SparkSession, base_dir: str, day: str = LAST_DAY) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.experiment_performance(t.experiments, t.variants, t.exp_events, day)


def dashboard_overview(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.dashboard_overview(t.experiments, t.variants, t.exp_events, as_of)


def experiment_details(spark: SparkSession, base_dir: str, experiment_id: int = 1,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.experiment_details(t.variants, t.exp_events, experiment_id, as_of)


def realtime_metrics(spark: SparkSession, base_dir: str, day: str = LAST_DAY) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.realtime_metrics(t.experiments, t.variants, t.exp_events, day)


def trend_analysis(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.trend_analysis(t.experiments, t.variants, t.exp_events, as_of)


def top_experiments(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.top_experiments(t.experiments, t.exp_events, as_of)


def experiment_health(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.experiment_health(t.experiments, t.exp_events, as_of)


def experiment_trend_history(spark: SparkSession, base_dir: str, experiment_id: int = 1) -> DataFrame:
    return RP.experiment_trend_history(open_tables(spark, base_dir).exp_events, experiment_id)


def active_experiments(spark: SparkSession, base_dir: str, limit: int = 20, offset: int = 0) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.active_experiments(t.experiments, t.variants, limit, offset)


def event_listing_page(spark: SparkSession, base_dir: str, experiment_id: int = 1, event_type: str | None = "click",
                       limit: int = 100, offset: int = 200) -> DataFrame:
    return RP.event_listing_page(open_tables(spark, base_dir).exp_events, experiment_id, event_type, limit, offset)


def user_timeline(spark: SparkSession, base_dir: str, user_id: str | None = None, limit: int = 100) -> DataFrame:
    """Newest events of one user; by default the most active user."""
    t = open_tables(spark, base_dir)
    events = t.exp_events
    who = user_id if user_id is not None else RP.most_active_user(events)
    return RP.user_timeline(events, t.variants, who, limit)


def user_analytics(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.user_analytics(t.exp_events, t.app_users, as_of)


def user_segment_analysis(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.user_segment_analysis(t.exp_events, t.app_users, t.experiments, t.variants, as_of)


def experiment_user_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.experiment_user_wide(t.experiments, t.variants, t.assignments, t.app_users)


def user_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.user_profile_wide(t.app_users, t.assignments, t.experiments)


def experiment_reports(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Daily report rows, written partitioned by report month. Months without events keep what is stored."""
    t = open_tables(spark, base_dir)
    reports = RP.experiment_reports(t.experiments, t.variants, t.exp_events)
    out = output_dir(spark, "experiment_reports", path)
    write_partitions(reports.withColumn("report_month", F.date_format("report_date", "yyyy-MM")), out, ["report_month"],
                     ["experiment_id", "variant_id", "report_date"])
    return spark.read.parquet(out).drop("report_month")


def report_performance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.report_performance_summary(RP.experiment_reports(t.experiments, t.variants, t.exp_events))


def report_listing_page(spark: SparkSession, base_dir: str, experiment_id: int | None = None, limit: int = 100,
                        offset: int = 100) -> DataFrame:
    t = open_tables(spark, base_dir)
    reports = RP.experiment_reports(t.experiments, t.variants, t.exp_events)
    return RP.report_listing_page(reports, experiment_id, limit, offset)


def user_listing_page(spark: SparkSession, base_dir: str, is_active: bool | None = True, limit: int = 20,
                      offset: int = 20) -> DataFrame:
    return RP.user_listing_page(open_tables(spark, base_dir).app_users, is_active, limit, offset)


def multi_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.multi_touch_attribution(open_tables(spark, base_dir).exp_events)


def revenue_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RV.revenue_impact(t.variants, t.exp_events)


def platform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.platform_summary(t.experiments, t.variants, t.assignments, t.app_users, t.exp_events)


def storage_distribution(spark: SparkSession, base_dir: str, hot_from: str = HOT_FROM) -> DataFrame:
    t = open_tables(spark, base_dir)
    ev = t.exp_events
    return RP.storage_distribution(ev, R.daily_stats_direct(ev), RP.experiment_reports(t.experiments, t.variants, ev),
                                   hot_from)


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.table_stats({
        "experiments": (t.experiments, "created_at"), "variants": (t.variants, "created_at"),
        "app_users": (t.app_users, "created_at"), "assignments": (t.assignments, "assigned_at"),
        "exp_events": (t.exp_events, "timestamp"), "outbox_events": (t.outbox_events, "created_at"),
    })


def filter_events_by_properties(spark: SparkSession, base_dir: str, experiment_id: int = 1,
                                filters: dict | None = None) -> DataFrame:
    flt = filters if filters is not None else {"device": "mobile", "page": "/checkout"}
    return RP.filter_events_by_properties(open_tables(spark, base_dir).exp_events, experiment_id, flt)


def validate_batch_events(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Validate submitted events; accepted events and the quarantine (with codes) are written separately, whole."""
    t = open_tables(spark, base_dir)
    checked = RP.validate_batch_events(t.exp_events, t.experiments, t.assignments)
    out = output_dir(spark, "validated_events", path)
    outcome = F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    write_table(checked.withColumn("outcome", outcome), out, ["outcome"], ["experiment_id", "id"])
    stored = spark.read.parquet(out)
    counts = {r.outcome: r.n for r in stored.groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    log.info("validated events: %d accepted, %d rejected", counts.get("accepted", 0), counts.get("quarantine", 0))
    return stored.select("id", "experiment_id", "user_id", "accepted", "errors")


def funnel_metrics(spark: SparkSession, base_dir: str, steps=FN.DEFAULT_STEPS) -> DataFrame:
    t = open_tables(spark, base_dir)
    return FN.funnel_metrics(t.exp_events, t.variants, steps)


def funnel_summary(spark: SparkSession, base_dir: str, steps=FN.DEFAULT_STEPS) -> DataFrame:
    return FN.funnel_summary(open_tables(spark, base_dir).exp_events, steps)


def user_journeys(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    t = open_tables(spark, base_dir)
    return FN.user_journeys(t.exp_events, t.variants, min_len)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return FN.cohort_retention(t.assignments, t.exp_events)


def treatment_lift_vs_control(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, base_dir)
    return RP.treatment_lift_vs_control(t.experiments, t.variants, t.exp_events, as_of)


def source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events captured and processed, events stored, assignments created."""
    t = open_tables(spark, base_dir)
    return RP.source_counts({"Events processed": C.captured_events(t.cdc_messages), "Events stored": t.exp_events,
                             "Assignments created": t.assignments})


def funnel_any_order(spark: SparkSession, base_dir: str, steps=FN.DEFAULT_STEPS) -> DataFrame:
    """Funnel where each step counts users with any event of its type, regardless of order."""
    t = open_tables(spark, base_dir)
    return FN.funnel_metrics(t.exp_events, t.variants, steps, ordered=False)
