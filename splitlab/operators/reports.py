"""Dashboard, report and listing queries.

Dimension lookups (experiments, variants, users) are joined after aggregation wherever possible, so the
joins touch aggregated rows only; lookups on raw events use a size-checked broadcast. Date windows are
written as timestamp ranges on the stored ``timestamp`` column so Parquet can skip row groups. Top-k
listings use ``orderBy(...).limit(k)`` (per-partition top-k, then a merge of k rows per partition), and
ranks are numbered on the k surviving rows only. Totals are attached with scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import CONVERSION, filter_events, norm_type, post_assignment, prepare_events
from ..functions.stats import Z95, pooled_z_pvalue, wilson_bounds
from .results import with_control
from .rollups import daily_stats_direct

GROUP = ["experiment_id", "variant_id"]


def since_days(as_of: str, days: int, col: str = "timestamp") -> Column:
    """UTC date of ``col`` >= as_of - days, written as a timestamp bound (pushed to the scan)."""
    return F.col(col) >= F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of)), days))


def on_day(day: str, col: str = "timestamp") -> Column:
    start = F.to_timestamp(F.to_date(F.lit(day)))
    return (F.col(col) >= start) & (F.col(col) < start + F.expr("INTERVAL 1 DAY"))


def _exp_names(experiments: DataFrame, status_name: str = "experiment_status") -> DataFrame:
    return experiments.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"),
                              F.col("status").alias(status_name))


def _variant_info(variants: DataFrame) -> DataFrame:
    return variants.select(F.col("id").alias("variant_id"), F.col("name").alias("variant_name"), "is_control",
                           "allocation_pct", F.col("key").alias("variant_key"))


def _window_totals(ev: DataFrame, keys: list) -> DataFrame:
    return ev.groupBy(*keys).agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg((norm_type("event_type") == CONVERSION).cast("double")).alias("conversion_rate"),
    )


# ------------------------------------------------------------------------------------ experiment catalogue
def experiments_with_variants(experiments: DataFrame, variants: DataFrame) -> DataFrame:
    nested = variants.groupBy("experiment_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("id"), F.col("key"), F.col("name"), F.col("allocation_pct"), F.col("is_control")
        ))).alias("variants"),
        F.sum("allocation_pct").alias("allocation_total"),
    )
    out = experiments.select("id", "key", "name", "status", "version").join(
        nested.withColumnRenamed("experiment_id", "id"), "id", "left"
    )
    arr = F.coalesce(F.col("variants"), F.array().cast(nested.schema["variants"].dataType))
    return out.select(
        "id", "key", "name", "status", "version", arr.alias("variants"), F.size(arr).alias("variant_count"),
        F.coalesce(F.col("allocation_total"), F.lit(0)).cast("long").alias("allocation_total"),
    )


def assignments_enriched(assignments: DataFrame, experiments: DataFrame, variants: DataFrame) -> DataFrame:
    e = experiments.select(F.col("id").alias("experiment_id"), F.col("key").alias("experiment_key"),
                                             F.col("name").alias("experiment_name"))
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"),
                                          F.col("name").alias("variant_name"))
    out = assignments.join(e, "experiment_id", "left").join(v, "variant_id", "left")
    return out.select("id", "experiment_id", "experiment_key", "experiment_name", "user_id", "variant_id",
                      "variant_key", "variant_name", "source", "assigned_at", "enrolled_at")


def active_experiments(experiments: DataFrame, variants: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    active = experiments.filter(F.col("status") == F.lit("ACTIVE"))
    total = active.agg(F.count("*")).scalar()
    page = active.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(offset + limit)
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    page = page.withColumn("position", F.row_number().over(w).cast("long")).filter(F.col("position") > offset)
    counts = variants.groupBy(F.col("experiment_id").alias("id")).agg(F.count("*").alias("variant_count"))
    out = page.join(counts, "id", "left")
    return out.select("id", "key", "name", "created_at",
                      F.coalesce(F.col("variant_count"), F.lit(0)).cast("long").alias("variant_count"),
                      "position", total.cast("long").alias("total"))


# ----------------------------------------------------------------------------------------- dashboards
def experiment_performance(experiments: DataFrame, variants: DataFrame, events: DataFrame, day: str) -> DataFrame:
    stats = daily_stats_direct(events.filter(on_day(day)))
    act = experiments.filter(F.col("status") == F.lit("ACTIVE")).select(
        F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"), "status")
    v = variants.select("experiment_id", F.col("id").alias("variant_id"), F.col("name").alias("variant_name"),
                        "is_control", "allocation_pct")
    out = act.join(v, "experiment_id", "left").join(stats, ["experiment_id", "variant_id"], "left")
    return out.select("experiment_id", "variant_id", "experiment_name", "status", "variant_name", "is_control",
                      "allocation_pct", "total_events", "exposures", "conversions", "unique_users",
                      "conversion_rate", "avg_value_per_user", "avg_session_duration")


def dashboard_overview(experiments: DataFrame, variants: DataFrame, events: DataFrame, as_of: str,
                       days: int = 30) -> DataFrame:
    ev = events.filter(since_days(as_of, days)).withColumn("event_date", F.to_date("timestamp"))
    agg = _window_totals(ev, [*GROUP, "event_date"])
    out = agg.join(_exp_names(experiments), "experiment_id", "left").join(_variant_info(variants), "variant_id", "left")
    return out.select("experiment_id", "variant_id", "event_date", "experiment_name", "experiment_status",
                      "variant_name", "is_control", "allocation_pct", "total_events", "unique_users",
                      "conversion_rate")


def experiment_details(variants: DataFrame, events: DataFrame, experiment_id: int, as_of: str,
                       days: int = 7) -> DataFrame:
    ev = prepare_events(events.filter((F.col("experiment_id") == experiment_id) & since_days(as_of, days)))
    agg = ev.groupBy("variant_id").agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
        F.avg(F.col("is_conversion").cast("double")).alias("conversion_rate"), F.avg("score").alias("avg_score"),
    )
    out = agg.join(_variant_info(variants), "variant_id", "left")
    return out.select("variant_id", "variant_name", "is_control", "allocation_pct", "total_events",
                      "unique_users", "conversion_rate", "avg_score")


def realtime_metrics(experiments: DataFrame, variants: DataFrame, events: DataFrame, day: str) -> DataFrame:
    agg = _window_totals(events.filter(on_day(day)), GROUP)
    out = agg.join(_exp_names(experiments), "experiment_id", "left").join(_variant_info(variants), "variant_id", "left")
    return out.select("experiment_id", "variant_id", "experiment_name", "variant_name", "is_control",
                      "total_events", "unique_users", "conversion_rate")


def trend_analysis(experiments: DataFrame, variants: DataFrame, events: DataFrame, as_of: str,
                   days: int = 14) -> DataFrame:
    ev = events.filter(since_days(as_of, days)).withColumn("event_date", F.to_date("timestamp"))
    agg = _window_totals(ev, ["event_date", *GROUP])
    out = agg.join(_exp_names(experiments), "experiment_id", "left").join(_variant_info(variants), "variant_id", "left")
    return out.select("event_date", "experiment_id", "variant_id", "experiment_name", "variant_name", "is_control",
                      "total_events", "unique_users", "conversion_rate")


def top_experiments(experiments: DataFrame, events: DataFrame, as_of: str, days: int = 30, k: int = 10) -> DataFrame:
    ev = prepare_events(events.filter(since_days(as_of, days)))
    agg = ev.groupBy("experiment_id").agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("total_users"),
        F.avg(F.col("is_conversion").cast("double")).alias("avg_conversion_rate"), F.avg("score").alias("avg_score"),
    )
    order = [F.col("total_events").desc(), F.col("experiment_id").asc()]
    top = agg.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    out = top.join(_exp_names(experiments), "experiment_id", "left")
    return out.select("experiment_id", "experiment_name", "experiment_status", "total_events", "total_users",
                      "avg_conversion_rate", "avg_score", "rank")


def experiment_health(experiments: DataFrame, events: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    ev = events.filter(since_days(as_of, days)).withColumn("d", F.to_date("timestamp"))
    agg = ev.groupBy("experiment_id").agg(
        F.count_distinct("variant_id").alias("variant_count"), F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("total_users"), F.min("d").alias("first_event_date"),
        F.max("d").alias("last_event_date"), F.count_distinct("d").alias("active_days"),
    )
    out = agg.join(_exp_names(experiments), "experiment_id", "left")
    return out.select("experiment_id", "experiment_name", "experiment_status", "variant_count", "total_events",
                      "total_users", "first_event_date", "last_event_date", "active_days")


def experiment_trend_history(events: DataFrame, experiment_id: int, points: int = 90) -> DataFrame:
    ev = events.filter(F.col("experiment_id") == experiment_id).withColumn("event_date", F.to_date("timestamp"))
    agg = _window_totals(ev, ["event_date"])
    latest = agg.orderBy(F.col("event_date").desc()).limit(points)
    return latest.withColumn("days_back", F.row_number().over(Window.orderBy(F.col("event_date").desc()))).select(
        "event_date", "total_events", "unique_users", "conversion_rate", "days_back")


# -------------------------------------------------------------------------------------------- listings
def list_page(df: DataFrame, order: list[Column], limit: int, offset: int = 0, filters: dict | None = None,
              with_total: bool = True) -> DataFrame:
    """One page (positions offset+1 .. offset+limit) of ``df`` in ``order`` (give a unique tie-breaker last),
    with 1-based ``position``, and ``total`` / ``page`` when asked. Only offset+limit rows ever leave the
    per-partition top-k; the total is a scalar subquery."""
    for col, value in (filters or {}).items():
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    head = df.orderBy(*order).limit(offset + limit)
    page = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).filter(
        F.col("position") > offset)
    if with_total:
        page = page.withColumns({"total": df.agg(F.count("*")).scalar().cast("long"),
                                 "page": F.lit(offset // limit + 1).cast("int")})
    return page


def user_listing_page(users: DataFrame, is_active: bool | None = None, limit: int = 20, offset: int = 0) -> DataFrame:
    """A page of users, newest first, with the total and the page number."""
    return list_page(users.select("user_id", "email", "name", "is_active", "created_at"),
                     [F.col("created_at").desc(), F.col("user_id").asc()], limit, offset, {"is_active": is_active})


def report_listing_page(reports: DataFrame, experiment_id: int | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of the daily reports, newest day first."""
    order = [F.col("report_date").desc(), F.col("experiment_id").asc(), F.col("variant_id").asc()]
    page = list_page(reports, order, limit, offset, {"experiment_id": experiment_id}, with_total=False)
    return page.select(
        "experiment_id", "variant_id", "report_date", "position", "experiment_name", "variant_name", "is_control",
        "total_events", "unique_users", "total_score", "avg_score", "conversion_rate", "statistical_significance",
        "ci_lower", "ci_upper")


def event_listing_page(events: DataFrame, experiment_id: int, event_type: str | None = None, limit: int = 100,
                       offset: int = 0) -> DataFrame:
    ev = filter_events(events, experiment_id=experiment_id, event_types=[event_type] if event_type else None)
    page = list_page(ev.select("id", "user_id", "event_type", "timestamp"),
                     [F.col("timestamp").desc(), F.col("id").asc()], limit, offset)
    return page.select("id", "user_id", "event_type", "timestamp", "position", "total", "page")


def user_timeline(events: DataFrame, variants: DataFrame, user_id: Column | str, limit: int = 100) -> DataFrame:
    """Newest events of one user (``user_id`` may be a literal or a scalar-subquery Column)."""
    uid = F.lit(user_id) if isinstance(user_id, str) else user_id
    order = [F.col("timestamp").desc(), F.col("id").asc()]
    head = events.filter(F.col("user_id") == uid).orderBy(*order).limit(limit)
    head = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    return head.join(v, "variant_id", "left").select("id", "experiment_id", "variant_key", "event_type",
                                                     "timestamp", "properties", "rank")


def most_active_user(events: DataFrame) -> Column:
    """Scalar subquery: the user with most events (ties: smallest user_id)."""
    per_user = events.groupBy("user_id").agg(F.count("*").alias("n"))
    return per_user.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id").scalar()


def user_analytics(events: DataFrame, users: DataFrame, as_of: str, k: int = 100) -> DataFrame:
    start = F.to_timestamp(F.lit(as_of)) - F.expr("INTERVAL 1 DAY")
    ev = events.filter(F.col("timestamp") >= start).select("user_id", norm_type("event_type").alias("t"))
    agg = ev.groupBy("user_id").agg(
        F.count("*").alias("event_count"), F.count_if(F.col("t") == "conversion").alias("conversions"),
        F.count_if(F.col("t") == "click").alias("clicks"), F.count_if(F.col("t") == "page_view").alias("views"),
    )
    order = [F.col("event_count").desc(), F.col("user_id").asc()]
    top = agg.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    u = users.select("user_id", F.col("name").alias("user_name"), F.col("email").alias("user_email"), "is_active")
    return top.join(u, "user_id", "left").select("user_id", "user_name", "user_email", "is_active", "event_count",
                                                 "conversions", "clicks", "views", "rank")


def user_segment_analysis(events: DataFrame, users: DataFrame, experiments: DataFrame, variants: DataFrame,
                          as_of: str, k: int = 50) -> DataFrame:
    start = F.to_timestamp(F.lit(as_of)) - F.expr("INTERVAL 7 DAYS")
    ev = events.filter(F.col("timestamp") >= start).select("user_id", *GROUP, norm_type("event_type").alias("t"))
    agg = ev.groupBy("user_id", *GROUP).agg(
        F.count("*").alias("event_count"), F.count_if(F.col("t") == "conversion").alias("conversions"),
        F.count_if(F.col("t") == "click").alias("clicks"),
    )
    order = [F.col("event_count").desc(), F.col("user_id").asc_nulls_first(),
             F.col("experiment_id").asc_nulls_first(), F.col("variant_id").asc_nulls_first()]
    top = agg.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    u = users.select("user_id", F.col("name").alias("user_name"), "is_active")
    e = experiments.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"))
    v = variants.select(F.col("id").alias("variant_id"), F.col("name").alias("variant_name"))
    out = top.join(u, "user_id", "left").join(e, "experiment_id", "left").join(v, "variant_id", "left")
    return out.select("user_id", "experiment_id", "variant_id", "user_name", "is_active", "experiment_name",
                      "variant_name", "event_count", "conversions", "clicks", "rank")


def experiment_user_wide(experiments: DataFrame, variants: DataFrame, assignments: DataFrame,
                         users: DataFrame) -> DataFrame:
    e = experiments.select(F.col("id").alias("experiment_id"), F.col("key").alias("experiment_key"),
                           F.col("name").alias("experiment_name"), F.col("status").alias("experiment_status"))
    v = variants.select(F.col("id").alias("variant_id"), F.col("experiment_id").alias("v_exp"),
                        F.col("key").alias("variant_key"), "is_control")
    u = users.select("user_id", F.col("email").alias("user_email"), F.col("is_active").alias("user_active"))
    out = (assignments.join(e, "experiment_id")
           .join(v, "variant_id").filter(F.col("v_exp") == F.col("experiment_id"))
           .join(u, "user_id"))
    return out.select(F.col("id").alias("assignment_id"), "experiment_key", "experiment_name", "experiment_status",
                      "variant_key", "is_control", "user_id", "user_email", "user_active", "assigned_at",
                      "enrolled_at")


def user_profile_wide(users: DataFrame, assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    a = assignments.select("user_id", F.col("id").alias("assignment_id"), "experiment_id", "variant_id", "assigned_at")
    e = experiments.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name"),
                           F.col("status").alias("experiment_status"))
    out = users.select("user_id", "name", "email", "is_active").join(a, "user_id", "left").join(
        e, "experiment_id", "left")
    return out.select("user_id", "name", "email", "is_active", "assignment_id", "experiment_id", "experiment_name",
                      "experiment_status", "variant_id", "assigned_at")


# ------------------------------------------------------------------------------------------------ reports
def experiment_reports(experiments: DataFrame, variants: DataFrame, events: DataFrame, z: float = Z95) -> DataFrame:
    """Daily report rows per (experiment, variant) with Wilson interval and significance vs the day's control."""
    ev = prepare_events(events.filter(F.col("variant_id").isNotNull()))
    day = ev.groupBy(*GROUP, F.col("event_date").alias("report_date")).agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
        F.sum("score").cast("long").alias("total_score"), F.avg("score").alias("avg_score"),
        F.count_if("is_conversion").alias("conversions"), F.avg("session_duration").alias("avg_session_duration"),
    )
    v = variants.select(F.col("id").alias("variant_id"), F.col("name").alias("variant_name"), "is_control")
    rows = day.join(v, "variant_id", "left").join(
        experiments.select(F.col("id").alias("experiment_id"), F.col("name").alias("experiment_name")),
        "experiment_id", "left")
    lo, hi = wilson_bounds(F.col("conversions"), F.col("total_events"), z)
    rows = rows.withColumns({"conversion_rate": F.col("conversions") / F.col("total_events"),
                             "ci_lower": lo, "ci_upper": hi})
    out = with_control(rows, ["variant_id", "conversions", "total_events"], ("experiment_id", "report_date"))
    p = pooled_z_pvalue(F.col("c_conversions"), F.col("c_total_events"), F.col("conversions"), F.col("total_events"))
    sig = F.when(F.col("c_variant_id").isNotNull() & ~F.coalesce(F.col("is_control"), F.lit(False)), p)
    return out.select(
        "experiment_id", "variant_id", "report_date", "experiment_name", "variant_name", "is_control",
        F.col("total_events").cast("long"), F.col("unique_users").cast("long"), "total_score", "avg_score",
        F.col("conversions").cast("long"), "conversion_rate", "avg_session_duration", "ci_lower", "ci_upper",
        sig.alias("statistical_significance"),
    )


def report_performance_summary(reports: DataFrame) -> DataFrame:
    agg = reports.groupBy(*GROUP).agg(
        F.first("experiment_name", ignorenulls=True).alias("experiment_name"),
        F.first("variant_name", ignorenulls=True).alias("variant_name"),
        F.first("is_control", ignorenulls=True).alias("is_control"),
        F.avg("conversion_rate").alias("avg_conversion_rate"),
        F.avg("statistical_significance").alias("avg_significance"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.sum("unique_users").cast("long").alias("total_users"),
        F.count("*").alias("report_days"),
    )
    return agg


def platform_summary(experiments: DataFrame, variants: DataFrame, assignments: DataFrame, users: DataFrame,
                     events: DataFrame) -> DataFrame:
    x = experiments.agg(F.count("*").alias("total_experiments"),
                        F.count_if(F.col("status") == "ACTIVE").alias("active_experiments"))
    n_var = variants.agg(F.count("*")).scalar()
    n_asg = assignments.agg(F.count("*")).scalar()
    n_users = users.agg(F.count("*")).scalar()
    n_active = users.agg(F.count_if(F.col("is_active"))).scalar()
    n_ev = events.agg(F.count("*")).scalar()
    return x.select(
        F.col("total_experiments").cast("long"), F.col("active_experiments").cast("long"),
        n_var.cast("long").alias("total_variants"), n_asg.cast("long").alias("total_assignments"),
        n_active.cast("long").alias("active_users"), n_ev.cast("long").alias("total_events"),
        (F.col("total_experiments") + n_var + n_asg + n_users + n_ev).cast("long").alias("total_records"),
    )


def storage_distribution(events: DataFrame, daily_stats: DataFrame, reports: DataFrame, hot_from: str) -> DataFrame:
    hot = F.to_date(F.lit(hot_from))

    def dist(df: DataFrame, name: str, date_col: Column) -> DataFrame:
        return df.agg(F.count("*").alias("total_rows"), F.count_if(date_col >= hot).alias("hot_rows")).select(
            F.lit(name).alias("table_name"), "total_rows", "hot_rows")

    out = dist(events, "events", F.to_date("timestamp")).unionByName(
        dist(daily_stats, "daily_stats", F.col("event_date"))).unionByName(
        dist(reports, "reports", F.col("report_date")))
    return out.select("table_name", F.col("total_rows").cast("long"), F.col("hot_rows").cast("long"),
                      (F.col("total_rows") - F.col("hot_rows")).cast("long").alias("cold_rows"),
                      F.round(F.try_divide(F.col("hot_rows") * 100.0, F.col("total_rows")), 2).alias("hot_percentage"))


def source_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts (``metric``, ``value``), one row per source, as one union."""
    parts = [df.agg(F.count("*").alias("value")).select(F.lit(label).alias("metric"), F.col("value").cast("long"))
             for label, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def treatment_lift_vs_control(experiments: DataFrame, variants: DataFrame, events: DataFrame, as_of: str,
                              days: int = 7) -> DataFrame:
    """Every non-control variant next to its experiment's control over the last ``days`` days: event
    conversion share, distinct users and relative lift in percent (0 when the control rate is 0)."""
    ev = events.filter(since_days(as_of, days) & F.col("variant_id").isNotNull())
    agg = _window_totals(ev, GROUP)
    info = variants.select(F.col("id").alias("variant_id"), F.col("name").alias("variant_name"), "is_control")
    rows = with_control(agg.join(info, "variant_id"), ["variant_id", "conversion_rate", "unique_users"])
    out = rows.filter(F.col("c_variant_id").isNotNull() & ~F.col("is_control")).join(
        _exp_names(experiments), "experiment_id", "left")
    lift = F.when(F.col("c_conversion_rate") > 0,
                  (F.col("conversion_rate") - F.col("c_conversion_rate")) / F.col("c_conversion_rate") * 100.0
                  ).otherwise(0.0)
    return out.select("experiment_id", "experiment_name", "variant_id", "variant_name", "conversion_rate",
                      F.col("c_conversion_rate").alias("control_rate"), F.col("unique_users").alias("users"),
                      F.col("c_unique_users").alias("control_users"), lift.alias("lift_percentage"))


def table_stats(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and time range per named table: ``{name: (df, time_column)}``."""
    parts = [df.agg(F.count("*").alias("row_count"), F.min(col).alias("min_time"), F.max(col).alias("max_time"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"), "min_time", "max_time")
             for name, (df, col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------- events API
def filter_events_by_properties(events: DataFrame, experiment_id: int, filters: dict[str, str],
                                event_types: list[str] | None = None) -> DataFrame:
    """Post-assignment events of an experiment whose top-level properties equal the given texts."""
    cond = (F.col("experiment_id") == experiment_id) & post_assignment()
    for key, value in filters.items():
        cond = cond & F.coalesce(F.get_json_object("properties", f"$.{key}") == F.lit(str(value)), F.lit(False))
    if event_types:
        cond = cond & norm_type("event_type").isin(*event_types)
    return events.filter(cond).select("id", "user_id", "variant_id", "event_type", "timestamp")


def validate_batch_events(events: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """The submitted events with ``accepted`` and the ordered codes of their ``errors``."""
    known = experiments.select(F.col("id").alias("experiment_id"), F.lit(True).alias("_known"))
    a = assignments.select("experiment_id", "user_id", F.lit(True).alias("_assigned")).dropDuplicates(
        ["experiment_id", "user_id"])
    ev = events.join(known, "experiment_id", "left").join(a, ["experiment_id", "user_id"], "left")

    def bad_len(col: str, lo: int, hi: int) -> Column:
        n = F.char_length(F.col(col))
        return n.isNull() | (n < lo) | (n > hi)

    errors = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("experiment_id") > 0, F.lit(False)) | F.col("_known").isNull(),
               F.lit("unknown_experiment")),
        F.when(bad_len("user_id", 1, 255), F.lit("bad_user_id")),
        F.when(bad_len("event_type", 1, 50), F.lit("bad_event_type")),
        F.when(F.coalesce(F.char_length("session_id") > 255, F.lit(False)), F.lit("bad_session_id")),
        F.when(F.coalesce(F.char_length("request_id") > 255, F.lit(False)), F.lit("bad_request_id")),
        F.when(F.col("_assigned").isNull(), F.lit("no_assignment")),
    ))
    return ev.select(*events.columns, (F.size(errors) == 0).alias("accepted"), errors.alias("errors"))
