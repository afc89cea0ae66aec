"""Table maintenance jobs (rule checks, cascades, retention, tiering) and request-driven operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..sources.sinks import write_table
from .common import DEFAULT_AS_OF, open_tables, output_dir, store

RETENTION_AS_OF = "2025-04-15T00:00:00Z"
UPDATE_TIME = "2025-04-01T00:00:00Z"
# Retention policies in days per table.
RETENTION_DAYS = {"exp_events": 90, "outbox_events": 30, "assignments": 365, "experiments": 730}


def validate_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return M.validate_experiments(t.experiments, t.variants)


def cascade_delete_experiments(spark: SparkSession, base_dir: str, status: str = "ARCHIVED",
                               path: str | None = None) -> DataFrame:
    """Delete experiments of ``status`` with their variants, assignments and events; counts per table.

    The four remaining tables are written below ``path`` (default: a fresh work folder).
    """
    t = open_tables(spark, base_dir)
    doomed = t.experiments.filter(F.col("status") == status).select("id")
    remaining, counts = M.cascade_delete(doomed, {
        "experiments": (t.experiments, "id"), "variants": (t.variants, "experiment_id"),
        "assignments": (t.assignments, "experiment_id"), "exp_events": (t.exp_events, "experiment_id"),
    })
    _store_remaining(remaining, output_dir(spark, "cascade_delete", path))
    return counts


def retention_cleanup(spark: SparkSession, base_dir: str, as_of: str = RETENTION_AS_OF, dry_run: bool = False,
                      path: str | None = None) -> DataFrame:
    """Retention policy counts; unless a dry run, the kept rows of each table are written below ``path``
    (default: a fresh work folder), events by month so expired months are simply absent."""
    t = open_tables(spark, base_dir)
    tables = {
        "exp_events": (t.exp_events, "timestamp", RETENTION_DAYS["exp_events"], None),
        "outbox_events": (t.outbox_events, "created_at", RETENTION_DAYS["outbox_events"],
                          F.col("processed_at").isNotNull()),
        "assignments": (t.assignments, "assigned_at", RETENTION_DAYS["assignments"], None),
        "experiments": (t.experiments, "created_at", RETENTION_DAYS["experiments"], None),
    }
    plan = M.retention_plan(tables, as_of, dry_run)
    if not dry_run:
        out = output_dir(spark, "retention", path)
        for name, (df, col, days, extra) in tables.items():
            cutoff = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))
            expired = F.col(col) < cutoff
            if extra is not None:
                expired = expired & extra
            kept = df.filter(~F.coalesce(expired, F.lit(False)))
            if name == "exp_events":
                write_table(kept.withColumn("event_month", F.date_format(col, "yyyy-MM")), f"{out}/{name}",
                            ["event_month"])
            else:
                write_table(kept, f"{out}/{name}")
    return plan


def tier_events(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Label events hot/warm/cold/expired and write each non-expired tier to its folder by month."""
    tiers = M.tier_events(open_tables(spark, base_dir).exp_events, as_of)
    out = output_dir(spark, "event_tiers", path)
    kept = tiers.filter(F.col("tier") != "expired").drop("event_date")
    write_table(kept.withColumn("event_month", F.date_format("timestamp", "yyyy-MM")), out,
                ["tier", "event_month"], ["experiment_id", "timestamp"])
    return tiers.select("id", "experiment_id", "event_date", "tier")


def update_assignments(spark: SparkSession, base_dir: str, updates: DataFrame,
                       updated_at: str = UPDATE_TIME) -> DataFrame:
    return M.update_assignments(open_tables(spark, base_dir).assignments, updates, updated_at)


def delete_assignments(spark: SparkSession, base_dir: str, ids: DataFrame, path: str | None = None) -> DataFrame:
    """Delete assignments by id: the remaining table is written, every row is returned with ``deleted``."""
    t = open_tables(spark, base_dir)
    out = output_dir(spark, "assignments_after_delete", path)
    decided = store(M.delete_assignments(t.assignments, ids), f"{out}/decisions")
    kept = t.assignments.join(decided.filter(~F.col("deleted")).select("id"), "id", "left_semi")
    store(kept, f"{out}/assignments", sort_by=["experiment_id", "user_id"])
    return decided


def apply_status_transitions(spark: SparkSession, base_dir: str, requests: DataFrame,
                             path: str | None = None) -> DataFrame:
    """Decide transition requests and write the updated experiments table."""
    t = open_tables(spark, base_dir)
    out = output_dir(spark, "experiments_transitioned", path)
    decided = store(M.apply_status_transitions(t.experiments, requests), f"{out}/decisions")
    store(M.apply_transitions_to_table(t.experiments, decided), f"{out}/experiments")
    return decided


def bulk_create_experiments(spark: SparkSession, definitions: DataFrame, path: str | None = None) -> DataFrame:
    """Create draft experiments and their variants from definitions. One write commits both tables
    (``table=experiments`` and ``table=variants`` below ``path``), so a failed batch leaves nothing behind."""
    write_table(M.created_tables(definitions), output_dir(spark, "experiments_created", path), ["table"])
    return M.bulk_create_experiments(definitions)


def _store_remaining(tables: dict[str, DataFrame], out: str) -> None:
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")


def cascade_delete_users(spark: SparkSession, base_dir: str, user_ids: DataFrame, path: str | None = None) -> DataFrame:
    """Delete users with their assignments and events: the remaining tables are written, counts returned."""
    t = open_tables(spark, base_dir)
    remaining, counts = M.cascade_delete_users(user_ids, t.app_users, t.assignments, t.exp_events)
    _store_remaining(remaining, output_dir(spark, "users_deleted", path))
    return counts


def delete_variants(spark: SparkSession, base_dir: str, ids: DataFrame, path: str | None = None) -> DataFrame:
    """Delete variants but for the last one of an experiment: the remaining table is written, decisions returned."""
    variants = open_tables(spark, base_dir).variants
    decided = M.delete_variants(variants, ids)
    remaining = variants.join(decided.filter("deleted").select("id"), "id", "left_anti")
    _store_remaining({"variants": remaining}, output_dir(spark, "variants_deleted", path))
    return decided
