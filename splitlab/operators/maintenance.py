"""Set-based table maintenance: merges, partial updates, deletes, bulk creation, rule checks, status
transitions, cascades, retention and tiering.

Each operator returns the full outcome as rows (the new table state or a per-row decision) so that a job
can write it in one step; nothing is mutated in place. Parquet has no MERGE, so merges are full outer joins
on the key followed by a write of the merged table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PAIR = ["experiment_id", "user_id"]


def upsert_assignments(assignments: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of assignment rows (one per pair) into the assignment table."""
    a = assignments.select(*PAIR, *[F.col(c).alias(f"a_{c}") for c in (
        "id", "variant_id", "source", "context", "version", "assigned_at", "enrolled_at", "updated_at")],
        F.lit(True).alias("_in_a"))
    b = batch.select(*PAIR, *[F.col(c).alias(f"b_{c}") for c in (
        "id", "variant_id", "source", "context", "version", "assigned_at", "enrolled_at", "updated_at")],
        F.lit(True).alias("_in_b"))
    m = a.join(b, PAIR, "full")
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()

    def from_batch(c: str) -> Column:
        return F.when(in_b, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}"))

    def keep_stored(c: str) -> Column:
        return F.when(in_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}"))

    action = F.when(~in_a, "inserted").when(~in_b, "unchanged").otherwise("updated")
    return m.select(
        *PAIR, keep_stored("id").alias("id"), from_batch("variant_id").alias("variant_id"),
        from_batch("source").alias("source"), from_batch("context").alias("context"),
        keep_stored("version").alias("version"), keep_stored("assigned_at").alias("assigned_at"),
        keep_stored("enrolled_at").alias("enrolled_at"), from_batch("updated_at").alias("updated_at"),
        action.alias("action"),
    )


def update_assignments(assignments: DataFrame, updates: DataFrame, updated_at: str) -> DataFrame:
    """Apply partial updates (id, variant_id?, source?, context?) -- only those three fields may change."""
    u = updates.select("id", F.col("variant_id").alias("u_variant_id"), F.col("source").alias("u_source"),
                       F.col("context").alias("u_context"))
    m = assignments.join(u, "id", "left")
    new_v = F.coalesce(F.col("u_variant_id"), F.col("variant_id"))
    new_s = F.coalesce(F.col("u_source"), F.col("source"))
    new_c = F.coalesce(F.col("u_context"), F.col("context"))
    changed = ~(new_v.eqNullSafe(F.col("variant_id")) & new_s.eqNullSafe(F.col("source"))
                & new_c.eqNullSafe(F.col("context")))
    return m.select(
        "id", "experiment_id", "user_id", new_v.alias("variant_id"), new_s.alias("source"), new_c.alias("context"),
        F.when(changed, F.to_timestamp(F.lit(updated_at))).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("updated"),
    )


def delete_assignments(assignments: DataFrame, ids: DataFrame) -> DataFrame:
    """Every assignment with ``deleted`` = its id is in the request (unknown ids are ignored)."""
    req = ids.select("id").distinct().withColumn("_del", F.lit(True))
    m = assignments.join(req, "id", "left")
    return m.select("id", "experiment_id", "user_id", F.coalesce(F.col("_del"), F.lit(False)).alias("deleted"))


def bulk_create_experiments(definitions: DataFrame) -> DataFrame:
    """Definitions (position, key, name, description, variants array) -> created experiments flattened by
    variant: DRAFT, version 1, seed 'bulk-<key>-<position>'."""
    exp = definitions.select(
        F.col("key").alias("experiment_key"), F.lit("DRAFT").alias("status"),
        F.concat(F.lit("bulk-"), F.col("key"), F.lit("-"), F.col("position").cast("string")).alias("seed"),
        F.lit(1).alias("version"), "variants",
    )
    out = exp.select("experiment_key", "status", "seed", "version", F.explode_outer("variants").alias("v"))
    return out.select("experiment_key", "status", "seed", "version", F.col("v.key").alias("variant_key"),
                      F.col("v.allocation_pct").alias("allocation_pct"), F.col("v.is_control").alias("is_control"))


def created_tables(definitions: DataFrame) -> DataFrame:
    """The rows to insert for ``bulk_create_experiments``: those of both tables in one frame, told apart by ``table``,
    so that one write commits experiments and variants together."""
    flat = bulk_create_experiments(definitions)
    experiments = definitions.select(F.lit("experiments").alias("table"), F.col("key").alias("experiment_key"), "name",
                                     "description").join(
        flat.select("experiment_key", "status", "seed", "version").distinct(), "experiment_key")
    named = definitions.select(F.explode("variants").alias("v"), F.col("key").alias("experiment_key"))
    variants = named.select(F.lit("variants").alias("table"), "experiment_key", F.col("v.key").alias("variant_key"),
                            F.col("v.name").alias("name"), F.col("v.allocation_pct").alias("allocation_pct"),
                            F.col("v.is_control").alias("is_control"))
    return experiments.unionByName(variants, allowMissingColumns=True)


def validate_experiments(experiments: DataFrame, variants: DataFrame) -> DataFrame:
    """Rule violations per experiment, in a fixed order."""
    vs = variants.groupBy("experiment_id").agg(
        F.count("*").alias("n"), F.sum("allocation_pct").alias("alloc"),
        F.count_if((F.col("allocation_pct") < 0) | (F.col("allocation_pct") > 100)).alias("out_of_range"),
        F.count_if(F.col("is_control")).alias("controls"),
        (F.count("key") - F.count_distinct("key")).alias("dup_keys"),
    )
    norm_key = F.lower(F.trim(F.col("key")))
    dup_exp = experiments.groupBy(norm_key.alias("nk")).agg(F.count("*").alias("same_key"))
    x = experiments.withColumn("nk", norm_key).join(vs.withColumnRenamed("experiment_id", "id"), "id", "left") \
        .join(dup_exp, "nk", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    violations = F.array_compact(F.array(
        F.when(n < 2, F.lit("too_few_variants")),
        F.when(F.coalesce(F.col("alloc"), F.lit(0)) != 100, F.lit("allocation_sum")),
        F.when(F.coalesce(F.col("out_of_range"), F.lit(0)) > 0, F.lit("allocation_range")),
        F.when(F.coalesce(F.col("controls"), F.lit(0)) != 1, F.lit("control_count")),
        F.when(F.coalesce(F.col("dup_keys"), F.lit(0)) > 0, F.lit("duplicate_variant_key")),
        F.when(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull() & (F.col("ends_at") <= F.col("starts_at")),
               F.lit("bad_window")),
        F.when(F.col("same_key") > 1, F.lit("duplicate_experiment_key")),
    ))
    return x.select("id", "key", violations.alias("violations"), (F.size(violations) == 0).alias("valid"))


def apply_status_transitions(experiments: DataFrame, requests: DataFrame) -> DataFrame:
    """Accept or reject (id, action) requests against the stored status."""
    r = requests.join(experiments.select("id", "status", "version"), "id")
    active = F.col("status") == "ACTIVE"
    act, pause, archive = (F.col("action") == a for a in ("activate", "pause", "archive"))
    accepted = F.when(act, ~active).when(pause, active).when(archive, F.lit(True)).otherwise(F.lit(False))
    reason = (F.when(act & active, "Experiment is already active")
              .when(pause & ~active, "Only active experiments can be paused")
              .when(~(act | pause | archive), "Unknown action"))
    new_status = F.when(~accepted, F.col("status")).when(act, "ACTIVE").when(pause, "PAUSED").otherwise("ARCHIVED")
    new_version = F.when(accepted & act, F.col("version") + 1).otherwise(F.col("version"))
    return r.select("id", "action", accepted.alias("accepted"), reason.alias("reason"),
                    new_status.alias("new_status"), new_version.cast("int").alias("new_version"))


def apply_transitions_to_table(experiments: DataFrame, decisions: DataFrame) -> DataFrame:
    """The experiments table after the accepted transitions."""
    d = decisions.filter("accepted").select("id", "new_status", "new_version")
    m = experiments.join(d, "id", "left")
    return m.withColumns({"status": F.coalesce("new_status", "status"),
                          "version": F.coalesce("new_version", "version")}).drop("new_status", "new_version")


def cascade_delete(keys: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> tuple[dict, DataFrame]:
    """Remove rows whose key column is in ``keys`` (first column) from each table.

    ``tables`` maps name -> (df, key column). Returns ({name: remaining df}, per-table counts). The key set
    is broadcast only when counted small; otherwise the anti-joins shuffle.
    """
    ids = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()
    remaining, counts = {}, None
    for name, (df, key) in tables.items():
        flagged = df.join(ids.withColumn("_d", F.lit(True)), F.col(key) == F.col("_k"), "left")
        remaining[name] = df.join(ids, F.col(key) == F.col("_k"), "left_anti")
        c = flagged.agg(F.count_if(F.col("_d").isNotNull()).alias("deleted_rows"),
                        F.count_if(F.col("_d").isNull()).alias("remaining_rows")).select(
            F.lit(name).alias("table_name"), F.col("deleted_rows").cast("long"), F.col("remaining_rows").cast("long"))
        counts = c if counts is None else counts.unionByName(c)
    return remaining, counts


def cascade_delete_users(user_ids: DataFrame, users: DataFrame, assignments: DataFrame,
                         events: DataFrame) -> tuple[dict, DataFrame]:
    """Delete users together with their assignments and events."""
    return cascade_delete(user_ids, {"app_users": (users, "user_id"), "assignments": (assignments, "user_id"),
                                     "exp_events": (events, "user_id")})


def delete_variants(variants: DataFrame, ids: DataFrame) -> DataFrame:
    """Decide deletion of requested variants: a variant is kept when deleting it would leave its experiment
    with no variant at all (the last variant is protected)."""
    req = ids.select(F.col(ids.columns[0]).alias("id")).distinct().withColumn("_req", F.lit(True))
    v = variants.select("id", "experiment_id").join(req, "id", "left")
    per_exp = v.groupBy("experiment_id").agg(F.count("*").alias("n"), F.count("_req").alias("n_req"))
    out = v.join(per_exp, "experiment_id")
    asked = F.col("_req").isNotNull()
    protected = asked & (F.col("n_req") >= F.col("n"))
    # when every variant of an experiment is requested, the one with the highest id is kept
    last = F.max("id").over(Window.partitionBy("experiment_id"))
    keep_last = protected & (F.col("id") == last)
    return out.select("id", "experiment_id", (asked & ~keep_last).alias("deleted"),
                      F.when(keep_last, F.lit("last variant of the experiment")).alias("reason"))


def retention_plan(tables: dict[str, tuple[DataFrame, str, int, Column | None]], as_of: str,
                   dry_run: bool = False) -> DataFrame:
    """Per table: cutoff, matched (expired) rows, deleted rows and rows after the job.

    ``tables``: name -> (df, time column, retention days, extra condition or None).
    """
    parts = None
    for name, (df, col, days, extra) in tables.items():
        cutoff = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))
        expired = F.col(col) < cutoff
        if extra is not None:
            expired = expired & extra
        expired = F.coalesce(expired, F.lit(False))
        p = df.agg(F.count("*").alias("n"), F.count_if(expired).alias("matched")).select(
            F.lit(name).alias("table_name"), F.lit(days).cast("int").alias("retention_days"), cutoff.alias("cutoff"),
            F.col("matched").cast("long").alias("matched_rows"),
            (F.lit(0) if dry_run else F.col("matched")).cast("long").alias("deleted_rows"),
            (F.col("n") - (F.lit(0) if dry_run else F.col("matched"))).cast("long").alias("remaining_rows"))
        parts = p if parts is None else parts.unionByName(p)
    return parts


def tier_events(events: DataFrame, as_of: str) -> DataFrame:
    """The events with ``event_date`` and ``tier``: hot (>= as_of - 1 month), warm (>= - 6 months), cold (>= - 2 years), else expired; by UTC date."""
    d = F.to_date("timestamp")
    base = F.to_date(F.lit(as_of))
    tier = (F.when(d >= F.add_months(base, -1), "hot").when(d >= F.add_months(base, -6), "warm")
            .when(d >= F.add_months(base, -24), "cold").otherwise("expired"))
    return events.withColumns({"event_date": d, "tier": tier})
