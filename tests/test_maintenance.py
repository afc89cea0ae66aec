"""Set-based maintenance operators on hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from splitlab.operators import maintenance as M
from splitlab.sources.tables import SCHEMAS


def ts(d, h=0):
    return dt.datetime(2025, 1, d, h, tzinfo=dt.timezone.utc)


def assignments(spark):
    rows = [
        (1, 1, "a", 10, 1, "hash", "{}", ts(1), None, ts(1), ts(1)),
        (2, 1, "b", 11, 1, "hash", "{}", ts(1), ts(2), ts(1), ts(2)),
        (3, 2, "a", 20, 1, "hash", "{}", ts(2), None, ts(2), ts(2)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["assignments"])


def test_upsert_insert_update_and_idempotent(spark):
    a = assignments(spark)
    batch = spark.createDataFrame([
        (1, "b", 99, 12, "override", '{"x": 1}', 2, ts(5), None, ts(5)),
        (3, "c", 98, 30, "hash", "{}", 1, ts(6), ts(7), ts(6)),
    ], "experiment_id long, user_id string, id long, variant_id long, source string, context string, version int, "
       "assigned_at timestamp, enrolled_at timestamp, updated_at timestamp")
    merged = M.upsert_assignments(a, batch)
    got = {(r.experiment_id, r.user_id): r for r in merged.collect()}
    assert got[(1, "a")].action == "unchanged"
    b = got[(1, "b")]
    assert (b.action, b.id, b.variant_id, b.source, b.version, b.enrolled_at.day) == ("updated", 2, 12, "override", 1, 2)
    c = got[(3, "c")]
    assert (c.action, c.id, c.variant_id) == ("inserted", 98, 30)
    table = merged.drop("action")
    again = M.upsert_assignments(table.withColumn("created_at", F.col("updated_at")), batch).drop("action")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_update_only_three_fields(spark):
    upd = spark.createDataFrame([(1, 11, "forced", None), (3, None, None, None), (9, 1, "x", "y")],
                                "id long, variant_id long, source string, context string")
    got = {r.id: r for r in M.update_assignments(assignments(spark), upd, "2025-04-01T00:00:00Z").collect()}
    assert (got[1].variant_id, got[1].source, got[1].context, got[1].updated) == (11, "forced", "{}", True)
    assert got[1].updated_at.replace(tzinfo=None) == dt.datetime(2025, 4, 1)
    assert got[3].updated is False and got[2].updated is False
    assert set(got) == {1, 2, 3}


def test_delete(spark):
    ids = spark.createDataFrame([(2,), (-1,)], "id long")
    got = {r.id: r.deleted for r in M.delete_assignments(assignments(spark), ids).collect()}
    assert got == {1: False, 2: True, 3: False}


def experiments(spark):
    rows = [
        (1, "a", "A", None, "ACTIVE", "s", 3, "{}", ts(1), ts(2), ts(1), ts(1)),
        (2, " A ", "A2", None, "PAUSED", "s", 1, "{}", ts(3), ts(2), ts(1), ts(1)),
        (3, "c", "C", None, "DRAFT", "s", 1, "{}", None, None, ts(1), ts(1)),
        (4, "d", "D", None, "ARCHIVED", "s", 2, "{}", None, None, ts(1), ts(1)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["experiments"])


def variants(spark):
    rows = [
        (10, 1, "control", "C", None, 50, True, "{}", ts(1), ts(1)),
        (11, 1, "treatment", "T", None, 50, False, "{}", ts(1), ts(1)),
        (20, 2, "control", "C", None, 60, True, "{}", ts(1), ts(1)),
        (21, 2, "control", "C", None, 60, True, "{}", ts(1), ts(1)),
        (30, 3, "only", "O", None, 120, False, "{}", ts(1), ts(1)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["variants"])


def test_validate_rules_in_order(spark):
    got = {r.id: list(r.violations) for r in M.validate_experiments(experiments(spark), variants(spark)).collect()}
    assert got[1] == ["duplicate_experiment_key"]
    assert got[2] == ["allocation_sum", "control_count", "duplicate_variant_key", "bad_window",
                      "duplicate_experiment_key"]
    assert got[3] == ["too_few_variants", "allocation_sum", "allocation_range", "control_count"]
    assert got[4] == ["too_few_variants", "allocation_sum", "control_count"]


def test_status_transitions(spark):
    req = spark.createDataFrame([(1, "activate"), (2, "activate"), (2, "pause"), (1, "pause"), (3, "archive")],
                                "id long, action string")
    got = {(r.id, r.action): r for r in M.apply_status_transitions(experiments(spark), req).collect()}
    assert (got[(1, "activate")].accepted, got[(1, "activate")].reason) == (False, "Experiment is already active")
    assert (got[(2, "activate")].new_status, got[(2, "activate")].new_version) == ("ACTIVE", 2)
    assert got[(2, "pause")].reason == "Only active experiments can be paused"
    assert (got[(1, "pause")].new_status, got[(1, "pause")].new_version) == ("PAUSED", 3)
    assert got[(3, "archive")].new_status == "ARCHIVED" and got[(3, "archive")].reason is None


def test_cascade_and_last_variant(spark):
    doomed = spark.createDataFrame([(1,)], "id long")
    remaining, counts = M.cascade_delete(doomed, {
        "experiments": (experiments(spark), "id"), "variants": (variants(spark), "experiment_id"),
        "assignments": (assignments(spark), "experiment_id")})
    c = {r.table_name: (r.deleted_rows, r.remaining_rows) for r in counts.collect()}
    assert c == {"experiments": (1, 3), "variants": (2, 3), "assignments": (2, 1)}
    assert remaining["assignments"].count() == 1
    dv = {r.id: r for r in M.delete_variants(variants(spark), spark.createDataFrame([(30,), (10,)], "id long")).collect()}
    assert dv[10].deleted and not dv[30].deleted and dv[30].reason == "last variant of the experiment"


def test_retention_and_tiers(spark):
    ev = spark.createDataFrame([
        ("e1", 1, "u", None, "click", dt.datetime(2025, 1, 14, 23, tzinfo=dt.timezone.utc), None, "{}", None, None),
        ("e2", 1, "u", None, "click", dt.datetime(2025, 1, 15, 0, tzinfo=dt.timezone.utc), None, "{}", None, None),
        ("e3", 1, "u", None, "click", dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), None, "{}", None, None),
        ("e4", 1, "u", None, "click", dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), None, "{}", None, None),
    ], SCHEMAS["exp_events"])
    plan = M.retention_plan({"exp_events": (ev, "timestamp", 90, None)}, "2025-04-15T00:00:00Z").collect()[0]
    assert (plan.matched_rows, plan.deleted_rows, plan.remaining_rows) == (2, 2, 2)
    dry = M.retention_plan({"exp_events": (ev, "timestamp", 90, None)}, "2025-04-15T00:00:00Z", dry_run=True).first()
    assert (dry.matched_rows, dry.deleted_rows, dry.remaining_rows) == (2, 0, 4)
    tiers = {r.id: r.tier for r in M.tier_events(ev, "2025-04-01").collect()}
    assert tiers == {"e1": "warm", "e2": "warm", "e3": "expired", "e4": "hot"}


def test_bulk_create(spark):
    defs = spark.createDataFrame([
        (0, "rerun_x", [("control", 50, True), ("treatment", 50, False)]),
        (1, "rerun_y", None),
    ], "position int, key string, variants array<struct<key:string,allocation_pct:int,is_control:boolean>>")
    got = sorted((r.experiment_key, r.seed, r.variant_key) for r in M.bulk_create_experiments(defs).collect())
    assert got == [("rerun_x", "bulk-rerun_x-0", "control"), ("rerun_x", "bulk-rerun_x-0", "treatment"),
                   ("rerun_y", "bulk-rerun_y-1", None)]
