"""Event and assignment records in their loose forms, stored tables and paths of touches, on small made-up rows."""

import datetime as dt
import json

from splitlab.operators import maintenance as M
from splitlab.operators import revenue as RV
from splitlab.sources import cdc as C
from splitlab.sources.tables import SCHEMAS


def at(minute, day=1):
    return dt.datetime(2025, 3, day, 12, minute, tzinfo=dt.timezone.utc)


def test_outbox_assignments(spark):
    def record(i, minute, kind="CREATED", **fields):  # made up for the test
        return (i, "1:u", "Assignment", f"ASSIGNMENT_{kind}", json.dumps({"experiment_id": 1, "user_id": "u"} | fields), at(minute), None)

    rows = [record(1, 1, variant_id=2, variant_key="blue", assigned_at="2025-03-01 10:00:00"),
            record(2, 2, variant_id="3", variant_key="red", assigned_at="2025-03-01T11:00:00Z"),
            record(3, 3, "ENROLLED", variant_id=3, enrolled_at="2025-03-02T00:00:00+00:00"),
            record(4, 4, "ENROLLED", enrolled_at="nonsense"), record(5, 5, experiment_id=None), record(6, 6, user_id=""),
            (7, "x", "assignment", "ASSIGNMENT_CREATED", "[]", at(7), None), (8, "x", "event", "EVENT_CREATED", "{}", at(8), None)]
    records = C.outbox_assignment_records(spark.createDataFrame(rows + rows[:2], SCHEMAS["outbox_events"]))
    (got,) = C.outbox_assignments(records).collect()
    assert (got.variant_id, got.variant_key, got.is_enrolled, got.assignment_date) == (3, "red", True, dt.date(2025, 3, 1))
    assert records.filter("reason IS NOT NULL").count() == 3


def test_credit_follows_the_path_across_hours(spark):
    def event(i, user, day, kind, **properties):
        return (i, 1, user, 1, kind, at(0, day), None, json.dumps(properties), None, None)

    rows = [event("1", "u", 1, "click", source=" Mail"), event("2", "u", 2, "click", source="ads"),
            event("3", "u", 3, "conversion", value="8", source="ads"), event("4", "u", 4, "conversion", value=2),
            event("5", "v", 1, "conversion", value=5), event("6", None, 1, "click", source="ads"),
            event("7", None, 2, "conversion", value="x"), event("8", "w", 1, "click", source=4)]
    got = {r.source: r[1:] for r in RV.multi_touch_attribution(spark.createDataFrame(rows, SCHEMAS["exp_events"])).collect()}
    assert set(got) == {"mail", "ads", "(none)"}
    assert got["(none)"] == (0, 2, 2, 2.0, 5.0, 5.0, 5.0)
    assert [round(x, 9) for x in got["mail"]] == [1, 2, 0, round(2 / 3, 9), 10, 0, round(10 / 3, 9)]
    assert [round(x, 9) for x in got["ads"]] == [3, 0, 2, round(4 / 3, 9), 0, 10, round(20 / 3, 9)]


def test_created_experiments_keep_names_and_variants(spark):
    definitions = spark.createDataFrame(
        [(0, "k", "Name", "Text", [("a", "A", 50, True), ("b", "B", 50, False)]), (1, "empty", "None", None, [])],
        "position int, key string, name string, description string, "
        "variants array<struct<key:string,name:string,allocation_pct:int,is_control:boolean>>")
    rows = M.created_tables(definitions).collect()
    assert {(r.experiment_key, r["name"], r.seed) for r in rows if r.table == "experiments"} == {
        ("k", "Name", "bulk-k-0"), ("empty", "None", "bulk-empty-1")}
    assert {(r.variant_key, r["name"], r.allocation_pct) for r in rows if r.table == "variants"} == {("a", "A", 50), ("b", "B", 50)}
