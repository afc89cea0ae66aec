"""Change-capture ingestion against a plain-Python reading of the same messages."""

import datetime as dt
import json

import pandas as pd
import pytest

from splitlab.sources import cdc as C
from splitlab.plans.common import open_tables

EVENTS, OUTBOX, ASSIGN = C.EVENTS_TOPIC, C.OUTBOX_TOPIC, C.ASSIGNMENTS_TOPIC


def parse_time(text):
    if text is None or not isinstance(text, str):
        return None
    t = text.strip().replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def envelope(value):
    if value is None:
        return None
    try:
        env = json.loads(value)
    except ValueError:
        return None
    if not isinstance(env, dict) or env.get("op") not in ("r", "c", "u") or not isinstance(env.get("after"), dict):
        return None
    return env


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def brute_events(msgs: pd.DataFrame):
    best = {}
    for r in msgs.itertuples(index=False):
        if r.topic not in (EVENTS, OUTBOX):
            continue
        env = envelope(r.value)
        if env is None:
            continue
        after = env["after"]
        if r.topic == OUTBOX:
            if str(after.get("aggregate_type") or "").lower() != "event":
                continue
            try:
                row = json.loads(after.get("payload"))
            except (TypeError, ValueError):
                row = None
            row = row if isinstance(row, dict) else {}
            ident = row.get("id") or row.get("event_id") or after.get("aggregate_id")
        else:
            row = after
            ident = row.get("id") or row.get("event_id")
        if ident is None:
            continue
        order = (r.kafka_ts, r.kafka_offset)
        if ident not in best or order > best[ident][0]:
            best[ident] = (order, row)
    out = {}
    for ident, (_, row) in best.items():
        user = row.get("user_id")
        out[str(ident)] = dict(user_id=None if user == "" else user, experiment_id=row.get("experiment_id"),
                               event_type=row.get("event_type"), timestamp=parse_time(row.get("timestamp")),
                               assignment_at=parse_time(row.get("assignment_at")),
                               properties=as_text(row.get("properties")))
    return out


def number(props, key, integral):
    try:
        d = json.loads(props) if props else {}
    except ValueError:
        return 0
    v = d.get(key) if isinstance(d, dict) else None
    if isinstance(v, bool) or v is None:
        return 0
    if integral:
        return v if isinstance(v, int) else 0
    return float(v) if isinstance(v, (int, float)) else 0.0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_events_matches_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    msgs = open_tables(spark, base).cdc_messages
    expected = brute_events(msgs.toPandas())
    got = {r.id: r for r in C.cdc_events(msgs).collect()}
    assert set(got) == set(expected)
    for ident, e in expected.items():
        g = got[ident]
        assert g.user_id == e["user_id"] and g.experiment_id == e["experiment_id"]
        assert g.event_type == e["event_type"] and g.properties == e["properties"]
        ts = g.timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None) if g.timestamp else None
        assert ts == e["timestamp"], ident
        assert g.value == pytest.approx(number(e["properties"], "value", False))
        assert g.score == number(e["properties"], "score", True)
        valid = e["assignment_at"] is None or (e["timestamp"] is not None and e["timestamp"] >= e["assignment_at"])
        assert bool(g.is_valid) == valid or (e["timestamp"] is None and g.is_valid is None)


def test_latest_assignment_wins(spark, sf001):
    msgs = open_tables(spark, sf001).cdc_messages
    pdf = msgs.toPandas()
    best = {}
    for r in pdf[pdf.topic == ASSIGN].itertuples(index=False):
        env = envelope(r.value)
        if env is None:
            continue
        a = env["after"]
        key = (a.get("experiment_id"), a.get("user_id"))
        if None in key:
            continue
        order = (a.get("version") or -1, parse_time(a.get("updated_at")) or dt.datetime.min, r.kafka_ts, r.kafka_offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, a)
    got = {(r.experiment_id, r.user_id): r for r in C.cdc_assignments(msgs).collect()}
    assert set(got) == set(best)
    for k, (_, a) in best.items():
        assert got[k].variant_id == a["variant_id"] and got[k].version == a["version"]
        assert got[k].is_enrolled == (a.get("enrolled_at") is not None)


def test_envelope_forms_on_made_up_messages(spark):
    """Made-up change messages: direct row, outbox row, 'after' as text, delete, tombstone, malformed."""
    from splitlab.sources.tables import SCHEMAS

    ts = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    direct = json.dumps({"before": None, "op": "c", "source": {"table": "events"}, "after": {
        "id": "e1", "experiment_id": 1, "user_id": "u1", "event_type": "Click", "timestamp": "2025-03-01 10:00:00",
        "assignment_at": "2025-03-01T09:00:00Z", "properties": json.dumps({"value": 2.5, "page": ""})}})
    payload = json.dumps({"event_id": "e2", "experiment_id": 1, "user_id": "", "event_type": "exposure",
                          "timestamp": "2025-03-01T11:00:00+00:00", "properties": json.dumps({"score": 7})})
    outbox = json.dumps({"op": "r", "source": {"table": "outbox_events"}, "after": {
        "id": 5000000001, "aggregate_id": "e2", "aggregate_type": "Event", "payload": payload}})
    as_text = json.dumps({"op": "u", "source": {"table": "events"}, "after": json.dumps({
        "id": "e3", "experiment_id": 2, "user_id": "u3", "event_type": "conversion", "timestamp": "bad"})})
    delete = json.dumps({"op": "d", "source": {"table": "events"}, "before": {"id": "e4"}, "after": None})
    rows = [(C.EVENTS_TOPIC, 0, 1, ts, "e1", direct), (C.OUTBOX_TOPIC, 0, 2, ts, "e2", outbox),
            (C.EVENTS_TOPIC, 0, 3, ts, "e3", as_text), (C.EVENTS_TOPIC, 0, 4, ts, "e4", delete),
            (C.EVENTS_TOPIC, 0, 5, ts, "e4", None), (C.EVENTS_TOPIC, 0, 6, ts, None, '{"op": "c", "after": {"id"')]
    msgs = spark.createDataFrame(rows, SCHEMAS["cdc_messages"])
    got = {r.id: r for r in C.cdc_events(msgs).collect()}
    assert set(got) == {"e1", "e2", "e3"}
    assert got["e1"].is_click and got["e1"].value == 2.5 and got["e1"].page is None and got["e1"].is_valid
    assert got["e2"].user_id is None and got["e2"].score == 7 and got["e2"].is_exposure
    assert got["e3"].timestamp is None and got["e3"].experiment_id == 2
    reasons = {r.kafka_offset: r.reason for r in C.cdc_quarantine(msgs).collect()}
    assert reasons == {4: "delete", 5: "tombstone", 6: "unparsable"}
    routes = {r.kafka_offset: (r.target_table, r.op) for r in C.cdc_route_tables(msgs).collect()}
    assert routes[2] == ("experiments_outbox_events", "r") and routes[6] == ("experiments_events", None)
