"""Record classification and routing on made-up records covering every rule."""

import datetime as dt

import pytest

from splitlab.operators import routing as RT
from splitlab.sources.tables import SCHEMAS

TS = dt.datetime(2025, 3, 31, 12, tzinfo=dt.timezone.utc)

# All records below are made up for the test.
RECORDS = [
    ("experiments_events", '{"id": "r1", "event_type": "error", "user_id": "u"}'),
    ("experiments_events", '{"id": "r2", "event_type": "purchase", "session_id": "s", "referrer": "x", "location": {}}'),
    ("experiments_events", '{"id": "r3", "event_name": "view", "timestamp": "2025-03-31T23:59:30Z"}'),
    ("experiments_events", '{"id": "r4", "experiment_id": 1, "variants": [], "hypothesis": "h"}'),
    ("assignment_events", '{"id": "r5", "user_id": "u", "assignment_id": 7, "variant_id": 2}'),
    ("optimization_events", '{"id": "r6", "improvement_percentage": 3.5}'),
    ("user_events", '{"id": "r7", "user_id": "u", "profile": {}, "behavior": {}}'),
    ("analytics_events", '{"id": "r8", "metrics": {"ctr": 1.5, "cvr": 2}, "dimensions": {"v": "a"}}'),
    ("analytics_events", '{"id": "r9", "timestamp": "nonsense"}'),
    ("analytics_events", '{"id": "r10", "metrics": {"ctr": "high"}}'),
    ("user_events", '{"id": "r11", "foo": 1}'),
    ("user_events", None),
    ("user_events", '{"id": "r12", "broken": '),
]


@pytest.fixture
def records(spark):
    rows = [(topic, 0, i, TS, None, v) for i, (topic, v) in enumerate(RECORDS)]
    return spark.createDataFrame(rows, SCHEMAS["stream_records"])


def test_types_priorities_and_storage(records):
    got = {r.kafka_offset: r for r in RT.classify_records(records).collect()}
    assert len(got) == len(RECORDS) - 1  # the malformed value is not a JSON object
    expect = {
        0: ("event", 1, "real_time", ["analytical"]),
        1: ("event", 3, "real_time", ["analytical", "semantic"]),
        2: ("event", 5, "near_real_time", ["analytical"]),
        3: ("experiment", 4, "ai_enhanced", ["operational", "semantic"]),
        4: ("assignment", 2, "real_time", ["operational", "cache"]),
        5: ("optimization", 7, "ai_enhanced", ["semantic"]),
        6: ("user_data", 6, "near_real_time", ["operational", "cache"]),
        7: ("analytics", 7, "batch", ["analytical"]),
        8: ("analytics", 7, "batch", ["analytical"]),
        10: ("unknown", 8, "batch", ["operational"]),
        11: ("unknown", 8, "batch", ["operational"]),
    }
    for off, (typ, prio, proc, storage) in expect.items():
        r = got[off]
        assert (r.data_type, r.priority, r.processing_type, list(r.storage_types)) == (typ, prio, proc, storage), off
    assert got[1].rich_context and got[1].ai_enhanced
    assert got[3].confidence == pytest.approx(1.0)
    assert got[4].confidence == pytest.approx(1.0)
    assert got[7].confidence == pytest.approx(0.8)
    assert got[10].confidence == pytest.approx(0.5)


def test_destinations(records):
    got = {r.kafka_offset: list(r.destinations) for r in RT.route_destinations(records).collect()}
    assert got[0] == ["postgresql", "clickhouse"]
    assert got[1] == ["clickhouse", "chromadb"]
    assert got[4] == ["postgresql", "redis"]
    assert got[6] == ["postgresql", "redis", "chromadb"]
    assert got[10] == []


def test_routed_rows_parse_a_value_once(records):
    plan = RT.routed_rows(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("jsonObjectKeys") == 1


def test_routed_rows_of_odd_messages(spark):
    # made up for the test: a message delivered twice, messages without a place in their topic, and values that go nowhere
    event, user = '{"id": "r1", "event_type": "error"}', '{"id": null, "user_id": "u", "profile": {}}'
    rows = [("t", 0, 1, TS, None, event), ("t", 0, 1, TS, None, event), ("t", None, None, None, None, user), (None, 0, 2, TS, None, event),
            ("t", 0, 3, TS, None, None), ("t", 0, 4, TS, None, ""), ("t", 0, 5, TS, None, "[1]"), ("t", 0, 6, TS, None, '{"id": ')]
    got = RT.routed_rows(spark.createDataFrame(rows, SCHEMAS["stream_records"])).collect()
    assert sorted(((r.topic, r.kafka_offset, r.destination, r.record_id, r.data_type, r.priority) for r in got), key=str) == sorted([
        ("t", 1, "postgresql", "r1", "event", 1), ("t", 1, "clickhouse", "r1", "event", 1),
        (None, 2, "postgresql", "r1", "event", 1), (None, 2, "clickhouse", "r1", "event", 1),
        ("t", None, "postgresql", None, "user_data", 6), ("t", None, "redis", None, "user_data", 6)], key=str)


def test_metadata_and_metrics(records):
    meta = {r.kafka_offset: r for r in RT.classify_metadata(records, "2025-04-01T00:00:00Z").collect()}
    assert meta[2].data_recency == "very_recent" and meta[8].data_recency == "unknown"
    assert meta[0].data_recency is None
    assert list(meta[6].nested_fields) == ["profile", "behavior"]
    assert meta[11].field_count == 0 and meta[11].estimated_size == 2
    metrics = {(r.kafka_offset, r.metric_name): r.value for r in RT.explode_metrics(records).collect()}
    assert metrics == {(7, "ctr"): 1.5, (7, "cvr"): 2.0, (8, "count"): 1.0}
