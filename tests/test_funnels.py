"""Ordered funnels and journeys on hand-built events."""

import datetime as dt
import random

from splitlab.operators import funnels as FN
from splitlab.sources.tables import SCHEMAS


def ts(m):
    return dt.datetime(2025, 3, 1, 10, m, tzinfo=dt.timezone.utc)


def events(spark):
    a0 = ts(0)
    rows = [
        # u1: exposure -> click -> conversion in order
        ("1", 1, "u1", 10, "exposure", ts(1), a0, '{"value": 1}', "s1", None),
        ("2", 1, "u1", 10, "click", ts(2), a0, "{}", "s1", None),
        ("3", 1, "u1", 10, " Conversion", ts(3), a0, '{"value": 30.99}', "s2", None),
        # u2: conversion happens before the click -> reaches only two steps
        ("4", 1, "u2", 10, "exposure", ts(1), a0, "{}", None, None),
        ("5", 1, "u2", 10, "conversion", ts(2), a0, "{}", None, None),
        ("6", 1, "u2", 10, "click", ts(3), a0, "{}", None, None),
        # u3: click without exposure -> never enters
        ("7", 1, "u3", 10, "click", ts(1), a0, "{}", None, None),
        # u4: events before assignment do not count
        ("8", 1, "u4", 10, "exposure", ts(1), ts(5), "{}", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["exp_events"])


def variants(spark):
    return spark.createDataFrame([(10, 1, "control", "C", None, 100, True, "{}", ts(0), ts(0))], SCHEMAS["variants"])


def test_ordered_funnel(spark):
    got = {r.step_order: r for r in FN.funnel_metrics(events(spark), variants(spark)).collect()}
    assert [got[i].users_reached for i in (1, 2, 3)] == [2, 2, 1]
    assert got[3].conversion_rate == 50.0 and got[1].variant_key == "control"
    s = FN.funnel_summary(events(spark)).collect()[0]
    assert (s.entered, s.completed, s.overall_rate) == (2, 1, 50.0)


def test_funnel_equals_a_walk_through_each_users_events(spark):
    rng = random.Random(3)
    steps = ["exposure", "click", "click", "conversion"]  # a step may ask for the same type again
    rows = [(str(k), 1, f"u{rng.randrange(80)}", 10, rng.choice([*steps, "error"]), ts(0) + dt.timedelta(seconds=rng.randrange(0, 400, 20)),
             ts(0), "{}", None, None) for k in range(600)]
    reached = []
    for user in {r[2] for r in rows}:
        at, n = ts(0), 0
        for step in steps:
            times = [r[5] for r in rows if r[2] == user and r[4] == step and r[5] >= at]
            if not times:
                break
            at, n = min(times), n + 1
        reached.append(n)
    found = FN.funnel_metrics(spark.createDataFrame(rows, SCHEMAS["exp_events"]), variants(spark), steps).collect()
    assert {r.step_order: r.users_reached for r in found} == {k: sum(n >= k for n in reached) for k in (1, 2, 3, 4)}


def test_journeys(spark):
    got = {r.user_id: r for r in FN.user_journeys(events(spark), variants(spark)).collect()}
    assert set(got) == {"u1", "u2"}
    assert list(got["u1"].journey) == ["exposure", "click", "conversion"]
    assert got["u1"].total_value == 31.99 and got["u1"].sessions == 2 and got["u1"].variant_key == "control"
    assert list(got["u2"].journey) == ["exposure", "conversion", "click"]
