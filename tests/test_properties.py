"""Properties of assignment and statistics, and the documented end-to-end example flow."""

import datetime as dt

import pytest
from splitlab.operators import funnels as FN
from splitlab.operators import rollups as R
from splitlab.functions.events import prepare_events
from splitlab.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 9, 29, 21, 0, tzinfo=dt.timezone.utc)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def experiment(spark, status="ACTIVE"):
    exps = spark.createDataFrame([(1, "checkout_cta", "CTA", None, status, "seed-1", 1, "{}", None, None, T0, T0)],
                                 SCHEMAS["experiments"])
    variants = spark.createDataFrame([(1, 1, "control", "Control", None, 50, True, "{}", T0, T0),
                                      (2, 1, "treatment", "Treatment", None, 50, False, "{}", T0, T0)],
                                     SCHEMAS["variants"])
    return exps, variants


def documented_flow(spark):
    """The documented example flow, made up for the test: two users go exposure -> click -> conversion."""
    rows = []
    for user, variant, value in (("test-user-1", 1, 29.99), ("user-001", 2, 49.99)):
        rows += [
            (f"{user}-1", 1, user, variant, "exposure", ts(1), ts(0), '{"page": "/landing"}', "s", None),
            (f"{user}-2", 1, user, variant, "click", ts(2), ts(0), '{"page": "/landing", "value": 1}', "s", None),
            (f"{user}-3", 1, user, variant, "conversion", ts(3), ts(0),
             f'{{"page": "/checkout", "value": {value}, "score": 85}}', "s", None),
        ]
    return spark.createDataFrame(rows, SCHEMAS["exp_events"])


def test_documented_flow(spark):
    _, variants = experiment(spark)
    ev = documented_flow(spark)
    journeys = {r.user_id: r for r in FN.user_journeys(ev, variants).collect()}
    assert list(journeys["test-user-1"].journey) == ["exposure", "click", "conversion"]
    assert journeys["test-user-1"].variant_key == "control" and journeys["test-user-1"].event_count == 3
    assert journeys["test-user-1"].total_value == pytest.approx(30.99)
    assert journeys["user-001"].total_value == pytest.approx(50.99)
    perf = {r.variant_key: r for r in R.variant_performance(ev, variants).collect()}
    assert (perf["control"].events, perf["control"].exposures, perf["control"].conversions) == (3, 1, 1)
    assert perf["control"].avg_score_converters == 85.0
    hourly = {(r.event_type, r.event_hour): (r.events, r.users) for r in R.hourly_breakdown(ev).collect()}
    assert hourly == {("click", 21): (2, 2), ("conversion", 21): (2, 2), ("exposure", 21): (2, 2)}
    typed = {r.id: r for r in prepare_events(ev).collect()}
    first = typed["test-user-1-1"]
    assert (first.page, first.value, first.score) == ("/landing", 0.0, 0)
    assert typed["test-user-1-2"].value == 1.0
    conv = typed["test-user-1-3"]
    assert (conv.value, conv.score, conv.is_conversion) == (29.99, 85, True)
