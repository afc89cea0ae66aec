"""Exact quantiles against Spark's own percentile, on values made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from splitlab.functions.quantiles import exact_quantiles


def test_quantiles_equal_percentile(spark):
    rng = random.Random(8)
    values = [lambda: 0.0, lambda: rng.gauss(0, 1000), lambda: rng.randrange(-3, 4) / 2, lambda: rng.random() * 1e-3, lambda: None]
    rows = [(rng.choice(["a", "b", None]), g, float(v) if (v := rng.choice(values[: 2 + g])()) is not None else None)
            for g in range(4) for _ in range(400)]
    rows += [("one", 0, 7.5), ("two", 0, 1.0), ("two", 0, 2.0), ("none", 0, None), ("wide", 0, 1e300), ("wide", 0, -1e300)]
    df = spark.createDataFrame(rows, "k string, g int, v double")
    qs = [0.0, 0.5, 0.95, 0.99, 1.0]
    want = {(r.k, r.g): r.q for r in df.groupBy("k", "g").agg(F.percentile("v", qs).alias("q")).collect() if r.q is not None}
    found = {tuple(r["_key"]): r.q for r in exact_quantiles(df, ["k", "g"], "v", qs).collect()}
    assert found.keys() == want.keys()
    for key, q in want.items():
        assert found[key] == pytest.approx(q, rel=1e-12)
