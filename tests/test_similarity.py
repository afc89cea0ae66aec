"""Similarity search against NumPy brute force, and the approximate search's recall."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Observation

from splitlab.functions.vectors import DEFAULT_BLOCK_ROWS, _cell_top_k, best_in_groups, cosine_top_k
from splitlab.operators import similarity as S
from splitlab.plans.common import open_tables
from splitlab.sources.tables import SCHEMAS


def brute_neighbours(cur: pd.DataFrame, k=20, min_sim=0.7):
    ok = cur[cur["embedding"].map(lambda e: e is not None and len(e) > 0 and np.any(np.asarray(e) != 0))]
    corpus = ok[ok["outcome"].isin(["success", "failure", "neutral"])]
    q = np.stack([np.asarray(e, dtype=np.float64) for e in ok["embedding"]])
    c = np.stack([np.asarray(e, dtype=np.float64) for e in corpus["embedding"]])
    q /= np.linalg.norm(q, axis=1, keepdims=True)
    c /= np.linalg.norm(c, axis=1, keepdims=True)
    sims = q @ c.T
    out = {}
    cids = corpus["experiment_id"].to_numpy()
    for i, qid in enumerate(ok["experiment_id"].to_numpy()):
        cand = sorted(((-sims[i, j], cids[j]) for j in range(len(cids)) if cids[j] != qid))[:k]
        out.update({(qid, cid): -s for s, cid in cand if -s >= min_sim})
    return out


def current_pandas(past: pd.DataFrame) -> pd.DataFrame:
    past = past.sort_values(["experiment_id", "created_at", "outcome"], ascending=[True, False, True])
    return past.drop_duplicates("experiment_id")


def test_similar_experiments_exact(spark, sf001):
    past = open_tables(spark, sf001).past_experiments
    expected = brute_neighbours(current_pandas(past.toPandas()))
    got = {(r.query_id, r.neighbor_id): r.similarity for r in S.similar_experiments(past).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_latest_rows_are_found_once_for_a_search(spark, sf001):
    plan = S.similar_experiments(open_tables(spark, sf001).past_experiments)._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by" not in plan and "Relation" not in plan


def test_evidence_from_odd_rows(spark):
    old, new = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (1, 2))
    rows = [  # made up for the test: id, industry, outcome, days, created, embedding
        (1, "saas", "failure", 3, old, [0.0, 1.0]), (1, "saas", "success", 30, new, [1.0, 0.0]),  # the later row counts
        (2, "ecommerce", "failure", None, new, [2.0, 0.2]), (2, "ecommerce", "failure", None, new, [2.0, 0.2]),  # stored twice
        (3, None, "success", 30, new, [1.0, 0.1]), (3, None, "failure", 5, None, [1.0, 0.1]),  # a row without a time counts as the latest
        (4, None, "success", 30, new, None), (5, None, "success", 30, new, []), (6, None, "success", 30, new, [0.0, 0.0]),
        (7, None, None, 30, new, [1.0, 0.0]), (8, None, "success", 30, new, [1.0, 0.0, 0.0])]
    past = spark.createDataFrame([(i, None, industry, None, None, None, outcome, None, days, at, None, None, vec)
                                  for i, industry, outcome, days, at, vec in rows], SCHEMAS["past_experiments"])
    near = S.similar_experiments(past)
    assert {(r.query_id, r.neighbor_id, r.outcome) for r in near.collect()} == {
        (1, 2, "failure"), (1, 3, "failure"), (2, 1, "success"), (2, 3, "failure"), (3, 1, "success"), (3, 2, "failure"),
        (7, 1, "success"), (7, 2, "failure"), (7, 3, "failure")}
    risks = {r.experiment_id: (r.risk_types, r.overall_risk_level) for r in S.risk_flags(past, near).collect()}
    past_failures = ["historical_failure"]
    assert risks == {1: (past_failures, "high"), 2: (["seasonality", *past_failures], "high"), 3: (["sample_size", *past_failures], "high"),
                     4: ([], "low"), 5: ([], "low"), 6: ([], "low"), 7: (past_failures, "high"), 8: ([], "low")}
    predicted = {r.experiment_id: (r.predicted_outcome, r.based_on_similar_experiments) for r in S.outcome_prediction(past, near).collect()}
    assert predicted == {1: ("failure", 2), 2: ("neutral", 2), 3: ("neutral", 2), 7: ("failure", 3), **dict.fromkeys((4, 5, 6, 8), ("unknown", 0))}


def test_blocked_top_k_independent_of_block_size(spark):
    rng = np.random.default_rng(3)
    vecs = rng.standard_normal((300, 16)).astype(np.float32)
    q = spark.createDataFrame([(i, vecs[i].tolist()) for i in range(60)], "qid long, vec array<float>")
    c = spark.createDataFrame([(i, vecs[i].tolist(), str(i)) for i in range(300)],
                              "cid long, vec array<float>, payload string")
    one = cosine_top_k(q, c, 5, exclude_self=True, block_rows=10_000).collect()
    many = cosine_top_k(q, c, 5, exclude_self=True, block_rows=37).collect()
    def key(r):
        return (r.query_id, r.rank)

    assert [(r.query_id, r.neighbor_id, r.rank) for r in sorted(one, key=key)] == \
           [(r.query_id, r.neighbor_id, r.rank) for r in sorted(many, key=key)]
    n = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    for r in many:
        assert r.similarity == pytest.approx(float(n[r.query_id] @ n[r.neighbor_id]), rel=1e-6)


def clustered(n, dim=24, clusters=30, seed=5):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((clusters, dim))
    return (centers[rng.integers(0, clusters, n)] + 0.15 * rng.standard_normal((n, dim))).astype(np.float32)


@pytest.mark.parametrize("min_sim", [None, 0.8])
def test_groups_out_of_reach_are_skipped(spark, min_sim):
    vecs = clustered(3000)
    other = [(5000 + k, [float(k + 1), 1.0], "two numbers") for k in range(3)]  # never compared with longer ones
    c = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vecs)] + other, "cid long, vec array<float>, payload string")
    q = c.filter("cid % 5 = 0").select(c.cid.alias("qid"), "vec")
    seen = Observation()
    found = cosine_top_k(q, c, 7, min_sim, exclude_self=True, block_rows=50, observation=seen).collect()
    n = vecs.astype(np.float64) / np.linalg.norm(vecs.astype(np.float64), axis=1, keepdims=True)
    want = set()
    for k in range(0, 3000, 5):
        sims = n @ n[k]
        sims[k] = -2
        want |= {(k, int(i)) for i in np.argsort(-sims, kind="stable")[:7] if min_sim is None or sims[i] >= min_sim}
    assert {(r.query_id, r.neighbor_id) for r in found if r.query_id < 5000} == want
    assert {(r.query_id, r.neighbor_id) for r in found if r.query_id >= 5000} == {(5000, 5001), (5000, 5002)}
    assert seen.get["compared"] < 0.2 * 600 * 3000


def test_approximate_search_among_equal_embeddings(spark):
    vecs = clustered(2000, dim=32)
    rows = [(i, vecs[i if i < 2000 else 7].tolist()) for i in range(22_000)]  # 20,000 equal ones
    past = spark.createDataFrame(rows, "experiment_id long, embedding array<float>").selectExpr(
        "*", "timestamp'2025-01-01' AS created_at", "'success' AS outcome")
    found = S.similar_experiments_approx(past).filter("query_id < 2000 OR query_id % 1000 = 0").collect()
    n = vecs.astype(np.float64) / np.linalg.norm(vecs.astype(np.float64), axis=1, keepdims=True)
    of = {}
    for r in found:
        of.setdefault(r.query_id, []).append(r.neighbor_id)
    same = [7, *range(2000, 2022)]
    assert sorted(of[21_000]) == same[:20] and sorted(of[7]) == same[1:21]
    hits = total = 0
    for k in range(100, 2000, 10):
        sims = n @ n[k]
        if sims[7] > 0.7:
            continue  # its best may be among the equal ones
        sims[k] = -2
        want = [int(i) for i in np.argsort(-sims, kind="stable")[:20] if sims[i] >= 0.7]
        hits, total = hits + len(set(want) & set(of.get(k, []))), total + len(want)
    assert total > 1000 and hits >= 0.9 * total


def test_approximate_search_recall_and_truth(spark, sf001):
    past = open_tables(spark, sf001).past_experiments
    exact = {(r.query_id, r.neighbor_id): r.similarity for r in S.similar_experiments(past).collect()}
    approx = S.similar_experiments_approx(past).collect()
    for r in approx:
        assert r.similarity >= 0.7
        assert (r.query_id, r.neighbor_id) in exact
        assert r.similarity == pytest.approx(exact[(r.query_id, r.neighbor_id)], rel=1e-5)
    assert len(approx) >= 0.9 * len(exact)


def test_expected_impact_and_prediction_rules(spark, sf001):
    t = open_tables(spark, sf001)
    past = t.past_experiments
    matches = S.similar_optimizations(past, t.optimization_patterns)
    impact = {r.experiment_id: r for r in S.expected_impact(past, matches).collect()}
    per_query = matches.toPandas().groupby("query_id")["improvement_percentage"].apply(list).to_dict()
    for qid, r in impact.items():
        pos = [v for v in per_query.get(qid, []) if v > 0]
        assert r.based_on_experiments == len(pos)
        if pos:
            mean = float(np.mean(pos))
            sd = 10.0 if len(pos) == 1 else float(np.std(pos, ddof=1))
            assert r.expected_lift_percentage == pytest.approx(round(mean, 1))
            assert r.lower == pytest.approx(round(mean - sd, 1)) and r.upper == pytest.approx(round(mean + sd, 1))
            assert r.confidence == pytest.approx(min(0.9, len(pos) / 10))
        else:
            assert r.expected_lift_percentage == 0.0 and r.lower is None
    pred = S.outcome_prediction(past, S.similar_experiments(past)).collect()
    for r in pred:
        if r.based_on_similar_experiments == 0:
            assert r.predicted_outcome == "unknown" and r.success_probability is None


def test_memory_description_rules(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "ui", None, "all", 0.1235, 0.8, "success", 100, 10, ts, ["a", "b"], "H", [1.0, 0.0]),
        (1, "ui", "saas", "all", 0.0, 0.8, "failure", 100, 10, later, [], "", [1.0, 0.0]),
        (2, "copy", None, "mobile", 0.1225, 0.5, None, 10, 3, ts, [], None, [0.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["past_experiments"])
    got = {r.experiment_id: r for r in S.index_experiment_memory(df).collect()}
    assert got[1].description == "Type: ui. Outcome: failure. Target segment: all. Industry: saas"
    assert got[2].description == "Type: copy. Conversion rate improvement: 12.2%. Target segment: mobile"
    assert got[2].industry == "general" and got[2].outcome == "pending"
    import hashlib

    assert got[1].doc_id == "exp_1_" + hashlib.md5(got[1].description.encode()).hexdigest()[:8]


def test_only_the_best_leave_a_crowded_group(spark):
    vecs = clustered(500, clusters=1)  # all alike
    c = spark.createDataFrame([(i, v.tolist(), "", len(v), 0) for i, v in enumerate(vecs)],
                              "cid long, vec array<float>, payload string, dim int, grp int")
    q = c.select(c.cid.alias("qid"), "vec", "dim", "grp", c.grp.alias("home"))
    assert best_in_groups(q, c, 5, min_sim=0.7).count() == 500 * 5


def test_scoring_a_full_block_takes_little_memory():
    vecs = clustered(DEFAULT_BLOCK_ROWS)
    ids = np.arange(len(vecs))
    c = pa.table({"cid": ids, "vec": pa.array(list(vecs), pa.list_(pa.float32())), "payload": pa.array([""] * len(vecs))})
    tracemalloc.start()
    found = _cell_top_k(5, None, True)(c.rename_columns({"cid": "qid"}), c)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * len(vecs)
    assert peak < 8 * len(vecs) ** 2  # the size of all similarities


def test_a_block_is_scored_without_a_second_copy_of_its_vectors():
    dim, n = 384, DEFAULT_BLOCK_ROWS
    vecs = np.tile(np.eye(dim, dtype=np.float32), (n // dim + 1, 1))[:n]  # every 384th vector is the same
    c = pa.table({"cid": np.arange(n)[::-1], "vec": pa.FixedSizeListArray.from_arrays(pa.array(vecs.ravel()), dim).cast(pa.list_(pa.float32())),
                  "payload": pa.array([""] * n)})
    tracemalloc.start()
    found = _cell_top_k(3, 0.5, True)(c.rename_columns({"cid": "qid"}), c)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * n * dim  # the vectors in double precision
    best = {}
    for query, neighbour in zip(found["query_id"].to_pylist(), found["neighbor_id"].to_pylist(), strict=True):
        best.setdefault(query, []).append(neighbour)
    # of those equally near, the lowest ids
    assert best == {i: [j for j in range(i % dim, n, dim) if j != i][:3] for i in range(n)}
