"""Filter audit, centroid clusters and URL rules against plain Python, on small rows made up for the test."""

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np

from splitlab.llm import jobs
from splitlab.llm.centroids import cluster_vectors
from splitlab.llm.filter_audit import without
from splitlab.llm.url_rules import judge_urls


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


# ------------------------------------------------------------------------------------------------- filter audit
def plain_audit(docs, labels):
    """Every order applied document by document."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": doc_id is not None and first[text] < doc_id,
        }
        rows.append((lang or "", {f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for k, f in enumerate(order):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), k + 1] = [
                    len(left), len(gone), sum(f in r[1] for r in mine) - len(gone), sum(r[1] == {f} for r in mine),
                    sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_audit_equals_plain_python(spark, scratch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["UPPER", "CASE", "$1", "ünïcode"]
    texts = [" ".join(rng.choices(words[: rng.choice([60, 404])], k=rng.choice([0, 5, 99, 100, 150]))) for _ in range(60)]
    texts += [None, "", " \n ", "A" * 3000, "tab\tand\x0bline \x85 " * 60]
    docs = [(k * 7, rng.choice(texts), rng.choice(["en", "de", None, ""])) for k in range(300)]
    docs += [(3, "same text", "fi"), (None, "same text", "fi"), (1, "same text", "fi"), (None, None, None)]
    labels = {k * 7: (rng.choice([0, 1]), rng.choice([0, 1, None])) for k in range(0, 300, 2)}
    write(spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5), scratch, "documents")
    write(spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"), scratch, "labels")
    found = {
        (r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
        for r in jobs.filter_interactions(spark, scratch).collect()
    }
    assert found == plain_audit(docs, labels)


def test_audit_of_no_documents(spark, scratch):
    write(spark.createDataFrame([], "doc_id long, text string, lang string"), scratch, "documents")
    write(spark.createDataFrame([], "doc_id long, quality int, toxic int"), scratch, "labels")
    assert jobs.filter_interactions(spark, scratch).collect() == []


def test_difference_of_sorted_lists():
    rng = np.random.default_rng(3)
    for a, b in [(0, 5), (5, 0), (3, 90), (90, 3), (50, 50)]:
        ids, others = (np.sort(rng.choice(100, n, replace=False)) for n in (a, b))
        assert without(ids, others).tolist() == sorted(set(ids) - set(others))


# ------------------------------------------------------------------------------------------------------ clusters
def plain_clusters(vectors, k=16, rounds=3):
    points = [
        (i, [math.floor(64 * x) for x in v]) for i, v in vectors
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [x for _, x in sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())[:k]]

    def assign(x):
        distance = [sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centroids]
        return distance.index(min(distance)), min(distance)

    for _ in range(rounds):
        groups = {}
        for _, x in points:
            groups.setdefault(assign(x)[0], []).append(x)
        for c, members in groups.items():
            centroids[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: (*assign(x), centroids[assign(x)[0]]) for i, x in points}


def test_clusters_equal_plain_python(spark):
    rng = np.random.default_rng(4)
    # halves of few values, so that many vectors lie exactly between two centroids
    vectors = [(k, (rng.integers(-2, 3, 64) / 128 * (k % 3)).tolist()) for k in range(400)]
    vectors += [(k + 400, [0.25] * 64) for k in range(100)]
    vectors += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64)]
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<float>, cluster string")
    want = plain_clusters(vectors)
    found = cluster_vectors(table.repartition(7)).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d, _ in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [-0.5] * 64)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((str(r.vec_id), r.distance) for r in found) == [("1", 0), ("1", 0), ("None", 0)]
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


# ----------------------------------------------------------------------------------------------------- URL rules
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("Example.ORG", "/en/12/", "allow"),
         ("a.example.org", "", "block"), ("com", "/x", "allow"), ("com", "/x", "block"), ("net", None, "block"), (None, "/", "block")]
URLS = ["https://www.example.org/es/1?x=/en/", "http://EXAMPLE.org/en/12/a#b", "http://example.org/en/123", "http://example.org/fr",
        "http://notexample.org/es/1", "https://b.a.example.org", "https://example.org", "ftp://x.com/xy//z", "http://x.com:80/xy", "http://com/y",
        "a.net", "x://a.net#/x", "", None, "://", "http://org//", "http://.org/", "http://org./", "http://a.com/b://c.net/", "http://net\n/",
        "https://net/" + "a/" * 50_000, "https://" + "a." * 50_000 + "net/x"]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h), len(p or ""), v, h.lower() + (p or "")) for h, p, v in RULES
            if h and f".{host}".endswith("." + h.lower()) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_urls_equal_plain_python(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, host string")
    for rules_per_pass in (1000, 3):
        found = judge_urls(pages, rules, rules_per_pass=rules_per_pass).collect()
        assert {r.page_id: tuple(r.judged) for r in found} == {k: plain_verdict(u) for k, u in enumerate(URLS)}
    assert {r.judged.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
