"""The corpus pipeline on small tables made up for the test."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets string, token_ids string, same int"
LEAK = " ".join(f"question{k}" for k in range(20))


def prose(seed, n=80):
    return " ".join(f"w{seed}x{k}" for k in range(n))


@pytest.fixture
def tables(spark, scratch):
    def build(rows):
        spark.createDataFrame([(*r, None, None, None, "a", "b", "c", 7) for r in rows], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
        labels = [(100 + k, int(k % 7 == 0)) for k in range(70)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return build


def test_each_decision_takes_effect(spark, tables):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1) + " end"), (None, prose(1)), (3, prose(3)), (3, prose(4)), (None, prose(5))]
    rows += [(4, f"{prose(6)} {LEAK} {prose(7)}"), (5, prose(8) + " password=hunter2secret"), (6, None), (7, "")]
    rows += [(100 + k, prose(k + 20) if k % 7 else f"you vile idiot number {k} " * 9) for k in range(70)]
    found = corpus_pipeline.run(spark, tables(rows)).collect()
    got = sorted((r.doc_id for r in found if r.doc_id is None or r.doc_id < 100), key=str)
    assert got == sorted([1, 3, 3, None, 5, 6, 7], key=str)
    assert {r.doc_id for r in found if (r.doc_id or 0) >= 100} == {100 + k for k in range(70) if k % 7}
    assert all((r.score, r.secrets, r.same) == ("a", "b", 7) and len(r.token_ids) == r.n_tokens for r in found)
    assert not any("hunter2secret" in (r.text or "") for r in found)


def test_empty_table(spark, tables):
    folder = tables([])
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert [name for name, _ in STAGES][1] == "near_duplicates"
