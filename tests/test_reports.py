"""Report outputs without SQL cross-checks, against pandas brute force."""

import pandas as pd
import pytest

from splitlab.operators import reports as RP
from splitlab.plans import report_jobs
from splitlab.plans.common import open_tables


def test_report_pages_follow_each_other(spark, sf001):
    reports = report_jobs.experiment_reports(spark, sf001).toPandas()
    want = reports.sort_values(["report_date", "experiment_id", "variant_id"], ascending=[False, True, True])
    keys = ["experiment_id", "variant_id", "report_date"]
    pages = [report_jobs.report_listing_page(spark, sf001, limit=60, offset=o).toPandas().sort_values("position") for o in (0, 60)]
    got = [tuple(r) for p in pages for r in p[keys].itertuples(index=False)]
    assert got == [tuple(r) for r in want[keys].head(120).itertuples(index=False)]


def test_experiments_with_variants_nested(spark, odd):
    t = open_tables(spark, odd)
    got = {r.id: r for r in RP.experiments_with_variants(t.experiments, t.variants).collect()}
    var = t.variants.toPandas()
    for exp_id, r in got.items():
        mine = var[var.experiment_id == exp_id].sort_values("id")
        assert [v.id for v in r.variants] == mine.id.tolist()
        assert r.variant_count == len(mine)
        assert r.allocation_total == int(mine.allocation_pct.sum())
    assert all(r.variants is not None for r in got.values())
    assert pd.Series([r.variant_count for r in got.values()]).ge(0).all()
