"""Approximate jobs stay within their stated error against exact answers from DuckDB."""

import math

from starling.plans import reports
from tests.conftest import duck_for


def test_distinct_models_per_branch(spark, sf01):
    got = {r.Branch_ID: r.approx_models for r in reports.approx_models_per_branch(spark, sf01).collect()}
    exact = dict(
        duck_for(sf01).sql(
            "SELECT Branch_ID, count(DISTINCT Model_ID) FROM carsales_raw "
            "WHERE Branch_ID IS NOT NULL AND Model_ID IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[b] - n) / n for b, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_revenue_quantiles_are_values_near_their_rank(spark, sf01):
    con = duck_for(sf01)
    rows = reports.approx_revenue_quantiles(spark, sf01).collect()
    cats = dict(
        con.sql(
            "SELECT split_part(Model_ID, '-', 1), list(Revenue ORDER BY Revenue) FROM carsales_raw "
            "WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {r.model_category for r in rows} == set(cats)
    for r in rows:
        values = cats[r.model_category]
        n = len(values)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark, sf01):
    got = {r.Branch_ID: r for r in reports.heavy_hitter_branches(spark, sf01).collect()}
    con = duck_for(sf01)
    n = con.sql("SELECT count(*) FROM carsales_raw").fetchall()[0][0]
    counts = dict(con.sql("SELECT Branch_ID, count(*) FROM carsales_raw GROUP BY 1").fetchall())
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.009 * n for b in got)
    for b, r in got.items():
        assert abs(r.approx_rows - counts[b]) <= 0.001 * n
        assert math.isclose(r.share, r.approx_rows / n, rel_tol=1e-12)


def test_distinct_grains_per_month(spark, sf01):
    got = {r.sale_month: r for r in reports.approx_grains_per_month(spark, sf01).collect()}
    exact = {
        m: (rows, grains)
        for m, rows, grains in duck_for(sf01).sql(
            "SELECT substr(Date_ID, 1, 8), count(*), count(DISTINCT (Branch_ID, Dealer_ID, Model_ID, Date_ID)) "
            "FROM carsales_raw WHERE length(Date_ID) >= 8 GROUP BY 1"
        ).fetchall()
    }
    assert set(got) == set(exact)
    errors = []
    for m, (rows, grains) in exact.items():
        assert got[m].rows == rows
        errors.append(abs(got[m].approx_grains - grains) / grains)
    assert max(errors) <= 0.10
    assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)
