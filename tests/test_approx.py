import math

import pytest

from rowsmith.plans import approx, invoices
from tests.compare import data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]


def _within(est, exact):
    return abs(est - exact) <= max(1, 0.05 * exact) and (est == 0) == (exact == 0)


@pytest.mark.parametrize("scale", SCALES)
def test_country_distinct_estimates(spark, scale):
    d = data_dir(scale)
    got = {r.country: (r.lines, r.customers_est) for r in approx.approx_country_distinct_customers_job(spark, d).collect()}
    exact = {r.country: (r.lines, r.customers) for r in invoices.country_distinct_customers_job(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, est) in got.items():
        assert lines == exact[k][0] and _within(est, exact[k][1])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_estimates(spark, scale):
    d = data_dir(scale)
    _, rows = duckdb_rows(
        "WITH " + invoices.PARSED_INVOICES_SQL + " SELECT invoice_date, count(*), count(DISTINCT CustomerID) "
        "FROM dated WHERE invoice_date IS NOT NULL GROUP BY 1", d)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.invoice_date: (r.lines, r.customers_est) for r in approx.approx_daily_distinct_customers_job(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, est) in got.items():
        assert lines == exact[k][0] and _within(est, exact[k][1])


def _rank_ok(values, v, target, slack):
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_spend_quantiles(spark, scale):
    d = data_dir(scale)
    vals = sorted(r.Monetary for r in invoices.rfm_metrics_job(spark, d).collect() if r.Monetary is not None)
    n = len(vals)
    got = approx.approx_customer_spend_quantiles_job(spark, d).collect()
    assert [r.p for r in got] == approx.SPEND_LEVELS
    assert all(a.value <= b.value for a, b in zip(got, got[1:]))
    for r in got:
        assert _rank_ok(vals, r.value, math.ceil(r.p * n), 0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_title_median(spark, scale):
    d = data_dir(scale)
    by_title = {}
    for row in spark.read.parquet(f"{d}/viewer_ratings.parquet").collect():
        for e in row.movieRatings or []:
            if e.movieName is not None and e.rating is not None:
                by_title.setdefault(e.movieName, []).append(e.rating)
    got = approx.approx_title_median_rating_job(spark, d).collect()
    assert {r.movieName for r in got} == set(by_title)
    for r in got:
        vals = by_title[r.movieName]
        assert r.ratings == len(vals)
        assert _rank_ok(vals, r.median_est, math.ceil(len(vals) / 2), 0.01 * len(vals) + 1)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_flows(spark, scale):
    d = data_dir(scale)
    _, rows = duckdb_rows("SELECT column1, column2, count(*) FROM packet_log GROUP BY ALL", d)
    n = sum(r[2] for r in rows)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.column1, r.column2): r.est_packets for r in approx.approx_heavy_flows_job(spark, d).collect()}
    for flow, c in exact.items():
        if c >= 0.01 * n:
            assert flow in got
        if c < 0.009 * n:
            assert flow not in got
    for flow, est in got.items():
        assert abs(est - exact[flow]) <= 0.001 * n


def test_heavy_hitters_across_many_partitions(spark):
    from rowsmith.operators.sketches import heavy_hitters

    rows = [("hot", None)] * 300 + [(f"k{i}", None) for i in range(700)] + [(None, "x")] * 20
    df = spark.createDataFrame(rows, "a string, b string").repartition(13)
    got = {(r.a, r.b): r.rows for r in heavy_hitters(df, ["a", "b"], 0.01).collect()}
    assert got == {("hot", None): 300, (None, "x"): 20}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_rfm_scores_within_one_point(spark, scale):
    d = data_dir(scale)
    exact = {r.CustomerID: r for r in invoices.rfm_scores_job(spark, d).collect()}
    got = approx.approx_rfm_scores_job(spark, d).collect()
    assert len(got) == len(exact)
    assert all(a.RFM_score >= b.RFM_score for a, b in zip(got, got[1:]))
    for r in got:
        e = exact[r.CustomerID]
        assert (r.Recency, r.Frequency, r.Monetary) == (e.Recency, e.Frequency, e.Monetary)
        for s in ("R_score", "F_score", "M_score"):
            assert abs(getattr(r, s) - getattr(e, s)) <= 1
        assert r.RFM_score == r.R_score + r.F_score + r.M_score
