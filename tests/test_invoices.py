import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.scoring import DEFAULT_CUTS
from rowsmith.operators.ranking import score_in_groups
from rowsmith.plans import invoices as inv
from tests.compare import assert_same

CASES = [
    (inv.invoice_date_parse_job, inv.INVOICE_DATE_PARSE_SQL, False),
    (inv.latest_invoice_date_job, inv.LATEST_INVOICE_DATE_SQL, False),
    (inv.rfm_metrics_job, inv.RFM_METRICS_SQL, False),
    (inv.rfm_scores_job, inv.RFM_SCORES_SQL, True),
    (inv.rfm_scores_line_value_job, inv.RFM_SCORES_LINE_VALUE_SQL, True),
    (inv.rfm_segment_counts_job, inv.RFM_SEGMENT_COUNTS_SQL, True),
    (inv.country_distinct_customers_job, inv.COUNTRY_DISTINCT_CUSTOMERS_SQL, False),
    (inv.invoice_dedupe_job, inv.INVOICE_DEDUPE_SQL, False),
    (inv.invoice_quarantine_job, inv.INVOICE_QUARANTINE_SQL, False),
    (inv.customer_purchase_span_job, inv.CUSTOMER_PURCHASE_SPAN_SQL, False),
    (inv.customer_monthly_spend_job, inv.CUSTOMER_MONTHLY_SPEND_SQL, False),
    (inv.top_customers_by_country_job, inv.TOP_CUSTOMERS_BY_COUNTRY_SQL, False),
    (inv.rfm_monthly_history_job, inv.RFM_MONTHLY_HISTORY_SQL, False),
    (inv.rfm_score_moves_job, inv.RFM_SCORE_MOVES_SQL, False),
    (inv.invoice_country_monthly_revenue_job, inv.INVOICE_COUNTRY_MONTHLY_REVENUE_SQL, False),
    (inv.customer_cohort_retention_job, inv.CUSTOMER_COHORT_RETENTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    from tests.compare import data_dir

    d = data_dir(scale)
    assert_same(job(spark, d), sql, d, ordered=ordered) >= 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, inv.SCHEMAS["invoice_lines"])


def test_worked_example_scores(spark):
    # Made-up invoice lines for this test: five customers, anchor 1/10/2021;
    # the best customer scores 15.
    rows = [
        ("A1", "s", None, 1, "1/10/2021 9:05", 50.0, 1, "UK"),
        ("A2", "s", None, 1, "1/9/2021 14:30", 30.0, 1, "UK"),
        ("A3", "s", None, 1, "12/1/2020 8:00", 20.0, 1, "UK"),
        ("B1", "s", None, 1, "1/8/2021 10:00", 40.0, 2, "UK"),
        ("B2", "s", None, 1, "1/2/2021 10:00", 20.0, 2, "UK"),
        ("C1", "s", None, 1, "1/5/2021 11:00", 15.0, 3, "UK"),
        ("C1", "s", None, 1, "1/5/2021 11:00", 15.0, 3, "UK"),
        ("D1", "s", None, 1, "12/31/2020 23:59", 20.0, 4, "UK"),
        ("E1", "s", None, 1, "12/11/2020 7:15", 5.0, 5, "UK"),
    ]
    got = [tuple(r) for r in inv.rfm_scores(inv.rfm_metrics(_lines(spark, rows))).collect()]
    assert got == [
        (1, 0, 3, 100.0, 5, 5, 5, 15),
        (2, 2, 2, 60.0, 3, 3, 3, 9),
        (3, 5, 1, 30.0, 2, 2, 2, 6),
        (4, 10, 1, 20.0, 2, 2, 2, 6),
        (5, 30, 1, 5.0, 1, 2, 1, 4),
    ]


def test_single_customer_scores_top(spark):
    # A made-up single invoice line.
    rows = [("A1", "s", None, 1, "1/10/2021 9:05", 5.0, 7, "UK")]
    got = inv.rfm_scores(inv.rfm_metrics(_lines(spark, rows))).collect()
    assert [tuple(r)[4:] for r in got] == [(5, 5, 5, 15)]


def test_scores_do_not_depend_on_partitioning(spark, tiny_dir):
    lines = inv.read_table(spark, tiny_dir, "invoice_lines")
    a = inv.rfm_scores(inv.rfm_metrics(lines)).collect()
    b = inv.rfm_scores(inv.rfm_metrics(lines.repartition(7, "Country"))).collect()
    assert a == b


def test_better_metric_never_scores_lower(spark, tiny_dir):
    lines = inv.read_table(spark, tiny_dir, "invoice_lines")
    scores = inv.rfm_scores(inv.rfm_metrics(lines)).where(F.col("CustomerID").isNotNull()).collect()
    for metric, score, sign in (("Recency", "R_score", -1), ("Frequency", "F_score", 1), ("Monetary", "M_score", 1)):
        vals = sorted((sign * r[metric], r[score]) for r in scores if r[metric] is not None)
        assert all(a[1] <= b[1] for a, b in zip(vals, vals[1:]))


def test_many_value_ranges_give_exact_counts(spark):
    from rowsmith.operators.ranking import add_better_count

    df = spark.range(0, 5000).select((F.col("id") % 997).alias("v"))
    df = df.union(spark.createDataFrame([(None,)], "v long"))
    got = add_better_count(df, "v", "b", descending=True, rows_per_range=50).collect()
    vals = [r.v for r in got if r.v is not None]
    for r in got:
        expect = len(vals) if r.v is None else sum(1 for x in vals if x > r.v)
        assert r.b == expect


def test_quarantine_loses_no_line(spark, odd_dir, scratch):
    lines = inv.read_table(spark, odd_dir, "invoice_lines")
    out = inv.run_invoice_quarantine(lines, scratch + "/clean", scratch + "/bad")
    assert out.count() == lines.count()
    again = inv.run_invoice_quarantine(lines, scratch + "/clean", scratch + "/bad")
    assert again.count() == lines.count()


def test_score_moves_add_up(spark, tiny_dir):
    moves = inv.rfm_score_moves_job(spark, tiny_dir).collect()
    held, rows = Counter(), Counter()
    for r in moves:
        held[r.as_of, r.to_score] += r.customers
        rows[r.as_of] += r.customers
    assert rows == Counter(r.as_of for r in inv.rfm_monthly_history_job(spark, tiny_dir).collect())
    months = sorted(rows)
    for earlier, later in zip(months, months[1:]):
        for score in range(3, 16):
            assert held[earlier, score] == sum(r.customers for r in moves if (r.as_of, r.from_score) == (later, score))


@pytest.mark.parametrize("ranges", [2, 64])
def test_group_scores_do_not_depend_on_value_ranges(spark, ranges):
    rng = random.Random(ranges)
    rows = [(k, rng.choice("aab"), rng.choice([None, 1, 1, 1, *range(12)])) for k in range(150)] + [(150, "c", None)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    got = {r.k: r for r in score_in_groups(df, "g", {"up": ("v", True), "down": ("v", False)}, ranges=ranges).collect()}
    for k, g, v in rows:
        others = [x for _, h, x in rows if h == g]
        for name, sign in (("up", -1), ("down", 1)):
            better = sum(x is not None and (v is None or sign * x < sign * v) for x in others)
            worse = 100 * (len(others) - 1 - better)
            expected = 1 + sum(worse > cut * (len(others) - 1) for cut in DEFAULT_CUTS) if len(others) > 1 else 5
            assert got[k][name] == expected
