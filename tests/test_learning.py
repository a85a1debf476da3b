from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import invoices, learning
from rowsmith.sources.tables import SCHEMAS
from tests.compare import data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_classifier_beats_or_equals_baseline(spark, scale):
    packets = spark.read.parquet(f"{data_dir(scale)}/packet_log.parquet")
    pred, report = learning.packet_label_classifier(packets)
    r = report.first()
    assert r.accuracy >= r.baseline_accuracy
    n_expected = packets.where(F.col("label").isNull() | F.col("column0").endswith("0")).count()
    assert pred.count() == n_expected
    train_labels = {x.label for x in packets.where(F.col("label").isNotNull() & ~F.col("column0").endswith("0"))
                    .select("label").distinct().collect()}
    assert {x.predicted_label for x in pred.select("predicted_label").distinct().collect()} <= train_labels
    # identical rows get identical predictions
    per_row = pred.groupBy("column0", "column1", "column2").agg(F.count_distinct("predicted_label").alias("k"))
    assert per_row.where(F.col("k") > 1).count() == 0


def test_segments_cover_complete_customers(spark, tiny_dir):
    lines = spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    seg = learning.customer_segments(invoices.rfm_metrics(lines))
    rows = seg.collect()
    assert len(rows) == invoices.rfm_metrics(lines).count()
    for r in rows:
        complete = r.Recency is not None and r.Monetary is not None
        assert (r.segment is not None) == complete
        if complete:
            assert 0 <= r.segment < learning.SEGMENTS
    # segments are numbered by mean spend
    means = seg.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.avg("Monetary").alias("m")) \
        .orderBy("segment").collect()
    assert [m.m for m in means] == sorted(m.m for m in means)
    again = learning.customer_segments(invoices.rfm_metrics(lines)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_chances_of_given_customers(spark, scratch, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/invoice_lines.parquet")
    got = learning.customer_return_prediction(lines, scratch).collect()
    assert len({r.CustomerID for r in got}) == len(got)
    assert all(r.CustomerID % 5 == 0 and 0 <= r.chance <= 1 and r.invoices > 0 for r in got)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert len(got) < 50 or report.error <= 1.02 * report.baseline_error
    everyone = duckdb_rows(
        "SELECT count(DISTINCT CustomerID) FROM invoice_lines WHERE Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')"
        " AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL AND regexp_full_match(InvoiceDate, '[0-9/]+ [0-9:]+')",
        data_dir(scale),
    )[1][0][0]
    assert spark.read.parquet(f"{scratch}/chances").count() == everyone


def test_return_chances_follow_habits(spark, scratch):
    """Made-up customers: those who bought shortly before the cut-off come back, with few exceptions."""
    rows, last_day = [], date(2024, 12, 31)
    for customer in range(1, 401):
        recent, surprise = customer % 2 == 0, customer % 19 == 0
        days = [120 if recent else 400, 500, *([10] if recent != surprise else [])]
        for k, before in enumerate(days):
            day = last_day - timedelta(days=before)
            text = f"{day.month}/{day.day}/{day.year} 9:30"
            rows.append((f"{customer}{k}", "A", None, 2, text, 1.0, customer, "X"))
    rows.append(("1", "A", None, 1, "12/31/2024 9:30", 1.0, 10**6 + 1, "X"))
    got = learning.customer_return_prediction(spark.createDataFrame(rows, SCHEMAS["invoice_lines"]), scratch).collect()
    assert {(r.CustomerID, r.invoices, r.returned) for r in got} == {
        (c, 2, (c % 2 == 0) != (c % 19 == 0)) for c in range(5, 401, 5)
    }
    assert all((r.chance > 0.5) == (r.CustomerID % 2 == 0) for r in got)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.error < report.baseline_error / 2
