"""The physical plans keep to the shapes that scale."""

import contextlib
import io

import pytest

from rowsmith.plans import invoices, text


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_metrics_scan_reads_only_needed_columns(spark, tiny_dir):
    lines = invoices.read_table(spark, tiny_dir, "invoice_lines")
    plan = _plan(invoices.customer_metrics(lines, invoices.exact_cents("UnitPrice")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("Description" not in s and "Country" not in s for s in schemas)


def test_percentile_window_is_partitioned_by_value_range(spark):
    from pyspark.sql import functions as F

    from rowsmith.operators.ranking import add_better_counts

    df = spark.range(0, 2000).select((F.col("id") * 7 % 1000).alias("v"))
    plan = _plan(add_better_counts(df, [("v", False, "b")], rows_per_range=100))
    assert "Bucketizer" in plan or "_r" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_copies_are_dropped_in_small_shares(spark, tiny_dir):
    assert "RoundRobinPartitioning" in _plan(invoices.invoice_dedupe_job(spark, tiny_dir))
