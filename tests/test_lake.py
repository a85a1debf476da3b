import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith.operators import tables
from rowsmith.operators.tables import table_differences
from rowsmith.plans import claims, invoices, lake
from rowsmith.sources.tables import SCHEMAS
from tests.compare import assert_same


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_hashable(x) for x in v)
    return v


def _bag(df):
    return Counter(tuple(_hashable(x) for x in r) for r in df.collect())


def test_csv_roundtrip_keeps_every_value(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    back = lake.invoice_csv_roundtrip(lines, scratch + "/csv")
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in lines.dtypes]
    assert _bag(back.select(*empty_to_null)) == _bag(lines.select(*empty_to_null))


def test_lake_load_matches_parse_and_reload_is_safe(spark, odd_dir, scratch):
    path = scratch + "/lake"
    lines = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    one_month = invoices.with_invoice_dates(lines).where(F.col("invoice_date") < F.lit("2023-02-01")).select(
        *invoices.INVOICE_COLUMNS)
    lake.load_invoice_months(one_month, path)
    lake.load_invoice_months(lines, path)
    lake.load_invoice_months(one_month, path)
    got = lake.read_invoice_lake(spark, path)
    expect = invoices.with_invoice_dates(lines).withColumn("invoice_month", F.trunc("invoice_date", "month"))
    assert _bag(got) == _bag(expect.select(*lake.LAKE_COLUMNS))


def test_snapshot_replaces_earlier_copy(spark, odd_dir, scratch):
    src = f"{odd_dir}/claims.parquet"
    first = lake.snapshot_table(spark, "parquet", src, {}, scratch + "/wh", "snapdb", "public", "claims")
    full = spark.read.parquet(src)
    assert first.schema == full.schema
    assert _bag(first) == _bag(full)
    smaller = scratch + "/smaller"
    full.where(F.col("claim_id") % 3 == 0).write.parquet(smaller)
    second = lake.snapshot_table(spark, "parquet", smaller, {}, scratch + "/wh", "snapdb", "public", "claims")
    assert _bag(second) == _bag(spark.read.parquet(smaller))
    assert spark.table("snapdb.claims").count() == spark.read.parquet(smaller).count()


def test_claim_merges_in_any_order_equal_latest_versions(spark, odd_dir, scratch):
    rows = spark.read.parquet(f"{odd_dir}/claims.parquet")
    batches = [rows.where(F.pmod(F.hash("updated_at"), F.lit(5)) == i) for i in range(5)]
    target = scratch + "/merged"
    for i in [3, 1, 4, 0, 2, 1, 3]:
        lake.merge_claim_versions(spark, target, batches[i])
    got = lake.read_current_claims(spark, target)
    d = odd_dir
    assert_same(got, "SELECT * EXCLUDE (n_versions) FROM (" + claims.CLAIMS_LATEST_VERSION_SQL + ")", d)


def test_upsert_after_a_stop_between_merge_and_replacement(spark, scratch, monkeypatch):
    import shutil

    from rowsmith.operators import tables

    path = scratch + "/stopped"
    tables.upsert(spark, path, spark.range(40).withColumn("v", F.lit(1)), ["id"], buckets=4)
    batch = spark.range(3).withColumn("v", F.lit(2))
    replace = tables.replace_partitions

    def stopped(df, path, by):
        bucket = df.select(tables.BUCKET).first()[0]
        shutil.rmtree(f"{path}/{tables.BUCKET}={bucket}")  # the old folder is gone, the new one not yet there
        raise InterruptedError

    monkeypatch.setattr(tables, "replace_partitions", stopped)
    try:
        tables.upsert(spark, path, batch, ["id"], buckets=4)
    except InterruptedError:
        pass
    monkeypatch.setattr(tables, "replace_partitions", replace)
    for _ in range(2):
        tables.upsert(spark, path, batch, ["id"], buckets=4)
        spark.catalog.refreshByPath(path)
        got = {r.id: r.v for r in tables.read_keyed(spark, path).collect()}
        assert got == {i: 2 if i < 3 else 1 for i in range(40)}


def test_table_copy_takes_over_changed_columns(spark, scratch):
    from rowsmith.operators.tables import replace_table

    spark.sql("DROP TABLE IF EXISTS changed_copy")
    replace_table(spark.range(3).withColumn("gone", F.lit("x")), "changed_copy", scratch + "/copy")
    second = spark.range(2).select(F.col("id").cast("string"), F.lit(1.5).alias("added"))
    replace_table(second, "changed_copy", scratch + "/copy")
    out = spark.table("changed_copy")
    assert out.dtypes == [("id", "string"), ("added", "double")]
    assert sorted(map(tuple, out.collect())) == [("0", 1.5), ("1", 1.5)]
    spark.sql("DROP TABLE changed_copy")


def test_claim_history_takes_late_and_repeated_versions(spark, scratch):
    path = scratch + "/history"
    versions = spark.range(6).selectExpr(
        "id % 2 claim_id", "timestamp_seconds(86400 * (id div 2)) updated_at", "string(id) status"
    )
    empty = spark.createDataFrame([], SCHEMAS["claims"])
    versions = empty.unionByName(versions, allowMissingColumns=True)
    for ids in (("0", "1", "4"), ("2", "3"), ("0", "5"), ("2", "3")):
        lake.merge_claim_history(spark, path, versions.where(F.col("status").isin(*ids)))
    got = lake.read_claim_history(spark, path)
    assert _bag(got) == _bag(claims.with_validity(versions))
    days = got.selectExpr("status", "unix_seconds(valid_from) / 86400", "unix_seconds(valid_to) / 86400", "is_current")
    assert {tuple(r) for r in days.collect()} == {
        ("0", 0, 1, False), ("1", 0, 1, False), ("2", 1, 2, False), ("3", 1, 2, False), ("4", 2, None, True), ("5", 2, None, True)
    }


def test_table_differences(spark):
    schema = "id int, a string, p struct<x: int>"
    source = spark.createDataFrame([(1, "a", (1,)), (2, None, None), (3, "c", None), (4, "d", (1,))], schema)
    copy = spark.createDataFrame([(1, "a", (1,)), (2, None, (None,)), (4, "D", (2,)), (5, None, None)], schema)
    got = {tuple(r)[:2]: r.changed_columns for r in table_differences(source, copy, "id").collect()}
    assert got == {(2, "changed"): ["p"], (3, "missing"): [], (4, "changed"): ["a", "p"], (5, "surplus"): []}
    swapped = {tuple(r)[:2]: r.changed_columns for r in table_differences(copy, source, "id").collect()}
    assert swapped == {(2, "changed"): ["p"], (3, "surplus"): [], (4, "changed"): ["a", "p"], (5, "missing"): []}


def _stored_customers(folder):
    """Customer ids in every Parquet file below a folder, read or not."""
    found = set()
    for where, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                found |= set(pq.read_table(os.path.join(where, name), columns=["CustomerID"], partitioning=None)[0].to_pylist())
    return found


def test_erased_customers_leave_their_lines_but_no_trace(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    path = scratch + "/lake"
    lake.load_invoice_months(lines, path)
    before = lake.read_invoice_lake(spark, path)
    erased = sorted(_stored_customers(path) - {None})[::3]
    expect = _bag(before.withColumn("CustomerID", F.when(~F.col("CustomerID").isin(erased), F.col("CustomerID"))))
    for part in (erased[::2], erased[1::2], erased):
        lake.erase_customers(spark, path, spark.createDataFrame([(c,) for c in [*part, None]], "CustomerID long"))
    assert _bag(lake.read_invoice_lake(spark, path)) == expect
    assert not _stored_customers(scratch) & set(erased)


def test_stopped_erasure_is_finished(spark, odd_dir, scratch, monkeypatch):
    lines = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    path, everyone = scratch + "/lake", lines.select("CustomerID")
    lake.load_invoice_months(lines, path)
    n_lines = lines.count()

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            lake.erase_customers(spark, path, everyone)
    lake.erase_customers(spark, path, everyone.limit(0))
    assert lake.read_invoice_lake(spark, path).count() == n_lines
    assert _stored_customers(scratch) <= {None}
    # A load after a stop isn't undone by what the stopped run left.
    lake.load_invoice_months(lines, path)
    lake.erase_customers(spark, path, everyone.limit(0))
    assert len(_stored_customers(path)) > 1


def test_erasure_does_not_shuffle_the_table_to_find_customers(spark, tiny_dir, scratch, monkeypatch):
    lines = spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    lake.load_invoice_months(lines, scratch + "/lake")
    plans = []
    monkeypatch.setattr(lake, "rewrite_partitions", lambda df, *args: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lake.erase_customers(spark, scratch + "/lake", lines.select("CustomerID"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
