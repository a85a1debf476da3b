"""Small hand-built inputs, odd rows included, for the reusable operators."""

from pyspark.sql import functions as F

from rowsmith.functions.arrays import cast_filter_above, contains_any, first_match
from rowsmith.functions.scoring import priority_rank, score_bucket
from rowsmith.operators.groups import add_group_count
from rowsmith.operators.ranking import percentile_rank, top_n_per_group
from rowsmith.operators.reshape import collect_set_limited, dedupe_by_key, pivot_first
from rowsmith.sources.generate import range_source


def test_score_bucket_bounds_are_strict(spark):
    df = spark.createDataFrame([(v,) for v in [20.0, 20.1, 50.0, 50.1, 75.0, 75.1, 90.0, 90.1, None]], "p double")
    assert [r.s for r in df.select(score_bucket("p").alias("s")).collect()] == [1, 2, 2, 3, 3, 4, 4, 5, None]


def test_percentile_rank_matches_brute_force(spark):
    vals = [5, 3, 3, None, 9, 1, 3]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = sorted((r.v, r.pct) for r in percentile_rank(df, "v").collect() if r.v is not None)
    nn = [v for v in vals if v is not None]
    expect = sorted((v, 100.0 * sum(1 for x in nn if x < v) / (len(vals) - 1)) for v in nn)
    assert got == expect
    one = spark.createDataFrame([(7,)], "v long")
    assert percentile_rank(one, "v").first().pct == 0.0


def test_collect_set_limited_and_priority(spark):
    df = range_source(spark, 50, 5)
    got = {r.key: (r.all, r.first) for r in collect_set_limited(df, ["key"], "id").collect()}
    assert got[0] == ([0, 5, 10, 15, 20, 25, 30, 35, 40, 45], [0, 5, 10])
    flags = spark.createDataFrame([("VPV",), ("vpv",), ("MV2",), (None,), ("MV1 ",)], "v string")
    assert [r.p for r in flags.select(priority_rank("v", ["VPV", "MV1", "MV2"]).alias("p")).collect()] == [1, 4, 3, 4, 4]


def test_array_helpers(spark):
    df = spark.createDataFrame([(["Biryani", "Dosa"], ["2.5", "1", "x"]), ([], []), (None, None)],
                               "d array<string>, f array<string>")
    rows = df.select(contains_any("d", ["Pizza", "Dosa"]).alias("a"), first_match("d", ["Pizza", "Dosa"]).alias("b"),
                     cast_filter_above("f").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(True, "Dosa", [2.5]), (False, None, []), (None, None, None)]


def test_group_count_top_n_dedupe_and_pivot(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", None), ("a", "x", 3), (None, "x", 4), (None, "z", 5), ("b", "y", 6)],
        "k string, name string, v long")
    counts = sorted((r.k or "", r["count"]) for r in add_group_count(df, ["k"], "v").collect())
    assert counts == [("", 2), ("", 2), ("a", 2), ("a", 2), ("a", 2), ("b", 1)]
    top = top_n_per_group(df, ["k"], [F.col("v").desc_nulls_last()], 1).collect()
    assert sorted((r.k or "", r.v) for r in top) == [("", 5), ("a", 3), ("b", 6)]
    first = dedupe_by_key(df, ["k"], [F.col("v").isNull(), F.col("v")]).collect()
    assert sorted((r.k or "", r.v) for r in first) == [("", 4), ("a", 1), ("b", 6)]
    wide = pivot_first(df, ["k"], "name", "v", F.col("v"), ["x", "y", "q.r"]).orderBy("k").collect()
    assert [tuple(r) for r in wide] == [(None, 4, None, None), ("a", 1, None, None), ("b", None, 6, None)]


def test_semi_and_lookup_joins(spark):
    from rowsmith.operators.joins import lookup_join, semi_join

    # Made-up detail rows and keys; the key table repeats a key and holds a null.
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    assert sorted(r.v for r in semi_join(rows, keys, ["k"]).collect()) == ["a", "b"]
    lookup = spark.createDataFrame([(2, "two")], "k2 long, name string")
    matched = lookup_join(rows, lookup, rows.k == lookup.k2).collect()
    assert [(r.v, r.name) for r in matched] == [("c", "two")]
    kept = lookup_join(rows, lookup, rows.k == lookup.k2, matched_only=False).count()
    assert kept == 4


def test_days_between_signs_and_nulls(spark):
    import datetime as dt

    from rowsmith.functions.dates import days_between

    df = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), None)],
                               "a date, b date")
    assert [r.d for r in df.select(days_between("a", "b").alias("d")).collect()] == [-9, None]


def test_pivot_adds_the_columns_after_gathering(spark):
    df = spark.createDataFrame([("a", "x", 2.0), ("a", "x", 1.0), ("b", "other", 3.0), ("c", None, 4.0)], "k string, name string, v double")
    wide = pivot_first(df, ["k"], "name", "v", F.col("v"), ["x", "y"])
    assert "pivotfirst" not in wide._jdf.queryExecution().toString().lower()
    assert sorted(map(tuple, wide.collect())) == [("a", 1.0, None), ("b", None, None), ("c", None, None)]
