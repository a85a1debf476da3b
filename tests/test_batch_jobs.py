import pytest
from pyspark.sql import functions as F

from rowsmith.plans import claims, orders, records, text
from tests.compare import assert_same, data_dir


def test_upper_case_uses_full_case_mapping(spark, odd_dir):
    rows = records.upper_case_cities_job(spark, odd_dir).collect()
    assert all(r.upper_city == (r.city.upper() if r.city is not None else None) for r in rows)
    one = spark.createDataFrame([("DE", "Straße ", 1)], "country string, city string, population bigint")
    assert one.withColumn("u", F.upper("city")).first().u == "STRASSE "


def _brute_longest_run(s):
    best = (0, 0)
    for i in range(len(s)):
        seen = set()
        j = i
        while j < len(s) and s[j] not in seen:
            seen.add(s[j])
            j += 1
        if j - i > best[1]:
            best = (i, j - i)
    return best[0] + 1, best[1], s[best[0] : best[0] + best[1]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_longest_distinct_run_matches_brute_force(spark, scale):
    d = data_dir(scale)
    got = {r.id: (r.start, r.length, r.run) for r in text.longest_distinct_run_job(spark, d).collect()}
    docs = spark.read.parquet(f"{d}/word_docs.parquet").collect()
    expect = {r.id: _brute_longest_run(r.words) for r in docs if r.words}
    assert got == expect


def test_longest_run_edge_cases(spark):
    df = spark.createDataFrame([(1, "abcabcbb"), (2, "bbbb"), (3, "pwwkew"), (4, ""), (5, None), (6, "aA😀a")],
                               "id long, words string")
    from rowsmith.operators.sequences import longest_distinct_run

    got = {r.id: (r.start, r.length, r.run) for r in longest_distinct_run(df, "id", "words").collect()}
    assert got == {1: (1, 3, "abc"), 2: (1, 1, "b"), 3: (3, 3, "wke"), 6: (1, 3, "aA😀")}


def test_best_triplet_small_cases(spark):
    from rowsmith.operators.sequences import best_adjacent_triplet

    rows = [("k", i, v) for i, v in enumerate([9, 1, 8, 1, 7])] + [("n", i, v) for i, v in enumerate([-5, -1, -2, -3])]
    rows += [("short", 0, 1), ("short", 1, 2)]
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    for chunk in (F.lit(0), F.col("pos"), F.floor(F.col("pos") / 2)):
        got = {r.k: tuple(r)[1:] for r in best_adjacent_triplet(df, ["k"], chunk, [F.col("pos")], "v").collect()}
        assert got == {"k": (18, 9, 1, 8), "n": (-6, -1, -2, -3)}


def test_best_triplet_chunked_matches_brute_force(spark):
    import random

    from rowsmith.operators.sequences import best_adjacent_triplet

    rng = random.Random(5)
    rows = []
    for key in range(12):
        n = rng.randint(0, 40)
        for pos in range(n):
            chunk = None if pos >= n - 3 and key % 3 == 0 else pos // rng.randint(1, 7)
            rows.append((key, chunk, pos, rng.randint(-9, 9)))
    rows.sort(key=lambda r: (r[0], r[1] is None, r[1] if r[1] is not None else 0, r[2]))
    df = spark.createDataFrame(rows, "k long, c long, pos long, v long")
    got = {r.k: tuple(r)[1:] for r in best_adjacent_triplet(df, ["k"], F.col("c"), [F.col("pos")], "v").collect()}
    expect = {}
    for key in {r[0] for r in rows}:
        a = [r[3] for r in rows if r[0] == key]
        best = None
        for i in range(len(a)):
            for j in range(i + 1, len(a) - 1):
                s = a[i] + a[j] + a[j + 1]
                if best is None or s > best[0]:
                    best = (s, a[i], a[j], a[j + 1])
        if best:
            expect[key] = best
    assert got == expect


def test_split_by_row_delimiter_cases(spark):
    from rowsmith.operators.text import split_by_row_delimiter

    # Made-up values and delimiters, including pattern characters and nulls.
    rows = [("a.*b.*c", ".*"), ("x|| ||y||", "||"), (" naïve ::b", "::"), ("abc", ""), (None, ","), ("a,b", None),
            ("plain", ";")]
    df = spark.createDataFrame(rows, "VALUES string, Delimiter string")
    got = [r.tokens for r in split_by_row_delimiter(df, "VALUES", "Delimiter").collect()]
    assert got == [["a", "b", "c"], ["x", "y"], [" naïve ", "b"], ["a", "b", "c"], None, None, ["plain"]]


def test_consolidation_worked_example(spark):
    # Made-up order lines: a group of three dishes with a repeated feature, one whose quantity nets to zero with a
    # negative amount, a lone listed line, an unlisted dish and a null dish.
    rows = [
        ("Dosa", "K7", "N4", 12.5, 25.0, 2.0, 4.0),
        ("Pizza", "K7", "N4", 12.5, 12.5, 1.0, 6.5),
        ("Biryani", "K7", "N4", 12.5, 37.5, 3.0, 4.0),
        ("Dosa", "K7", "N4", 9.0, 9.0, 1.0, 0.5),
        ("Dosa", "K8", "N2", 3.0, 6.0, 2.0, 7.0),
        ("Biryani", "K8", "N2", 3.0, -9.0, -2.0, 1.0),
        ("Soup", "K9", "N4", 4.5, 4.5, 1.0, 8.0),
        (None, "K9", None, None, 1.5, 1.0, 3.0),
    ]
    df = spark.createDataFrame(rows, orders.SCHEMAS["order_lines"])
    untouched = [rows[3], rows[6], rows[7]]
    got = [tuple(r) for r in orders.consolidate_order_lines(df).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            *untouched,
            ("Pizza", "K7", "N4", 12.5, 75.0, 6.0, 4.0),
            ("Pizza", "K7", "N4", 12.5, 75.0, 6.0, 6.5),
            ("Dosa", "K8", "N2", 3.0, -3.0, -20.0, 7.0),
        ],
        key=repr,
    )
    summed = [tuple(r) for r in orders.consolidate_order_lines(df, feature_mode="sum").collect()]
    assert sorted(summed, key=repr) == sorted(
        [*untouched, ("Pizza", "K7", "N4", 12.5, 75.0, 6.0, 14.5), ("Dosa", "K8", "N2", 3.0, -3.0, -20.0, -10.0)], key=repr
    )


def test_consolidation_output_is_partitioned_and_replaced(spark, odd_dir, scratch):
    import os

    out = scratch + "/orders"
    first = orders.run_consolidation(spark, f"{odd_dir}/order_lines.parquet", out)
    n = first.count()
    assert any(p.startswith("DISH=__HIVE_DEFAULT_PARTITION__") for p in os.listdir(out))
    again = orders.run_consolidation(spark, f"{odd_dir}/order_lines.parquet", out)
    assert again.count() == n


def test_merge_profiles_is_idempotent(spark, odd_dir):
    frags = spark.read.parquet(f"{odd_dir}/profile_fragments.parquet")
    once = records.merge_partial_profiles(frags)
    twice = records.merge_partial_profiles(once.withColumn("seq", F.lit(1).cast("long")))
    key = lambda r: (r.id, r.name is None, r.name or "")
    assert sorted(map(tuple, once.select("id", "name", "age", "city").collect()), key=lambda t: (t[0], t[1] is None, t[1] or "")) == \
        sorted(map(tuple, twice.select("id", "name", "age", "city").collect()), key=lambda t: (t[0], t[1] is None, t[1] or ""))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_viewer_title_pivot_keeps_every_title(spark, scale):
    d = data_dir(scale)
    expect = {}
    for r in spark.read.parquet(f"{d}/viewer_ratings.parquet").collect():
        cells = expect.setdefault(r.name, {})
        for pos, e in enumerate(r.movieRatings or [], start=1):
            if e.movieName is not None:
                key = (pos, e.rating is not None, e.rating if e.rating is not None else 0)  # null before any rating
                if e.movieName not in cells or key < cells[e.movieName][0]:
                    cells[e.movieName] = (key, e.rating)
    got = {row["name"]: row["ratings"] for row in records.viewer_title_pivot_job(spark, d).collect()}
    assert got == {n: {t: rating for t, (_, rating) in c.items()} for n, c in expect.items()}
    assert max(map(len, got.values())) > 5


def test_viewer_title_pivot_without_ratings(spark):
    # Made-up viewer handles whose rating lists are null or empty.
    from rowsmith.sources.tables import SCHEMAS

    df = spark.createDataFrame([("a", None), ("b", [])], SCHEMAS["viewer_ratings"])
    assert {r.name: r.ratings for r in records.viewer_title_pivot(df).collect()} == {"a": {}, "b": {}}


def test_order_dish_flags(spark):
    # Made-up orders: one with all listed dishes, one with none, one with a null store.
    rows = [("Dosa", "A", "S1"), ("Pizza", "A", "S1"), ("Biryani", "A", "S1"), ("pizza", "B", "S1"), (None, "B", "S1"),
            ("Biryani", "B", None)]
    df = spark.createDataFrame(rows, "DISH string, ORDERID string, STOREID string")
    got = {(r.ORDERID, r.STOREID): tuple(r)[2:] for r in orders.order_dish_flags(df).collect()}
    assert got == {("A", "S1"): (True, True, True, "Pizza"), ("B", "S1"): (False, False, False, None),
                   ("B", None): (True, False, True, "Biryani")}


def test_empty_dish_survives_the_partitioned_files(spark, scratch):
    # Made-up lines with an empty and a null dish.
    rows = [("", "A", "S1", 1.0, 2.0, 1.0, 0.0), (None, "B", "S1", 1.0, 2.0, 1.0, 0.0)]
    df = spark.createDataFrame(rows, orders.SCHEMAS["order_lines"])
    orders.write_partitioned(df, scratch + "/dishes", ["DISH"])
    assert {r.ORDERID: r.DISH for r in orders.read_partitioned_orders(spark, scratch + "/dishes").collect()} == {"A": "", "B": None}


def test_country_key_ignores_any_white_space(spark):
    from rowsmith.plans.invoices import country_key

    # Made-up spellings of one country.
    df = spark.createDataFrame([("Malta",), ("MALTA\t",), ("\n malta\xa0",)], "Country string")
    assert {r[0] for r in df.select(country_key()).collect()} == {"malta"}


def test_status_durations_across_day_chunks(spark):
    import datetime as dt

    from rowsmith.sources.tables import SCHEMAS

    t = lambda d, h: dt.datetime(2024, 1, d, h, 0, tzinfo=dt.timezone.utc)
    # Made-up versions of one claim: two on the first day, then gaps of days.
    versions = [(t(1, 10), "A"), (t(1, 12), "B"), (t(2, 9), "A"), (t(4, 0), "C")]
    rows = [(7, "P", "X", s, None, None, None, None, u, None, [], None, False) for u, s in versions]
    df = spark.createDataFrame(rows, SCHEMAS["claims"])
    got = {(r.status): (r.versions, round(r.days_in_status, 9)) for r in claims.status_durations(df).collect()}
    hours = {"A": 2 + 39, "B": 21}
    assert got == {k: ((2 if k == "A" else 1), round(h / 24, 9)) for k, h in hours.items()}
