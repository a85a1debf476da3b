"""Purchase jobs against SQL and plain re-statements over made-up invoice lines."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.running import add_running
from rowsmith.operators.sequences import longest_distinct_rows
from rowsmith.plans import purchases
from rowsmith.session import materialize
from rowsmith.sources.tables import SCHEMAS
from tests.compare import assert_same, data_dir

JOBS = [
    (purchases.frequent_product_pairs_job, purchases.FREQUENT_PRODUCT_PAIRS_SQL),
    (purchases.longest_run_without_reorder_job, purchases.LONGEST_RUN_WITHOUT_REORDER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def test_running_columns_equal_plain_loops(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randint(0, 4), k, rng.choice([None, *range(-9, 9)])) for k in range(300)]
    df = spark.createDataFrame(rows, "key string, chunk long, k long, v long")
    columns = {"s": ("sum", F.col("v")), "hi": ("max", F.col("v")), "lo": ("min", F.col("v"))}
    for before in (False, True):
        got = {r.k: r for r in add_running(df, ["key"], "chunk", [F.col("k")], columns, before=before).collect()}
        seen = defaultdict(list)
        for key, _, k, v in sorted(rows, key=lambda r: r[1:3]):
            if not before:
                seen[key].append(v)
            known = [x for x in seen[key] if x is not None]
            assert (got[k].s, got[k].hi, got[k].lo) == (sum(known), max(known, default=None), min(known, default=None))
            if before:
                seen[key].append(v)


def test_longest_distinct_rows_for_any_chunks(spark):
    rng = random.Random(5)
    values = {key: [rng.choice("abcdefgh") for _ in range(n)] for key, n in ((1, 200), (2, 1), (3, 9))}
    for chunks in (1, 7, 50):
        rows = [(key, k * chunks // len(v), k, x) for key, v in values.items() for k, x in enumerate(v)]
        df = spark.createDataFrame(rows, "key long, chunk long, k long, value string")
        got = {r.key: r for r in longest_distinct_rows(df, "key", "chunk", [F.col("k")], "value").collect()}
        for key, v in values.items():
            runs = [v[a:b] for a in range(len(v)) for b in range(a + 1, len(v) + 1) if len(set(v[a:b])) == b - a]
            longest = max(map(len, runs))
            start = next(a for a in range(len(v)) if len(set(v[a : a + longest])) == longest)
            assert (got[key].start, got[key].length, got[key]["items"]) == (start + 1, longest, v[start : start + longest])


def invoice_lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["invoice_lines"])


def test_cancelled_lines_equal_a_plain_stack(spark):
    rng = random.Random(8)
    rows = []
    for k in range(1500):
        size, cancels = rng.choice([1, 1, 2]), rng.random() < 0.45
        date = rng.choice([f"1/{rng.randint(1, 9)}/2024 {rng.randint(0, 3)}:00"] * 9 + [None, "soon"])
        row = (f"{'C' if cancels else ''}{rng.randint(100, 400)}", rng.choice("AB"), rng.choice([None, "x"]),
               -size if cancels else size, date, rng.choice([1.0, 2.0]), rng.choice([1, 1, 2, None]), "UK")
        rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [("C1", "A", None, 1, "1/1/2024 0:00", 1.0, 1, "UK"), ("2", "A", None, -1, "1/1/2024 0:00", 1.0, 1, "UK")]
    cancelled, standing = purchases.match_cancelled_lines(invoice_lines(spark, rows))

    def time(text):
        day, hour = text.split(" ")
        return int(day.split("/")[1]), int(hour.split(":")[0])

    def text_order(row):
        return [(x is not None, x) for x in (row[4], row[5], row[2], row[7])]

    stacks, expected, left = defaultdict(list), Counter(), Counter()
    valid = [r for r in rows if r[6] is not None and r[4] not in (None, "soon")]
    for r in sorted(valid, key=lambda r: (time(r[4]), r[3] < 0, r[0], text_order(r))):
        stack = stacks[r[6], r[1], abs(r[3])]
        if r[0][0] != "C" and r[3] > 0:
            stack.append(r)
        elif r[0][0] == "C" and r[3] < 0:
            sale = stack.pop() if stack else None
            expected[r[0], r[1], r[6], r[3], time(r[4]), *((sale[0], time(sale[4])) if sale else (None, None))] += 1
    for r in rows:
        if r not in valid and r[0][0] == "C" and r[3] < 0:
            expected[r[0], r[1], r[6], r[3], time(r[4]) if r[4] not in (None, "soon") else None, None, None] += 1
        if r not in valid and r[0][0] != "C" and r[3] > 0:
            left[r] += 1
    left.update(r for stack in stacks.values() for r in stack)

    def moment(ts):
        return ts and (ts.day, ts.hour)

    got = Counter((r[0], r[1], r[2], r[3], moment(r[4]), r[5], moment(r[6])) for r in cancelled.collect())
    assert got == expected
    assert Counter(map(tuple, standing.collect())) == left


def test_pairs_on_the_edge_of_one_percent(spark):
    rows = [(str(k), code) for k in range(200) for code in ["A"] + ["B"] * (k < 2) + ["C"] * (k < 1)]
    rows += [("C9", "B"), ("C9", "C"), ("0", "B"), ("1", "D"), ("5", "D")]
    lines = invoice_lines(spark, [(no, code, None, 1, None, None, None, "UK") for no, code in rows])
    got = {(r.item_a, r.item_b): tuple(r)[2:] for r in purchases.frequent_product_pairs(lines).collect()}
    assert got == {("A", "B"): (2, 2 / 200, 1.0, 1.0), ("A", "D"): (2, 2 / 200, 1.0, 1.0)}
    assert purchases.frequent_product_pairs(lines.limit(0)).count() == 0


def test_purchases_are_worked_out_once(spark, monkeypatch):
    given = []

    def note(df, *args):
        given.append(df)
        return longest_distinct_rows(df, *args)

    monkeypatch.setattr(purchases, "longest_distinct_rows", note)
    purchases.longest_run_without_reorder_job(spark, data_dir("sf0.001"))
    assert "Exchange" not in given[0]._jdf.queryExecution().executedPlan().toString()


def test_only_sales_that_may_be_reversed_are_stacked(spark, monkeypatch):
    rows = [(no, code, None, n, "1/2/2023 8:00", 1.0, 7, "Norway") for no, code, n in [("1", "a", 2), ("1", "b", 2), ("1", "a", 3), ("C2", "a", -2)]]
    stacked = []

    def note(df, *args):
        stacked.append(df.count())
        return add_running(df, *args)

    monkeypatch.setattr(purchases, "add_running", note)
    cancelled, standing = purchases.match_cancelled_lines(spark.createDataFrame(rows, SCHEMAS["invoice_lines"]))
    assert stacked == [2, 2]
    assert [r.sale_invoice for r in cancelled.collect()] == ["1"]
    assert sorted((r.StockCode, r.Quantity) for r in standing.collect()) == [("a", 3), ("b", 2)]


def test_sales_that_nothing_reverses_are_written_once_before_the_result(spark, monkeypatch):
    sales = [(str(k), "b", None, 1, "1/2/2023 8:00", 1.0, 7, "Norway") for k in range(20)]
    pair = [(no, "a", None, n, "1/2/2023 8:00", 1.0, 7, "Norway") for no, n in [("1", 2), ("C2", -2)]]
    written = []

    def note(df, name):
        table = materialize(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(purchases, "materialize", note)
    cancelled, standing = purchases.match_cancelled_lines(invoice_lines(spark, sales + pair))
    assert sorted(written) == [2, 2, 2, 22]
    assert [r.sale_invoice for r in cancelled.collect()] == ["1"]
    assert Counter(map(tuple, standing.collect())) == Counter(sales)


def test_cancelled_lines_without_a_product_match_nothing(spark):
    rows = [(no, code, None, n, date, 1.0, 7, "Norway") for no, code, n, date in [
        ("1", None, 2, "1/2/2023 8:00"), ("C2", None, -2, "1/2/2023 9:00"), ("3", "a", 2, None), ("C4", "a", -2, "1/2/2023 9:00"),
    ]]
    cancelled, standing = purchases.match_cancelled_lines(spark.createDataFrame(rows, SCHEMAS["invoice_lines"]))
    assert {(r.InvoiceNo, r.sale_invoice) for r in cancelled.collect()} == {("C2", None), ("C4", None)}
    assert {r.InvoiceNo for r in standing.collect()} == {"1", "3"}
