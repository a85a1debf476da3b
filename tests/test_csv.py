"""Headered CSV files; the lines are made up."""

import os

from rowsmith.sources.csv import csv_scan, profile_columns, read_csv, write_csv

ROWS = [("1", "1.5", "x", None, "9", " "), ("-2", "1.0E-4", 'a "b",\nc', None, "99999999999999999999", "1"), (None, "-Infinity", "", None, "1", "1"), ("1", "7", "x", None, "3", "1")]


def test_profile_and_inferred_types(spark, scratch):
    write_csv(spark.createDataFrame(ROWS, "a string, b string, `c.d` string, e string, f string, g string"), scratch)
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(spark, scratch).collect()}
    assert got == {
        "a": (1, "bigint", 3, 2, 3, 3), "b": (2, "double", 4, 4, 1, 4), "c.d": (3, "string", 3, 2, 0, 0),
        "e": (4, "string", 0, 0, 0, 0), "f": (5, "double", 4, 4, 4, 4), "g": (6, "string", 4, 2, 3, 3),
    }
    inferred = csv_scan(spark, scratch)
    assert dict(inferred.dtypes)["a"] == "int" and dict(inferred.dtypes)["b"] == "double"
    assert sorted(str(r["c.d"] or "") for r in inferred.select("`c.d`").collect()) == sorted(r[2] for r in ROWS)


def test_long_tables_are_cut_into_files(spark, scratch):
    lines = spark.range(0, 10, 1, 1).selectExpr("id", "concat('two\nlines ', id) AS text")
    write_csv(lines, scratch, lines_per_file=3)
    assert len([name for name in os.listdir(scratch) if name.endswith(".csv")]) == 4
    assert sorted(map(tuple, read_csv(spark, scratch, "id bigint, text string").collect())) == sorted(map(tuple, lines.collect()))
