"""Property checks with generated inputs, each batch run as one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.operators.ranking import add_better_counts
from rowsmith.operators.text import split_by_row_delimiter

# Generated text mixes pattern characters, blanks and non-ASCII letters.
ALPHABET = st.sampled_from(list("ab .*|:^$\\[]()?+é😀,"))
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=12))
DELIM = st.one_of(st.none(), st.text(ALPHABET, min_size=1, max_size=3))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, DELIM), min_size=1, max_size=40))
def test_literal_split_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "VALUES string, Delimiter string")
    got = [r.tokens for r in split_by_row_delimiter(df, "VALUES", "Delimiter").collect()]
    expect = [
        None if t is None or d is None else [x for x in t.split(d) if x.strip(" ") != ""] for t, d in pairs
    ]
    assert got == expect


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60), st.booleans())
def test_better_counts_match_brute_force(spark, values, descending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    got = {r.i: r.b for r in add_better_counts(df, [("v", descending, "b")], rows_per_range=3).collect()}
    nn = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == len(nn)
        else:
            assert got[i] == sum(1 for x in nn if (x > v if descending else x < v))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from rowsmith.plans import orders

    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    a = sorted(map(tuple, orders.consolidate_order_lines(lines).collect()), key=str)
    b = sorted(map(tuple, orders.consolidate_order_lines(lines.repartition(11, F.col("DISH"))).collect()), key=str)
    assert a == b
