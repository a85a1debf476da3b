"""Ranking operators that scale: global percentile ranks and per-group top-n.

A global ``percent_rank`` over an unpartitioned window sends every row to one
task.  ``add_better_count`` computes the same quantity -- the number of rows
strictly better than each row -- from the table of distinct values and their
multiplicities:

1. aggregate the input to ``(value, rows)``; partial aggregation before the
   shuffle means a value held by a third of all rows costs one row per map
   task, not a third of the shuffle;
2. split the distinct values into ranges of roughly equal size, using
   boundaries from ``approxQuantile`` (the boundaries only balance the work;
   the counts stay exact because equal values always share a range);
3. a running sum inside each range plus the total of the better ranges gives
   every distinct value its exact count of better rows;
4. join that back to the rows by value; Spark picks the join by size, and
   adaptive execution splits hot values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.scoring import DEFAULT_CUTS, score_from_better_count
from rowsmith.operators.running import add_running
from rowsmith.session import materialize

# Distinct values handled by one range task when computing running sums.
ROWS_PER_RANGE = 1_000_000
# Ranges into which score_in_groups cuts each group's distinct values, and the type in which it compares them.
VALUE_RANGES = 64
RANKED = "decimal(38,6)"


def _ordered(col: Column, descending: bool) -> Column:
    return col.desc() if descending else col.asc()


def value_ranks(
    df: DataFrame,
    value: str,
    *,
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
    max_rows: int | None = None,
) -> tuple[DataFrame, Column, int]:
    """Exact count of strictly better rows for every distinct non-null value.

    Returns ``(prefix, nonnull_rows, distinct_values)`` where ``prefix`` has
    columns ``_v`` (the value) and ``_better`` (rows strictly better) and
    ``nonnull_rows`` is a scalar-subquery column.  Better means smaller, or
    larger when ``descending``.

    ``max_rows``, when the caller knows ``df``'s row count, bounds the number
    of distinct values: if it already fits one range nothing is counted and
    the plan stays lazy.  Otherwise the distinct-value table is materialised
    and counted, because it then feeds several jobs.
    """
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    nonnull = counts.where(F.col("_v").isNotNull())
    if max_rows is not None and max_rows <= rows_per_range:
        distinct_values = max_rows
    else:
        nonnull = materialize(nonnull, "distinct-values")
        distinct_values = nonnull.count()
    nonnull_rows = nonnull.select(F.coalesce(F.sum("_c"), F.lit(0))).scalar()
    order = _ordered(F.col("_v"), descending)

    ranges = max(1, math.ceil(distinct_values / rows_per_range))
    if ranges == 1:
        # Bounded by rows_per_range distinct values: one task orders them.
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        prefix = nonnull.select("_v", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_better"))
        return prefix, nonnull_rows, distinct_values

    probe = nonnull.withColumn("_vd", F.col("_v").cast("double"))
    cuts = probe.approxQuantile("_vd", [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))
    splits = [-math.inf] + sorted(set(c for c in cuts if not math.isnan(c))) + [math.inf]
    ranged = Bucketizer(splits=splits, inputCol="_vd", outputCol="_r", handleInvalid="keep").transform(probe)
    within = Window.partitionBy("_r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_in", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    # One row per value range, so one task orders them.
    range_totals = ranged.groupBy("_r").agg(F.sum("_c").alias("_rc"))
    earlier = Window.orderBy(_ordered(F.col("_r"), descending)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select("_r", F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_off"))
    prefix = ranged.join(offsets, "_r").select("_v", (F.col("_off") + F.col("_in")).alias("_better"))
    return prefix, nonnull_rows, distinct_values


def add_better_counts(
    df: DataFrame,
    specs: Sequence[tuple[str, bool, str]],
    *,
    rows_per_range: int = ROWS_PER_RANGE,
    max_rows: int | None = None,
) -> DataFrame:
    """Add, per ``(value, descending, out)`` spec, how many rows of ``df`` have
    a strictly better ``value``.

    Ties share the count; a null value is worse than every value, so its count
    is the number of non-null rows.  ``out + 1`` is the SQL ``rank()`` of the
    row in better-first order with nulls last.  All prefix tables are computed
    from ``df`` itself (which the caller should have materialised) and joined
    back one after another.  ``max_rows`` is ``df``'s row count when known
    (see ``value_ranks``).
    """
    out = df
    for value, descending, name in specs:
        prefix, nonnull_rows, _ = value_ranks(
            df, value, descending=descending, rows_per_range=rows_per_range, max_rows=max_rows
        )
        prefix = prefix.select(F.col("_v").alias(f"_v_{name}"), F.col("_better").alias(f"_b_{name}"))
        out = out.join(prefix, out[value] == prefix[f"_v_{name}"], "left")
        out = out.withColumn(name, F.when(F.col(value).isNull(), nonnull_rows).otherwise(F.col(f"_b_{name}")))
        out = out.drop(f"_v_{name}", f"_b_{name}")
    return out


def add_better_count(df: DataFrame, value: str, out: str, *, descending: bool = False, **kw) -> DataFrame:
    """``add_better_counts`` for a single column."""
    return add_better_counts(df, [(value, descending, out)], **kw)


def score_in_groups(
    df: DataFrame,
    group: str,
    scores: Mapping[str, tuple[str, bool]],
    cuts: Sequence[int] = DEFAULT_CUTS,
    ranges: int = VALUE_RANGES,
) -> DataFrame:
    """Add ``{score: (metric, more is better)}``: each metric's exact percentile score among the rows of its group.

    The scores are those of ``score_from_better_count``; nulls rank last.  All groups and metrics are ranked at once,
    as rows of one table of distinct values, which is cut by (group, metric, value range).  A score holds for a
    stretch of values, so what goes back to the rows is the last value of each score: one small row per group, and no
    join on the values, however often one occurs.  ``group`` must not be null, ``df`` should be cheap to read, and
    ``ranges`` is 2 or more.
    """

    def worse(metric: str, more_is_better: bool) -> Column:
        value = F.col(metric).cast(RANKED)
        return -value if more_is_better else value

    stacked = df.select(
        F.col(group).alias("_group"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("_score"), worse(*m).alias("_v")) for s, m in scores.items()])),
    )
    counts = stacked.groupBy("_group", "_score", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts, "distinct-values")
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    cut_points = counts.groupBy("_score").agg(F.percentile_approx("_v", shares).alias("_cuts"))
    passed = F.size(F.filter("_cuts", lambda cut: cut < F.col("_v")))
    ranged = counts.join(F.broadcast(cut_points), "_score").withColumn(  # a row per metric
        "_range", F.when(F.col("_v").isNull(), ranges).otherwise(passed)
    )
    ranked = add_running(
        ranged.drop("_cuts"), ["_group", "_score"], "_range", [F.col("_v")], {"_better": ("sum", F.col("_n"))}, before=True
    )
    rows = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    points = ranked.join(rows, "_group").select(
        "_group", "_score", "_v", score_from_better_count(F.col("_better"), F.col("_rows"), cuts).alias("_points")
    )
    steps = points.groupBy("_group", "_score", "_points").agg(
        F.max("_v").alias("_last"), F.bool_or(F.col("_v").isNull()).alias("_null")
    )
    limits = steps.groupBy("_group").agg(
        *[
            F.max(F.when((F.col("_score") == score) & (F.col("_points") == k), F.col("_last"))).alias(f"_{score}_{k}")
            for score in scores
            for k in range(1, len(cuts) + 2)
        ],
        *[
            F.max(F.when((F.col("_score") == score) & F.col("_null"), F.col("_points"))).alias(f"_{score}_null")
            for score in scores
        ],
    )
    found = df.join(limits, F.col(group) == F.col("_group"))
    added = []
    for score, metric in scores.items():
        levels = [F.when(worse(*metric) <= F.col(f"_{score}_{k}"), k) for k in range(len(cuts) + 1, 0, -1)]
        added.append(F.coalesce(*levels, F.col(f"_{score}_null")).alias(score))
    return found.select(*[df[c] for c in df.columns], *added)


def rank_in_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], out: str = "rnk") -> DataFrame:
    """Number rows 1..n within each group under a total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w))


def rank_in_large_groups(
    df: DataFrame, key: str, value: str, tie: Column, out: str = "rnk", ranges: int = VALUE_RANGES
) -> DataFrame:
    """``rank_in_group`` by ``value`` from the greatest down, nulls last, for groups too large for one task.

    Groups are cut into ranges of values that are numbered side by side.  ``tie`` orders equal values.  A null key
    forms a group of its own.  ``df`` is read more than once, so it should be cheap to read.
    """
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    cuts = df.agg(F.percentile_approx(value, shares)).first()[0] or [0]  # a number per range
    higher = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col(value)))
    known = df.withColumns({
        "_range": F.when(F.col(value).isNull(), ranges).otherwise(higher),
        "_key": F.struct(F.col(key).isNull().alias("none"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k")),
    })
    numbered = add_running(known, ["_key"], "_range", [F.desc_nulls_last(value), tie], {out: ("sum", F.lit(1))})
    return numbered.withColumn(out, F.col(out).cast("int")).drop("_range", "_key")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, out: str = "rnk"
) -> DataFrame:
    """Keep each group's first ``n`` rows under a total order; ties add no rows.

    Spark plans ``row_number() <= n`` as a group limit on both sides of the
    shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    return rank_in_group(df, keys, order_by, out).where(F.col(out) <= n)


def percentile_rank(df: DataFrame, col: str, out: str = "pct", descending: bool = False, **kw) -> DataFrame:
    """``100 * (rank - 1) / (n - 1)`` over the whole table, 0 for a lone row.

    Ties share a value; nulls rank last.  Computed with ``add_better_counts``,
    so no task ever holds all rows.
    """
    counted = add_better_counts(df, [(col, descending, "_better")], **kw)
    n = df.select(F.count(F.lit(1))).scalar()
    pct = F.when(n <= 1, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_better") / (n - 1))
    return counted.withColumn(out, pct).drop("_better")
