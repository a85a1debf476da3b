"""Approximate operators: sketch-based percentiles and heavy hitters.

``approx_better_counts`` estimates, for several columns at once, how many rows
are strictly better than each row from one ``approxQuantile`` pass (a
Greenwald-Khanna sketch merged across tasks), then looks every value up in
the sketch's boundaries with a JVM-side binary search (``Bucketizer``).  No
shuffle and no join is needed after the sketch.

``heavy_hitters`` finds every group holding at least a given share of all
rows.  A group with share ``s`` of all rows holds at least share ``s`` of some
partition (otherwise its total would fall short), so each task proposes only
its locally frequent groups -- at most ``1 / s`` per task -- and the proposed
candidates are then counted exactly.  Only candidates cross the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Number of quantile boundaries taken from the sketch, and the sketch's rank
# error; together they bound the estimated share of better rows to within
# 1/BOUNDARIES + RELATIVE_ERROR of the exact share (0.35% of the rows).
BOUNDARIES = 400
RELATIVE_ERROR = 0.001


def _lookup(array_values: Sequence[float], index: Column) -> Column:
    """Element ``index`` (0-based) of a constant array, built as one literal."""
    literal = F.expr("array(" + ", ".join(repr(float(v)) + "D" for v in array_values) + ")")
    return F.try_element_at(literal, index.cast("int") + 1)


def approx_better_counts(
    df: DataFrame,
    specs: Sequence[tuple[str, bool, str]],
    boundaries: int = BOUNDARIES,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Estimated counts of strictly better rows for several columns.

    ``specs`` holds ``(column, descending, out)``: better means smaller, or
    larger when ``descending``.  The estimate is monotone (a better value
    never gets a larger count; equal values get equal counts), and a null
    value counts every non-null row as better, exactly.  ``df`` should be
    materialised (checkpointed) by the caller since the sketch pass and the
    final pass both read it.
    """
    cols = [c for c, _, _ in specs]
    probe = df.select(*[F.col(c).cast("double").alias(f"_q{i}") for i, c in enumerate(cols)])
    probs = [k / boundaries for k in range(1, boundaries)]
    quantiles = probe.approxQuantile([f"_q{i}" for i in range(len(cols))], probs, relative_error)
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()

    out = df
    for i, (c, descending, name) in enumerate(specs):
        qs = sorted(q for q in quantiles[i] if q is not None and not math.isnan(q))
        nonnull = counts[c]
        if not qs:
            out = out.withColumn(name, F.when(F.col(c).isNull(), F.lit(float(nonnull))).otherwise(F.lit(0.0)))
            continue
        distinct = sorted(set(qs))
        weights = [qs.count(d) for d in distinct]
        cum_le = [0]
        for w in weights:
            cum_le.append(cum_le[-1] + w)
        total = len(qs)
        splits = [-math.inf] + distinct + [math.inf]
        tmp = f"_b{i}"
        out = out.withColumn(f"_v{i}", F.col(c).cast("double"))
        out = Bucketizer(splits=splits, inputCol=f"_v{i}", outputCol=tmp, handleInvalid="keep").transform(out)
        idx = F.col(tmp)
        le = _lookup(cum_le, idx)
        at = _lookup([0.0] + distinct, idx)
        own = _lookup([0] + weights, idx)
        lt = F.when((idx > 0) & (F.col(f"_v{i}") == at), le - own).otherwise(le)
        boundaries_better = (F.lit(float(total)) - le) if descending else lt
        estimate = boundaries_better * F.lit(float(nonnull) / total)
        out = out.withColumn(name, F.when(F.col(c).isNull(), F.lit(float(nonnull))).otherwise(estimate))
        out = out.drop(tmp, f"_v{i}")
    return out


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float, out: str = "rows") -> DataFrame:
    """Every group of ``keys`` holding at least ``share`` of all rows, counted exactly."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return counted.where(F.col(out) >= df.select(F.count(F.lit(1))).scalar() * F.lit(share))
