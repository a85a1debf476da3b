"""Running sums, maxima and minima over ordered rows, for keys of any size.

A plain window sorts all rows of a key in one task.  Here each key's rows are cut into
chunks that follow one another, such as its days.  Windows run within chunks, and one
total per chunk carries what came before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _join_parts(kind: str, earlier: Column, here: Column) -> Column:
    if kind == "sum":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(here, F.lit(0))
    return F.greatest(earlier, here) if kind == "max" else F.least(earlier, here)  # both ignore nulls


def add_running(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order_by: Sequence[Column],
    columns: Mapping[str, tuple[str, Column]],
    before: bool = False,
) -> DataFrame:
    """Add ``{name: (kind, expression)}``: the sum, max or min of an expression over a key's rows so far.

    Rows are ordered by ``chunk``, then ``order_by``.  The current row counts unless ``before``; sums without rows are
    0, maxima and minima null.  Keys and chunks must not be null: their join then reuses the windows' partitioning.
    ``df`` is read twice, so it should be cheap to read.  The chunks of one key are windowed in one task.
    """
    end = -1 if before else 0
    within = Window.partitionBy(*keys, chunk).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.select("*", *[AGGREGATES[kind](e).over(within).alias(f"_here_{c}") for c, (kind, e) in columns.items()])
    totals = df.groupBy(*keys, chunk).agg(*[AGGREGATES[kind](e).alias(c) for c, (kind, e) in columns.items()])
    carried = totals.select(
        *keys, chunk, *[AGGREGATES[kind](c).over(earlier).alias(f"_earlier_{c}") for c, (kind, _) in columns.items()]
    )
    return rows.join(carried, [*keys, chunk]).select(
        *df.columns,
        *[_join_parts(kind, F.col(f"_earlier_{c}"), F.col(f"_here_{c}")).alias(c) for c, (kind, _) in columns.items()],
    )
