"""Scoring and preference expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score cuts on the "share of rows this row is at least as good as", in
# percent: above 90 scores 5, above 75 scores 4, above 50 scores 3, above 20
# scores 2, anything else 1.  All bounds are strict.
DEFAULT_CUTS = (20, 50, 75, 90)


def score_from_better_count(
    better: Column, total: Column, cuts: Sequence[int] = DEFAULT_CUTS, exact: bool = True
) -> Column:
    """Score 1..len(cuts)+1 from the number of strictly better rows.

    With ``n`` rows and ``b`` of them strictly better, the percentile is
    ``pct = 100 * b / (n - 1)`` and the score compares ``100 - pct`` with the
    cuts.  The comparison ``100 - pct > c`` is done exactly in integers as
    ``100 * (n - 1 - b) > c * (n - 1)``.  A table of one row scores the top
    score; a null count gives a null score.  ``exact=False`` accepts an
    estimated, fractional count and compares in doubles.
    """
    b = better.cast("long") if exact else better.cast("double")
    m = total.cast("long") - F.lit(1)
    top = len(cuts) + 1
    expr = F.when(m <= 0, F.lit(top))
    for score, cut in zip(range(top, 1, -1), sorted(cuts, reverse=True)):
        expr = expr.when(F.lit(100) * (m - b) > F.lit(cut) * m, F.lit(score))
    return F.when(b.isNotNull(), expr.otherwise(F.lit(1))).cast("int")


def priority_rank(col: Column | str, order: Sequence[str]) -> Column:
    """1-based place of a value in a preference list; others and null come last.

    Values are compared exactly: case and surrounding blanks matter.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, value in enumerate(order, start=1):
        expr = F.when(c == F.lit(value), F.lit(i)) if expr is None else expr.when(c == F.lit(value), F.lit(i))
    if expr is None:
        return F.lit(1)
    return expr.otherwise(F.lit(len(order) + 1)).cast("int")


def zero_net_override(qty: Column, amount: Column, value: Column, if_positive, if_negative) -> Column:
    """Replace ``value`` when a quantity nets to exactly 0 but the amount does not.

    A zero quantity with a positive amount gives ``if_positive``; with a
    negative amount ``if_negative``; otherwise ``value`` is kept.
    """
    return (
        F.when((qty == 0) & (amount > 0), F.lit(if_positive))
        .when((qty == 0) & (amount < 0), F.lit(if_negative))
        .otherwise(value)
    )


def score_bucket(pct: Column | str, cuts: Sequence[float] = DEFAULT_CUTS) -> Column:
    """Score a percentile: 5 above 90, 4 above 75, 3 above 50, 2 above 20,
    else 1 (for the default cuts; all bounds strict).  Null gives null."""
    p = F.col(pct) if isinstance(pct, str) else pct
    top = len(cuts) + 1
    expr = None
    for score, cut in zip(range(top, 1, -1), sorted(cuts, reverse=True)):
        expr = F.when(p > F.lit(cut), F.lit(score)) if expr is None else expr.when(p > F.lit(cut), F.lit(score))
    return F.when(p.isNotNull(), expr.otherwise(F.lit(1))).cast("int")
