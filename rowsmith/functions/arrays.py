"""Array column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(col: Column | str, values: Sequence[str]) -> Column:
    """True when the array holds any of ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.arrays_overlap(c, F.array(*[F.lit(v) for v in values]))


def first_match(col: Column | str, candidates: Sequence[str]) -> Column:
    """The first element of the array found in ``candidates``; null if none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.filter(c, lambda x: x.isin(list(candidates))), 0)


def cast_filter_above(col: Column | str, threshold: float = 1) -> Column:
    """Elements cast to double, keeping those strictly above ``threshold``;
    text that is not a number drops out instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(c, lambda x: x.try_cast("double")), lambda x: x > F.lit(threshold))
