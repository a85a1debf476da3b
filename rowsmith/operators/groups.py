"""Group aggregates attached to every row of the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rowsmith.operators.joins import join_null_safe


def add_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add group-level aggregates (e.g. a group's non-null count) to each row.

    Computed as an aggregation joined back on the keys (null equal to null)
    rather than a window: the aggregation combines partially before its
    shuffle, so a key holding a third of all rows never has to be sorted in
    one task, and adaptive execution either broadcasts the per-key table when
    its measured size is small or splits the hot key's join partition.
    """
    per_key = df.groupBy(*keys).agg(*aggs)
    return join_null_safe(df, per_key, keys, "left")


def add_group_count(df: DataFrame, keys: Sequence[str], col: str, out: str = "count") -> DataFrame:
    """Add the group's count of non-null ``col`` to every row."""
    from pyspark.sql import functions as F

    return add_group_aggregates(df, keys, [F.count(col).alias(out)])
