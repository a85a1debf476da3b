"""Joins used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one copy of each key.

    Spark still plans this as a hash or sort-merge join on the keys
    (``<=>`` is an equi-join condition), so nothing is paired beyond matches.
    """
    r = right.select(
        *[quoted(k).alias(f"_r_{k}") for k in keys], *[quoted(c) for c in right.columns if c not in keys]
    )
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("right", "full", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])


def lookup_join(df: DataFrame, lookup: DataFrame, condition: Column, matched_only: bool = True) -> DataFrame:
    """Join rows to a lookup table; unmatched rows are dropped unless kept."""
    return df.join(lookup, condition, "inner" if matched_only else "left")


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys_df`` (no duplication)."""
    return df.join(keys_df, list(on), "left_semi")
