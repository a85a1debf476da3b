"""Reshaping operators: group-wide values, record merging, flattening, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.joins import join_null_safe


def first_non_null_by(col: str, order_by: str) -> Column:
    """Aggregate: the value of ``col`` on the row with the smallest ``order_by``
    among rows where ``col`` is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order_by)))


def group_first_non_null(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: str) -> DataFrame:
    """Give every row its group's first non-null value of each column.

    "First" is the smallest ``order_by`` among the rows where that column is
    set, column by column; the whole group is the frame.  The filled values
    come from one aggregation per key (combined on the map side) joined back
    null-safely, rather than a window that would gather a hot key's rows in
    one task; adaptive execution broadcasts a small per-key table or splits a
    hot key's join partition.
    """
    filled = df.groupBy(*keys).agg(*[first_non_null_by(c, order_by).alias(c) for c in cols])
    return join_null_safe(df.drop(*cols), filled, keys, "left").select(*df.columns)


def merge_partial_rows(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: str, distinct_on: Sequence[str]
) -> DataFrame:
    """Collapse complementary partial records.

    Values are filled per ``keys`` (first non-null by ``order_by``); one row
    is kept per distinct ``distinct_on`` (a superset of ``keys``).  The fills
    come from one aggregation per key (combined on the map side) and the
    distinct ``distinct_on`` tuples from a ``distinct`` shuffled on all of
    them, so a key with very many variants spreads over many tasks instead of
    being gathered into one array.  The two are joined null-safely on the
    keys; adaptive execution splits a hot key's join partition.
    """
    fills = df.groupBy(*keys).agg(*[first_non_null_by(c, order_by).alias(c) for c in cols])
    variants = df.select(*distinct_on).distinct()
    extra = [c for c in distinct_on if c not in keys]
    return join_null_safe(variants, fills, keys, "left").select(*keys, *extra, *cols)


def flatten_struct_array(df: DataFrame, keep: Sequence[str], array_col: str) -> DataFrame:
    """One row per element of an array of records, with its 1-based position."""
    return df.select(*keep, F.posexplode(array_col).alias("_p", "_e")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("position"), "_e.*"
    )


def pivot_first(
    df: DataFrame, keys: Sequence[str], name: str, value: str, order_by: Column, names: Sequence[str]
) -> DataFrame:
    """Long to wide: one column per name holding its first value by ``order_by``.

    ``names`` is required so the output schema is stable and no extra job is
    needed to discover the names.  Each key's values are gathered by name and
    spread over the columns last, so no task holds many wide rows at once.
    """
    first = df.groupBy(*keys, name).agg(F.min_by(F.col(value), order_by).alias("_first"))
    entry = F.struct(F.col(name).alias("name"), F.col("_first").alias("value"))
    listed = F.collect_list(F.when(F.col(name).isin(*names), entry))
    found = first.groupBy(*keys).agg(F.map_from_entries(listed).alias("_found"))
    return found.select(*keys, *[F.try_element_at("_found", F.lit(n)).alias(str(n)) for n in names])


def top1_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per key, the row that sorts first under ``order`` (a list of sort keys).

    Done as ``min(struct(order..., cols...))`` in one aggregation, which
    combines partially on the map side: a key holding a third of all rows
    sends one row per map task through the shuffle.  ``order`` expressions
    must sort ascending; negate or flag them to express other orders.
    """
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in cols])
    best = df.groupBy(*keys).agg(F.min(keyed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def collect_set_limited(df: DataFrame, keys: Sequence[str], col: str, n: int = 3) -> DataFrame:
    """Per key: its sorted distinct non-null values (``all``) and the first ``n``.

    The set per key is bounded by the column's distinct values; sets are
    built with partial aggregation before the shuffle.
    """
    agg = df.groupBy(*keys).agg(F.array_sort(F.collect_set(col)).alias("all"))
    return agg.withColumn("first", F.slice("all", 1, n))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first under ``order_by``, or any when the
    other columns agree (plain ``dropDuplicates``)."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    return top1_by(df, keys, order_by, others).select(*df.columns)
