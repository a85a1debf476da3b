"""Operators over ordered sequences: runs, adjacent triplets, top-k sums."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rowsmith.operators.joins import join_null_safe
from rowsmith.operators.ranking import top_n_per_group
from rowsmith.operators.running import add_running
from rowsmith.session import materialize


def best_adjacent_triplet(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    within: Sequence[Column],
    value: str,
    chunk_nulls_last: bool = True,
) -> DataFrame:
    """Per key, the largest ``a[i] + a[j] + a[j+1]`` with ``i < j`` over the ordered values.

    The sequence of each key is ordered by ``chunk`` (ascending, nulls last
    by default), then by the ``within`` columns (ascending).  The best ``a[i]`` for each ``j`` is the
    running maximum of the earlier values, kept as ``struct(value, -position)``
    so that equal values resolve to the earliest position; the winning triple
    per key is the smallest ``struct(-sum, i, j)``.  Keys with fewer than three
    values give no row; null values must be filtered out by the caller.

    Distribution: one long sequence is never sorted in one task.  Rows are
    windowed per (key, chunk) -- for example per product and day -- and a small
    per-chunk summary (row count, best value, first value) carries positions,
    earlier maxima and the next chunk's first value across chunk boundaries.
    The result is exact.
    """
    chunk_order = F.col("_chunk").asc_nulls_last() if chunk_nulls_last else F.col("_chunk").asc_nulls_first()
    part = [*keys, "_chunk"]
    seq = df.select(*keys, chunk.alias("_chunk"), *[c.alias(f"_w{i}") for i, c in enumerate(within)],
                    F.col(value).alias("_a"))
    in_chunk = Window.partitionBy(*part).orderBy(*[F.col(f"_w{i}") for i in range(len(within))])
    seq = seq.select(*part, "_a", F.row_number().over(in_chunk).alias("_lp"))
    # Same partitioning, so these windows re-sort but do not shuffle again.
    by_pos = Window.partitionBy(*part).orderBy("_lp")
    seq = seq.select(
        *part,
        "_a",
        "_lp",
        F.max(F.struct(F.col("_a").alias("v"), (-F.col("_lp")).alias("p")))
        .over(by_pos.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_local_best"),
        F.lead("_a", 1).over(by_pos).alias("_local_next"),
    )

    # One row per (key, chunk): small next to the rows it summarises.
    chunks = seq.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(F.col("_a").alias("v"), (-F.col("_lp")).alias("p"))).alias("_cmax"),
        F.min_by("_a", "_lp").alias("_first"),
    )
    over_chunks = Window.partitionBy(*keys).orderBy(chunk_order)
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chunks = chunks.select(
        *part,
        "_off",
        F.max(
            F.struct(F.col("_cmax.v").alias("v"), (F.col("_cmax.p") - F.col("_off")).alias("p"))
        ).over(before).alias("_prev_best"),
        F.lead("_first", 1).over(over_chunks).alias("_next_first"),
    )
    rows = join_null_safe(seq, chunks, part, "left")
    local_best = F.when(
        F.col("_local_best").isNotNull(),
        F.struct(F.col("_local_best.v").alias("v"), (F.col("_local_best.p") - F.col("_off")).alias("p")),
    )
    best = F.greatest(F.col("_prev_best"), local_best)
    nxt = F.coalesce(F.col("_local_next"), F.col("_next_first"))
    cand = rows.select(*keys, best.alias("_best"), "_a", (F.col("_off") + F.col("_lp")).alias("_j"),
                       nxt.alias("_next"))
    cand = cand.where(F.col("_best").isNotNull() & F.col("_next").isNotNull()).select(
        *keys,
        (F.col("_best.v") + F.col("_a") + F.col("_next")).alias("_sum"),
        (-F.col("_best.p")).alias("_i"),
        "_j",
        F.col("_best.v").alias("first_value"),
        F.col("_a").alias("second_value"),
        F.col("_next").alias("third_value"),
    )
    winner = cand.groupBy(*keys).agg(
        F.min(
            F.struct(
                (-F.col("_sum")).alias("neg_sum"),
                "_i",
                "_j",
                "_sum",
                "first_value",
                "second_value",
                "third_value",
            )
        ).alias("_b")
    )
    return winner.select(
        *keys,
        F.col("_b._sum").alias("best_sum"),
        F.col("_b.first_value").alias("first_value"),
        F.col("_b.second_value").alias("second_value"),
        F.col("_b.third_value").alias("third_value"),
    )


def top_k_sum(df: DataFrame, keys: Sequence[str], value: str, k: int = 3) -> DataFrame:
    """Per key, the ``k`` largest non-null values in descending order and their sum.

    The per-group limit runs on both sides of the shuffle, so a hot key sends
    at most ``k`` rows per map task.  Keys with no non-null value give no row.
    """
    top = top_n_per_group(df.where(F.col(value).isNotNull()), keys, [F.col(value).desc()], k, out="_r")
    return top.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value), asc=False).alias("top_values"), F.sum(value).alias("top_sum")
    )


RUN_BLOCK = 1000  # places per join key when the rows of the longest runs are looked up


def longest_distinct_rows(df: DataFrame, key: str, chunk: str, within: Sequence[Column], value: str) -> DataFrame:
    """Per key, the longest run of consecutive rows in which no ``value`` occurs twice; the earliest of equal ones.

    Rows are ordered by ``chunk``, then ``within``, which together must tell a key's rows apart.  No column may be
    null.  Returns ``key, start`` (from 1), ``length`` and ``items``, the run's values in order.

    Each row is linked to its value's previous place.  A run that ends at a row begins after the latest such place
    among the rows up to it.  Both are running maxima, carried from chunk to chunk, so that a key with a large share of
    all rows is spread over tasks.
    """
    placed = add_running(df.select(key, chunk, *within, value), [key], chunk, within, {"_place": ("sum", F.lit(1))})
    placed = materialize(placed.select(key, chunk, F.col(value).alias("_value"), "_place"), "placed-rows")
    order = [F.col("_place")]
    latest = {"_earlier": ("max", F.col("_place"))}
    linked = materialize(add_running(placed, [key, "_value"], chunk, order, latest, before=True), "linked-rows")
    ends = add_running(linked, [key], chunk, order, {"_before": ("max", F.coalesce("_earlier", F.lit(0)))})
    length = F.col("_place") - F.col("_before")
    best = ends.groupBy(key).agg(F.max(F.struct(length.alias("length"), (-F.col("_before")).alias("before"))).alias("_b"))
    best = best.select(key, (1 - F.col("_b.before")).alias("start"), "_b.length")

    def block(place: Column) -> Column:
        return F.floor(place / RUN_BLOCK)

    end = F.col("start") + F.col("length") - 1
    blocks = best.withColumn("_block", F.explode(F.sequence(block(F.col("start")), block(end))))
    rows = placed.withColumn("_block", block(F.col("_place"))).join(blocks, [key, "_block"])
    items = F.array_sort(F.collect_list(F.struct("_place", "_value")))
    return (
        rows.where(F.col("_place").between(F.col("start"), end))
        .groupBy(key, "start", "length")
        .agg(F.transform(items, lambda x: x["_value"]).alias("items"))
    )


RUN_SCHEMA = StructType(
    [
        StructField("start", IntegerType()),
        StructField("length", IntegerType()),
        StructField("run", StringType()),
    ]
)


def _longest_run(text: str | None):
    """Sliding window over code points: the earliest longest run without repeats."""
    if text is None or text == "":
        return None
    last_seen: dict[str, int] = {}
    left = 0
    best_start, best_len = 0, 0
    for pos, ch in enumerate(text):
        seen = last_seen.get(ch)
        if seen is not None and seen >= left:
            left = seen + 1
        last_seen[ch] = pos
        if pos - left + 1 > best_len:
            best_start, best_len = left, pos - left + 1
    return {"start": best_start + 1, "length": best_len, "run": text[best_start : best_start + best_len]}


@F.pandas_udf(RUN_SCHEMA)
def longest_distinct_run_of(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched helper: the longest run with no repeated character of each text.

    ``start`` is 1-based; among runs of equal length the earliest wins.  Null
    and empty texts give a null result.  The scan is linear in the text.
    """
    rows = [_longest_run(t) for t in texts]
    out = pd.DataFrame(
        {
            "start": pd.array([r["start"] if r else None for r in rows], dtype="Int32"),
            "length": pd.array([r["length"] if r else None for r in rows], dtype="Int32"),
            "run": [r["run"] if r else None for r in rows],
        }
    )
    return out


def longest_distinct_run(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row, the longest stretch of ``text`` with no character repeated.

    Rows with null or empty text give no row.  Each text is scanned once in
    the task that holds it; nothing is shuffled.
    """
    runs = df.where(F.col(text).isNotNull() & (F.length(text) > 0)).select(
        key, longest_distinct_run_of(F.col(text)).alias("_r")
    )
    return runs.select(key, "_r.start", "_r.length", "_r.run")
