"""Sharding a corpus into contiguous runs of near-equal size.

Equal texts form one group and stay together.  Groups are ordered by a hash of
their text and gathered into at most ``atoms`` atomic runs, so the table of
sizes has a fixed bound whatever the corpus holds.  The smallest capacity that
packs the ordered atoms into the wanted number of shards is found by binary
search with a greedy check, and the shards are cut within that capacity.

Only one narrow row per document is written and shuffled; texts are read once
and never move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.corpus import read_documents, text_or_empty
from rowsmith.session import materialize

ATOMS = 65536
SHARDS = 8


def _reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """Index after the last atom that still fits into a shard beginning at atom ``start``."""
    before = int(ends[start - 1]) if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which consecutive atoms fit into ``shards`` shards."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1])
    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        capacity, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _reach(ends, at, capacity)
        if at >= len(sizes):
            high = capacity
        else:
            low = capacity + 1
    return low


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First atom of every shard after the first, for the smallest feasible capacity.

    Any cut that keeps each shard within that capacity is optimal.  Among them
    each shard ends where it comes nearest to an even share of what is left, so
    one heavy atom doesn't leave later shards empty.
    """
    if not len(sizes) or not sizes.sum():
        return [len(sizes)] * (shards - 1)
    ends = np.cumsum(sizes, dtype=np.int64)
    capacity, total = smallest_capacity(sizes, shards), int(ends[-1])
    # earliest[j]: the first atom from which j shards can hold all the rest
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        held = total - (int(ends[earliest[-1] - 1]) if earliest[-1] else 0) + capacity
        earliest.append(int(np.searchsorted(ends, total - held, side="left")) + 1 if held < total else 0)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        before = int(ends[at - 1]) if at else 0
        share = before + (total - before) / (left + 1)
        near = int(np.searchsorted(ends, share))
        if near < len(ends) and ends[near] - share <= share - (int(ends[near - 1]) if near else 0):
            near += 1
        at = max(at, min(max(near, earliest[left]), _reach(ends, at, capacity)))
        cuts.append(at)
    return cuts


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", atoms: int = ATOMS
) -> DataFrame:
    """One row per input row: id, size, text checksum, shard and place in the shard.

    The size is the text's UTF-8 bytes plus one.  A null text counts as empty.
    Repeated rows each get a place of their own, null ids are kept, an empty
    table gives an empty result, and other columns are ignored.  Places are
    gapless from 0: rows are numbered within (shard, input split) and moved up
    by the counts of earlier splits, so no shard is sorted in one task.
    """
    text = text_or_empty(F.col(text_col))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(atoms)).cast("int").alias("atom"),
            F.spark_partition_id().alias("split"),
        ),
        "shard-sizes",
    )
    sized = rows.groupBy("atom").agg(F.sum("size").alias("size")).orderBy("atom").collect()  # at most `atoms` rows
    cuts = minimax_cuts(np.array([r["size"] for r in sized], dtype=np.int64), shards)
    first = [sized[c]["atom"] if c < len(sized) else atoms for c in cuts]
    shard = sum(((F.col("atom") >= F.lit(a)).cast("int") for a in first), F.lit(0))
    placed = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "split")
        .count()
        .select("shard", "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "split").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("row", F.row_number().over(within))
        .join(starts, ["shard", "split"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
