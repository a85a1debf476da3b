"""Packing documents into token sequences of a fixed capacity.

Which documents go together depends only on how many there are of each length,
and there are at most as many lengths as the capacity.  So the packing is planned
from that small table, whatever the corpus holds:

1. Large documents, by falling length, form groups of equal cardinality, and
   each counts as long as the longest in its group.  That leaves few sizes.
2. Configurations, which are sets of sizes that share a sequence, are chosen for the
   greatest fill, each around the largest size left, and used as often as supplies allow.
3. The actual documents take the places of the rounded ones.
4. Small documents go, longest first, where they fit best.

The plan is a list of runs: documents number a to b of a length go to
consecutive sequences, all at the same offset.  Spark numbers the documents
of each length, and every task looks its own documents up in the runs.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.corpus import read_documents
from rowsmith.llm.word_tokens import chunk_tokenizer
from rowsmith.session import materialize

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
SIZE_GROUPS = 64
SMALL_SHARE = 8  # a document is small if so many fit into a sequence
ENCODE_BYTES = 4_000_000
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, split int, number bigint"


def fullest_set(sizes: list[int], supplies: list[int], capacity: int) -> dict[int, int]:
    """The set of sizes with the greatest sum within the capacity that holds the first size; index to copies."""
    chosen, room = {0: 1}, capacity - sizes[0]
    mask, reached, steps = (1 << room + 1) - 1, 1, []
    for k, size in enumerate(sizes):
        for _ in range(min(supplies[k] - (k == 0), room // size)):
            steps.append((k, reached))  # bit n of `reached` is set if some sizes add up to n
            reached |= reached << size & mask
    total = reached.bit_length() - 1
    for k, before in reversed(steps):
        if not before >> total & 1:
            chosen[k] = chosen.get(k, 0) + 1
            total -= sizes[k]
    return chosen


class Plan:
    """Runs of equal-length documents, and the sequences that still have room."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first, count)
        self.has_room = 0  # bit n is set if a sequence with room n exists
        self.used: dict[int, int] = {}  # documents placed, by length

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def keep(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.room[room].append((first, count))
            self.has_room |= 1 << room

    def put(self, length: int, count: int, first: int, room: int) -> None:
        """The next ``count`` documents of a length go to that many sequences with the same room."""
        number = self.used.get(length, 0)
        self.used[length] = number + count
        self.runs.append((length, number, first, self.capacity - room))

    def best_fit(self, length: int, count: int) -> None:
        while count:
            fits = self.has_room >> length
            if not fits:
                each = self.capacity // length
                self.keep(self.capacity, self.open(need := -(-count // each)), need)
                continue
            room = length + (fits & -fits).bit_length() - 1
            first, free = self.room[room].pop()
            if not self.room[room]:
                self.has_room ^= 1 << room
            taken = min(free, count)
            self.put(length, taken, first, room)
            self.keep(room - length, first, taken)
            self.keep(room, first + taken, free - taken)
            count -= taken


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Place ``counts[length]`` documents of each length, none longer than the capacity."""
    plan = Plan(capacity)
    large = [(n, counts[n]) for n in sorted(counts, reverse=True) if n * SMALL_SHARE > capacity]
    share = -(-sum(c for _, c in large) // SIZE_GROUPS)
    groups: list[deque[list[int]]] = []  # (length, documents) by falling length
    free = 0
    for length, count in large:
        while count:
            if not free:
                groups.append(deque())
                free = share
            taken = min(free, count)
            groups[-1].append([length, taken])
            free, count = free - taken, count - taken
    sizes = [g[0][0] for g in groups]  # rounded up
    supplies = [sum(c for _, c in g) for g in groups]
    while any(supplies):
        left = [k for k, n in enumerate(supplies) if n]
        chosen = fullest_set([sizes[k] for k in left], [supplies[k] for k in left], capacity)
        places = [left[k] for k, copies in chosen.items() for _ in range(copies)]
        times = min(supplies[left[k]] // copies for k, copies in chosen.items())
        first = plan.open(times)
        for k in places:
            supplies[k] -= times
        # Actual documents take the places.  Sequences whose documents have the same lengths are handled together.
        filled = [(first, times, capacity)]
        for k in places:
            after = []
            for at, many, room in filled:
                while many:
                    length, supply = groups[k][0]
                    taken = min(many, supply)
                    plan.put(length, taken, at, room)
                    after.append((at, taken, room - length))
                    groups[k][0][1] -= taken
                    if not groups[k][0][1]:
                        groups[k].popleft()
                    at, many = at + taken, many - taken
            filled = after
        for at, many, room in filled:
            plan.keep(room, at, many)
    for length in sorted((n for n in counts if n * SMALL_SHARE <= capacity), reverse=True):
        plan.best_fit(length, counts[length])
    return plan


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens as pieces of at most ``capacity``, numbered by length within the input split."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = chunk_tokenizer(tokenizer, end_id), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)

        def encoded(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, n = encoder.encode(part.column(1).to_pylist())
            pieces = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(n[doc] - piece * capacity, capacity)
            raw, ends = ids.astype("<u4").tobytes(), np.cumsum(length)
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - length).tolist(), ends.tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            np.add(seen, np.bincount(length, minlength=capacity + 1), out=seen)
            columns = [piece.astype(np.int32), piece * capacity, length, np.array(sums, np.int64)]
            columns += [np.full(len(doc), split, np.int32), number]
            return pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), *map(pa.array, columns)],
                names=[c.split()[0] for c in PIECE.split(", ")],
            )

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                upto = at + max(1, int(np.searchsorted(np.cumsum(batch.column(2).slice(at).to_numpy()), ENCODE_BYTES)))
                yield encoded(batch.slice(at, upto - at))
                at = upto

    size = f"coalesce(octet_length(`{text_col}`), 0) size"
    return docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text", size).mapInArrow(run, PIECE)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document with its sequence and offset.

    Only documents longer than the capacity are cut.  A null text is empty and
    takes one token, the end id.  Repeated rows are packed like any others.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    per_split = pieces.groupBy("length", "split").count()
    counts = {r["length"]: r["n"] for r in per_split.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # a row per run: length and first number as one sortable key, first number, first sequence, offset
    runs = np.array(
        sorted((n << 44 | first, first, at, offset) for n, first, at, offset in plan_packing(counts, capacity).runs),
        np.int64,
    ).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(5).to_numpy()
            run = runs[np.searchsorted(runs[:, 0], batch.column(3).to_numpy() << 44 | number, side="right") - 1]
            placed = [pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *placed], names=[*batch.schema.names[:5], "sequence_id", "offset"]
            )

    before = Window.partitionBy("length").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    first = per_split.select("length", "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (
        pieces.join(first, ["length", "split"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number")).alias("number"))
        .mapInArrow(
            place,
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
        )
    )


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
