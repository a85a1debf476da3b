"""Token-id files in a byte-aligned variable-length code.

Ids are replaced by their rank in the block's own frequency order, so the
common ones take one byte and the rest mostly two.  The lengths stand apart in
control bytes, four to a byte, which lets a reader find all values at once by
table lookup.  A block holds whole documents, and its row also carries their ids
and lengths; Spark writes the rows, so a lost executor leaves no half file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.corpus import read_documents
from rowsmith.llm.word_tokens import chunk_tokenizer
from rowsmith.session import materialize

BLOCK_IDS = 1_000_000
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
BLOCK = (
    "part int, start bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "by_rank binary, control binary, data binary"
)
# For each control byte, the lengths in bytes of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, value bytes)."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    seen = np.flatnonzero(counts)
    by_rank = seen[np.argsort(-counts[seen], kind="stable")].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    values = rank[ids]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    quads[: len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return by_rank.tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(by_rank, "<u4")[values]


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write them as blocks in ascending id order; returns the written blocks.

    A null text is empty and gives the end id alone.  Null ids come first, and
    repeated ids stay next to each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = chunk_tokenizer(tokenizer, end_id), TaskContext.get().partitionId(), 0

        def block(names: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
            row = (part, start, names, lengths, *pack_ids(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, TYPES, strict=True)], names=COLUMNS
            )

        for batch in batches:
            at = 0
            while at < batch.num_rows:  # blocks of whole documents, with about BLOCK_IDS ids
                sizes = batch.column(2).slice(at).to_numpy()
                upto = at + max(1, int(np.searchsorted(np.cumsum(sizes), 2 * BLOCK_IDS)))
                piece = batch.slice(at, upto - at)
                ids, lengths = encoder.encode(piece.column(1).to_pylist())
                yield block(piece.column(0).to_pylist(), ids, lengths)
                start, at = start + len(ids), upto

    ordered = (
        docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    )
    return materialize(ordered.mapInArrow(run, BLOCK), "token-files")


COLUMNS = ["part", "start", "doc_ids", "lengths", "by_rank", "control", "data"]
TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def read_token_files(blocks: DataFrame) -> DataFrame:
    """One row per document in written blocks: its id, place among all ids, length and checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = unpack_ids(row["by_rank"], row["control"], row["data"], int(ends[-1])).astype("<u4")
                raw, lengths = ids.tobytes(), np.array(row["lengths"])
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["lengths"], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "start": pa.array(row["start"] + ends - lengths, pa.int64()),
                        "n_tokens": pa.array(lengths, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    read = blocks.mapInArrow(run, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = (
        blocks.groupBy("part")
        .agg(F.sum(length).alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    )
    return read.join(parts, "part").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them as read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_token_files(write_token_files(read_documents(spark, tables_dir), path))
