"""Quality rules from compression bands.

A text that repeats itself compresses far better than prose, and noise such as
encoded data hardly compresses at all.  The ratio of raw to compressed size is
taken over the whole text and over chunks, the last of which may be shorter, because
a long text can hide a repetitive or a random stretch.  Short texts compress less than long ones, so the
accepted band depends on the length of what is compressed.

Two plain rules come first: too few words, and too many words inside repeated
three-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.corpus import read_documents

# Accepted ratios by length: (up to this many bytes, least ratio, greatest ratio).
BANDS = (
    (512, 1.10, 3.2),
    (2048, 1.25, 3.8),
    (8192, 1.40, 4.4),
    (32768, 1.45, 5.0),
    (float("inf"), 1.50, 6.0),
)
CHUNK_BYTES = 4096
# A document goes when chunks with more than this share of its bytes lie outside their bands.
MAX_BAD_CHUNKS = 0.3
LEVEL = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def in_band(n_bytes: int, ratio: float) -> bool:
    least, most = next((low, high) for upto, low, high in BANDS if n_bytes <= upto)
    return least <= ratio <= most


def compression(raw: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its bytes in chunks outside their band, and whether the text passes."""
    if not raw:
        return 0.0, 0.0, False
    ratio = len(raw) / len(packer.compress(raw))
    chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)] if len(raw) > CHUNK_BYTES else []
    bad = sum(len(c) for c in chunks if not in_band(len(c), len(c) / len(packer.compress(c))))
    share = bad / len(raw)
    return ratio, share, in_band(len(raw), ratio) and share <= MAX_BAD_CHUNKS


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    n = len(number)
    pair = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]  # renumbered, so that the product below fits
    _, place, count = np.unique(pair[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    twice = count[place] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def judge(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """All counts and the verdict for one text; a null text has no words and is rejected."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()  # for bytes, exactly the blanks 0x20 and 0x09 to 0x0D
    joined = b"".join(words)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    ratio, bad, passes = compression(raw, packer)
    return (
        len(words),
        len(joined.decode("utf-8")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        repeated_lines(raw),
        repeats,
        failed,
        passes and not failed,
        ratio,
        bad,
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its counts, ratios and verdict, in one pass without a shuffle.

    Repeated rows and null ids are kept; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            rows = [judge(t.as_py(), packer) for t in batch.column(1)]
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=NAMES)

    return docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text").mapInArrow(run, RESULT)


NAMES = [x.split()[0] for x in RESULT.split(", ")]


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Only the rows whose text passes, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            kept = [judge(t.as_py(), packer)[KEPT] for t in batch.column(text_col)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


KEPT = NAMES.index("kept") - 1  # judge() leaves out the id


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_documents(spark, tables_dir))
