"""Fill-in-the-middle examples: texts with their middle part moved to the end.

A model that reads a text in the order prefix, suffix, middle learns to fill gaps.
Each text is cut at two places, marked with sentinels, and its parts are exchanged
inside one buffer by rotations, each made of three reversals.  The same rotations in
reverse order give the text back exactly.

Cuts and forms depend only on the document's id and a seed, so a repeated run or a
recovered task gives the same examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsmith.llm.corpus import read_documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

EXAMPLES = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rotate(buffer: bytearray, start: int, pivot: int, end: int) -> None:
    """Exchange ``buffer[start:pivot]`` with ``buffer[pivot:end]`` by three reversals."""
    for a, b in ((start, pivot), (pivot, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def move_middle(text: str, first: int, second: int, form: str) -> str:
    """``text``, cut after ``first`` and ``second`` characters, in the order that ``form`` names."""
    buffer = bytearray(text.encode())
    a, b = (first, second) if len(buffer) == len(text) else (len(text[:k].encode()) for k in (first, second))
    buffer[b:b] = SUFFIX
    buffer[a:a] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer.decode()


def move_back(output: str, form: str) -> str:
    """The text from which ``move_middle`` made ``output``; a plain text is its own output."""
    if form == PLAIN:
        return output
    buffer = bytearray(output.encode())
    start, pivot = (SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX)  # where the exchanged parts begin
    rotate(buffer, buffer.index(start), buffer.index(pivot), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):  # from the last to the first
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return buffer.decode()


def choose(doc_id: int | None, text: str, seed: int, plain_percent: int, spm_percent: int) -> tuple[str, int, int]:
    """Form and the two cuts of a text, from a hash of the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))
    if not text or h3 % 100 >= 100 - plain_percent or any(m.decode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return PLAIN, 0, 0
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    return SPM if h4 % 100 < spm_percent else PSM, first, second


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """One example per row: its form, the lengths of prefix and middle in characters, and the new text.

    ``plain_percent`` of the texts stay as they are, and so do empty ones and those that hold a sentinel; their
    lengths are null.  Of the others, ``spm_percent`` begin with the suffix.  A null text counts as empty.  Rows with
    a null id share one hash.  Repeated rows give repeated examples, and an empty table gives none.  One pass, no
    shuffle; memory for a few copies of the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                form, first, second = choose(doc_id, text, seed, plain_percent, spm_percent)
                if form == PLAIN:
                    rows.append((doc_id, len(text), form, None, None, text))
                else:
                    moved = move_middle(text, first, second, form)
                    rows.append((doc_id, len(text), form, first, second - first, moved))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=NAMES)

    picked = docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"coalesce(`{text_col}`, '') text")
    return picked.mapInArrow(run, EXAMPLES)


NAMES = [x.split()[0] for x in EXAMPLES.split(", ")]
TYPES = [pa.string() if x.endswith("string") else pa.int64() for x in EXAMPLES.split(", ")]


@F.pandas_udf(StringType())
def restored_text(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    """The original texts of examples, from their new texts and forms alone."""
    return outputs.combine(forms, move_back)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's example and of the text rebuilt from it."""
    examples = fill_in_middle(read_documents(spark, tables_dir))
    return examples.withColumn("restored", restored_text("output", "form")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
