"""Document fingerprints by winnowing.

A text is read as units, which are words; a word of more than eight characters has a
unit of eight at each of its places, so where a long stretch begins doesn't matter.  Every run of four units is hashed, and from every four consecutive
hashes the smallest is kept, the rightmost one among equals.  Two texts that share
seven units in a row always share a mark, wherever the passage stands.

The arrays are built with SQL functions in time proportional to the text: hashes
of two neighbours are combined twice to cover four, and so are the minima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.corpus import read_documents, text_or_empty
from rowsmith.session import materialize

CHAR = r"[^ \t\n\x0B\f\r]"
# Group 1 is the unit.  A short word is consumed whole, a long one character by character.
UNIT = f"(?=({CHAR}{{1,8}}))(?:(?<!{CHAR}){CHAR}{{1,8}}+(?!{CHAR})|{CHAR}(?={CHAR}{{7}}))"
CELL_ROWS = 256
CUTS = 1024


def with_marks(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add the kept marks of a text, each the hash times 2^32 plus the place counted down from 2^32 - 1.

    So the smallest number has the smallest hash and, among equal hashes, the
    rightmost place.  A text shorter than a run or a window has one mark, one
    without any unit has none.
    """

    def shifted(name: str, by: int) -> Column:
        return F.slice(name, F.lit(by + 1), F.size(name))

    def first(name: str) -> Column:
        """Drop the last three items, which lack neighbours, but keep one."""
        return F.slice(name, F.lit(1), F.greatest(F.size(name) - 3, F.lit(1)))

    def numbered(hashed: Column, place: Column) -> Column:
        return F.shiftleft(hashed.bitwiseAND(F.lit(0x7FFFFFFF)), 32).bitwiseOR(F.lit(0xFFFFFFFF) - place)

    return (
        df.withColumn("_a", F.transform(F.regexp_extract_all(text_col, F.lit(UNIT), F.lit(1)), lambda u: F.xxhash64(u)))
        .withColumn("_b", F.zip_with("_a", shifted("_a", 1), lambda x, y: F.xxhash64(x, y)))
        .withColumn("_a", F.zip_with("_b", shifted("_b", 2), lambda x, y: F.xxhash64(x, y)))
        .withColumn("_b", F.transform(first("_a"), numbered))
        .withColumn("_a", F.zip_with("_b", shifted("_b", 1), lambda x, y: F.least(x, y)))
        .withColumn("_b", F.zip_with("_a", shifted("_a", 2), lambda x, y: F.least(x, y)))
        .withColumn(into, F.array_distinct(first("_b")))
        .drop("_a", "_b")
    )


def mark_hashes(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 32).cast("int")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its marks as (hash, place) in order of place; a null text has none."""
    marked = with_marks(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "marks")
    pairs = F.transform(
        F.coalesce("marks", F.array().cast("array<bigint>")),
        lambda m: F.struct(
            F.shiftright(m, 32).cast("int").alias("hash"),
            (F.lit(0xFFFFFFFF) - m.bitwiseAND(F.lit(0xFFFFFFFF))).alias("place"),
        ),
    )
    return marked.select("doc_id", F.array_sort(pairs, lambda a, b: (a["place"] - b["place"]).cast("int")).alias("marks"))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes; 1 for two texts without any."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def digest(hashes: str) -> Column:
    """128 bits that stand for a fingerprint."""
    parts = [F.lpad(F.hex(F.xxhash64(F.lit(seed), hashes)), 16, "0") for seed in (1, 2)]
    return F.concat(*parts)


def with_cells(docs: DataFrame) -> DataFrame:
    """Add ``cell``, a number that rises with ``doc_id``, to deal rows into cells of neighbouring ids.

    Ids are cut at their quantiles, and each part at its own, so a cell has some hundred rows however the ids are
    spread.  There are at most ``CUTS`` squared cells.  Rows without an id share the first one.
    """
    rows = docs.count()
    parts = min(CUTS, rows // CELL_ROWS + 1)
    cells = min(CUTS, rows // parts // CELL_ROWS + 1)

    def quantiles(n: int) -> Column:
        return F.percentile_approx("doc_id", [k / n for k in range(n)], 4 * CUTS)

    def passed(bounds: Column) -> Column:
        return F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0)).cast("long")

    bounds = docs.agg(quantiles(parts)).first()[0] or []
    parted = docs.withColumn("part", passed(F.array(*map(F.lit, bounds)).cast("array<bigint>")))
    # One row for each part, written so that all readers see the same cuts.
    inner = materialize(parted.where("doc_id is not null").groupBy("part").agg(quantiles(cells).alias("bounds")), "id-cuts")
    cell = F.col("part") * (CUTS + 1) + F.when(F.col("bounds").isNull(), 0).otherwise(passed(F.col("bounds")))
    return parted.join(F.broadcast(inner), "part", "left").withColumn("cell", cell).drop("part", "bounds")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next``, the text of the row that follows by (doc_id, text); the first row follows the last.

    Texts are shuffled once, by cell; the row after a cell's last is the first one of the next cell that has rows.
    """
    dealt = with_cells(docs).repartition("cell")
    heads = dealt.groupBy("cell").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    order = Window.orderBy("cell")  # one narrow row per cell, of which there are at most CUTS squared
    following = heads.select("cell").withColumn(
        "after", F.coalesce(F.lead("cell").over(order), F.min("cell").over(order))
    )
    after = following.join(heads.select(F.col("cell").alias("after"), F.col("head.text").alias("head")), "after")
    within = Window.partitionBy("cell").orderBy("doc_id", "text")
    return (
        dealt.withColumn("next", F.lead("text").over(within))
        .join(after.select("cell", "head"), "cell")
        .withColumn("next", F.coalesce("next", "head"))
        .drop("cell", "head")
    )


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a text's fingerprint compares with that of an edited copy and of the next document.

    In the copy the second half is replaced by the beginning of the next document.
    Null texts count as empty; repeated ids follow each other by text.
    """
    followed = with_next_text(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text")))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next", F.lit(1), half))
    rows = followed.withColumns({"n_chars": n_chars.cast("long"), "edited": edited})
    for column in ("text", "edited", "next"):
        rows = with_marks(rows, column, f"{column}_marks").withColumn(f"{column}_marks", mark_hashes(F.col(f"{column}_marks")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digest("text_marks").alias("fingerprint"),
        digest("edited_marks").alias("edited_fingerprint"),
        likeness("text_marks", "edited_marks").alias("near_edited"),
        likeness("text_marks", "next_marks").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_likeness(read_documents(spark, tables_dir))
