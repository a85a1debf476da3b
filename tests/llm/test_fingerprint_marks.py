"""Fingerprint marks and likeness against a plain restatement, and texts followed by the next id's."""

import random

import xxhash
from pyspark.sql import functions as F

from rowsmith.llm import fingerprints


def joined_hash(a: int, b: int) -> int:
    first = xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42)
    return xxhash.xxh64_intdigest(b.to_bytes(8, "little"), first)


def plain_marks(text: str) -> list[tuple[int, int]]:
    """(hash, place) of the least run in each four, the rightmost among equals; for seven short words or more."""
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.split()]
    pairs = [joined_hash(*words[k : k + 2]) for k in range(len(words) - 1)]
    runs = [joined_hash(pairs[k], pairs[k + 2]) & 0x7FFFFFFF for k in range(len(words) - 3)]
    kept = {min((runs[k], -k) for k in range(at, at + 4)) for at in range(len(runs) - 3)}
    return sorted(((h, -k) for h, k in kept), key=lambda m: m[1])


def plain_likeness(a: str, b: str) -> float:
    x, y = ({h for h, _ in plain_marks(t)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_marks_and_likeness_equal_a_plain_search(spark):
    rng = random.Random(3)
    # Made-up texts of one-letter words; those of few different words are full of ties.
    rows = [(k, " ".join(rng.choice("abcdefgh"[: 1 + k % 8]) for _ in range(14 + k))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in fingerprints.fingerprints(docs).collect():
        assert [(m.hash, m.place) for m in r.marks] == plain_marks(rows[r.doc_id][1])
    for r in fingerprints.edited_likeness(docs).collect():
        text, after = rows[r.doc_id][1], rows[(r.doc_id + 1) % len(rows)][1]
        half = len(text) // 2
        assert r.near_next == plain_likeness(text, after)
        assert r.near_edited == plain_likeness(text, text[: len(text) - half] + after[:half])


def test_far_off_ids_leave_cells_small(spark):
    ids = [-(10**17), *range(0, 6000, 2), *range(10**9, 10**9 + 500), 10**18]
    docs = spark.createDataFrame([(i, str(i)) for i in [None, *ids]], "doc_id long, text string")
    cells = fingerprints.with_cells(docs).groupBy("cell").agg(F.count("*").alias("n"), F.min("doc_id"), F.max("doc_id"))
    cells = cells.orderBy("cell").collect()
    assert len(cells) > 8 and max(c.n for c in cells) <= 2 * fingerprints.CELL_ROWS
    edges = [x for c in cells for x in c[2:] if x is not None]
    assert edges == sorted(edges)
    after = {r.text: r.next for r in fingerprints.with_next_text(docs).collect()}
    order = ["None", *map(str, ids)]
    assert after == dict(zip(order, [*order[1:], order[0]], strict=True))
