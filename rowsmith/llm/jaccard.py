"""Near-duplicate documents: an n-gram Jaccard join in size-banded tiles.

A document is the set of its five-word shingles.  Documents with equal sets form
one class from the start.  Classes that could be similar are brought together in
tiles, and each tile is searched for links:

* Tiles hold neighbouring bands of set sizes, and sets are sorted by size.  A set
  is compared only with those up to a third larger, since greater ones can't be
  similar enough.
* Each set has a hashed bitmap.  From the bits in which two bitmaps differ
  follows the greatest overlap that the sets can have; most pairs end here.
* What is left is decided exactly by intersecting the sorted arrays.
* Groups of candidates too large for one tile are first split by their rarest
  shingles, so texts that only share a template aren't compared pair by pair.
* Pairs that are already connected are skipped, so a group of thousands of
  copies costs one comparison each, and no list of pairs is ever made.

Which classes could be similar is found with min-hash keys: sets at the threshold
share none of the ``BANDS`` keys with a probability below 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.components import components
from rowsmith.llm.corpus import read_documents
from rowsmith.session import materialize

WORDS = 5
PERCENT = 75
ROWS, BANDS = 5, 77  # (1 - 0.75**5)**77 < 1e-9
TILE_SHINGLES = 3_000_000
MAX_BITS = 16384
SEED = 75


@lru_cache(maxsize=1)
def tables() -> dict[str, np.ndarray]:
    """Random odd numbers and byte values, the same in every process."""
    rng = np.random.default_rng(SEED)

    def odd(n: int, bits: int = 64) -> np.ndarray:
        return rng.integers(0, 2**bits, n, np.uint64) | np.uint64(1)

    values = odd(256)
    values[65:91] = values[97:123]  # A-Z count as a-z
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    base = int(odd(1)[0])
    return {
        "values": values, "blank": blank, "base": np.array([base, pow(base, -1, 2**64)], np.uint64),
        "places": odd(WORDS), "minima": odd(ROWS * BANDS, 32).astype(np.uint32), "keys": odd(ROWS), "bands": odd(BANDS),
    }


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = tables()["base"]
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = base[0], base[1]
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; with fewer than five words all of them form one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    t = tables()
    solid = np.concatenate([[False], ~t["blank"][raw], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(t["values"][raw] * up[: len(raw)])])
    words = mixed((total[ends] - total[starts]) * down[starts])  # the same wherever the word stands
    n = max(len(words) - WORDS + 1, 1)
    out = np.full(n, np.uint64(min(len(words), WORDS)))
    for k in range(min(WORDS, len(words))):
        out += words[k : k + n] * t["places"][k]
    return np.unique(mixed(out))


def band_keys(values: np.ndarray) -> np.ndarray:
    """Min-hash keys of a set, one for each band."""
    t = tables()
    short, least = (values >> np.uint64(32)).astype(np.uint32), np.full(ROWS * BANDS, 2**32 - 1, np.uint32)
    for part in np.array_split(short, len(short) // 2048 + 1):
        h = part[:, None] * t["minima"]
        h ^= h >> np.uint32(15)
        np.minimum(least, (h * np.uint32(0x2C1B3C6D)).min(0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    return mixed((rows * t["keys"]).sum(1, dtype=np.uint64) + t["bands"]).view(np.int64)


def signed_class(values: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(mixed(mixed(values).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def shingle_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: set size, class of equal sets (null for an empty set) and min-hash keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for text in batch.column(1):
                values = shingles(text.as_py())
                sizes.append(len(values))
                names.append(signed_class(values) if len(values) else None)
                keys.append(band_keys(values) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "class", "keys"],
            )

    return docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, class bigint, keys array<bigint>"
    )


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted arrays share enough, counted exactly."""
    if len(a) > len(b):
        a, b = b, a
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def tile_roots(sets: list[np.ndarray]) -> np.ndarray:
    """For each set of a tile, the index of one set that stands for all those connected with it."""
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    bits = min(MAX_BITS, max(256, 1 << int(2 * sizes[-1]).bit_length()))
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, k in enumerate(order):
        flags = np.zeros(bits, bool)
        flags[(sets[k] % np.uint64(bits)).astype(np.int64)] = True
        maps[row] = np.packbits(flags)
    maps = maps.view(np.uint64)
    roots = np.arange(len(sets))
    upto = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
    for i in range(len(sets)):
        near = np.arange(i + 1, upto[i])
        near = near[roots[near] != roots[i]]
        if not len(near):
            continue
        differ = np.bitwise_count(maps[near] ^ maps[i]).sum(1, dtype=np.int64)
        both = sizes[near] + sizes[i]
        most = (both - differ) // 2  # each differing bit stands for an element that only one of the sets has
        for j in near[(100 + PERCENT) * most >= PERCENT * both]:
            if roots[j] != roots[i] and similar(sets[order[i]], sets[order[j]]):
                roots[roots == roots[j]] = roots[i]
    out = np.empty(len(sets), np.int64)
    out[order] = order[roots]
    return out


def tile_places(members: DataFrame) -> DataFrame:
    """Add ``tiles``, the tiles in which each class of a candidate group is compared with others.

    A group that is too large for one tile is cut into bands of sizes, each a third wider than the one before, and
    bands into blocks.  Only blocks of the same or of neighbouring bands meet, since greater sets can't be similar.
    """
    whole = members.groupBy("root").agg((F.sum("n") > TILE_SHINGLES).alias("cut"))
    band = F.when(F.col("cut"), F.floor(F.log("n") / F.log(F.lit(100 / PERCENT))).cast("int")).otherwise(0)
    banded = members.join(whole, "root").withColumn("band", band)
    blocks = banded.groupBy("root", "band").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("blocks"))
    # at most one entry for each power of the band width that a size can reach
    blocks = blocks.groupBy("root").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))

    def with_band(shift: int) -> Column:
        """Tiles shared with each block of the band that lies ``shift`` bands higher."""
        count = F.coalesce(F.try_element_at("blocks", F.col("band") + shift), F.lit(0))
        lower = F.least("band", F.col("band") + shift)

        def tile(other: Column) -> Column:
            pair = (F.least("block", other), F.greatest("block", other)) if not shift else (F.col("block"), other)
            i, j = pair if shift >= 0 else pair[::-1]
            return F.struct(lower.alias("band"), F.lit(shift != 0).alias("mixed"), i.alias("i"), j.alias("j"))

        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), tile)).otherwise(F.array().cast(TILES))

    placed = banded.join(blocks, "root")
    block = F.pmod(F.xxhash64("class"), F.element_at("blocks", F.col("band"))).cast("int")
    placed = placed.withColumn("block", block).withColumn("tiles", F.concat(*map(with_band, (-1, 0, 1))))
    return placed.select("class", "id", "root", "tiles")


TILES = "array<struct<band:int,mixed:boolean,i:int,j:int>>"


def _sets(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[bool]]:
    """The sets of a batch's texts, its last column, and whether each is of the class that its first column names."""
    found = [shingles(t.as_py()) for t in batch.columns[-1]]
    return found, [signed_class(x) == c.as_py() for x, c in zip(found, batch.column(0), strict=True)]


def sharing(keys: DataFrame, *by: str) -> DataFrame:
    """Groups of classes that are connected by equal keys, as (node, root)."""
    shared = keys.groupBy(*by).agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    pairs = keys.join(shared, list(by)).where("class <> least")
    return components(pairs.select(F.col("class").alias("a"), F.col("least").alias("b")))


def split_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Split those candidate groups that are too large for one tile, without losing a link.

    Texts made from one template share much, and fall into one large group even if no two are similar enough.  But in
    any order of all shingles, two similar sets share one of the first quarter of theirs.  With the rarest first, what
    comes from the template stands last, so only sets that share rarer shingles as well stay together.  How common a
    shingle is within the large groups is told by a fixed number of counters; where two shingles fall on one counter,
    the order is less apt but the same for all.
    """
    sizes = members.groupBy("root").agg(F.sum("n").alias("total"))
    large = materialize(sizes.where(F.col("total") > TILE_SHINGLES).select("root"), "large-groups")
    if large.isEmpty():
        return members
    inside = members.join(large, "root", "left_semi")
    texts = docs.join(inside, docs["doc_id"] == inside["id"]).select("class", "root", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for values in _sets(batch)[0]:
                np.add.at(total, (values % np.uint64(COUNTERS)).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": found, "n": total[found]})

    counted = texts.mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)  # the counters bound what is gathered here and sent to the tasks
    common[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = []
            for values, right in zip(*_sets(batch), strict=True):
                order = np.lexsort((values, sent.value[(values % np.uint64(COUNTERS)).astype(np.int64)]))
                upto = len(values) * (100 - PERCENT) // 100 + 1 if right else 0
                firsts.append(values[order[:upto]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(firsts, pa.list_(pa.int64()))], names=["class", "root", "keys"]
            )

    keys = texts.mapInArrow(rarest, "class bigint, root bigint, keys array<bigint>")
    keys = materialize(keys.select("class", "root", F.explode("keys").alias("key")), "rare-shingles")
    parts = inside.drop("root").join(sharing(keys, "root", "key"), F.col("class") == F.col("node")).drop("node")
    return members.join(large, "root", "left_anti").select(*members.columns).unionByName(parts)


COUNTERS = 1 << 20


def _links(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Links that connect all similar classes, each class given by its least document id."""
    keys = classes.where("class is not null").select("class", F.explode("keys").alias("key"))
    maybe = members.join(sharing(keys, "key"), F.col("class") == F.col("node")).select("class", "id", "n", "root")
    placed = tile_places(split_groups(docs, maybe))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, right = _sets(batch)
            columns = [*batch.columns[1:4], pa.array([x.tobytes() for x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "root", "tiles", "shingles"]).filter(
                pa.array(right, pa.bool_())
            )

    found = (
        docs.join(placed, docs["doc_id"] == placed["id"])
        .select("class", "id", "root", "tiles", "text")
        .mapInArrow(sets, f"id bigint, root bigint, tiles {TILES}, shingles binary")
    )
    tiles = found.select("id", "root", "shingles", F.inline("tiles"))

    def search(table: pa.Table) -> pa.Table:
        names = table.column("id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        roots = names[tile_roots(sets)]
        return pa.table({"a": names, "b": roots}).filter(pa.array(names != roots))

    return tiles.groupBy("root", "band", "mixed", "i", "j").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, set size, and the least id reachable by links, its own included.

    Equal and near-equal texts are connected.  A text without a word is linked
    with nothing.  Rows with a null id take no part and get a null component;
    rows with the same id count as one document.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(shingle_classes(docs), "shingle-classes")
    named = rows.where("doc_id is not null and class is not null")
    members = named.groupBy("class").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    members = materialize(members, "shingle-sets")
    linked = components(_links(docs.where("doc_id is not null"), named, members))
    found = members.join(linked, F.col("id") == F.col("node"), "left")
    found = materialize(found.select("class", "copies", F.coalesce("root", "id").alias("component_id")), "set-components")

    # Copies of one text may be a large share of all rows.  Sets with more than one row in HOT are fewer than HOT,
    # and travel to the rows; the others are joined.
    hot = F.col("copies") * HOT > named.count()
    few, many = found.where(hot).drop("copies"), found.where(~hot).drop("copies")
    slim = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
    copied = slim.join(F.broadcast(few), "class")
    others = slim.join(F.broadcast(few), "class", "left_anti").join(many, "class", "left")
    return copied.unionByName(others).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


HOT = 1000


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the least id of each group of near duplicates, with all its columns.

    Rows repeated with their id and text count once.  Rows with a null id stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    kept = found.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    copies = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col)
    return (
        docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
        .withColumn("_copy", F.row_number().over(copies))
        .where("_copy = 1")
        .drop("_copy")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
