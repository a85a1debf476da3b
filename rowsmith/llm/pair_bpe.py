"""Byte-pair encoding with an index of pair occurrences, and decoding.

The distinct words of a batch are laid out in one row of byte symbols.  An
index maps each pair of neighbours that has a merge rank to all its places.
Active ranks are applied in ascending order, each to all its places at once;
the pairs that a merge creates join the lists of their ranks.  A merge can only
create pairs of later ranks, so every word ends as if it were merged alone.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.corpus import read_documents
from rowsmith.llm.word_tokens import BYTE_LETTERS, ChunkTable

VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 16_000_000
# Contractions, words, numbers and signs, each with one blank before it, and other white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class PairIndexEncoder(ChunkTable):
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        letters = {chr(v): k for k, v in BYTE_LETTERS.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.size = len(self.pieces) + 1  # one more than the ids: the symbol of a place without a neighbour
        self.byte_ids = np.array([vocabulary[chr(BYTE_LETTERS[b])] for b in range(256)], np.int64)
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = self.left * self.size + self.right
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.words = regex.compile(SPLIT)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        super().__init__([])

    def split(self, text: str) -> list[str]:
        if not self.specials or not self.specials.search(text):
            return self.words.findall(text)
        parts = self.specials.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self.words.findall(p))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 without one."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], -1)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [b"" if c in self.special else c.encode("utf-8", "replace") for c in chunks]
        sizes = np.fromiter(map(len, raw), np.int64)
        symbols, alive = self.merge_all(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], sizes)
        before = np.concatenate([[0], np.cumsum(alive)])
        ends = np.cumsum(sizes)
        lengths, ids = before[ends] - before[ends - sizes], symbols[alive]
        own = [k for k, c in enumerate(chunks) if c in self.special]
        if own:
            places = (np.cumsum(lengths) - lengths)[own]
            ids = np.insert(ids, places, [self.special[chunks[k]] for k in own])
            lengths[own] = 1
        return ids, lengths

    def merge_all(self, row: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words laid out in ``row``: the symbols, and which places still hold one."""
        n = len(row)
        symbols = np.append(row, self.size - 1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes[sizes > 0])
        after[ends - 1], after[n] = n, n
        before[np.append(0, ends[:-1])] = n
        before[n] = n
        alive = np.ones(n + 1, bool)
        found = self.ranks(symbols[:n], symbols[after[:n]])
        places = np.flatnonzero(found >= 0)
        places = places[np.argsort(found[places], kind="stable")]
        active, first = np.unique(found[places], return_index=True)
        # rank to places: the ones there from the start, and those that merges have added
        start = dict(zip(active.tolist(), np.split(places, first[1:]), strict=False))
        added: dict[int, list[int]] = {}
        queue = active.tolist()
        none = np.zeros(0, np.int64)
        while queue:
            rank = heapq.heappop(queue)
            more = added.pop(rank, None)
            at = start.pop(rank, none)
            if more:
                at = np.unique(np.concatenate([at, more]))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right) & alive[at]]
            if left == right and len(at) > 1:  # in a run of equal symbols each belongs to one pair only
                kept, taken = [], -1
                for place, following in zip(at.tolist(), after[at].tolist(), strict=True):
                    if place != taken:
                        kept.append(place)
                        taken = following
                at = np.array(kept, np.int64)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.merged[rank]
            alive[gone] = False
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            touched = np.concatenate([before[at], at])
            found = self.ranks(symbols[touched], symbols[after[touched]])
            hit = found >= 0
            for place, new in zip(touched[hit].tolist(), found[hit].tolist(), strict=True):
                if new in added:
                    added[new].append(place)
                else:
                    added[new] = [place]
                    if new not in start:
                        heapq.heappush(queue, new)
        return symbols[:n], alive[:n]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def pair_index_encoder(path: str) -> PairIndexEncoder:
    """One encoder per worker process."""
    return PairIndexEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids, and the text that they decode to; a null text is empty.  One row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, ends in encoded_parts(batches, tokenizer):
            decoded = [pair_index_encoder(tokenizer).decode(x) for x in np.split(ids, ends[:-1])]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded)], names=["doc_id", "ids", "decoded"])

    return _with_size(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, ids array<bigint>, decoded string")


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of what :func:`encode_and_decode` gives, made where the ids are, so that they aren't passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(raw: bytes) -> str:
            return hashlib.sha256(raw).hexdigest()

        for part, ids, ends in encoded_parts(batches, tokenizer):
            texts = np.split(ids.astype("<u4"), ends[:-1])
            columns = [
                pa.array([len(x) for x in texts], pa.int64()),
                pa.array([digest(x.tobytes()) for x in texts]),
                pa.array([digest(pair_index_encoder(tokenizer).decode(x).encode()) for x in texts]),
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return _with_size(docs, id_col, text_col).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def _with_size(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.selectExpr(
        f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text", f"coalesce(octet_length(`{text_col}`), 0) size"
    )


def encoded_parts(
    batches: Iterator[pa.RecordBatch], tokenizer: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of about ``BATCH_BYTES`` of text, their ids in a row, and where each text's ids end."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            upto = at + max(1, int(np.searchsorted(np.cumsum(batch.column(2).slice(at).to_numpy()), BATCH_BYTES)))
            part = batch.slice(at, upto - at)
            ids, lengths = pair_index_encoder(tokenizer).encode(part.column(1).to_pylist())
            yield part, ids, np.cumsum(lengths)
            at = upto


def document_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return round_trip_digests(read_documents(spark, tables_dir), path)
