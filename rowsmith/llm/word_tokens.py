"""Fast whole-corpus use of a tokenizer whose words are independent.

A tokenizer that drops white space and never merges across it gives each
blank-separated chunk the same ids wherever it stands.  So each distinct chunk is
encoded once per worker, and texts are put together from the known chunks.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
from tokenizers import Tokenizer

# Chunks kept before the tables are begun anew; bounds a worker's memory to about 200 MB.
MAX_KNOWN = 600_000
CHUNKS = re.compile(r"(?:\S|[\x1c-\x1f])+")
END = 0  # the number of the pseudo-chunk that ends each text


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write bytes as letters: visible Latin-1 ones as they are, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class ChunkTable:
    """Encodes texts with tables of known chunks; subclasses say how to split a text and encode chunks."""

    def __init__(self, end_ids: list[int]) -> None:
        self.end_ids = end_ids
        self.begin_anew()

    def begin_anew(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count(1).__next__)
        self.ids = array("I", self.end_ids)
        self.starts, self.lengths = array("q", [0]), array("q", [len(self.end_ids)])

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks' ids in a row, and the number of ids of each."""
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each; a null text is empty."""
        if len(self.starts) > MAX_KNOWN:
            self.begin_anew()
        known = len(self.starts)
        number, numbers, sizes = self.numbers.__getitem__, array("q"), []
        for text in texts:
            before = len(numbers)
            numbers.extend(map(number, self.split(text or "")))
            numbers.append(END)
            sizes.append(len(numbers) - before)
        if new := len(self.numbers) + 1 - known:
            ids, lengths = self.encode_chunks(list(islice(reversed(self.numbers), new))[::-1])
            self.starts.frombytes((len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int64).tobytes())
            self.lengths.frombytes(lengths.astype(np.int64).tobytes())
            self.ids.frombytes(ids.astype(np.uint32).tobytes())
        chunks = np.frombuffer(numbers, np.int64)
        lengths = np.frombuffer(self.lengths, np.int64)[chunks]
        starts = np.frombuffer(self.starts, np.int64)[chunks]
        ends = np.cumsum(lengths)
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        ids = np.frombuffer(self.ids, np.uint32)[places]
        return ids, np.diff(ends[np.cumsum(sizes) - 1], prepend=0) if sizes else np.zeros(0, np.int64)


class ChunkTokenizer(ChunkTable):
    """Texts as the tokenizer at ``path`` encodes them, each followed by an end id."""

    def __init__(self, path: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__([end_id])

    def begin_anew(self) -> None:
        super().begin_anew()
        self.stems: dict[str, list[int]] = {}

    def split(self, text: str) -> list[str]:
        # these four control characters part words in Python but not in the tokenizer
        return CHUNKS.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def _plain(self, chunk: str) -> list[int] | None:
        """Ids of a chunk of letters that may end in a full stop or comma; None if it's anything else."""
        low = chunk.lower()
        stem, mark = (low[:-1], low[-1]) if low[-1] in ".," else (low, "")
        if not stem.isalpha() or "Σ" in chunk or "İ" in chunk or not unicodedata.is_normalized("NFC", chunk):
            return None
        for part in (stem, mark):
            if part and part not in self.stems:
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.stems[part] = [t.id for t in self.tokenizer.model.tokenize(letters)]
        return self.stems[stem] + self.stems[mark] if mark else self.stems[stem]

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._plain(c) for c in chunks]
        rest = [k for k, ids in enumerate(found) if ids is None]
        whole = self.tokenizer.encode_batch_fast([chunks[k] for k in rest], add_special_tokens=False)
        for k, encoding in zip(rest, whole, strict=True):
            found[k] = encoding.ids
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str, end_id: int) -> ChunkTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    return ChunkTokenizer(path, end_id)
