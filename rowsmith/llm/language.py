"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter run is
bound into one vector: the element-wise product of its letters' vectors, each
rotated by its place in the run.  Adding up the vectors of all runs in a text
gives the text's profile; adding up those of all training texts of a language
gives the language's prototype.  A text gets the language whose prototype has
the greatest cosine with its profile.

What all languages share, such as common endings and blanks, is taken out
first by subtracting the mean of the prototypes' directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.corpus import id_remainder, read_documents

DIMENSIONS = 1024
CODES = 64  # code 0: not a letter; 1 to 26: a to z; the rest: other letters, by code point
GROUP_ROWS = 128
UNDETERMINED = "und"
LEAST_SHARE = 0.5  # of the cosine typical of a language's own texts
SEED = 20240


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A small code for each Unicode code point."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (CODES - 27)
    return codes


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Letter vectors rotated for the three places of a run: (place, code, dimension)."""
    base = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (CODES, DIMENSIONS))
    return np.stack([np.roll(base, k, axis=1) for k in range(3)])


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each letter run."""
    vectors = letter_vectors()
    return vectors[2, runs // (CODES * CODES)] * vectors[1, runs // CODES % CODES] * vectors[0, runs % CODES]


def letter_runs(text: str) -> np.ndarray:
    """The three-letter runs of a text, with a blank in front and behind; empty if it has no letter."""
    codes = letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
    if not codes.any():
        return codes[:0]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)  # one code 0 for a stretch without letters
    codes = codes[keep]
    return codes[:-2] * (CODES * CODES) + codes[1:-1] * CODES + codes[2:]


def train_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language over all given rows with a text and a language.

    Each task counts runs per language and sends one vector of ``DIMENSIONS``
    whole numbers per language, so sums are exact and what reaches the caller
    is bounded by the number of languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                runs = letter_runs(text.as_py())
                if (have := counts.get(lang.as_py())) is None:
                    have = counts[lang.as_py()] = np.zeros(CODES**3, np.int64)
                np.add.at(have, runs, 1)
        for lang, have in counts.items():
            total = np.zeros(DIMENSIONS, np.int64)
            seen = np.flatnonzero(have)
            for part in np.array_split(seen, len(seen) // 2048 + 1):
                total += (run_vectors(part).astype(np.int64) * have[part, None]).sum(0)
            places = np.arange(DIMENSIONS, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "at": places, "value": total})

    rows = (
        docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .dropna()
        .mapInArrow(count, "lang string, at int, value bigint")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    prototypes: dict[str, np.ndarray] = {}
    for row in rows:
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    return dict(sorted((k, v) for k, v in prototypes.items() if v.any()))


class LanguageModel:
    """Compares texts with prototypes."""

    def __init__(self, prototypes: dict[str, np.ndarray]) -> None:
        self.names = list(prototypes)
        directions = np.array([v / np.linalg.norm(v) for v in prototypes.values()], np.float32).reshape(-1, DIMENSIONS)
        mean = directions.mean(0) if len(self.names) > 1 else np.zeros(DIMENSIONS, np.float32)
        self.centre = mean / max(float(np.linalg.norm(mean)), 1e-9)
        self.own = self.freed(directions)

    def freed(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors without what all languages share."""
        vectors = vectors - np.outer(vectors @ self.centre, self.centre)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        profile, _ = profiles(texts)
        known = profile.any(axis=1) & bool(self.names)
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosine = self.freed(profile) @ self.own.T
        langs = [self.names[b] if k else UNDETERMINED for b, k in zip(cosine.argmax(1).tolist(), known, strict=True)]
        return langs, np.where(known, np.clip(cosine.max(1), 0, 1), 0).astype(float)


    def compare(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The cosine of each text with each language, and how many runs each text has."""
        profile, sizes = profiles(texts)
        return self.freed(profile) @ self.own.T, sizes


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' profiles, which are their counts of runs times the runs' vectors, and their numbers of runs."""
    found = [np.unique(letter_runs(t or ""), return_counts=True) for t in texts]
    runs, column = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    out, start = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    counts = np.zeros((len(texts), len(runs)), np.float32)
    for row, (r, n) in enumerate(found):
        counts[row, column[start : start + len(r)]] = n
        start += len(r)
    for part in range(0, len(runs), 4096):
        out += counts[:, part : part + 4096] @ run_vectors(runs[part : part + 4096])
    return out, np.array([n.sum() for _, n in found])


def predict_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The most similar language and the cosine, cut off at 0, for every row.

    A null text, a text without a letter, and any text when no language was
    learned give ``und`` with score 0.  Ties go to the first language by name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(prototypes)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(at, GROUP_ROWS)
                found = map(pa.array, model.predict(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *found], names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double"
    )


def learn_spreads(
    docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang"
) -> dict[str, float]:
    """How widely each language's labelled texts scatter around its prototype, measured in letter runs.

    A text of n runs has a typical cosine of 1 / sqrt(1 + spread / n) with its own
    language: the fewer runs, the more their choice matters.  The spread is the
    median over all labelled texts, so a few wrong labels don't move it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(prototypes)
        place = {name: k for k, name in enumerate(model.names)}
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(at, GROUP_ROWS)
                langs = part.column(1).to_pylist()
                cosine, sizes = model.compare(part.column(0).to_pylist())
                own = cosine[np.arange(len(langs)), [place[x] for x in langs]].clip(1e-3, 1).astype(float)
                yield pa.RecordBatch.from_pydict({"lang": langs, "spread": sizes * (own**-2 - 1)})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = (
        labelled.where(F.col("lang").isin(list(prototypes)))
        .mapInArrow(run, "lang string, spread double")
        .where("spread > 0")
        .groupBy("lang")
        .agg(F.percentile_approx("spread", 0.5).alias("spread"))
        .collect()
    )
    return {row["lang"]: row["spread"] for row in rows}


def keep_known_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], spreads: dict[str, float], text_col: str = "text"
) -> DataFrame:
    """Only the rows whose text is in a learned language, with all their columns as they are.

    A text must reach ``LEAST_SHARE`` of the cosine that is typical of texts of
    its length in the language (see ``learn_spreads``).  Texts in other languages
    share letter runs with a learned one, but stay well below that.

    Where no language was learned, for want of labelled texts, nothing can be judged and all rows stay.
    """
    if not prototypes:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(prototypes)
        spread = np.array([spreads.get(name, 0.0) for name in model.names])
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(at, GROUP_ROWS)
                cosine, sizes = model.compare(part.column(text_col).to_pylist())
                typical = 1 / np.sqrt(1 + spread / np.maximum(sizes, 1)[:, None])
                kept = (cosine >= LEAST_SHARE * typical).any(axis=1) & (sizes > 0)
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    prototypes = train_prototypes(docs.where(~held_out))
    return predict_language(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
