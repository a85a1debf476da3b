"""Language-model scores by online logistic context mixing.

A text's bytes are coded as paths in a binary tree in which common bytes lie near
the root, so each byte takes few yes-or-no steps.  Several predictors guess each
step, each from the bytes before it (two, three and five of them), which are hashed
to a slot that holds how often either answer followed in the training texts.
Their guesses are added up with weights on the logistic scale.  A gate picks the set
of weights by whether the longest context was seen in training, and the
weights adapt to each text as it is read, every few bytes.  The sum of the steps'
log-probabilities is the text's total, in bits or powers of ten.

Training counts cover all training texts.  The number of slots grows with the
square root of their bytes, since new contexts become rarer as a corpus grows.  A
slot's guess takes one byte, so the model that each worker holds has about 25 MB
for 30 GB of text, and 1.6 GB for 100 TB.  Counting needs no more memory than that of
a bounded number of steps, whatever the number of slots.

A plain unigram model over words is scored alongside.  Its common words, of
which there can only be a bounded number, travel with the tasks; counts of all
other words are joined.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import log, log2, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.corpus import id_remainder, read_documents, text_or_empty
from rowsmith.session import materialize

ORDERS = (2, 3, 5)
SLOTS = 50  # of each predictor, times the square root of the training bytes
PART = 1 << 15  # counts that are summed up together
SORTED, HELD = 1 << 23, 1 << 22  # bytes sorted at once with those before them, and counts held for each predictor
PAIRS = 1 << 19  # bytes with their contexts that are turned into steps at once
BYTE, HALF, MOST = np.uint64(8), np.uint64(32), np.uint64(2**32 - 1)
STEP = 0.1  # guesses are kept as whole numbers of such steps, one byte each
COMMON = 200_000  # a word is common if it makes up more than one in so many; so there are fewer of them
ADD, STEP_BYTES, SIDE_BY_SIDE = 0.4, 16, 2048
COUNT_BYTES, SCORE_BYTES = 60_000, 8_000_000  # texts handled at once
RATE, START = 0.01, (0.3, 0.4, 0.5)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class ByteTree:
    """Each byte's path in a Huffman tree over byte counts: hashes of the nodes passed, and the turn taken at each."""

    def __init__(self, counts: np.ndarray) -> None:
        queue = [(int(n) + 1, b, (b,)) for b, n in enumerate(counts)]
        heapq.heapify(queue)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            (n, _, zero), (m, _, one) = heapq.heappop(queue), heapq.heappop(queue)
            for turn, side in enumerate((zero, one)):
                for b in side:
                    paths[b].append((node, turn))
            heapq.heappush(queue, (n + m, 256 + node, zero + one))
        self.lengths = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.lengths) - self.lengths
        # all paths one after another; the node's hash, with the turn as its last bit
        hashes = [node * 0x85EBCA6B % 2**32 & ~1 | turn for path in paths for node, turn in reversed(path)]
        self.path_steps = np.array(hashes, np.uint32)

    def steps(self, data: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """How many steps each byte takes; then, byte after byte, each step's node, turn and contexts."""
        counts = self.lengths.take(data)
        ends = np.cumsum(counts)
        columns = [self.first.take(data) - ends + counts, *contexts]  # so one repeat does for all
        rows = np.repeat(np.stack(columns, axis=1).astype(np.uint32), counts, axis=0)
        both = self.path_steps.take(rows[:, 0] + np.arange(len(rows), dtype=np.uint32), mode="clip")
        turns = both & np.uint32(1)
        return counts, both ^ turns, turns, *rows.T[1:]


def padded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each after some zeros and with one at its end; where each begins and ends."""
    raw = [(t or "").encode("utf-8", "replace").translate(LOWER) + b"\0" for t in texts]
    gap = b"\0" * max(ORDERS)
    lengths = np.array([len(r) for r in raw], np.int64)
    ends = np.cumsum(lengths + len(gap))
    return np.frombuffer(b"".join(gap + r for r in raw), np.uint8), ends - lengths, ends


def context_hashes(data: np.ndarray) -> list[np.ndarray]:
    """For each order, a hash of the bytes before each place."""
    total, out = np.zeros(len(data), np.uint32), []
    for k in range(1, max(ORDERS) + 1):
        total[k:] = (total[k:] + data[:-k] + np.uint32(k)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        if k in ORDERS:
            out.append(total.copy())
    return out


def slots(context: np.ndarray, nodes: np.ndarray, bits: int) -> np.ndarray:
    return ((context + nodes) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits)


def groups(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of whole texts with a bounded number of bytes, unless one text alone is longer."""
    for batch in batches:
        sizes, at = np.array([len(t.as_py() or "") for t in batch.column(column)]), 0
        while at < batch.num_rows:
            upto = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), most)))
            yield batch.slice(at, upto - at)
            at = upto


def byte_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte occurs in all texts, lower-cased, with one zero for each text's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for part in groups(batches, 0, COUNT_BYTES):
            data, starts, _ = padded(part.column(0).to_pylist())
            total += np.bincount(data, minlength=256)
            total[0] -= len(starts) * max(ORDERS)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256, dtype=np.int32), "n": total})

    rows = texts.mapInArrow(run, "byte int, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(256, np.int64)
    for row in rows:
        counts[row["byte"]] = row["n"]
    return counts


def distinct(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different ones of sorted values, and how often each occurs or the sum of its counts."""
    first = np.flatnonzero(np.concatenate([values[:1] >= 0, values[1:] != values[:-1]]))
    if counts is None:
        return values[first], np.diff(first, append=len(values)).astype(np.uint64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def grams(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte at each place and those before it as one number, the nearest in the highest digits."""
    out = data[places].astype(np.uint64)
    for k in range(1, max(ORDERS) + 1):
        out = out << BYTE | data[places - k]
    return out


def step_tallies(found: np.ndarray, tree: ByteTree, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each predictor, how often each turn was taken at each slot, as tallies of a bounded number of steps.

    Equal bytes after equal contexts take equal steps, so each such pair is looked up once.
    """
    found, counts = distinct(np.sort(found))
    for k, order in reversed(list(enumerate(ORDERS))):
        found, counts = distinct(found >> BYTE * np.uint64(max(ORDERS) - order) << BYTE * np.uint64(max(ORDERS) - order), counts)
        for at in range(0, len(found), PAIRS):
            # each number's bytes, written out in the order of the text
            text = found[at : at + PAIRS].astype("<u8").view(np.uint8)
            last = slice(max(ORDERS), None, 8)
            n_steps, nodes, turns, context = tree.steps(text[last], [context_hashes(text)[k][last]])
            keys = slots(context, nodes, bits) * np.uint32(2) + turns
            yield k, merged([keys.astype(np.uint64) << HALF | np.repeat(np.minimum(counts[at : at + PAIRS], MOST), n_steps)])


def merged(tallies: list[np.ndarray]) -> np.ndarray:
    """One tally with the sums of several."""
    both = np.sort(np.concatenate(tallies))
    keys, sums = distinct(both >> HALF, both & MOST)
    return keys << HALF | np.minimum(sums, MOST)


def _pages(tally: np.ndarray, first_part: int) -> Iterator[pa.RecordBatch]:
    """A tally cut into pages of ``PART`` keys; only those keys are sent that occur."""
    keys, salt = tally >> HALF, TaskContext.get().partitionId() % 64
    parts, starts = np.unique(keys // np.uint64(PART), return_index=True)
    for part, rows in zip(parts.tolist(), np.split(tally, starts[1:]), strict=False):
        places = (rows >> HALF).astype(np.uint16) % np.uint16(PART)
        # bytes of equal weight stand together, as the higher ones are mostly zeros and compress well
        packed = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in (places, rows.astype(np.uint32))]
        columns = [pa.array([first_part + part], pa.int32()), pa.array([salt], pa.int32()), *(pa.array([x]) for x in packed)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "salt", "places", "counts"])


PAGES = "part int, salt int, places binary, counts binary"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The sum of all pages of each part, if they come sorted by part; one page is held at a time."""
    part, total = None, np.zeros(PART, np.uint64)
    for batch in batches:
        for row in range(batch.num_rows):
            at, _, *packed = (column[row].as_py() for column in batch.columns)
            if at != part:
                if part is not None:
                    yield part, total
                part, total = at, np.zeros(PART, np.uint64)
            places, counts = (
                np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0]
                for x, size, kind in zip(packed, (2, 4), (np.uint16, np.uint32), strict=True)
            )
            total[places] += counts
    if part is not None:
        yield part, total


def slot_bits(n_bytes: int) -> int:
    """The slots of a predictor, as a power of two, grow with the square root of the training bytes, without a limit."""
    return max(PART.bit_length() - 2, round(log2(SLOTS * sqrt(n_bytes) + 1)))


def train(texts: DataFrame) -> tuple[ByteTree, np.ndarray]:
    """The byte tree, and each predictor's guess for each slot in steps of ``STEP`` on the logistic scale, 0 if unseen."""
    seen = byte_counts(texts)
    tree, bits = ByteTree(seen), slot_bits(int(seen.sum()))
    parts = (2 << bits) // PART  # of each predictor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        tallies: list[list[np.ndarray]] = [[] for _ in ORDERS]

        def settle() -> Iterator[pa.RecordBatch]:
            found = np.concatenate(waiting)
            waiting.clear()
            for k, counts in step_tallies(found, tree, bits):
                tallies[k].append(counts)
                if sum(map(len, tallies[k])) > HELD:
                    tallies[k][:] = [merged(tallies[k])]
                    if len(tallies[k][0]) > HELD // 2:  # merging no longer makes room
                        yield from _pages(tallies[k].pop(), k * parts)

        for part in groups(batches, 0, COUNT_BYTES):
            data, starts, ends = padded(part.column(0).to_pylist())
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] = 1
            inside[ends] -= 1
            waiting.append(grams(data, np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))))
            if sum(map(len, waiting)) > SORTED:
                yield from settle()
        if waiting:
            yield from settle()
        for k in range(len(ORDERS)):
            if tallies[k]:
                yield from _pages(merged(tallies[k]), k * parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, total in _summed(batches):
            found = np.flatnonzero(total).astype(np.uint64)
            yield from _pages(found << HALF | np.minimum(total[found], MOST), part)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, total in _summed(batches):
            zero, one = total.reshape(-1, 2).T
            steps = np.log((one + ADD) / (zero + ADD)) / STEP
            yield pa.RecordBatch.from_pydict({"part": [part], "guesses": [steps.round().clip(-127, 127).astype(np.int8).tobytes()]})

    # Two passes, so that the pages of one part, which come from all tasks, are first added up by several.
    pages = texts.mapInArrow(run, PAGES).repartition("part", "salt").sortWithinPartitions("part").mapInArrow(add_up, PAGES)
    pages = pages.repartition("part").sortWithinPartitions("part").mapInArrow(guess, "part bigint, guesses binary")
    guesses = np.zeros((len(ORDERS) * parts, PART // 2), np.int8)
    for row in pages.toLocalIterator():
        guesses[row["part"]] = np.frombuffer(row["guesses"], np.int8)
    return tree, guesses.reshape(len(ORDERS), -1)


def text_log10(texts: list[str | None], tree: ByteTree, guesses: np.ndarray) -> np.ndarray:
    """The log10 probability of each text.

    Texts of similar length are read side by side, a few bytes of each at a time.  Every
    text has weights of its own, so its score doesn't depend on its neighbours.
    """
    data, starts, ends = padded(texts)
    contexts = context_hashes(data)
    total, by_length = np.zeros(len(texts)), np.argsort(starts - ends, kind="stable")
    for at in range(0, len(texts), SIDE_BY_SIDE):
        rows = by_length[at : at + SIDE_BY_SIDE]
        total[rows] = _log_side_by_side(data, contexts, starts[rows], ends[rows], tree, guesses)
    return total / log(10)


def _log_side_by_side(
    data: np.ndarray, contexts: list[np.ndarray], starts: np.ndarray, ends: np.ndarray, tree: ByteTree, guesses: np.ndarray
) -> np.ndarray:
    """The natural logarithm of each text's probability; the longest text comes first."""
    # Every text's first bytes, then the next bytes of all texts that have more, and so on.
    n_blocks = -((starts - ends) // STEP_BYTES)
    going_on = np.searchsorted(-n_blocks, -np.arange(n_blocks[0]))  # texts that have such a block
    upto = np.cumsum(going_on)
    row = np.arange(upto[-1]) - np.repeat(upto - going_on, going_on)
    at = starts[row] + STEP_BYTES * np.repeat(np.arange(n_blocks[0]), going_on)
    lengths, logs = np.minimum(ends[row] - at, STEP_BYTES), np.empty(len(row))
    # One set of weights for steps that the longest context knows, one for the rest, where it says nothing.
    weights = np.tile(np.array(START + START[:-1], np.float32)[:, None], (1, len(starts)))
    turn, done = 0, 0
    while turn < len(upto):
        # What doesn't depend on the weights is looked up for several turns together if few texts are left.
        last = max(turn + 1, int(np.searchsorted(upto, done + SIDE_BY_SIDE, side="right")))
        now = slice(done, int(upto[last - 1]))
        first = np.cumsum(lengths[now]) - lengths[now]
        own = np.arange(int(lengths[now].sum())) + np.repeat(at[now] - first, lengths[now])
        n_steps, *steps = tree.steps(data[own], [c[own] for c in contexts])
        inputs, per_block = _signed_guesses(guesses, *steps), np.add.reduceat(n_steps, first)
        begin = np.cumsum(per_block) - per_block
        against = np.empty(inputs.shape[1], np.float32)  # one over the probability of the turn taken
        for n in going_on[turn:last].tolist():
            blocks = slice(done - now.start, done - now.start + n)
            first, counts = begin[blocks], per_block[blocks]
            steps = slice(int(first[0]), int(first[-1] + counts[-1]))
            first, odds, mix = first - first[0], against[steps], np.zeros(steps.stop - steps.start, np.float32)
            for w, x in zip(weights, inputs, strict=True):
                own = np.repeat(w[:n], counts)
                own *= x[steps]
                mix -= own
            np.exp(mix.clip(-15, 15, out=mix), out=odds)
            odds += 1
            error = 1 - np.divide(1, odds, out=mix)
            for w, x in zip(weights, inputs, strict=True):
                w[:n] += (RATE / 8 * np.add.reduceat(np.multiply(error, x[steps], out=mix), first)).clip(-0.1, 0.1)
            done += n
        logs[now] = np.add.reduceat(np.log(against).astype(np.float64), begin)
        turn = last
    return -np.bincount(row, logs)


def _signed_guesses(guesses: np.ndarray, nodes: np.ndarray, turns: np.ndarray, *contexts: np.ndarray) -> np.ndarray:
    """What each weight is multiplied with at each step, positive if it speaks for the turn taken."""
    bits, sign = int(guesses.shape[1]).bit_length() - 1, turns.astype(np.int8) * np.int8(2) - np.int8(1)
    inputs = np.empty((2 * len(ORDERS) - 1, len(nodes)), np.float32)
    for x, guess, context in zip(inputs, guesses, contexts, strict=False):
        x[:] = guess.take(slots(context, nodes, bits).astype(np.intp), mode="clip") * sign
        x *= np.float32(STEP)
    unseen = (inputs[len(ORDERS) - 1] == 0).astype(np.float32)
    for known, rest in zip(inputs, inputs[len(ORDERS) :], strict=False):
        np.multiply(known, unseen, out=rest)
        known -= rest
    return inputs


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs; one row per word, without the end marks."""
    words = texts.select(F.explode(F.split("text", "[ \\t\\n\\x0B\\f\\r]+")).alias("word"))
    words = words.groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")  # of distinct words only
    return words.where("word <> ''").groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both models' scores of every row, learned from those rows where the condition ``held_out`` is false.

    A null text is empty and consists of its end alone.  Equal texts have equal
    scores.  Without training rows every step is a coin toss.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(F.col(text_col)).alias("text"),
        F.expr(held_out).alias("held_out"),
    )
    texts = docs.where("not held_out").select("text")
    tree, guesses = train(texts)
    counts = materialize(word_counts(texts), "word-counts")
    n_texts = texts.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n_words + n_texts
    divisor = log10(tokens + 0.1 * (distinct + (n_texts > 0) + 1))
    common = {r["word"]: r["n"] for r in counts.where(F.col("n") * COMMON > tokens).collect()}  # fewer than COMMON
    logs = {w.encode(): log10(n + 0.1) for w, n in common.items()}
    end = log10(n_texts + 0.1)
    sent = docs.sparkSession.sparkContext.broadcast((tree, guesses, logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, guesses, logs = sent.value
        for part in groups(batches, 1, SCORE_BYTES):
            texts = part.column(1).to_pylist()
            n_tokens, known, base, rare = [], [], [], []
            for text in texts:
                words = text.encode("utf-8", "replace").translate(LOWER).split()  # for bytes, at ASCII blanks only
                values = list(map(logs.get, words))
                n_rare = values.count(None)
                n_tokens.append(len(words) + 1)
                known.append(len(words) - n_rare + (n_texts > 0))
                base.append(sum(filter(None, values)) + end)  # no word has the value zero
                rare.append([w for w, v in zip(words, values, strict=True) if v is None])
            columns = [part.column(0), part.column(2), n_tokens, known, base, text_log10(texts, tree, guesses), rare]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=NAMES)

    scored = materialize(docs.mapInArrow(run, SCORED).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 0.1) - log10(0.1)).alias("gain"))
    unseen = F.size("rare") * F.lit(log10(0.1))  # as if no rare word were known; the join adds what is
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + unseen + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * F.lit(divisor)).alias("base_score"),
        "score",
    )


SCORED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, base double, score double, rare array<string>"
)
NAMES = [x.split()[0] for x in SCORED.split(", ")]
TYPES = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())]


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of the ids is held out of training."""
    docs = read_documents(spark, tables_dir)
    return score_texts(docs.withColumn("_fold", id_remainder(F.col("doc_id"), 10)), "_fold = 0")
