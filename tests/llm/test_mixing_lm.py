"""The mixing language model: its counts and the word model against plain restatements."""

import math
import random
import re
from collections import Counter

import numpy as np

from rowsmith.llm import mixing_lm

WORDS = "the river ran past Old mills and under a stone bridge where WE stood élan 河".split()


def made_up(n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(n)] + ["", None, "\t\n", "x" * 9000]


def test_counts_equal_one_count_after_another(spark, monkeypatch):
    texts = made_up(60, 1)
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    tree, guesses = mixing_lm.train(frame)
    bits = int(guesses.shape[1]).bit_length() - 1
    expected = np.zeros(guesses.shape)
    seen = [Counter() for _ in mixing_lm.ORDERS]
    for text in texts:
        data, starts, ends = mixing_lm.padded([text])
        own = slice(int(starts[0]), int(ends[0]))
        _, nodes, turns, *contexts = tree.steps(data[own], [c[own] for c in mixing_lm.context_hashes(data)])
        for counts, context in zip(seen, contexts, strict=True):
            counts.update(zip(mixing_lm.slots(context, nodes, bits).tolist(), turns.tolist(), strict=True))
    for k, counts in enumerate(seen):
        for slot in {s for s, _ in counts}:
            odds = (counts[slot, 1] + mixing_lm.ADD) / (counts[slot, 0] + mixing_lm.ADD)
            expected[k, slot] = max(-127, min(127, round(math.log(odds) / mixing_lm.STEP)))
    assert np.abs(guesses - expected).max() <= 1 and (guesses != expected).mean() < 1e-4  # but for rounding
    # Counts that a task can't hold are sent on early, and change nothing.
    monkeypatch.setattr(mixing_lm, "SORTED", 500)
    monkeypatch.setattr(mixing_lm, "HELD", 900)
    monkeypatch.setattr(mixing_lm, "COUNT_BYTES", 300)
    assert (mixing_lm.train(frame)[1] == guesses).all()


def test_slots_grow_with_the_corpus():
    bits = [mixing_lm.slot_bits(10**k) for k in range(6, 16)]
    assert bits == sorted(bits) and bits[-1] > bits[5] > bits[2]


def test_probabilities_of_both_turns_add_up_to_one():
    # Over all bytes that can follow, an untrained model's probabilities make one.
    tree = mixing_lm.ByteTree(np.arange(256))
    guesses = np.random.default_rng(1).integers(-127, 128, (len(mixing_lm.ORDERS), 1 << 14)).astype(np.int8)
    data = np.arange(256, dtype=np.uint8)
    counts, nodes, turns, *contexts = tree.steps(data, [np.full(256, 7, np.uint32) for _ in mixing_lm.ORDERS])
    mix = sum(g[mixing_lm.slots(c, nodes, 14)] * 0.1 * w for g, c, w in zip(guesses, contexts, mixing_lm.START, strict=True))
    logs = -np.log1p(np.exp(-(turns * 2.0 - 1) * mix.clip(-15, 15)))
    assert math.isclose(np.exp(np.add.reduceat(logs, np.cumsum(counts) - counts)).sum(), 1, rel_tol=1e-9)


def test_word_model_equals_its_formula(spark):
    rows = list(enumerate(made_up(80, 2)))
    got = mixing_lm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id % 4 = 0").collect()

    def tokens(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]

    counts = Counter(t for i, text in rows if i % 4 for t in tokens(text))
    total = sum(counts.values())
    assert len(got) == len(rows)
    for row in got:
        own = tokens(rows[row.doc_id][1])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)


def test_repeated_text_is_looked_up_once(monkeypatch):
    looked_up = []
    steps = mixing_lm.ByteTree.steps
    monkeypatch.setattr(mixing_lm.ByteTree, "steps", lambda self, data, contexts: looked_up.append(len(data)) or steps(self, data, contexts))
    tree = mixing_lm.ByteTree(np.arange(256))
    data, starts, ends = mixing_lm.padded(["The same notice stands below every page."])
    once = mixing_lm.grams(data, np.arange(starts[0], ends[0]))
    single = dict(mixing_lm.step_tallies(once, tree, 14))
    n_single = sum(looked_up)
    often = dict(mixing_lm.step_tallies(np.tile(once, 500), tree, 14))
    assert sum(looked_up) == 2 * n_single
    for k, counts in single.items():
        assert (often[k] >> mixing_lm.HALF == counts >> mixing_lm.HALF).all()
        assert ((often[k] & mixing_lm.MOST) == 500 * (counts & mixing_lm.MOST)).all()


def test_scores_do_not_depend_on_other_texts(monkeypatch):
    texts = made_up(40, 3)
    tree = mixing_lm.ByteTree(np.arange(256))
    guesses = np.random.default_rng(2).integers(-9, 10, (len(mixing_lm.ORDERS), 1 << 14)).astype(np.int8)
    alone = [mixing_lm.text_log10([text], tree, guesses)[0] for text in texts]
    for side_by_side in (3, 2048):
        monkeypatch.setattr(mixing_lm, "SIDE_BY_SIDE", side_by_side)
        assert mixing_lm.text_log10(texts, tree, guesses).tolist() == alone
