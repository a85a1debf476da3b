"""Fill-in-the-middle examples of made-up texts."""

import hashlib
import random

import pytest

from rowsmith.llm import fill_in_middle as fim

LETTERS = "ab<PSM> é\U0001f642漢\n"


@pytest.mark.parametrize("form", [fim.PSM, fim.SPM])
def test_rotations_order_the_parts_and_restore_the_text(form):
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 14)))
        if any(mark in text for mark in ("<P>", "<S>", "<M>")):
            continue
        a, b = sorted(rng.randint(0, len(text)) for _ in range(2))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        expected = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == fim.PSM else f"<S>{suffix}<P>{prefix}<M>{middle}"
        moved = fim.move_middle(text, a, b, form)
        assert moved == expected
        assert fim.move_back(moved, form) == text


def test_examples_of_a_table(spark):
    long_text = "a long text, für sure. " * 100_000
    rows = [(k, f"text number {k} 漢", "x") for k in range(400)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "holds <S> itself", "x"), (None, "no id", "x"), (0, "text number 0 漢", "x")]
    rows.append((503, long_text, "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    got = fim.fill_in_middle(docs).withColumn("restored", fim.restored_text("output", "form")).collect()
    assert sorted((r.restored for r in got)) == sorted(t or "" for _, t, _ in rows)
    for r in got:
        words = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(words[k : k + 8], 16) for k in range(0, 32, 8))
        plain = not r.restored or "<S>" in r.restored or h3 % 100 >= 90
        assert r.n == len(r.restored)
        assert r.form == ("plain" if plain else "spm" if h4 % 100 < 20 else "psm")
        first, second = sorted((h1 % (r.n + 1), h2 % (r.n + 1)))
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (first, second - first))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
