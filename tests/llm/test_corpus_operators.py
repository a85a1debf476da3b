"""The corpus operators on small made-up documents, against brute force, the tokenizers library or held-out labels."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsmith.llm import fingerprints, jaccard, language, licenses, mixing_lm, packing, pair_bpe, quality, sharding
from rowsmith.llm import token_files
from rowsmith.llm.components import components
from rowsmith.llm.word_tokens import ChunkTokenizer

COLUMNS = "doc_id bigint, text string, lang string, class string, size string"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, n, words="river stone under the old bridge ran clear and cold while people watched from both sides"):
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) for _ in range(n))


BASE = prose(1, 200)
# Made-up documents: nulls, an empty and a blank text, copies, near copies, a repeated row, odd characters and a
# long text.  The last two columns have names that operators use themselves.
ROWS = [
    (1, BASE, "en"), (2, BASE, "en"), (3, BASE.replace("river", "River", 3) + " end", "en"), (4, prose(2, 60), None),
    (4, prose(2, 60), None), (5, None, "en"), (6, "", "en"), (7, " \n\t ", None), (8, "one two", "en"),
    (9, "Ünïcode 漢字 🙂 don't <|endoftext|> 123abc\x1cz aaaaaaaa", "de"), (None, prose(3, 80), None),
    (10, prose(4, 9000), "en"), (11, "one Two", None), (12, "a\x85b c\xa0d  \n\n e", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], COLUMNS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def in_order(df):
    return sorted(df.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))


@pytest.mark.parametrize("seed", range(20))
def test_minimax_cuts_equal_brute_force(seed):
    rng = random.Random(seed)
    sizes = np.array([rng.choice([1, 2, 3, 5, 40]) for _ in range(rng.randint(1, 12))])
    shards = rng.randint(1, 5)

    def best(rest, left):
        if left == 1:
            return sum(rest)
        return min(max(sum(rest[:k]), best(rest[k:], left - 1)) for k in range(len(rest) + 1))

    cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
    assert len(cuts) == shards + 1 and cuts == sorted(cuts)
    assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) == best(sizes.tolist(), shards)


def test_sharding(docs, none):
    got = sharding.assign_shards(docs, shards=3).collect()
    assert len(got) == len(ROWS) and sharding.assign_shards(none).count() == 0
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    raw = {i: (t or "").encode() for i, t, _ in ROWS}
    assert all(r.size == len(raw[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(raw[r.doc_id]) for r in got)
    assert len({r.shard for r in got if r.doc_id in (1, 2)}) == 1


def test_license_rules_and_overlaps(spark):
    # Made-up texts that name licences.
    texts = {
        1: "MIT License",
        2: "Under the GNU Lesser General Public License v2.1, not the GPL v3.",
        3: "the apache license, mit license mit-license",
        4: "SPDX-License-Identifier: Apache-2.0",
        5: "licensed under CC BY-NC-SA 4.0 " * 3,
        6: "submit licenses; generally public",
        7: None,
    }
    got = {r.doc_id: r for r in licenses.detect_licenses(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert (got[1].labels, got[1].n_base, got[1].first_word, got[1].last_word) == (["mit"], 1, 0, 0)
    assert got[2].labels == ["gpl", "gpl-3.0", "lgpl-2.1"] and got[2].base_labels == ["gpl"]
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].last_word) == (7, 3, 1, 5)
    assert got[4].labels == ["apache-2.0"] and got[4].score == 1.0 and got[4].n_base == 0
    assert got[5].labels == ["cc-by-nc-sa"]
    assert got[6].labels == [] and got[6].score == 0.0 and got[6].first_word is None
    assert (got[7].n_words, got[7].labels) == (0, [])


def spellings(parsed):
    """All texts that a parsed pattern matches, with only some characters of each class."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                new = [chr(value)]
            case "IN":
                new = [chr(v) if str(k) == "LITERAL" else chr(v[0]) if str(k) == "RANGE" else "w" for k, v in value]
            case "SUBPATTERN":
                new = spellings(value[3])
            case "BRANCH":
                new = [x for branch in value[1] for x in spellings(branch)]
            case "MAX_REPEAT":
                new = [""] * (value[0] == 0) + spellings(value[2])
        found = [a + b for a in found for b in new]
    return found


def test_license_filters_drop_no_match():
    for _, _, keyword, pattern in licenses.load_rules():
        for text in spellings(re._parser.parse(pattern)):
            assert keyword in f" {text} " and any(stem in f" {text} " for stem in licenses.STEMS), (keyword, text)


def labels_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.labels for r in licenses.detect_licenses(df).orderBy("doc_id").collect()]


def test_license_names_across_punctuation_and_in_several_spellings(spark):
    # Made-up texts that name licences.
    assert labels_of(spark, [
        "(CC) BY-SA 4.0", "placed in the public\ndomain", "libpng, under the PNG Reference Library License",
        "OpenRAIL is one, the Open RAIL M license another",
    ]) == [["cc-by-sa"], ["public-domain"], ["libpng"], ["openrail"]]


# Made-up texts for each family of signatures, with the labels expected.
FAMILIES = {
    "notices": {
        "Licensed under Apache 2.0": ["apache-2.0"], "released under the MIT.": ["mit"], "Available under BSD.": ["bsd"],
        "The Apache 2.4 web server runs under Linux": [], "der Text mit Bild, released under pressure": [],
    },
    "short names": {
        "MPL 2.0": ["mpl-2.0"], "EPL-2.0": ["epl-2.0"], "EUPL v1.2": ["eupl-1.2"], "GFDL 1.3": ["gfdl-1.3"], "CDDL-1.0": ["cddl-1.0"],
        "a simple 2.0 example": [], "people 1.0": [],
    },
    "manifest fields": {
        "license: MIT": ["mit"], '"license": "ISC"': ["isc"], "license = 'BSD-3-Clause'": ["bsd-3-clause"], "License-Expression: Apache-2.0": ["apache-2.0"],
        "license: see file": [], "driving licence missing": [],
    },
    "addresses": {
        "https://opensource.org/license/mit": ["mit"], "https://www.eclipse.org/legal/epl-v10.html": ["epl-1.0"],
        "https://opensource.org/about": [], "https://www.eclipse.org/downloads": [],
    },
    "sentences": {
        "The origin of this software must not be misrepresented;": ["zlib"],
        "Redistributions of source code must retain the above copyright\n * notice, this list of conditions and the following disclaimer.": ["bsd"],
        "The origin of this river is unknown": [], "the above copyright notice": [],
    },
    "reserved rights": {
        "All rights reserved.": ["all-rights-reserved"], "Alle Rechte vorbehalten": ["all-rights-reserved"],
        "Proprietary and confidential.": ["proprietary"], "all seats reserved": [], "a proprietary format": [],
    },
}


@pytest.mark.parametrize("family", FAMILIES)
def test_license_families(spark, family):
    assert dict(zip(FAMILIES[family], labels_of(spark, FAMILIES[family]))) == FAMILIES[family]


def test_license_words_equal_brute_force(docs, none):
    for r in licenses.detect_licenses(docs).collect():
        text = dict((i, t) for i, t, _ in ROWS)[r.doc_id] or ""
        assert r.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
    assert licenses.detect_licenses(none).count() == 0


def test_language_of_held_out_texts(spark, docs, none):
    # Made-up texts from the common words of two languages.
    words = {"en": "the and with this that from which there have been over", "de": "der und mit dies das von welche dort haben über"}
    rows = [(i, prose(i, 12, words[lang]), lang) for i in range(60) for lang in words]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    prototypes = language.train_prototypes(df.where("doc_id < 30"))
    got = language.predict_language(df.where("doc_id >= 30").withColumnRenamed("doc_id", "i"), prototypes, "i")
    assert got.where("lang_pred = 'en'").count() == 30 == got.where("lang_pred = 'de'").count()
    odd = {r.doc_id: r.lang_pred for r in language.predict_language(docs, prototypes).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" != odd[1]
    assert language.train_prototypes(none) == {}
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}


def test_only_learned_languages_are_kept(spark):
    # Made-up texts from common words: two languages are learned, a third isn't, and one text has random letters.
    words = {
        "en": "the and with this that from which there have been over", "de": "der und mit dies das von welche dort haben über",
        "fi": "ja on ei että se oli hän mutta kuin niin myös sitten vain kun joka ovat",
    }
    rows = [(i, prose(i, 80, words[lang]), lang) for i in range(40) for lang in ("en", "de")]
    rng = random.Random(8)
    other = [
        *((1, prose(i, 12, words[lang])) for i in range(100, 140) for lang in ("en", "de")),
        *((2, prose(i, 80, words["fi"])) for i in range(40)),
        *((3, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(500))) for _ in range(40)),
        (4, None), (4, "12 + 34"),
    ]
    learned = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    prototypes = language.train_prototypes(learned)
    spreads = language.learn_spreads(learned, prototypes)
    df = spark.createDataFrame(other, "kind int, text string")
    kept = [r.kind for r in language.keep_known_languages(df, prototypes, spreads).collect()]
    assert kept == [1] * 80


def test_winnowing_equals_brute_force(docs, none):
    got = {r.doc_id: r.marks for r in fingerprints.fingerprints(docs).collect()}
    assert [m.hash for m in got[1]] == [m.hash for m in got[2]] and got[5] == got[6] == got[7] == []
    assert len(got[8]) == 1 and fingerprints.fingerprints(none).count() == 0
    units = re.findall(r"[^ \t\n\x0B\f\r]{1,8}", ROWS[11][1])
    places = [m.place for m in got[10]]
    # every window of four runs holds a mark, and each mark is the rightmost smallest of some window
    assert max(b - a for a, b in zip(places, places[1:])) <= 4 and places[-1] >= len(units) - 7
    shared = {m.hash for m in got[1]} & {m.hash for m in got[3]}
    assert len(shared) > 0.8 * len({m.hash for m in got[1]})


def test_passages_in_long_stretches_share_marks_at_any_offset(spark):
    # Made-up text without blanks: one passage after beginnings of different lengths.
    rng = random.Random(4)
    signs = [chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(80)]
    rows = [(k, "".join(signs[60 : 60 + k] + signs[:40])) for k in range(9)] + [(9, "short words and extraordinary")]
    got = {r.doc_id: {m.hash for m in r.marks} for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(len(got[0] & got[k]) >= 8 for k in range(9))
    units = [m[1] for m in re.finditer(fingerprints.UNIT, rows[9][1])]
    assert units == ["short", "words", "and", "extraord", "xtraordi", "traordin", "raordina", "aordinar", "ordinary"]


def test_edited_copies_follow_the_next_document(spark, docs, none):
    assert fingerprints.edited_likeness(none).count() == 0
    rows = [(i * i, f"{i} " + prose(i, 5 + i)) for i in range(40)]
    got = in_order(fingerprints.edited_likeness(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for k, r in enumerate(got):
        text, after = rows[k][1], rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert fingerprints.edited_likeness(docs).count() == len(ROWS)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_ids_equal_the_library(path):
    from rowsmith.llm.word_tokens import ChunkTokenizer

    library = Tokenizer.from_file(path)
    own, end = (pair_bpe.PairIndexEncoder(path), []) if path == BYTE_BPE else (ChunkTokenizer(path, 1), [1])
    texts = [t for _, t, _ in ROWS]
    for _ in range(2):  # the second time from known chunks
        ids, lengths = own.encode(texts)
        for text, got in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
            expect = library.encode(text or "", add_special_tokens=False).ids
            assert got.tolist() == expect + end
            if path == BYTE_BPE:
                assert own.decode(got) == library.decode(expect, skip_special_tokens=False) == (text or "")


def test_pair_bpe_job(docs, none):
    got = pair_bpe.encode_and_decode(docs, BYTE_BPE).collect()
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t, _ in ROWS)
    assert pair_bpe.round_trip_digests(none, BYTE_BPE).count() == 0


def test_quality_counts_and_bands(spark, docs, none):
    # Made-up encoded data, a repetitive text and a plain one.
    noise = " ".join(base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode() for i in range(200))
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    plain = " ".join(rng.choice(words) for _ in range(500))
    lines = "\n".join(["the same line again"] * 3 + ["# other $"])
    df = spark.createDataFrame([(1, plain), (2, "spam " * 400), (3, noise), (4, lines)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in quality.quality_verdicts(df).collect()}
    assert got[1].kept and not got[2].kept and got[2].base_failed and not got[3].kept and not got[3].base_failed
    assert (got[4].n_dup_lines, got[4].n_symbols, got[4].n_words, got[4].n_repeat_words) == (2, 2, 15, 12)
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1]
    assert quality.quality_verdicts(docs).count() == len(ROWS) and quality.keep_good(none).count() == 0


def test_quality_judges_the_last_chunk():
    # Made-up prose, followed by made-up encoded data in a chunk that isn't full.
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    plain = " ".join(rng.choice(words) for _ in range(3000))
    noise = " ".join(base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode() for i in range(200))
    packer = quality.zstandard.ZstdCompressor(level=quality.LEVEL)
    kept = quality.KEPT
    assert quality.judge(plain[:8100], packer)[kept] and quality.judge(plain[:4100], packer)[kept]
    ratio, bad, passes = quality.compression((plain[:4096] + noise[:3900]).encode(), packer)
    assert quality.in_band(7996, ratio) and bad == 3900 / 7996 and not passes


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for n in range(40):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
        windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_lm_prefers_the_kind_of_text_it_has_learned(spark, docs, none):
    rows = [(i, prose(i, 60)) for i in range(80)] + [(100, prose(7, 60)), (101, "zq xv kj wq zx " * 12), (102, prose(7, 60))]
    got = {r.doc_id: r for r in mixing_lm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id >= 100").collect()}
    assert got[100].score == got[102].score > got[101].score / 3 > got[101].score
    assert (got[100].n_known, got[101].n_known, got[100].train_tokens) == (61, 1, 80 * 61)
    assert mixing_lm.score_texts(docs, "doc_id = 1").count() == len(ROWS)
    assert mixing_lm.score_texts(none, "false").count() == 0
    assert {r.n_known for r in mixing_lm.score_texts(docs, "true").collect()} == {0}


def test_lm_weights_adapt_within_short_texts(spark, monkeypatch):
    # The text is one of those learned, so trusting the predictors more makes it likelier.
    text = [prose(99, 40)]
    tree, guesses = mixing_lm.train(spark.createDataFrame([(text[0],)] * 20, "text string"))
    adapted = mixing_lm.text_log10(text, tree, guesses)
    monkeypatch.setattr(mixing_lm, "RATE", 0)
    assert adapted[0] > mixing_lm.text_log10(text, tree, guesses)[0]


@pytest.mark.parametrize("tile", [jaccard.TILE_SHINGLES, 300])  # the lesser one cuts groups into bands and blocks
def test_near_duplicates_equal_brute_force(spark, docs, none, tile, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    rng = random.Random(8)
    rows = [(i, t) for i, (_, t, _) in enumerate(ROWS)]
    for k in range(60):  # made-up copies with more and more words replaced
        words = prose(k // 12, 90).split()
        for _ in range(k % 12):
            words[rng.randrange(90)] = f"w{rng.random()}"
        rows.append((100 + k, " ".join(words)))
    sets, roots = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {i: low if r == high else r for i, r in roots.items()}
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), roots[i]) for i in sets}
    assert jaccard.near_duplicates(none).count() == 0
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in in_order(kept)] == [None, 1, 4, 5, 6, 7, 8, 9, 10, 12]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(50)] + [(90, 80), (70, 80), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(51)} | {70: 70, 80: 70, 90: 70}


def test_token_files_round_trip(docs, none):
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 2**20, 5001), rng.integers(0, 9, 7), np.zeros(0, int)):
        ids = ids.astype(np.uint32)
        assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()
    library, start = Tokenizer.from_file(WORD_BPE), 0
    got = sorted(token_files.read_token_files(token_files.write_token_files(docs, WORD_BPE)).collect(), key=lambda r: r.start)
    texts = {i: t or "" for i, t, _ in ROWS}
    assert len(got) == len(ROWS) and [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _, _ in ROWS)
    for r in got:
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(none, WORD_BPE)).count() == 0


def test_token_ids_equal_the_library(spark):
    rng = random.Random(4)
    odd = ["\x1c", "\x1f", "\U000f0000", "\U000f0003", " ", "\n", "\xa0", "\x85", "a", "Don't", "é", "e\u0301", "漢", ".", "\U0001f642"]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 20))) for _ in range(4000)]
    library = Tokenizer.from_file(WORD_BPE)
    ids, sizes = ChunkTokenizer(WORD_BPE, 1).encode(texts)
    expected = [[*e.ids, 1] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, expected))
    assert ids.tolist() == [i for text in expected for i in text]


def test_packed_pieces_hold_their_ids(docs):
    library, texts = Tokenizer.from_file(WORD_BPE), {i: t or "" for i, t, _ in ROWS}
    for r in packing.pack_documents(docs, WORD_BPE, capacity=256).collect():
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert r.start == 256 * r.piece and r.length == min(256, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_unlabelled_texts_all_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    prototypes = language.train_prototypes(unlabelled)
    kept = language.keep_known_languages(unlabelled, prototypes, language.learn_spreads(unlabelled, prototypes))
    assert kept.count() == len(ROWS)


def test_packing(docs, none):
    got = packing.pack_documents(docs, WORD_BPE, capacity=256).collect()
    end = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256 and sum(r.piece == 0 for r in got) == len(ROWS)
    assert packing.pack_documents(none, WORD_BPE).count() == 0


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = random.Random(2)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20000)]
    plan = packing.plan_packing({n: lengths.count(n) for n in set(lengths)})
    assert plan.sequences <= 1.01 * sum(lengths) / 4096 + 1
