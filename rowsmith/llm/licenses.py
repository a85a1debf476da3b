"""Licence detection by ordered signature rules.

``license_rules.txt`` lists the hand-written signatures; every licence label
also gives one for its machine-readable tag.  Texts are normalised to lower-case
words.  A text whose words hold none of a few stems is done after one quick
test.  For the others only those rules are tried whose keyword occurs.  Where
several rules match at one word the first in order wins, and a match that lies
within another of the same or a higher priority is dropped: a lesser general
public licence isn't also reported as a general public licence.

All of it is SQL expressions over one row: nothing is shuffled or collected.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.corpus import read_documents, text_or_empty

# Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Every signature holds one of these, as words with one blank between them.
STEMS = (
    "licen", "gpl", "creative", "cc0", "cc by", "bsd", "public domain", "mozilla org", "permission", "redistribution",
    "endorse", "openrail", "open rail", "as is", "used for good", "proprietary", "attribution", "mulan", "apache",
    "ed under ", "available under ", "software", "opensource org", "gnu org", "eclipse org", "sil org", "x consortium",
    "do what the", "altered source", "neighboring rights", "redistribute the material", "retain this notice",
    "openssl project", "gemma terms", "unauthorized copying", "rights reserved", "alle rechte", "tous droits",
    "derechos reservados", " mpl", " epl", " edl", " cpl", " eupl", " cddl", " busl", " sspl", " elv2", " wtfpl", " gfdl",
    " odbl", " odc by", " cdla", " afl", " osl", " upl", " ms pl", " ms rl", " ofl", " apsl", " lppl", " cecill", " ecl",
    " qpl", " blueoak",
)
# What stands for a phrase in the rules: the words of a grant, and the name of a manifest's field.
SHORTHANDS = {
    "<under>": "(licensed|released|distributed|available|published) under (the )?(terms of the )?",
    "<field>": "licen[cs]e( expression| id| name| type)? ",
}
# All ASCII characters but letters and digits, one by one: the regex engine looks those up, but walks through ranges.
GAP = "".join(f"\\x{i:02X}" for i in range(128) if not chr(i).isalnum())
WORD = f"[^{GAP}]+"
CONFIDENCE = (1.0, 0.95, 0.8, 0.6)  # by tier


def load_rules() -> list[tuple[int, str, str, str]]:
    """(tier, label, keyword, pattern), highest priority first."""
    text = resources.files("rowsmith.llm").joinpath("license_rules.txt").read_text(encoding="utf-8")
    for short, phrase in SHORTHANDS.items():
        text = text.replace(short, phrase)
    written = [
        (int(tier), label, keyword, pattern)
        for tier, label, keyword, pattern in (
            re.split(r" \| ", line, maxsplit=3) for line in text.splitlines() if line and line[0] != "#"
        )
    ]
    labels = sorted({label for _, label, _, _ in written}, key=lambda x: (-len(x), x))
    tags = [
        (0, x, "spdx license", f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', x)}( [1-4] [05])?( only| or later)?")
        for x in labels
    ]
    return tags + written


def normalised(text: Column) -> Column:
    """Lower-case words with one blank between them, and one at either end.  Only A-Z change case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, f"[{GAP}]+", " ")), F.lit(" "))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rules_sql() -> str:
    """The rules as an array literal."""
    rows = (
        f"named_struct('tier', {tier}, 'label', {_quoted(label)}, 'keyword', {_quoted(keyword)}, "
        f"'pattern', {_quoted(pattern)})"
        for tier, label, keyword, pattern in load_rules()
    )
    return f"array({', '.join(rows)})"


# One pass over the words finds the text before each match (group 1) and the match (group 2).  The match itself
# is only looked at, not consumed, so that later matches may begin inside it.  \G ends the search at the last match.
SCAN = "concat('(?s)\\\\G(.*?) (?=((?:', array_join(transform(gated, r -> r.pattern), '|'), ')) )')"
# The state: the place reached, the furthest end of a match in each tier or a higher one, the labels found.
START = (
    "named_struct('at', 0L, 'e0', 0L, 'e1', 0L, 'e2', 0L, 'e3', 0L, 'labels', cast(array() as array<string>), 'best', 9)"
)
STEP = """
(s, m) -> transform(array(named_struct(
    'from', s.at + length(m.before) + 1,
    'to', s.at + length(m.before) + 1 + length(m.hit),
    'rule', get(filter(gated, r -> contains(concat(' ', m.hit, ' '), r.keyword)
                                   and regexp_like(m.hit, concat('^(?:', r.pattern, ')$'))), 0))),
  d -> named_struct(
    'at', d.from,
    'e0', if(d.rule.tier <= 0, greatest(s.e0, d.to), s.e0),
    'e1', if(d.rule.tier <= 1, greatest(s.e1, d.to), s.e1),
    'e2', if(d.rule.tier <= 2, greatest(s.e2, d.to), s.e2),
    'e3', if(d.rule is null, s.e3, greatest(s.e3, d.to)),
    'labels', if(d.rule is null or d.to <= element_at(array(s.e0, s.e1, s.e2, s.e3), d.rule.tier + 1), s.labels,
                 array_union(s.labels, array(d.rule.label))),
    'best', if(d.rule is null or d.to <= element_at(array(s.e0, s.e1, s.e2, s.e3), d.rule.tier + 1), s.best,
               least(s.best, d.rule.tier))))[0]
"""


def detect_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: word count, places of the counted phrases, labels and a confidence.

    A null text counts as empty: no words, no labels, confidence 0.  Repeated
    rows and null ids are kept, and other columns are ignored.
    """
    text = text_or_empty(F.col(text_col))
    likely = F.lit(False)
    for stem in STEMS:
        likely = likely | F.contains("all_words", F.lit(stem))
    phrase = "(?:" + "|".join(PHRASES) + ")"
    found = (
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
            normalised(text).alias("all_words"),
        )
        .withColumn("words", F.when(likely, F.col("all_words")))
        .withColumn("gated", F.expr(f"if(words is null, null, filter({_rules_sql()}, r -> contains(words, r.keyword)))"))
        .withColumn("scan", F.expr(f"if(size(gated) > 0, {SCAN}, null)"))
        .withColumn(
            "matches",
            F.expr(
                "if(scan is null, null, zip_with(regexp_extract_all(words, scan, 1), "
                "regexp_extract_all(words, scan, 2), (b, h) -> named_struct('before', b, 'hit', h)))"
            ),
        )
        .withColumn("found", F.expr(f"if(size(matches) > 0, aggregate(matches, {START}, {STEP}), null)"))
        # split just before every phrase; the mark in front keeps a phrase at the very start apart from what precedes it
        .withColumn("parts", F.expr(f"if(words is null, null, split(concat('.', words), '(?= {phrase} )'))"))
    )
    n_base = F.coalesce(F.size("parts") - 1, F.lit(0))
    has = n_base > 0
    last_part = F.element_at("parts", -1)
    base = F.array_compact(
        F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()])
    )
    base = F.when(has, base).otherwise(F.array().cast("array<string>"))
    extra = F.coalesce(F.col("found.labels"), F.array().cast("array<string>"))
    confidence = F.element_at(F.array(*[F.lit(c) for c in CONFIDENCE]), F.col("found.best") + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_base.cast("long").alias("n_base"),
        F.when(has, F.regexp_count(F.element_at("parts", 1), F.lit(WORD))).cast("long").alias("first_word"),
        F.when(has, F.col("n_words") - F.regexp_count(last_part, F.lit(WORD))).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, extra)).alias("labels"),
        F.when(F.col("found.best") < 9, confidence).when(has, F.lit(CONFIDENCE[-1])).otherwise(0.0).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, with labels as comma-joined text."""
    found = detect_licenses(read_documents(spark, tables_dir))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)
