"""Text operators: literal splitting, token explosion, indexes, anagram classes.

All splitting runs in the JVM.  A delimiter given as data is quoted into a
regular expression with ``\\Q...\\E`` (an embedded ``\\E`` is re-opened), so
``.*`` or ``||`` are plain text and nothing in the data can act as a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import materialize


def quote_pattern(delimiter: Column) -> Column:
    """A regular expression matching ``delimiter`` literally.

    The empty delimiter stays the empty pattern, which Spark's ``split`` treats
    as "cut between code points" (a quoted empty pattern would cut inside
    surrogate pairs).
    """
    body = F.replace(delimiter, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.when(delimiter == F.lit(""), F.lit("")).otherwise(F.concat(F.lit("\\Q"), body, F.lit("\\E")))


def split_literal(text: Column, delimiter: Column) -> Column:
    """Cut ``text`` at every occurrence of a literal, per-row ``delimiter``.

    Empty tokens are kept (also trailing ones).  An empty delimiter cuts the
    text into its single characters.  Null text or delimiter gives null.
    """
    return F.split(text, quote_pattern(delimiter), -1)


def split_by_row_delimiter(df: DataFrame, text: str, delimiter: str, out: str = "tokens") -> DataFrame:
    """Add ``out``: ``text`` split on its own row's delimiter, blank tokens dropped.

    Tokens that are empty or only spaces are dropped; the others stay in order
    and untrimmed.  An empty delimiter splits into characters (no empty
    pieces), and a null text or delimiter gives null.
    """
    pieces = split_literal(F.col(text), F.col(delimiter))
    kept = F.filter(pieces, lambda t: F.trim(t) != F.lit(""))
    return df.withColumn(out, kept)


def comma_tokens(text: Column) -> Column:
    """Cut at every comma, keeping empty tokens and blanks; null gives null."""
    return F.split(text, ",", -1)


def explode_tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per comma-separated token: ``key, position (1-based), token``."""
    return df.select(key, F.posexplode(comma_tokens(F.col(text))).alias("_p", "token")).select(
        key, (F.col("_p") + 1).cast("int").alias("position"), "token"
    )


def inverted_index(docs: DataFrame, key: str, text: str, lookup: DataFrame, word: str) -> DataFrame:
    """Per lookup word found among the tokens: occurrence count and sorted ids.

    The lookup is de-duplicated.  Occurrences are first counted per
    (word, document), so the final list per word is built from one entry per
    document rather than one per occurrence, then expanded back so that every
    occurrence repeats its document id.  Spark picks the join strategy from
    the sizes it measures (adaptive execution turns a small lookup into a
    broadcast).
    """
    words = lookup.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    tokens = docs.select(key, F.explode(comma_tokens(F.col(text))).alias("word"))
    hits = tokens.join(words, "word").groupBy("word", key).agg(F.count(F.lit(1)).alias("_n"))
    per_word = hits.groupBy("word").agg(
        F.sum("_n").alias("count"), F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), "_n"))).alias("_ids")
    )
    ids = F.flatten(F.transform("_ids", lambda e: F.array_repeat(e["k"], e["_n"].cast("int"))))
    return per_word.select("word", F.col("count").cast("long"), ids.alias("ids"))


def token_document_frequency(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per distinct non-empty token: documents holding it and total occurrences."""
    tokens = docs.select(key, F.explode(comma_tokens(F.col(text))).alias("token")).where(F.col("token") != "")
    per_doc = tokens.groupBy("token", key).agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("token").agg(F.count(key).alias("docs"), F.sum("_n").alias("occurrences"))


def sorted_code_points(word: Column) -> Column:
    """The characters of ``word`` sorted by code point and joined."""
    return F.array_join(F.array_sort(F.split(word, "", -1)), "")


def anagram_groups(words: DataFrame, word: str) -> DataFrame:
    """Group distinct words by their sorted characters.

    Returns ``anagram_key, words (sorted), n_words``.  Nothing is normalised:
    case, accents and blanks all matter.
    """
    keyed = words.select(F.col(word).alias("w")).distinct().withColumn("anagram_key", sorted_code_points(F.col("w")))
    return keyed.groupBy("anagram_key").agg(
        F.array_sort(F.collect_list("w")).alias("words"), F.count(F.lit(1)).alias("n_words")
    )


def near_words(words: DataFrame, word: str, weight: str) -> DataFrame:
    """Per word, the heaviest other word that one inserted, deleted or replaced character away; ties go to the smaller.

    ``words`` has distinct, non-empty words.  Returns ``word, near, near_weight`` for the words whose heaviest near
    word is heavier than they are.

    Each word is filed under what is left of it without each one of its characters.  A word and what remains of a
    longer one meet there, and so do words that differ in one place, which is part of their key.  Only the heaviest
    word of each key goes back to the others, so a key's words are never paired with one another.
    """
    w = F.col("word")
    entry = F.struct((-F.col("weight")).alias("light"), w.alias("near"))  # the least entry is the heaviest word

    def rest(place: Column) -> Column:
        return F.concat(F.substring(w, F.lit(1), place - 1), F.substring(w, place + 1, F.length(w)))

    def filed(role: str, place: Column, text: Column) -> Column:
        key = F.md5(F.concat_ws(":", place.cast("string"), text))  # long words would else fill memory with their keys
        return F.struct(F.lit(role).alias("role"), key.alias("key"))

    places = F.sequence(F.lit(1), F.length(w))
    keys = F.concat(
        F.array(filed("whole", F.lit(0), w)),
        F.array_distinct(F.transform(places, lambda k: filed("shortened", F.lit(0), rest(k)))),
        F.transform(places, lambda k: filed("replaced", k, rest(k))),
    )
    listed = words.select(F.col(word).alias("word"), F.col(weight).alias("weight"))
    files = listed.select("word", "weight", F.inline(keys))
    heaviest = files.groupBy("key").agg(
        *[F.min(F.when(F.col("role") == role, entry)).alias(role) for role in ("whole", "shortened", "replaced")]
    )
    partner = (
        F.when(F.col("role") == "whole", F.col("shortened"))
        .when(F.col("role") == "shortened", F.col("whole"))
        .otherwise(F.col("replaced"))
    )
    met = files.join(heaviest, "key").select("word", "weight", partner.alias("_near"))
    # The heaviest word of a key meets itself there; what it could suggest isn't heavier.
    heavier = met.where(-F.col("_near.light") > F.col("weight")).groupBy("word").agg(F.min("_near").alias("_near"))
    return heavier.select("word", "_near.near", (-F.col("_near.light")).alias("near_weight"))


def search_scores(
    docs: DataFrame, key: str, text: str, lookup: DataFrame, word: str, saturation: float = 1.2, by_length: float = 0.75
) -> DataFrame:
    """Score every document holding at least one lookup word by BM25.

    Returns ``key, matched, score``, where ``matched`` lists the lookup words found, in order.  A word counts more the
    fewer documents hold it, less with each repetition, and less in a document longer than the mean.  ``key`` must be
    unique; null texts are no documents, and a lookup word listed twice counts once.

    Only occurrences of lookup words leave the scan, already counted per document.  A document's parts are added up in
    the order of its words, so its score doesn't depend on how the rows were spread.
    """
    words = lookup.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    held = docs.where(F.col(text).isNotNull()).select(key, comma_tokens(F.col(text)).alias("_tokens"))
    n_docs, mean = held.agg(F.count(F.lit(1)), F.avg(F.size("_tokens"))).first()
    tokens = held.select(key, F.size("_tokens").alias("_len"), F.explode("_tokens").alias("word"))
    hits = tokens.join(words, "word").groupBy(key, "_len", "word").agg(F.count(F.lit(1)).alias("_f"))
    hits = materialize(hits, "search-hits")
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.log1p((F.lit(n_docs) - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    length = F.lit(1 - by_length) + F.lit(by_length) * F.col("_len") / F.lit(mean or 1.0)
    part = rarity * F.col("_f") * (saturation + 1) / (F.col("_f") + F.lit(saturation) * length)
    found = hits.join(holders, "word").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("word", part.alias("part")))).alias("_found")
    )
    total = F.aggregate("_found.part", F.lit(0.0), lambda total, x: total + x)
    return found.select(key, F.col("_found.word").alias("matched"), total.alias("score"))
