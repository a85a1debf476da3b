"""Jobs over delimited values and comma-separated word documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import text as T
from rowsmith.operators.sequences import longest_distinct_run
from rowsmith.session import materialize
from rowsmith.sources.tables import read_table


def split_by_row_delimiter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delimited value split on its own row's literal delimiter."""
    return T.split_by_row_delimiter(read_table(spark, tables_dir, "delimited_values"), "VALUES", "Delimiter")


def word_inverted_index(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    return T.inverted_index(docs, "id", "words", lookup, "word")


def word_inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence counts and document ids of each lookup word found in the documents."""
    return word_inverted_index(read_table(spark, tables_dir, "word_docs"), read_table(spark, tables_dir, "search_words"))


def word_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct token: documents holding it and its occurrences."""
    return T.token_document_frequency(read_table(spark, tables_dir, "word_docs"), "id", "words")


def word_doc_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each document with its 1-based position."""
    return T.explode_tokens(read_table(spark, tables_dir, "word_docs"), "id", "words")


def anagram_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anagram classes of the distinct non-empty tokens of all documents."""
    docs = read_table(spark, tables_dir, "word_docs")
    words = docs.select(F.explode(T.comma_tokens(F.col("words"))).alias("word")).where(F.col("word") != "")
    return T.anagram_groups(words, "word").select("anagram_key", "words", "n_words")


def longest_distinct_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the longest stretch of its text with no repeated character."""
    return longest_distinct_run(read_table(spark, tables_dir, "word_docs"), "id", "words")


def spelling_suggestions(docs: DataFrame, lookup: DataFrame, times: int = 10) -> DataFrame:
    """Words of the documents and the lookup list that are probably misspelt, each with the common word meant.

    That is the most frequent word one character away, if it occurs at least ``times`` times as often as the word, and
    at least once.
    """
    found = docs.select(F.explode(T.comma_tokens(F.col("words"))).alias("word"), F.lit(1).alias("n"))
    wanted = lookup.select("word", F.lit(0).alias("n"))
    words = found.unionByName(wanted).where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("occurrences"))
    words = materialize(words, "words")
    near = T.near_words(words, "word", "occurrences").where(F.col("near_weight") > 0)
    return words.join(near, "word").where(F.col("near_weight") >= times * F.col("occurrences")).select(
        "word", "occurrences", F.col("near").alias("suggestion"), F.col("near_weight").alias("suggestion_occurrences")
    )


def spelling_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable spelling mistakes in the documents and in the lookup list."""
    return spelling_suggestions(read_table(spark, tables_dir, "word_docs"), read_table(spark, tables_dir, "search_words"))


def document_search_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold lookup words, with the words and a score of how well they match."""
    docs, lookup = read_table(spark, tables_dir, "word_docs"), read_table(spark, tables_dir, "search_words")
    return T.search_scores(docs, "id", "words", lookup, "word")


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# --------------------------------------------------------------------------

SPLIT_BY_ROW_DELIMITER_SQL = """
SELECT "VALUES", Delimiter,
       CASE WHEN "VALUES" IS NOT NULL AND Delimiter IS NOT NULL
            THEN list_filter(string_split("VALUES", Delimiter), lambda x: trim(x) <> '') END AS tokens
FROM delimited_values
"""

_TOKENS_SQL = """
tokens AS (
  SELECT id, unnest(string_split(words, ',')) AS token FROM word_docs WHERE words IS NOT NULL
)
"""

WORD_INVERTED_INDEX_SQL = (
    "WITH "
    + _TOKENS_SQL
    + """,
lookup AS (SELECT DISTINCT word FROM search_words WHERE word IS NOT NULL)
SELECT l.word, count(*) AS count, list_sort(list(t.id)) AS ids
FROM tokens t JOIN lookup l ON t.token = l.word GROUP BY l.word
"""
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    "WITH "
    + _TOKENS_SQL
    + """
SELECT token, count(DISTINCT id) AS docs, count(*) AS occurrences FROM tokens WHERE token <> '' GROUP BY token
"""
)

WORD_DOC_TOKENS_SQL = """
SELECT id, CAST(generate_subscripts(string_split(words, ','), 1) AS INTEGER) AS position,
       unnest(string_split(words, ',')) AS token
FROM word_docs WHERE words IS NOT NULL
"""

ANAGRAM_GROUPS_SQL = (
    "WITH "
    + _TOKENS_SQL
    + """,
w AS (SELECT DISTINCT token AS word FROM tokens WHERE token <> ''),
k AS (SELECT word, array_to_string(list_sort(string_split(word, '')), '') AS anagram_key FROM w)
SELECT anagram_key, list_sort(list(word)) AS words, count(*) AS n_words FROM k GROUP BY anagram_key
"""
)

DOCUMENT_SEARCH_SCORES_SQL = (
    "WITH "
    + _TOKENS_SQL
    + """,
lengths AS (SELECT id, len(string_split(words, ',')) AS len FROM word_docs WHERE words IS NOT NULL),
corpus AS (SELECT count(*) AS docs, avg(len) AS mean FROM lengths),
hits AS (
  SELECT id, token, count(*) AS f FROM tokens WHERE token IN (SELECT word FROM search_words) GROUP BY 1, 2
),
holders AS (SELECT token, count(*) AS n FROM hits GROUP BY 1)
SELECT id, list(token ORDER BY token) AS matched,
       sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len / mean))) AS score
FROM hits JOIN holders USING (token) JOIN lengths USING (id), corpus GROUP BY id
"""
)
