"""Jobs over smaller record tables: person fragments, account flags, cities,
viewer ratings and captured packets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.scoring import priority_rank
from rowsmith.operators.groups import add_group_aggregates
from rowsmith.operators.joins import join_null_safe
from rowsmith.operators.reshape import (
    flatten_struct_array,
    group_first_non_null,
    merge_partial_rows,
    pivot_first,
    top1_by,
)
from rowsmith.operators.running import add_running
from rowsmith.operators.sequences import top_k_sum
from rowsmith.operators.tables import spread
from rowsmith.session import materialize
from rowsmith.sources.tables import read_table

# Account flag values in order of preference; anything else ranks after them.
FLAG_PREFERENCE = ["VPV", "MV1", "MV2"]


# -- person fragments -------------------------------------------------------


def merge_partial_profiles(fragments: DataFrame) -> DataFrame:
    """One row per (id, name) with the id's earliest known age and city."""
    return merge_partial_rows(fragments, ["id"], ["age", "city"], "seq", ["id", "name"])


def merge_partial_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse complementary person fragments into one row per id and name."""
    return merge_partial_profiles(read_table(spark, tables_dir, "profile_fragments")).select(
        "id", "name", "age", "city"
    )


def profile_fill_all_fragments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fragment with its person's first non-null age and city."""
    fragments = read_table(spark, tables_dir, "profile_fragments")
    return group_first_non_null(fragments, ["id"], ["age", "city"], "seq").select("id", "name", "age", "city", "seq")


# -- account flags ----------------------------------------------------------


def flag_priority_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flag row with its place in the preference list (4 for others)."""
    flags = read_table(spark, tables_dir, "account_flags")
    return flags.withColumn("priority", priority_rank("values", FLAG_PREFERENCE))


def pick_flag_by_priority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's most preferred flag; ties to the smallest value, null last."""
    flags = read_table(spark, tables_dir, "account_flags").withColumn(
        "rnk", priority_rank("values", FLAG_PREFERENCE)
    )
    order = [F.col("rnk"), F.col("values").isNull(), F.col("values")]
    return top1_by(flags, ["id"], order, ["values", "rnk"])


# -- cities -----------------------------------------------------------------


def most_populous_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's most populous city; null population last, ties by name."""
    cities = read_table(spark, tables_dir, "cities")
    order = [F.col("population").isNull(), -F.col("population"), F.col("city")]
    return top1_by(cities, ["country"], order, ["city", "population"])


def top_three_city_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, its three largest populations (descending) and their sum."""
    best = top_k_sum(read_table(spark, tables_dir, "cities"), ["country"], "population", 3)
    return best.select("country", F.col("top_values").alias("top3"), F.col("top_sum").alias("top3_sum"))


def upper_case_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city row with an upper-cased copy of its name."""
    return read_table(spark, tables_dir, "cities").withColumn("upper_city", F.upper("city"))


# -- viewer ratings ---------------------------------------------------------


def flatten_viewer_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rating record with its position in the viewer's list."""
    return flatten_struct_array(read_table(spark, tables_dir, "viewer_ratings"), ["name"], "movieRatings")


def title_rating_stats(flat: DataFrame) -> DataFrame:
    """Per title: ratings, distinct viewers, average, lowest and highest rating.

    Two aggregations -- per (title, viewer), then per title -- replace a
    distinct count, so a hot title combines partially in both shuffles.
    """
    titled = flat.where(F.col("movieName").isNotNull())
    per_viewer = titled.groupBy("movieName", "name").agg(
        F.count("rating").alias("_n"),
        F.sum("rating").alias("_s"),
        F.min("rating").alias("_lo"),
        F.max("rating").alias("_hi"),
    )
    stats = per_viewer.groupBy("movieName").agg(
        F.sum("_n").alias("ratings"),
        F.count("name").alias("viewers"),
        F.sum("_s").alias("_s"),
        F.min("_lo").alias("min_rating"),
        F.max("_hi").alias("max_rating"),
    )
    return stats.select(
        "movieName",
        F.col("ratings").cast("long"),
        "viewers",
        F.when(F.col("ratings") > 0, F.col("_s") / F.col("ratings")).alias("avg_rating"),
        "min_rating",
        "max_rating",
    )


def viewer_title_pivot(ratings: DataFrame) -> DataFrame:
    """One row per viewer handle with a map from every title that it rated to the rating.

    A title rated more than once counts with its smallest position in a list, and the
    lowest rating on a tie between repeated handle rows.  Handles without a
    rated title have an empty map.
    """
    flat = flatten_struct_array(ratings, ["name"], "movieRatings").where(F.col("movieName").isNotNull())
    first = flat.groupBy("name", "movieName").agg(F.min(F.struct("position", "rating")).alias("_first"))
    entry = F.struct("movieName", F.col("_first.rating").alias("rating"))
    wide = first.groupBy("name").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("ratings"))
    names = ratings.select("name").distinct()
    none = F.create_map().cast("map<string,double>")
    return join_null_safe(names, wide, ["name"], "left").select("name", F.coalesce("ratings", none).alias("ratings"))


def viewer_title_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewer's ratings by title."""
    return viewer_title_pivot(read_table(spark, tables_dir, "viewer_ratings"))


def viewer_ratings_wide(ratings: DataFrame, titles: Sequence[str]) -> DataFrame:
    """One row per viewer handle and one column per title, with the viewer's rating of it or null.

    A title rated more than once counts with its smallest position in a list, and the lowest rating on a tie between
    repeated handle rows.  A column has its title's name.
    """
    rated = flatten_struct_array(spread(ratings, 16), ["name"], "movieRatings").where(F.col("movieName").isin(*titles))
    first = F.struct("position", "rating")
    wide = pivot_first(rated, ["name"], "movieName", "rating", first, titles)
    return join_null_safe(ratings.select("name").distinct(), wide, ["name"], "left")


def viewer_ratings_wide_job(spark: SparkSession, tables_dir: str, most: int = 1000) -> DataFrame:
    """The ratings of all viewers as a wide table, with a column for every title in alphabetical order.

    More than ``most`` titles are refused, since a table can't have a column for each; name the wanted ones to
    ``viewer_ratings_wide`` then.
    """
    ratings = read_table(spark, tables_dir, "viewer_ratings")
    flat = flatten_struct_array(ratings, ["name"], "movieRatings").where(F.col("movieName").isNotNull())
    titles = [r.movieName for r in flat.select("movieName").distinct().orderBy("movieName").limit(most + 1).collect()]
    if len(titles) > most:
        raise ValueError(f"more than {most} titles")
    return viewer_ratings_wide(ratings, titles)


def title_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flatten_struct_array(read_table(spark, tables_dir, "viewer_ratings"), ["name"], "movieRatings")
    return title_rating_stats(flat)


# -- packets ----------------------------------------------------------------

FLOW = ["column1", "column2"]


def packet_flow_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packet tagged with the number of labelled packets in its directed flow."""
    packets = read_table(spark, tables_dir, "packet_log")
    return add_group_aggregates(packets, FLOW, [F.count("label").alias("count")])


TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}\z"


def packet_reply_times(packets: DataFrame) -> DataFrame:
    """Every packet with the packet that it answers: the latest earlier one of the opposite direction.

    Adds ``answered_time``, ``reply_micros`` and ``first_reply``, which says whether nothing else went in this packet's
    direction in between.  All are null for packets that answer nothing, or without a valid time or both addresses.

    Both directions of a connection form one sequence of distinct times.  It is scanned minute by minute, with the
    latest times carried over, so that a connection with a large share of all packets is spread over tasks.
    """
    timed = packets.where(F.col("column0").rlike(TIME_OF_DAY) & F.col("column1").isNotNull() & F.col("column2").isNotNull())
    pair = ["low", "high"]  # the addresses in alphabetical order
    ordered = [F.least("column1", "column2").alias("low"), F.greatest("column1", "column2").alias("high")]
    times = timed.groupBy(*ordered, F.col("column0").alias("time")).agg(
        F.bool_or(F.col("column1") <= F.col("column2")).alias("up"),
        F.bool_or(F.col("column1") >= F.col("column2")).alias("down"),
    )
    times = materialize(times.withColumn("minute", F.substring("time", 1, 5)), "packet-times")
    latest = {f"last_{way}": ("max", F.when(F.col(way), F.col("time"))) for way in ("up", "down")}
    known = add_running(times, pair, "minute", [F.col("time")], latest, before=True)

    def replies(way: str, source: str, target: str, answered: str, own: str) -> DataFrame:
        return known.where(F.col(way)).select(
            F.col(source).alias("column1"),
            F.col(target).alias("column2"),
            F.col("time").alias("column0"),
            F.col(answered).alias("answered_time"),
            F.coalesce(F.col(own) <= F.col(answered), F.col(answered).isNotNull()).alias("_first"),
        )

    to_itself = replies("up", "low", "high", "last_up", "last_up").where(F.col("column1") == F.col("column2"))
    up = replies("up", "low", "high", "last_down", "last_up").where(F.col("column1") != F.col("column2"))
    down = replies("down", "high", "low", "last_up", "last_down").where(F.col("column1") != F.col("column2"))
    found = packets.join(up.union(down).union(to_itself), ["column0", "column1", "column2"], "left")

    def micros(time: str) -> Column:
        hours, minutes, seconds = (F.substring(time, k, 2).cast("long") for k in (1, 4, 7))
        return ((hours * 60 + minutes) * 60 + seconds) * 1_000_000 + F.substring(time, 10, 6).cast("long")

    answers = F.col("answered_time").isNotNull()
    return found.select(
        *packets.columns,
        "answered_time",
        F.when(answers, micros("column0") - micros("answered_time")).alias("reply_micros"),
        F.when(answers, F.col("_first")).alias("first_reply"),
    )


def packet_reply_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly every captured packet answered the other side."""
    return packet_reply_times(read_table(spark, tables_dir, "packet_log"))


def packet_flow_totals(packets: DataFrame) -> DataFrame:
    """Per directed flow: packets, labelled packets, distinct times, first and last time."""
    per_time = packets.groupBy(*FLOW, "column0").agg(
        F.count(F.lit(1)).alias("_n"), F.count("label").alias("_l")
    )
    return per_time.groupBy(*FLOW).agg(
        F.sum("_n").alias("packets"),
        F.sum("_l").alias("labelled"),
        F.count("column0").alias("distinct_times"),
        F.min("column0").alias("first_time"),
        F.max("column0").alias("last_time"),
    )


def packet_flow_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packet_flow_totals(read_table(spark, tables_dir, "packet_log"))


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# --------------------------------------------------------------------------

MERGE_PARTIAL_PROFILES_SQL = """
WITH fill AS (
  SELECT id, arg_min(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
         arg_min(city, seq) FILTER (WHERE city IS NOT NULL) AS city
  FROM profile_fragments GROUP BY id
),
pairs AS (SELECT DISTINCT id, name FROM profile_fragments)
SELECT p.id, p.name, f.age, f.city FROM pairs p JOIN fill f ON p.id = f.id
"""

PROFILE_FILL_ALL_FRAGMENTS_SQL = """
WITH fill AS (
  SELECT id, arg_min(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
         arg_min(city, seq) FILTER (WHERE city IS NOT NULL) AS city
  FROM profile_fragments GROUP BY id
)
SELECT p.id, p.name, f.age, f.city, p.seq FROM profile_fragments p JOIN fill f ON p.id = f.id
"""

FLAG_PRIORITY_RANK_SQL = """
SELECT id, "values", CAST(CASE "values" WHEN 'VPV' THEN 1 WHEN 'MV1' THEN 2 WHEN 'MV2' THEN 3 ELSE 4 END AS INTEGER)
  AS priority
FROM account_flags
"""

PICK_FLAG_BY_PRIORITY_SQL = f"""
WITH r AS ({FLAG_PRIORITY_RANK_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY priority, "values" ASC NULLS LAST) AS rn FROM r)
SELECT id, "values", priority AS rnk FROM o WHERE rn = 1
"""

MOST_POPULOUS_CITY_SQL = """
SELECT country, city, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY population DESC NULLS LAST, city ASC) AS rn FROM cities
) WHERE rn = 1
"""

TOP_THREE_CITY_SUM_SQL = """
WITH r AS (
  SELECT country, population,
         row_number() OVER (PARTITION BY country ORDER BY population DESC) AS rn
  FROM cities WHERE population IS NOT NULL
)
SELECT country, list(population ORDER BY population DESC) AS top3, sum(population)::BIGINT AS top3_sum
FROM r WHERE rn <= 3 GROUP BY country
"""

FLATTEN_VIEWER_RATINGS_SQL = """
SELECT name, CAST(generate_subscripts(movieRatings, 1) AS INTEGER) AS position,
       unnest(movieRatings).movieName AS movieName, unnest(movieRatings).rating AS rating
FROM viewer_ratings WHERE movieRatings IS NOT NULL AND len(movieRatings) > 0
"""

TITLE_RATING_STATS_SQL = f"""
WITH f AS ({FLATTEN_VIEWER_RATINGS_SQL})
SELECT movieName, count(rating) AS ratings, count(DISTINCT name) AS viewers, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM f WHERE movieName IS NOT NULL GROUP BY movieName
"""

PACKET_FLOW_COUNTS_SQL = """
SELECT column0, column1, column2, label, count(label) OVER (PARTITION BY column1, column2) AS count
FROM packet_log
"""

PACKET_FLOW_TOTALS_SQL = """
SELECT column1, column2, count(*) AS packets, count(label) AS labelled, count(DISTINCT column0) AS distinct_times,
       min(column0) AS first_time, max(column0) AS last_time
FROM packet_log GROUP BY column1, column2
"""

PACKET_REPLY_TIMES_SQL = """
WITH packets AS (
  SELECT *, row_number() OVER () AS id,
         CASE WHEN regexp_full_match(column0, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{6}') THEN column0 END AS t
  FROM packet_log
),
timed AS (SELECT * FROM packets WHERE t IS NOT NULL AND column1 IS NOT NULL AND column2 IS NOT NULL),
answers AS (
  SELECT p.id, p.t, p.column1, p.column2, o.t AS answered
  FROM timed p ASOF JOIN timed o ON o.column1 = p.column2 AND o.column2 = p.column1 AND p.t > o.t
),
checked AS (
  SELECT a.*, s.t AS own
  FROM answers a ASOF LEFT JOIN timed s ON s.column1 = a.column1 AND s.column2 = a.column2 AND a.t > s.t
)
SELECT p.column0, p.column1, p.column2, p.label, answered AS answered_time,
       date_diff('microsecond', CAST(answered AS TIME), CAST(c.t AS TIME)) AS reply_micros,
       CASE WHEN answered IS NOT NULL THEN own IS NULL OR own <= answered END AS first_reply
FROM packets p LEFT JOIN checked c USING (id)
"""
