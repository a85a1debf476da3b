"""Viewers' tastes learned from film ratings, and titles recommended by them.

A rating is predicted as the mean of all ratings, plus what its title and its viewer add
to it, plus the viewer's taste times the title's appeal to that taste.  Each part is
fitted to what the parts before it leave over, and shrunk by how much of the difference
between groups is noise; without real differences a part vanishes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.ranking import top_n_per_group
from rowsmith.operators.reshape import flatten_struct_array
from rowsmith.session import fresh_output_dir, materialize
from rowsmith.sources.tables import read_table

HELD_OUT = 5  # every fifth rating of a list is held out
TASTE_ROUNDS = 4
TASTE_LEVELS = 10  # tastes are rounded to this many steps on either side of 0, each a quarter of their spread


class Model(NamedTuple):
    mean: float
    titles: DataFrame  # movieName, title_effect, appeal
    viewers: DataFrame  # name, viewer_effect, taste (a whole number of steps)
    step: float


def slopes(rows: DataFrame, by: str, left_over: Column, x: Column, out: str, shrink: bool = True) -> tuple[DataFrame, float]:
    """Per group, the slope of ``left_over`` on ``x``, and the spread of the true slopes around 0.

    The spread is what the slopes' squares exceed those expected from the noise within groups.  The less it is, the
    more the slopes are shrunk towards 0; without any they are all 0.
    """
    sums = rows.groupBy(by).agg(
        F.sum(x * left_over).alias("_xy"), F.sum(x * x).alias("_xx"), F.sum(left_over * left_over).alias("_yy"),
        F.count(F.lit(1)).alias("_n"),
    )
    sums = materialize(sums.where(F.col("_xx") > 0), "slopes")
    total = sums.agg(
        F.count(F.lit(1)), F.sum("_xx"), F.sum(F.col("_xy") * F.col("_xy") / F.col("_xx")), F.sum("_yy"), F.sum("_n")
    ).first()
    groups, xx, explained, yy, n = (x or 0 for x in total)
    noise = max(yy - explained, 0.0) / (n - groups) if n > groups else 0.0
    spread = max(explained - groups * noise, 0.0) / xx if xx else 0.0
    if not shrink:
        slope = F.col("_xy") / F.col("_xx")
    else:
        slope = F.col("_xy") / (F.col("_xx") + noise / spread) if spread else F.lit(0.0)
    return sums.select(by, slope.alias(out)), spread**0.5


def fit(ratings: DataFrame, with_taste: bool) -> Model:
    """Learn from ``name, movieName, rating``."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rows = ratings.withColumn("_left", F.col("rating") - mean)
    titles, _ = slopes(rows, "movieName", F.col("_left"), F.lit(1.0), "title_effect")
    rows = rows.join(titles, "movieName").withColumn("_left", F.col("_left") - F.col("title_effect"))
    viewers, _ = slopes(rows, "name", F.col("_left"), F.lit(1.0), "viewer_effect")
    rows = materialize(
        rows.join(viewers, "name").select("name", "movieName", (F.col("_left") - F.col("viewer_effect")).alias("_left")),
        "left-over-ratings",
    )
    # Tastes and appeals are fitted in turns, from a first guess that only depends on the title.
    appeal = titles.select("movieName", F.when(F.crc32("movieName") % 2 == 0, 1.0).otherwise(-1.0).alias("appeal"))
    taste, spread = viewers.select("name", F.lit(0.0).alias("taste")), 0.0
    for last in [False] * TASTE_ROUNDS + [True] if with_taste else []:
        taste, spread = slopes(rows.join(appeal, "movieName"), "name", F.col("_left"), F.col("appeal"), "taste", last)
        if not last:
            appeal, _ = slopes(rows.join(taste, "name"), "movieName", F.col("_left"), F.col("taste"), "appeal", False)
    step = spread / 4 or 1.0
    level = F.greatest(F.least(F.round(F.col("taste") / step), F.lit(TASTE_LEVELS)), F.lit(-TASTE_LEVELS)).cast("int")
    return Model(
        mean,
        materialize(titles.join(appeal, "movieName", "left").fillna(0.0, ["appeal"]), "titles"),
        materialize(viewers.join(taste.select("name", level.alias("taste")), "name", "left").fillna(0, ["taste"]), "viewers"),
        step,
    )


def title_score(model: Model) -> Column:
    """What a title adds to the rating of a viewer with a given taste."""
    return F.col("title_effect") + F.col("taste") * model.step * F.col("appeal")


def predict(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``predicted_rating``; unknown viewers and titles add nothing to the mean."""
    known = rows.join(model.titles, "movieName", "left").join(model.viewers, "name", "left")
    known = known.fillna(0.0, ["title_effect", "appeal", "viewer_effect"]).fillna(0, ["taste"])
    return known.select(*rows.columns, (model.mean + F.col("viewer_effect") + title_score(model)).alias("predicted_rating"))


def error(rows: DataFrame, predicted: str = "predicted_rating") -> float | None:
    """Root mean square error of a prediction."""
    squares = (F.col(predicted) - F.col("rating")) ** 2
    return rows.agg(F.sqrt(F.avg(squares))).first()[0]


def recommend(ratings: DataFrame, model: Model, n: int = 3) -> DataFrame:
    """Each viewer's ``n`` titles with the highest predictions among those not in ``ratings``.

    Titles are ranked once per level of taste.  A viewer who rated m titles finds the best ones among the first m + n of
    that list, so no table of all viewers and titles is built.
    """
    rated = ratings.select("name", "movieName").distinct()
    viewers = rated.groupBy("name").agg(F.count(F.lit(1)).alias("_rated")).join(model.viewers, "name", "left")
    viewers = viewers.fillna(0, ["taste"]).fillna(0.0, ["viewer_effect"])
    most = viewers.agg(F.max("_rated")).first()[0] or 0
    levels = model.titles.withColumn("taste", F.explode(F.sequence(F.lit(-TASTE_LEVELS), F.lit(TASTE_LEVELS))))
    ranked = top_n_per_group(
        levels.withColumn("_score", title_score(model)), ["taste"], [F.desc("_score"), F.col("movieName")], most + n, "place"
    )
    seen = viewers.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("_rated") + n).cast("int"))))
    offered = seen.join(ranked, ["taste", "place"]).join(rated, ["name", "movieName"], "left_anti")
    best = Window.partitionBy("name").orderBy("place")
    return offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "name", "rank", "movieName", (model.mean + F.col("viewer_effect") + F.col("_score")).alias("predicted_rating")
    )


def viewer_rating_prediction(ratings: DataFrame, output_path: str) -> DataFrame:
    """Predict the held-out ratings of nested lists, and recommend three titles to every viewer.

    Tastes are used if they lower the error on a part of the training ratings.  Writes ``recommendations`` and
    ``report`` (the held-out error, and that of each title's mean) under ``output_path``, replacing earlier ones.
    """
    flat = flatten_struct_array(ratings, ["name"], "movieRatings")
    rated = materialize(flat.where(F.col("movieName").isNotNull() & F.col("rating").isNotNull()), "ratings")
    train, held = rated.where(F.col("position") % HELD_OUT != 0), rated.where(F.col("position") % HELD_OUT == 0)
    trial = F.col("position") % HELD_OUT == 1
    plain, with_taste = (error(predict(train.where(trial), fit(train.where(~trial), taste))) for taste in (False, True))
    model = fit(train, with_taste=bool(plain and with_taste < plain))
    predicted = materialize(predict(held, model), "predicted-ratings")

    means = train.groupBy("movieName").agg(F.avg("rating").alias("_mean"))
    baseline = held.join(means, "movieName", "left").fillna(model.mean, ["_mean"])
    report = [(error(predicted), error(baseline, "_mean"))]
    spark = ratings.sparkSession
    spark.createDataFrame(report, "error double, baseline_error double").write.mode("overwrite").parquet(f"{output_path}/report")
    recommend(rated, model).write.mode("overwrite").parquet(f"{output_path}/recommendations")
    return predicted


def viewer_rating_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of the held-out part of every viewer's list."""
    return viewer_rating_prediction(read_table(spark, tables_dir, "viewer_ratings"), fresh_output_dir(spark, "film-ratings"))
