"""Approximate answers that trade a stated error for less shuffling.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so the error stays well inside 5%.
* Quantiles and medians use ``percentile_approx`` with accuracy 10,000
  (rank error at most 0.01% of the values).
* Heavy flows use the exact candidate filter of ``heavy_hitters``.
* Approximate RFM scores replace the exact percentile join-backs with one
  quantile-sketch pass over the customer metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.scoring import DEFAULT_CUTS, score_from_better_count
from rowsmith.operators.reshape import flatten_struct_array
from rowsmith.operators.sketches import approx_better_counts, heavy_hitters
from rowsmith.plans.invoices import country_key, rfm_metrics, with_invoice_dates
from rowsmith.session import materialize
from rowsmith.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error is 1/ACCURACY of the values.
PERCENTILE_ACCURACY = 10_000
# Quantile levels reported for per-customer spend.
SPEND_LEVELS = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]
# Share of all packets that makes a flow heavy.
HEAVY_SHARE = 0.01


def approx_country_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: exact line count and estimated distinct customers."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return lines.groupBy(country_key().alias("country")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("CustomerID", DISTINCT_RSD).alias("customers_est")
    )


def approx_daily_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice date: exact line count and estimated distinct customers."""
    lines = with_invoice_dates(read_table(spark, tables_dir, "invoice_lines").select("InvoiceDate", "CustomerID"))
    # The undated group is dropped after aggregating (on an aggregate output),
    # so the date parse is not pushed down into the scan.
    per_day = lines.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("CustomerID", DISTINCT_RSD).alias("customers_est"),
        F.max("invoice_ts").alias("_ts"),
    )
    return per_day.where(F.col("_ts").isNotNull()).select("invoice_date", "lines", "customers_est")


def approx_customer_spend_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-customer spend at fixed levels."""
    metrics = rfm_metrics(read_table(spark, tables_dir, "invoice_lines"))
    values = metrics.select(F.col("money").cast("double").alias("v")).where(F.col("v").isNotNull())
    qs = values.agg(F.percentile_approx("v", SPEND_LEVELS, PERCENTILE_ACCURACY).alias("q"))
    levels = F.array(*[F.lit(p) for p in SPEND_LEVELS])
    return qs.select(F.explode(F.arrays_zip(levels.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value")
    )


def approx_title_median_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: exact rating count and an approximate median rating."""
    flat = flatten_struct_array(read_table(spark, tables_dir, "viewer_ratings"), ["name"], "movieRatings")
    rated = flat.where(F.col("movieName").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movieName").agg(
        F.count(F.lit(1)).alias("ratings"), F.percentile_approx("rating", 0.5, PERCENTILE_ACCURACY).alias("median_est")
    )


def approx_heavy_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed flows carrying at least 1% of all packets, with their packet counts."""
    packets = read_table(spark, tables_dir, "packet_log")
    return heavy_hitters(packets, ["column1", "column2"], HEAVY_SHARE, out="est_packets")


def approx_rfm_scores(metrics: DataFrame, cuts=DEFAULT_CUTS, materialized: bool = False) -> DataFrame:
    """RFM scores from sketch-estimated percentiles; metrics stay exact.

    The metrics are read twice (sketch pass and scoring pass), so they are
    materialised unless ``materialized`` says they already are.
    """
    m = metrics if materialized else materialize(metrics, "customer-metrics")
    n = F.lit(m.count())
    m = approx_better_counts(
        m, [("Recency", False, "_br"), ("Frequency", True, "_bf"), ("money", True, "_bm")]
    )
    scored = m.select(
        "CustomerID",
        "Recency",
        "Frequency",
        F.col("money").cast("double").alias("Monetary"),
        score_from_better_count(F.col("_br"), n, cuts, exact=False).alias("R_score"),
        score_from_better_count(F.col("_bf"), n, cuts, exact=False).alias("F_score"),
        score_from_better_count(F.col("_bm"), n, cuts, exact=False).alias("M_score"),
    ).withColumn("RFM_score", F.col("R_score") + F.col("F_score") + F.col("M_score"))
    return scored.orderBy(F.col("RFM_score").desc(), F.col("CustomerID").asc_nulls_last())


def approx_rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer scoring with approximate percentiles over all invoice lines."""
    return approx_rfm_scores(rfm_metrics(read_table(spark, tables_dir, "invoice_lines")), materialized=True)


# The expected result as DuckDB SQL.  Heavy flows are counted exactly, so their answer is
# stated exactly: every flow with at least 1% of all packets.
APPROX_HEAVY_FLOWS_SQL = """
SELECT column1, column2, count(*) AS est_packets FROM packet_log GROUP BY column1, column2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM packet_log)
"""
