"""Purchase behaviour in invoice lines: reversed sales, products bought together, runs without a reorder.

A customer or product may hold a large share of all lines.  Orders within a customer
are therefore worked out day by day and carried over, not in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.running import add_running
from rowsmith.operators.sequences import longest_distinct_rows
from rowsmith.plans.invoices import INVOICE_COLUMNS, PARSED_INVOICES_SQL, with_invoice_dates
from rowsmith.session import fresh_output_dir, materialize
from rowsmith.sources.tables import read_table


def is_cancellation() -> Column:
    """Whether the line's invoice is a cancellation."""
    return F.col("InvoiceNo").startswith("C")


# -- cancelled lines ----------------------------------------------------------------


def match_cancelled_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each cancelled line with the latest open sale of the same customer, product and quantity.

    Returns ``(cancelled, standing)``: every cancelled line with its sale's invoice and time, null if it found none,
    and the sales that nothing reversed, with the columns of ``lines``.  Lines without a customer or a valid date match
    nothing.  At equal times sales come before cancellations, then the invoice number decides; repeated lines count
    separately.

    The open sales form a stack.  A sale raises its height by one and a cancellation lowers it, so the sale that a
    cancellation takes is the last one that rose to the height from which it falls.  Only sales that share customer,
    product and quantity with a cancellation are stacked; nothing can reverse the others.
    """
    cancels = is_cancellation() & (F.col("Quantity") < 0)
    sells = ~is_cancellation() & (F.col("Quantity") > 0)
    can_match = F.col("CustomerID").isNotNull() & F.col("invoice_ts").isNotNull()
    key = ["CustomerID", "StockCode", "_size"]
    moves = lines.where(cancels | sells).withColumn("_size", F.abs("Quantity"))
    dated = with_invoice_dates(moves.where(cancels)).where(can_match)
    cancelled_keys = dated.select(*key, F.lit(True).alias("_cancelled")).distinct()
    moves = materialize(moves.join(cancelled_keys, key, "left"), "marked-lines")

    # Nothing can reverse the other sales, whatever their date: they are read again only to be kept.
    involved = cancels | F.col("_cancelled").isNotNull()
    untouched = moves.where(~involved).select(*lines.columns)
    moves = with_invoice_dates(moves.where(involved)).withColumn("_step", F.signum("Quantity").cast("int"))
    moves = materialize(moves, "cancellations-and-their-sales")
    can_match = can_match & F.col("_cancelled").isNotNull()
    order = ["invoice_ts", F.desc("_step"), "InvoiceNo", "InvoiceDate", "UnitPrice", "Description", "Country"]
    # Lines equal in all of these columns are interchangeable; once placed and written, they stay told apart.
    placed = materialize(add_running(moves.where(can_match), key, "invoice_date", order, {"_place": ("sum", F.lit(1))}), "placed-lines")
    stacked = add_running(placed, key, "invoice_date", [F.col("_place")], {"_height": ("sum", F.col("_step"))})
    level = F.when(F.col("_step") > 0, F.col("_height")).otherwise(F.col("_height") + 1)
    # At one level, sales and cancellations take turns.
    at_level = Window.partitionBy(*key, "_level").orderBy("_place")
    paired = stacked.withColumn("_level", level).select(
        *moves.columns,
        F.lag("InvoiceNo").over(at_level).alias("sale_invoice"),
        F.lag("invoice_ts").over(at_level).alias("sale_ts"),
        F.lead("_step").over(at_level).isNotNull().alias("_reversed"),
    )
    unmatched = moves.where(~can_match).select(
        "*",
        F.lit(None).cast("string").alias("sale_invoice"),
        F.lit(None).cast("timestamp_ntz").alias("sale_ts"),
        F.lit(False).alias("_reversed"),
    )
    both = materialize(paired.unionByName(unmatched), "paired-lines")
    cancelled = both.where(F.col("_step") < 0).select(
        "InvoiceNo", "StockCode", "CustomerID", "Quantity", "invoice_ts", "sale_invoice", "sale_ts"
    )
    kept = both.where((F.col("_step") > 0) & ~F.col("_reversed")).select(*lines.columns)
    return cancelled, untouched.unionByName(kept)


def run_match_cancelled_lines(lines: DataFrame, standing_path: str) -> DataFrame:
    """Write the sales left standing to ``standing_path``, replacing an earlier run's, and return the cancelled lines."""
    cancelled, standing = match_cancelled_lines(lines)
    standing.write.mode("overwrite").parquet(standing_path)
    return cancelled


def match_cancelled_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled lines with the sales that they reverse; the sales left standing are written for scoring."""
    lines = read_table(spark, tables_dir, "invoice_lines").select(*INVOICE_COLUMNS)
    return run_match_cancelled_lines(lines, fresh_output_dir(spark, "standing-sales"))


# -- products bought together ---------------------------------------------------------


def frequent_product_pairs(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of products found together in at least ``percent`` % of the baskets, with how they suggest each other.

    A basket is the set of products on one invoice that isn't a cancellation.  A pair can't be more frequent than its
    rarer product, so rare products go before any pair is formed.  What remains is at most ``100 / percent`` times the
    mean basket, which bounds the pairs of even the largest basket.  Pairs are counted where they are formed, before
    anything is shuffled.
    """
    products = lines.where(~is_cancellation()).select("InvoiceNo", "StockCode").distinct()
    products = materialize(products, "basket-products")
    baskets = products.select("InvoiceNo").distinct().count()
    enough = F.lit(100) * F.col("baskets") >= F.lit(percent * baskets)
    frequent = products.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets")).where(enough)
    frequent = materialize(frequent, "frequent-products")

    contents = products.join(frequent, "StockCode", "left_semi").groupBy("InvoiceNo").agg(
        F.array_sort(F.collect_list("StockCode")).alias("codes")
    )
    firsts = contents.select("codes", F.posexplode("codes").alias("place", "item_a"))
    seconds = F.explode(F.slice("codes", F.col("place") + 2, F.size("codes")))
    pairs = firsts.select("item_a", seconds.alias("item_b")).groupBy("item_a", "item_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("baskets")).where(enough)
    for item in ("a", "b"):
        counts = frequent.select(F.col("StockCode").alias(f"item_{item}"), F.col("baskets").alias(f"with_{item}"))
        pairs = pairs.join(counts, f"item_{item}")
    return pairs.select(
        "item_a",
        "item_b",
        "baskets",
        (F.col("baskets") / F.col("with_a")).alias("a_to_b"),
        (F.col("baskets") / F.col("with_b")).alias("b_to_a"),
        # divided in turn, since the product of two counts may not fit
        (F.col("baskets") / F.col("with_a") * F.lit(baskets) / F.col("with_b")).alias("lift"),
    )


def frequent_product_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products often bought together over all invoices."""
    return frequent_product_pairs(read_table(spark, tables_dir, "invoice_lines"))


# -- runs without a reorder -------------------------------------------------------------


def longest_run_without_reorder(lines: DataFrame) -> DataFrame:
    """Per customer, the longest run of purchases in which no product occurs twice; the earliest of equal ones.

    Purchases are distinct by customer, time, invoice and product, and follow one another in that order.
    """
    bought = lines.where(F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0) & ~is_cancellation())
    dated = with_invoice_dates(bought.select("CustomerID", "InvoiceDate", "InvoiceNo", "StockCode"))
    # Written once, since the runs read them twice; undated ones go afterwards, or the filter would parse dates again.
    purchases = materialize(dated.drop("InvoiceDate").distinct(), "purchases").where(F.col("invoice_ts").isNotNull())
    order = [F.col("invoice_ts"), F.col("InvoiceNo"), F.col("StockCode")]
    runs = longest_distinct_rows(purchases, "CustomerID", "invoice_date", order, "StockCode")
    return runs.withColumnRenamed("items", "products")


def longest_run_without_reorder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's longest stretch without buying a product again."""
    return longest_run_without_reorder(read_table(spark, tables_dir, "invoice_lines"))


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# --------------------------------------------------------------------------

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH products AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE NOT starts_with(InvoiceNo, 'C')),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM products),
single AS (SELECT StockCode, count(*) AS c FROM products GROUP BY 1),
pairs AS (
  SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS baskets
  FROM products a JOIN products b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2
)
SELECT item_a, item_b, baskets, baskets / a.c AS a_to_b, baskets / b.c AS b_to_a, baskets * n / (a.c * b.c) AS lift
FROM pairs, total, single a, single b
WHERE 100 * baskets >= n AND a.StockCode = item_a AND b.StockCode = item_b
"""

LONGEST_RUN_WITHOUT_REORDER_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """,
bought AS (
  SELECT DISTINCT CustomerID, invoice_ts, InvoiceNo, StockCode FROM dated
  WHERE CustomerID IS NOT NULL AND invoice_ts IS NOT NULL AND Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY invoice_ts, InvoiceNo, StockCode) AS place FROM bought
),
linked AS (
  SELECT *, coalesce(lag(place) OVER (PARTITION BY CustomerID, StockCode ORDER BY place), 0) AS earlier FROM placed
),
runs AS (
  SELECT *, max(earlier) OVER (PARTITION BY CustomerID ORDER BY place) + 1 AS start FROM linked
),
best AS (
  SELECT CustomerID, start, place - start + 1 AS length,
         row_number() OVER (PARTITION BY CustomerID ORDER BY place - start DESC, start) AS r FROM runs
)
SELECT b.CustomerID, b.start, b.length, list(p.StockCode ORDER BY p.place) AS products
FROM best b JOIN placed p ON p.CustomerID = b.CustomerID AND p.place BETWEEN b.start AND b.start + b.length - 1
WHERE r = 1 GROUP BY ALL
"""
)
