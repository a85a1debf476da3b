"""Jobs over shop invoice lines: date parsing, validation, customer scoring.

The scoring follows the recency / frequency / monetary (RFM) method: every
customer gets three metrics from their invoice lines, each metric is turned
into a percentile across all customers, each percentile into a score from 1 to
5, and the three scores are added.

Scale notes.  Customer metrics come from two aggregations -- per (customer,
invoice), then per customer -- so a customer holding a tenth of all lines
costs one partial row per map task in each shuffle, and no distinct count
needs Spark's row-expanding rewrite.  The scoring anchor (the latest date in
the table) is a one-row scalar subquery, not a driver round trip or a cross
join.  Percentiles come from ``score_in_groups``, which never sorts all
customers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import month_start, parse_invoice_ts
from rowsmith.functions.money import exact_cents, line_value_cents
from rowsmith.functions.scoring import DEFAULT_CUTS
from rowsmith.operators.joins import join_null_safe
from rowsmith.operators.ranking import score_in_groups, top_n_per_group
from rowsmith.operators.tables import spread
from rowsmith.session import fresh_output_dir, materialize
from rowsmith.sources.csv import read_csv
from rowsmith.sources.tables import SCHEMAS, read_table, table_path

INVOICE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
# Per score column, the metric and whether more of it is better.
RFM_METRICS = {"R_score": ("Recency", False), "F_score": ("Frequency", True), "M_score": ("money", True)}
SCORE_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "R_score", "F_score", "M_score", "RFM_score"]


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def read_invoice_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read invoice lines with the declared eight-column schema, never inferring.

    ``fmt`` is ``parquet`` or ``csv`` (a headered CSV export).
    """
    if fmt == "csv":
        return read_csv(spark, path, SCHEMAS["invoice_lines"])
    return spark.read.schema(SCHEMAS["invoice_lines"]).format(fmt).load(path)


def with_invoice_dates(lines: DataFrame, date_text: str = "InvoiceDate") -> DataFrame:
    """Add ``invoice_ts`` (wall-clock ``timestamp_ntz``) and ``invoice_date``.

    Text that is not ``M/d/yyyy H:mm`` or names an impossible date gives null.
    """
    return lines.withColumn("invoice_ts", parse_invoice_ts(date_text)).withColumn(
        "invoice_date", F.to_date("invoice_ts")
    )


# All characters that count as white space.
WHITE_SPACE = " \t\n\x0b\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def country_key(col: str = "Country") -> Column:
    """Country compared without case and surrounding white space of any kind."""
    return F.lower(F.trim(F.col(col), F.lit(WHITE_SPACE)))


def invoice_date_groups(lines: DataFrame, amount: Column) -> DataFrame:
    """Per (customer, invoice, date text): summed amount and line count, with
    the date text parsed once per group.

    The lines of an invoice repeat the same date text, so parsing after this
    first aggregation runs the parser once per invoice instead of once per
    line; partial aggregation combines the lines before the shuffle.
    Returns ``CustomerID, InvoiceNo, InvoiceDate, _money, _lines, invoice_ts,
    invoice_date``.
    """
    grouped = lines.groupBy("CustomerID", "InvoiceNo", "InvoiceDate").agg(
        F.sum(amount).alias("_money"), F.count(F.lit(1)).alias("_lines")
    )
    return with_invoice_dates(grouped)


def customer_metrics(lines: DataFrame, amount: Column) -> DataFrame:
    """Per customer: latest date, distinct invoices and exact summed amount.

    Returns ``CustomerID, last_date, Frequency, money`` where ``money`` is an
    exact decimal (null when no line has an amount).  Null customers form one
    group.  Lines with a null date still count for frequency and money.
    Three aggregations -- per (customer, invoice, date text), per (customer,
    invoice), per customer -- each combine partially before their shuffle, so a
    customer holding a tenth of all lines costs one partial row per map task.
    """
    per_invoice = invoice_date_groups(lines, amount).groupBy("CustomerID", "InvoiceNo").agg(
        F.max("invoice_date").alias("_last"), F.sum("_money").alias("_money")
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.max("_last").alias("last_date"),
        F.count("InvoiceNo").alias("Frequency"),
        F.sum("_money").alias("money"),
    )


def with_recency(metrics: DataFrame) -> DataFrame:
    """Add ``Recency``: days from each customer's last date to the latest overall."""
    anchor = metrics.select(F.max("last_date")).scalar()
    return metrics.withColumn("Recency", F.datediff(anchor, F.col("last_date")))


def rfm_metrics(lines: DataFrame, amount: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer, money kept exact.

    ``amount`` defaults to the unit price in exact cents.  The result has
    ``CustomerID, Recency, Frequency, money`` (``money`` decimal).  The
    per-customer aggregate is materialised once (it is far smaller than the
    lines), so the anchor date -- its maximum -- is read from that table
    instead of aggregating the lines a second time.
    """
    amount = exact_cents("UnitPrice") if amount is None else amount
    per_customer = materialize(customer_metrics(lines, amount), "customer-metrics")
    return with_recency(per_customer).select("CustomerID", "Recency", "Frequency", "money")


def rfm_scores(metrics: DataFrame, cuts=DEFAULT_CUTS, materialized: bool = False) -> DataFrame:
    """Score each customer 1-5 per metric by exact percentile; order by total.

    ``metrics`` has ``CustomerID, Recency, Frequency, money``.  Smaller recency,
    larger frequency and larger money are better; a null metric is worse than
    any value.  The metrics are materialised first (unless ``materialized``
    says they already are, as ``rfm_metrics`` output is) because the ranking
    reads them more than once.
    """
    m = metrics if materialized else materialize(metrics, "customer-metrics")
    scored = score_in_groups(m.withColumn("_all", F.lit(0)), "_all", RFM_METRICS, cuts).select(
        "CustomerID", "Recency", "Frequency", F.col("money").cast("double").alias("Monetary"), *RFM_METRICS
    ).withColumn("RFM_score", F.col("R_score") + F.col("F_score") + F.col("M_score"))
    return scored.orderBy(F.col("RFM_score").desc(), F.col("CustomerID").asc_nulls_last())


def run_rfm_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "parquet",
    line_value: bool = False,
) -> DataFrame:
    """The whole scoring job: read, parse, score, write, return the written table.

    The score table at ``output_path`` is replaced as a whole on every run.
    With ``line_value`` spend is quantity times unit price per line instead of
    the unit price alone.
    """
    lines = read_invoice_export(spark, input_path, input_format)
    amount = line_value_cents("Quantity", "UnitPrice") if line_value else None
    scores = rfm_scores(rfm_metrics(lines, amount), materialized=True)
    scores.write.mode("overwrite").parquet(output_path)
    written = spark.read.parquet(output_path)
    return written.orderBy(F.col("RFM_score").desc(), F.col("CustomerID").asc_nulls_last())


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def invoice_date_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with its parsed ``invoice_ts`` and ``invoice_date``."""
    return with_invoice_dates(_lines(spark, tables_dir))


def latest_invoice_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring anchor, with counts of lines whose date did and did not parse.

    Lines are first counted per distinct date text, so each text is parsed once.
    """
    per_text = _lines(spark, tables_dir).groupBy("InvoiceDate").agg(F.count(F.lit(1)).alias("_n"))
    parsed = with_invoice_dates(per_text)
    return parsed.agg(
        F.max("invoice_ts").alias("latest_ts"),
        F.to_date(F.max("invoice_ts")).alias("latest_date"),
        F.coalesce(F.sum(F.when(F.col("invoice_ts").isNotNull(), F.col("_n"))), F.lit(0)).alias("dated_lines"),
        F.coalesce(F.sum(F.when(F.col("invoice_ts").isNull(), F.col("_n"))), F.lit(0)).alias("undated_lines"),
    )


def rfm_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer recency, frequency and summed unit price."""
    m = rfm_metrics(_lines(spark, tables_dir))
    return m.select("CustomerID", "Recency", "Frequency", F.col("money").cast("double").alias("Monetary"))


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job over ``invoice_lines``, written to a fresh table and read back."""
    out = fresh_output_dir(spark, "rfm_scores")
    return run_rfm_scores(spark, table_path(tables_dir, "invoice_lines"), out)


def rfm_scores_line_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring with spend = quantity x unit price per line (cancellations subtract)."""
    out = fresh_output_dir(spark, "rfm_scores_line_value")
    return run_rfm_scores(spark, table_path(tables_dir, "invoice_lines"), out, line_value=True)


def rfm_segment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers hold each total score, and their share of all customers."""
    scores = rfm_scores(rfm_metrics(_lines(spark, tables_dir)), materialized=True)
    counts = scores.groupBy("RFM_score").agg(F.count(F.lit(1)).alias("customers"))
    total = counts.select(F.sum("customers")).scalar()
    return counts.withColumn("share", F.col("customers") / total).orderBy(F.col("RFM_score").desc())


def country_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: exact distinct customers, lines and distinct invoices.

    Lines are first counted per customer and invoice, so the two distinct
    counts expand one row per invoice and not every line.
    """
    lines = _lines(spark, tables_dir).groupBy(country_key().alias("country"), "CustomerID", "InvoiceNo").count()
    return lines.groupBy("country").agg(
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("count").alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


def invoice_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct invoice line (all eight columns compared).

    Each task drops the copies in its share before the shuffle, so a line with very many copies isn't gathered in one.
    It keeps the share's distinct lines in memory, so the shares are made small.
    """
    return spread(_lines(spark, tables_dir), 16).dropDuplicates()


def quarantine_reason() -> Column:
    """First failed check of a parsed line, or null when the line is accepted."""
    return (
        F.when(F.col("invoice_ts").isNull(), F.lit("bad_date"))
        .when(F.col("CustomerID").isNull(), F.lit("no_customer"))
        .when(F.col("UnitPrice").isNull() | (F.col("UnitPrice") < 0), F.lit("bad_price"))
    )


def run_invoice_quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split lines into a clean table and a quarantine table with reasons.

    Both outputs are replaced on every run.  The checks are a deterministic
    function of each line, so the two filtered writes partition the input
    exactly: every line lands in one output, none in both.  Returns every line
    with its ``reject_reason`` (null for accepted lines), read back from the
    two written tables.
    """
    parsed = lines.withColumn("invoice_ts", parse_invoice_ts("InvoiceDate")).withColumn(
        "reject_reason", quarantine_reason()
    )
    parsed = parsed.select(*INVOICE_COLUMNS, "invoice_ts", "reject_reason")
    parsed.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(clean_path)
    parsed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = lines.sparkSession
    clean = spark.read.parquet(clean_path).withColumn("reject_reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


def invoice_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all invoice lines into clean and quarantine tables."""
    base = fresh_output_dir(spark, "invoice_quarantine")
    return run_invoice_quarantine(_lines(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")


def _customer_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Lines with a customer, with parsed dates.

    Undated lines are not filtered here: a filter on the parsed date would be
    pushed down into the scan.  The jobs instead drop groups whose aggregated
    date is null after aggregating, which Catalyst cannot push below the
    aggregation.
    """
    lines = _lines(spark, tables_dir).select("CustomerID", "InvoiceDate", *cols)
    return with_invoice_dates(lines.where(F.col("CustomerID").isNotNull()))


def customer_purchase_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last dated purchase and the days between them."""
    lines = _customer_lines(spark, tables_dir, "InvoiceNo")
    per_invoice = lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last")
    )
    spans = per_invoice.groupBy("CustomerID").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.count(F.when(F.col("_last").isNotNull(), F.col("InvoiceNo"))).alias("dated_invoices"),
    )
    return spans.where(F.col("last_date").isNotNull()).select(
        "CustomerID",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        "dated_invoices",
    )


def customer_monthly_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month: lines, distinct invoices and net spend."""
    lines = _customer_lines(spark, tables_dir, "InvoiceNo", "Quantity", "UnitPrice")
    lines = lines.withColumn("month", month_start("invoice_date"))
    per_invoice = lines.groupBy("CustomerID", "month", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_value_cents("Quantity", "UnitPrice")).alias("_spend"),
        F.max("invoice_date").alias("_dated"),
    )
    monthly = per_invoice.groupBy("CustomerID", "month").agg(
        F.sum("_lines").alias("lines"),
        F.count("InvoiceNo").alias("invoices"),
        F.sum("_spend").alias("_spend"),
        F.max("_dated").alias("_dated"),
    )
    return monthly.where(F.col("_dated").isNotNull()).select(
        "CustomerID", "month", "lines", "invoices", F.col("_spend").cast("double").alias("spend")
    )


def top_customers_by_country_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` biggest-spending customers of each country, ranked."""
    lines = _lines(spark, tables_dir).where(F.col("CustomerID").isNotNull())
    spend = lines.groupBy(country_key().alias("country"), "CustomerID").agg(
        F.sum(line_value_cents("Quantity", "UnitPrice")).alias("_spend")
    )
    spend = spend.where(F.col("_spend").isNotNull())
    top = top_n_per_group(spend, ["country"], [F.col("_spend").desc(), F.col("CustomerID").asc()], n)
    return top.select("country", "CustomerID", F.col("_spend").cast("double").alias("spend"), "rnk")


def country_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Per country (trimmed, lower-cased) and calendar month of dated lines:
    lines, exact net revenue (quantity x unit price in cents, null when no
    line has a price), exact distinct customers and the share of lines on
    cancellation invoices (invoice numbers starting with ``C``).

    Lines are first aggregated per (country, date text, customer), so each
    date text is parsed once per group, and distinct customers come from the
    grouping rather than a row-expanding distinct count.
    """
    grouped = lines.groupBy(country_key().alias("country"), "InvoiceDate", "CustomerID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("InvoiceNo").startswith("C")).alias("_cancelled"),
        F.sum(line_value_cents("Quantity", "UnitPrice")).alias("_revenue"),
    )
    dated = with_invoice_dates(grouped).withColumn("month", month_start("invoice_date"))
    per_customer = dated.groupBy("country", "month", "CustomerID").agg(
        F.sum("_lines").alias("_lines"),
        F.sum("_cancelled").alias("_cancelled"),
        F.sum("_revenue").alias("_revenue"),
        F.max("invoice_date").alias("_dated"),
    )
    monthly = per_customer.groupBy("country", "month").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_revenue").alias("_revenue"),
        F.count("CustomerID").alias("customers"),
        F.sum("_cancelled").alias("_cancelled"),
        F.max("_dated").alias("_dated"),
    )
    # Undated lines are dropped on an aggregate output, which is not pushed down.
    return monthly.where(F.col("_dated").isNotNull()).select(
        "country",
        "month",
        F.col("lines").cast("long"),
        F.col("_revenue").cast("double").alias("revenue"),
        "customers",
        (F.col("_cancelled") / F.col("lines")).alias("cancelled_share"),
    )


def invoice_country_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, customers and cancellation share per country."""
    return country_monthly_revenue(_lines(spark, tables_dir))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and calendar month: how many of the
    cohort's customers bought in that month, and their share of the cohort.

    Only dated lines with a customer count.  ``months_since`` is 0 for the
    cohort month itself (share 1.0).  Lines collapse first to (customer, date
    text) -- parsed once per group -- and then to one row per active
    (customer, month), so a customer with a tenth of all lines contributes at
    most one row per month.
    """
    per_text = lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "InvoiceDate").agg(
        F.count(F.lit(1)).alias("_n")
    )
    dated = with_invoice_dates(per_text).select("CustomerID", month_start("invoice_date").alias("month"))
    active = materialize(dated.distinct(), "active-months").where(F.col("month").isNotNull())
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    activity = active.join(first, "CustomerID")
    counts = activity.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort",
        "month",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts over all invoice lines."""
    return cohort_retention(_lines(spark, tables_dir))


def monthly_metrics(lines: DataFrame) -> DataFrame:
    """Recency, frequency and exact spend (``money``) per customer at the end of every month.

    One aggregation of the dated lines per (customer, invoice, month) is
    materialised -- far smaller than the lines -- and everything else derives
    from it: per (customer, month) the latest date and summed prices, and the
    invoices that first appear in that month.  Every customer gets one row per
    month from its first active month to the last month of the table, and
    running sums over those months give the metrics as they stood at each
    month end.  Nothing is joined line by month.
    """
    dated = invoice_date_groups(lines, exact_cents("UnitPrice")).withColumn("month", month_start("invoice_date"))
    # Undated lines are dropped only after the aggregate is written: a filter
    # on the parsed date placed before it would be pushed down to the scan.
    per_invoice_month = materialize(
        dated.groupBy("CustomerID", "InvoiceNo", "month").agg(
            F.max("invoice_date").alias("_last"), F.sum("_money").alias("_money")
        ),
        "invoice-months",
    ).where(F.col("month").isNotNull())
    first_month = per_invoice_month.groupBy("CustomerID", "InvoiceNo").agg(F.min("month").alias("month"))
    new_invoices = first_month.groupBy("CustomerID", "month").agg(F.count("InvoiceNo").alias("_new"))
    activity = per_invoice_month.groupBy("CustomerID", "month").agg(
        F.max("_last").alias("_last"), F.sum("_money").alias("_money")
    )
    activity = join_null_safe(activity, new_invoices, ["CustomerID", "month"], "left")
    last_month = per_invoice_month.select(F.max("month")).scalar()
    first = activity.groupBy("CustomerID").agg(F.min("month").alias("_first"))
    grid = first.select(
        "CustomerID", F.explode(F.sequence("_first", last_month, F.expr("interval 1 month"))).alias("month")
    )
    filled = join_null_safe(grid, activity, ["CustomerID", "month"], "left")
    running = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    as_of = F.last_day("month")
    return filled.select(
        as_of.alias("as_of"),
        "CustomerID",
        F.datediff(as_of, F.max("_last").over(running)).alias("Recency"),
        F.coalesce(F.sum("_new").over(running), F.lit(0)).cast("long").alias("Frequency"),
        F.sum("_money").over(running).alias("money"),
    )


def rfm_monthly_history(lines: DataFrame) -> DataFrame:
    """``monthly_metrics`` with spend as a double."""
    return monthly_metrics(lines).select(
        "as_of", "CustomerID", "Recency", "Frequency", F.col("money").cast("double").alias("Monetary")
    )


def rfm_monthly_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end RFM metrics for every customer over the whole table."""
    return rfm_monthly_history(_lines(spark, tables_dir))


def rfm_score_moves(lines: DataFrame) -> DataFrame:
    """Per month end and pair of total scores, how many customers moved from one to the other since the month before.

    Customers are scored among those of the same month end, all months in one pass.  ``from_score`` is null for
    customers who are new.
    """
    metrics = materialize(monthly_metrics(lines), "monthly-metrics")
    scored = score_in_groups(metrics, "as_of", RFM_METRICS)
    total = scored.select("as_of", "CustomerID", (F.col("R_score") + F.col("F_score") + F.col("M_score")).alias("score"))
    # A customer has a row for every month from the first on.
    months = Window.partitionBy("CustomerID").orderBy("as_of")
    moves = total.select("as_of", F.lag("score").over(months).alias("from_score"), F.col("score").alias("to_score"))
    return moves.groupBy("as_of", "from_score", "to_score").agg(F.count(F.lit(1)).alias("customers"))


def rfm_score_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers rose, fell or stayed in total score, month by month."""
    return rfm_score_moves(_lines(spark, tables_dir))


# --------------------------------------------------------------------------
# The jobs' expected results as DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------

# Invoice lines with the parsed time and date, as a DuckDB common table expression.
PARSED_INVOICES_SQL = """
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(InvoiceDate, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS invoice_ts
  FROM invoice_lines
),
dated AS (SELECT *, CAST(invoice_ts AS DATE) AS invoice_date FROM parsed)
"""

INVOICE_DATE_PARSE_SQL = "WITH " + PARSED_INVOICES_SQL + "SELECT * FROM dated"

LATEST_INVOICE_DATE_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """
SELECT max(invoice_ts) AS latest_ts, CAST(max(invoice_ts) AS DATE) AS latest_date,
       count(invoice_ts) AS dated_lines, count(*) - count(invoice_ts) AS undated_lines
FROM dated
"""
)


def _metrics_sql(amount: str) -> str:
    return f"""
metrics AS (
  SELECT CustomerID,
         CAST(date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM dated)) AS INTEGER) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency,
         sum({amount}) AS money
  FROM dated GROUP BY CustomerID
)
"""


PRICE_CENTS_SQL = "CAST(UnitPrice AS DECIMAL(18,2))"
LINE_VALUE_CENTS_SQL = "CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,2))"

RFM_METRICS_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + ","
    + _metrics_sql(PRICE_CENTS_SQL)
    + "SELECT CustomerID, Recency, Frequency, CAST(money AS DOUBLE) AS Monetary FROM metrics"
)


def _score_sql(better: str) -> str:
    return f"""CAST(CASE WHEN n = 1 THEN 5
      WHEN 100 * (n - 1 - {better}) > 90 * (n - 1) THEN 5
      WHEN 100 * (n - 1 - {better}) > 75 * (n - 1) THEN 4
      WHEN 100 * (n - 1 - {better}) > 50 * (n - 1) THEN 3
      WHEN 100 * (n - 1 - {better}) > 20 * (n - 1) THEN 2
      ELSE 1 END AS INTEGER)"""


def _scores_sql(amount: str) -> str:
    return (
        "WITH "
        + PARSED_INVOICES_SQL
        + ","
        + _metrics_sql(amount)
        + f""",
ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY Recency ASC NULLS LAST) - 1 AS br,
         rank() OVER (ORDER BY Frequency DESC NULLS LAST) - 1 AS bf,
         rank() OVER (ORDER BY money DESC NULLS LAST) - 1 AS bm
  FROM metrics
),
scored AS (
  SELECT CustomerID, Recency, Frequency, CAST(money AS DOUBLE) AS Monetary,
         {_score_sql("br")} AS R_score, {_score_sql("bf")} AS F_score, {_score_sql("bm")} AS M_score
  FROM ranked
)
SELECT *, R_score + F_score + M_score AS RFM_score FROM scored
ORDER BY RFM_score DESC, CustomerID ASC NULLS LAST
"""
    )


RFM_SCORES_SQL = _scores_sql(PRICE_CENTS_SQL)
RFM_SCORES_LINE_VALUE_SQL = _scores_sql(LINE_VALUE_CENTS_SQL)

RFM_SEGMENT_COUNTS_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL})
SELECT RFM_score, count(*) AS customers, count(*) / (SELECT count(*) FROM scores) AS share
FROM scores GROUP BY RFM_score ORDER BY RFM_score DESC
"""

COUNTRY_DISTINCT_CUSTOMERS_SQL = """
SELECT lower(trim(Country)) AS country, count(DISTINCT CustomerID) AS customers,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM invoice_lines GROUP BY 1
"""

INVOICE_DEDUPE_SQL = "SELECT DISTINCT * FROM invoice_lines"

INVOICE_QUARANTINE_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, invoice_ts,
  CASE WHEN invoice_ts IS NULL THEN 'bad_date'
       WHEN CustomerID IS NULL THEN 'no_customer'
       WHEN UnitPrice IS NULL OR UnitPrice < 0 THEN 'bad_price' END AS reject_reason
FROM parsed
"""
)

CUSTOMER_PURCHASE_SPAN_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """
SELECT CustomerID, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       CAST(date_diff('day', min(invoice_date), max(invoice_date)) AS INTEGER) AS span_days,
       count(DISTINCT InvoiceNo) AS dated_invoices
FROM dated WHERE invoice_date IS NOT NULL AND CustomerID IS NOT NULL GROUP BY CustomerID
"""
)

CUSTOMER_MONTHLY_SPEND_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + f"""
SELECT CustomerID, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, CAST(sum({LINE_VALUE_CENTS_SQL}) AS DOUBLE) AS spend
FROM dated WHERE invoice_date IS NOT NULL AND CustomerID IS NOT NULL GROUP BY 1, 2
"""
)

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH spend AS (
  SELECT lower(trim(Country)) AS country, CustomerID, sum({LINE_VALUE_CENTS_SQL}) AS spend
  FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY spend DESC, CustomerID ASC) AS INTEGER) AS rnk
  FROM spend WHERE spend IS NOT NULL
)
SELECT country, CustomerID, CAST(spend AS DOUBLE) AS spend, rnk FROM ranked WHERE rnk <= 5
"""

RFM_MONTHLY_HISTORY_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """,
good AS (SELECT * FROM dated WHERE invoice_date IS NOT NULL),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date)),
                                      INTERVAL 1 MONTH)) AS m FROM good)
)
SELECT as_of, CustomerID,
       CAST(date_diff('day', max(invoice_date), as_of) AS INTEGER) AS Recency,
       count(DISTINCT InvoiceNo) AS Frequency,
       CAST(sum(CAST(UnitPrice AS DECIMAL(18,2))) AS DOUBLE) AS Monetary
FROM months JOIN good ON good.invoice_date <= months.as_of
GROUP BY as_of, CustomerID
"""
)

RFM_SCORE_MOVES_SQL = f"""
WITH history AS ({RFM_MONTHLY_HISTORY_SQL}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
         rank() OVER (PARTITION BY as_of ORDER BY Recency ASC NULLS LAST) - 1 AS br,
         rank() OVER (PARTITION BY as_of ORDER BY Frequency DESC NULLS LAST) - 1 AS bf,
         rank() OVER (PARTITION BY as_of ORDER BY Monetary DESC NULLS LAST) - 1 AS bm
  FROM history
),
totals AS (
  SELECT as_of, CustomerID, {_score_sql("br")} + {_score_sql("bf")} + {_score_sql("bm")} AS score FROM ranked
)
SELECT t.as_of, p.score AS from_score, t.score AS to_score, count(*) AS customers
FROM totals t LEFT JOIN totals p
  ON p.CustomerID IS NOT DISTINCT FROM t.CustomerID AND p.as_of = last_day(t.as_of - INTERVAL 1 MONTH)
GROUP BY ALL
"""

INVOICE_COUNTRY_MONTHLY_REVENUE_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + f"""
SELECT lower(trim(Country)) AS country, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       count(*) AS lines, CAST(sum({LINE_VALUE_CENTS_SQL}) AS DOUBLE) AS revenue,
       count(DISTINCT CustomerID) AS customers,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / count(*) AS cancelled_share
FROM dated WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + """,
active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM dated WHERE invoice_date IS NOT NULL AND CustomerID IS NOT NULL
),
first AS (SELECT CustomerID, min(month) AS cohort FROM active GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT f.cohort, a.month, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN first f USING (CustomerID) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.month, s.cohort_size
"""
)
