"""Learned jobs: customer segments by k-means, a packet traffic classifier and customers likely to return.

All train and predict with distributed Spark jobs: MLlib's k-means for the
segments, label counts per feature key (plain aggregations) for the
classifier, and MLlib's logistic regression for returning customers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.joins import join_null_safe
from rowsmith.operators.reshape import top1_by
from rowsmith.plans.invoices import rfm_metrics, with_invoice_dates
from rowsmith.plans.purchases import is_cancellation
from rowsmith.session import fresh_output_dir, materialize
from rowsmith.sources.tables import read_table

# -- customer segments --------------------------------------------------------------

SEGMENTS = 4
SEED = 7


def customer_segments(metrics: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Cluster customers on recency, log frequency and signed log spend.

    Features are standardised so no metric dominates by its units.  Customers
    missing a metric get a null segment, and so does everyone if nobody has all metrics.  Segment numbers are ordered by the
    cluster's mean spend, 0 the lowest, so they read the same across runs.
    """
    m = metrics.select(
        "CustomerID", "Recency", "Frequency", F.col("money").cast("double").alias("Monetary")
    )
    m = materialize(m, "segment-metrics")
    complete = m.where(F.col("Recency").isNotNull() & F.col("Monetary").isNotNull())
    if complete.isEmpty():
        return m.withColumn("segment", F.lit(None).cast("int"))
    feats = complete.select(
        "CustomerID",
        F.col("Recency").cast("double").alias("r"),
        F.log1p(F.col("Frequency").cast("double")).alias("f"),
        (F.signum("Monetary") * F.log1p(F.abs("Monetary"))).alias("m"),
        "Monetary",
    )
    vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("CustomerID", "cluster", "Monetary")
    # k rows: the cluster order by mean spend, broadcast for relabelling.
    order = assigned.groupBy("cluster").agg(F.avg("Monetary").alias("_mean"))
    order = order.select("cluster", F.row_number().over(Window.orderBy("_mean", "cluster")).alias("_seg"))
    labelled = assigned.join(F.broadcast(order), "cluster").select(
        "CustomerID", (F.col("_seg") - 1).cast("int").alias("segment")
    )
    return join_null_safe(m, labelled, ["CustomerID"], "left")


def customer_kmeans_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of all customers from their RFM metrics."""
    return customer_segments(rfm_metrics(read_table(spark, tables_dir, "invoice_lines")))


# -- packet classifier ------------------------------------------------------------------

# Back-off chains of feature keys, from most to least specific.  The first
# chain is the per-destination-port baseline.
CHAINS: list[list[str]] = [
    ["dst_port"],
    ["pair_ports", "dst_port"],
    ["flow", "pair_ports", "dst_port"],
]
# Training rows a key needs before its majority label is trusted.
MIN_SUPPORT = 2


def _port(col: str) -> Column:
    return F.regexp_extract(F.col(col), r"\.([^.]*)$", 1)


def packet_features(packets: DataFrame) -> DataFrame:
    """Add feature keys: destination port, (source port, destination port), flow."""
    return packets.select(
        "*",
        F.when(F.col("column2").isNotNull(), _port("column2")).alias("dst_port"),
        F.concat_ws("|", F.coalesce(_port("column1"), F.lit("?")), F.coalesce(_port("column2"), F.lit("?"))).alias(
            "pair_ports"
        ),
        F.concat_ws(">", F.coalesce("column1", F.lit("?")), F.coalesce("column2", F.lit("?"))).alias("flow"),
    )


def majority_labels(train: DataFrame, key: str, min_support: int = 1) -> DataFrame:
    """Per feature key, the most frequent label (ties to the smaller label)."""
    counts = train.groupBy(key, "label").agg(F.count(F.lit(1)).alias("_n"))
    support = train.groupBy(key).agg(F.count(F.lit(1)).alias("_s")).where(F.col("_s") >= min_support)
    best = top1_by(counts, [key], [-F.col("_n"), F.col("label")], ["label"])
    return join_null_safe(best, support.select(key), [key], "left_semi").withColumnRenamed("label", f"_p_{key}")


def predict(rows: DataFrame, train: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Predict by the first key of ``chain`` with a trusted majority label."""
    overall = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    fallback = overall.orderBy(F.col("_n").desc(), F.col("label")).select("label").limit(1).scalar()
    out = rows
    for i, key in enumerate(chain):
        table = majority_labels(train, key, MIN_SUPPORT if i < len(chain) - 1 else 1)
        out = join_null_safe(out, table, [key], "left")
    return out.withColumn("predicted_label", F.coalesce(*[F.col(f"_p_{k}") for k in chain], fallback)).drop(
        *[f"_p_{k}" for k in chain]
    )


def _accuracy() -> Column:
    return F.avg((F.col("predicted_label") == F.col("label")).cast("double"))


def packet_label_classifier(packets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on labelled packets outside the held-out set; label the rest.

    Held-out rows are labelled rows whose capture time ends in digit 0.  The
    back-off depth is chosen on a validation slice of the training rows
    (capture time ending in 9), the baseline chain included, then refit on
    all training rows.  Returns ``(predictions, report)``: predictions for
    held-out and unlabelled rows, and one report row with the chosen chain
    and the held-out accuracy of the model and of the baseline.
    """
    feats = packet_features(packets)
    labelled = F.col("label").isNotNull()
    held = labelled & F.col("column0").endswith("0")
    train = materialize(feats.where(labelled & ~F.col("column0").endswith("0")), "classifier-train")
    fit = train.where(~F.col("column0").endswith("9"))
    valid = train.where(F.col("column0").endswith("9"))
    scores = [predict(valid, fit, chain).agg(_accuracy().alias("a")).first()["a"] or 0.0 for chain in CHAINS]
    best = max(range(len(CHAINS)), key=lambda i: (scores[i], -i))
    targets = feats.where(held | ~labelled)
    pred = predict(targets, train, CHAINS[best])
    held_pred = pred.where(F.col("label").isNotNull())
    base_pred = predict(targets.where(F.col("label").isNotNull()), train, CHAINS[0])
    report = held_pred.agg(_accuracy().alias("accuracy")).select(
        F.lit("+".join(CHAINS[best])).alias("model"),
        "accuracy",
        base_pred.agg(_accuracy()).scalar().alias("baseline_accuracy"),
    )
    return pred.select("column0", "column1", "column2", "label", F.col("predicted_label").cast("long")), report


def packet_label_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted traffic class of held-out and unlabelled packets.

    The report with the accuracies of the model and the baseline is written to ``report``, beside ``predictions``.
    """
    out = fresh_output_dir(spark, "packet-labels")
    predictions, report = packet_label_classifier(read_table(spark, tables_dir, "packet_log"))
    report.write.parquet(f"{out}/report")
    predictions.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


# -- customers who will buy again ---------------------------------------------------------

RETURN_DAYS = 90
# Weight of the overall share in the share of customers with an equal number of invoices.
PRIOR_CUSTOMERS = 20
HABITS = ["invoices", "since_last", "since_first", "items"]


def purchases_by_day(lines: DataFrame) -> DataFrame:
    """Bought items per customer, invoice and day; dates are parsed once per invoice."""
    bought = lines.where(F.col("CustomerID").isNotNull() & ~is_cancellation() & (F.col("Quantity") > 0))
    visits = bought.groupBy("CustomerID", "InvoiceNo", "InvoiceDate").agg(
        F.sum(F.col("Quantity").cast("double")).alias("items")
    )
    visits = materialize(with_invoice_dates(visits), "purchases")
    return visits.where(F.col("invoice_date").isNotNull()).select("CustomerID", "InvoiceNo", "invoice_date", "items")


def purchase_habits(purchases: DataFrame, as_of: date) -> DataFrame:
    """Each customer's habits as they were known at the end of a day: invoices, days since the last and first, items."""
    days = F.datediff(F.lit(as_of), "invoice_date")
    invoices = purchases.where(F.col("invoice_date") <= F.lit(as_of)).groupBy("CustomerID", "InvoiceNo").agg(
        F.min(days).alias("last"), F.max(days).alias("first"), F.sum("items").alias("items")
    )
    return invoices.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("last").alias("since_last"),
        F.max("first").alias("since_first"),
        F.sum("items").alias("items"),
    )


def share_model(train: DataFrame, prior: float = PRIOR_CUSTOMERS) -> Callable[[DataFrame], DataFrame]:
    """Add ``chance``: the share that returned among training customers with as many invoices, drawn to that of all."""
    returned = F.col("returned").cast("double")
    overall = train.agg(F.avg(returned)).first()[0]
    overall = 0.5 if overall is None else overall
    shares = train.groupBy("invoices").agg(
        ((F.sum(returned) + prior * overall) / (F.count(F.lit(1)) + prior)).alias("chance")
    )
    return lambda rows: rows.join(shares, "invoices", "left").select(*rows.columns, F.coalesce("chance", F.lit(overall)).alias("chance"))


def habit_model(train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Add ``chance`` by a logistic regression on the habits."""
    inputs = [f"_{h}" for h in HABITS]

    def assembled(rows: DataFrame) -> DataFrame:
        logs = rows.withColumns({name: F.log1p(h) for name, h in zip(inputs, HABITS, strict=True)})
        return VectorAssembler(inputCols=inputs, outputCol="_features").transform(logs)

    labelled = assembled(train).withColumn("_label", F.col("returned").cast("double"))
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=0.001
    ).fit(labelled)
    return lambda rows: model.transform(assembled(rows)).select(
        *rows.columns, F.get(vector_to_array("_probability"), 1).alias("chance")
    )


def squared_error(rows: DataFrame) -> float | None:
    """Mean squared error of ``chance`` against ``returned``."""
    return rows.agg(F.avg((F.col("chance") - F.col("returned").cast("double")) ** 2)).first()[0]


def customer_return_prediction(lines: DataFrame, output_path: str) -> DataFrame:
    """Predict which customers buy again within 90 days, learned from what they did in the last 90 days of the table.

    Returns the held-out customers, whose id is divisible by 5, with whether they came back.  Of the two models the one
    with the lower error on a part of the training customers is used.  Writes ``chances`` (of every customer, for the 90
    days after the latest purchase) and ``report`` (the held-out error, and that of the plain share of training customers
    with equal invoices) under ``output_path``, replacing earlier ones.  Without training customers every chance is one half.
    """
    purchases = purchases_by_day(lines)
    latest = purchases.agg(F.max("invoice_date")).first()[0] or date(1970, 1, 1)  # any day does for an empty table
    cut = latest - timedelta(days=RETURN_DAYS)
    later = purchases.where(F.col("invoice_date") > F.lit(cut)).select("CustomerID").distinct()
    customers = purchase_habits(purchases, cut).join(later.withColumn("returned", F.lit(True)), "CustomerID", "left")
    customers = materialize(customers.fillna(False, ["returned"]), "customer-habits")
    fold = F.pmod("CustomerID", F.lit(5))
    train, held_out = customers.where(fold != 0), customers.where(fold == 0)

    fitting, trial = train.where(fold != 1), train.where(fold == 1)
    model = share_model(train)
    if not fitting.isEmpty() and not trial.isEmpty():
        by_share, by_habit = (squared_error(make(fitting)(trial)) for make in (share_model, habit_model))
        model = habit_model(train) if by_habit < by_share else model
    predicted = materialize(model(held_out), "return-chances")

    errors = [(squared_error(predicted), squared_error(share_model(train, prior=0)(held_out)))]
    report = lines.sparkSession.createDataFrame(errors, "error double, baseline_error double")
    report.write.mode("overwrite").parquet(f"{output_path}/report")
    chances = model(purchase_habits(purchases, latest)).select("CustomerID", "chance")
    chances.write.mode("overwrite").parquet(f"{output_path}/chances")
    return predicted.select("CustomerID", "invoices", "returned", "chance")


def customer_return_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out customers with the predicted chance that they buy again; everyone's chances are written."""
    return customer_return_prediction(read_table(spark, tables_dir, "invoice_lines"), fresh_output_dir(spark, "returns"))
