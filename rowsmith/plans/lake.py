"""Loading and copying tables: CSV exports, month-partitioned lake loads,
warehouse snapshots and incremental claim merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import month_start
from rowsmith.operators.tables import (
    BUCKET,
    finish_rewrite,
    latest_wins,
    read_keyed,
    replace_partitions,
    replace_table,
    rewrite_partitions,
    upsert,
)
from rowsmith.plans.claims import CLAIM_COLUMNS, latest_versions, with_validity
from rowsmith.plans.invoices import INVOICE_COLUMNS, PARSED_INVOICES_SQL, with_invoice_dates
from rowsmith.session import fresh_output_dir
from rowsmith.sources.csv import read_csv, write_csv
from rowsmith.sources.tables import SCHEMAS, read_table, table_path
from rowsmith.sources.warehouse import warehouse_scan

# -- invoice export as CSV ---------------------------------------------------


def invoice_csv_roundtrip(lines: DataFrame, path: str) -> DataFrame:
    """Write invoice lines as headered CSV, then read them back with the declared schema."""
    write_csv(lines.select(*INVOICE_COLUMNS), path)
    return read_csv(lines.sparkSession, path, SCHEMAS["invoice_lines"])


def invoice_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_output_dir(spark, "invoice_csv")
    return invoice_csv_roundtrip(read_table(spark, tables_dir, "invoice_lines"), out)


# -- month-partitioned lake load ----------------------------------------------

LAKE_COLUMNS = INVOICE_COLUMNS + ["invoice_ts", "invoice_date", "invoice_month"]
LAKE_SCHEMA = SCHEMAS["invoice_lines"] + ", invoice_ts timestamp_ntz, invoice_date date, invoice_month date"


def load_invoice_months(lines: DataFrame, path: str) -> None:
    """Load parsed lines into the lake table, replacing only the months present.

    Undated lines form their own (null) month partition.  Months absent from
    the load are untouched; a rerun replaces each present month as a whole.
    """
    finish_rewrite(lines.sparkSession, path, LAKE_SCHEMA, ["invoice_month"])
    parsed = with_invoice_dates(lines).withColumn("invoice_month", month_start("invoice_date"))
    replace_partitions(parsed.select(*LAKE_COLUMNS), path, ["invoice_month"])


def read_invoice_lake(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).parquet(path).select(*LAKE_COLUMNS)


def erase_customers(spark: SparkSession, path: str, customers: DataFrame) -> None:
    """Remove the customers listed in ``customers.CustomerID`` from the lake table; their lines stay, without an id.

    Only months in which they bought are rewritten, so erasing again changes nothing.  The list is sent to every task,
    so that the table needn't be shuffled to meet it; erase hundreds of millions in several runs.  A stopped run is finished by
    the next erasure or load.  Folders named ``.spark-staging-*``, which a stopped writer may leave in the table, are
    not read by anyone but may hold old lines; clear them once no writer runs.
    """
    finish_rewrite(spark, path, LAKE_SCHEMA, ["invoice_month"])
    listed = F.broadcast(customers.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct())
    table = read_invoice_lake(spark, path)
    touched = table.join(listed, "CustomerID", "left_semi").select("invoice_month").distinct().collect()  # months
    if not touched:
        return
    month = F.col("invoice_month")
    rows = table.where(month.isin([r[0] for r in touched if r[0]]) | (month.isNull() & F.lit((None,) in touched)))
    rows = rows.join(F.broadcast(listed.withColumn("_erased", F.lit(True))), "CustomerID", "left")
    kept = F.when(F.col("_erased").isNull(), F.col("CustomerID"))
    rewrite_partitions(rows.withColumn("CustomerID", kept).select(*LAKE_COLUMNS), path, ["invoice_month"])


def invoice_lake_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all invoice lines into a month-partitioned lake table and read it back."""
    out = fresh_output_dir(spark, "invoice_lake")
    load_invoice_months(read_table(spark, tables_dir, "invoice_lines"), out)
    return read_invoice_lake(spark, out)


# -- warehouse snapshot --------------------------------------------------------

# Table properties of the lake copy, for formats that have such.
SNAPSHOT_PROPERTIES = {"iceberg": {"format-version": "2"}}


def snapshot_table(
    spark: SparkSession,
    source_format: str,
    source_table: str,
    source_options: dict[str, str],
    warehouse: str,
    db: str,
    schema: str,
    table: str,
    target_format: str = "parquet",
) -> DataFrame:
    """Full refresh of lake table ``db.table`` from a warehouse table.

    All rows and columns are copied unchanged.  The copy is stored under
    ``<warehouse>/<db>/<schema>/<table>/`` and published atomically (see
    ``replace_table``).  Connection options are passed through and never
    logged.
    """
    source = warehouse_scan(spark, source_format, source_table, source_options)
    table_dir = f"{warehouse.rstrip('/')}/{db}/{schema}/{table}"
    return replace_table(source, f"{db}.{table}", table_dir, target_format, SNAPSHOT_PROPERTIES.get(target_format))


def snapshot_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the claims table in full into lake table ``db.claims``."""
    warehouse = fresh_output_dir(spark, "warehouse")
    return snapshot_table(
        spark, "parquet", table_path(tables_dir, "claims"), {}, warehouse, "db", "public", "claims"
    ).select(*CLAIM_COLUMNS)


# -- incremental merge of claim versions ------------------------------------------


def merge_claim_versions(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Upsert a batch of claim versions: a claim is inserted when new and
    replaced only by a version with a later ``updated_at``.  Re-merging a
    batch, or merging batches out of order, leaves the same table."""
    upsert(spark, target, latest_versions(batch), ["claim_id"], merge=latest_wins(["claim_id"], "updated_at"))


def read_current_claims(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target, SCHEMAS["claims"]).select(*CLAIM_COLUMNS)


# -- full history of claim versions -------------------------------------------------


HISTORY_SCHEMA = SCHEMAS["claims"] + ", valid_from timestamp, valid_to timestamp, is_current boolean"


def merge_claim_history(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Add claim versions to a history table and correct the validity intervals around them.

    Batches may come in any order.  A version is known by its claim and
    ``updated_at``, so merging one again changes nothing.
    """
    key = ["claim_id", "updated_at"]

    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        versions = [BUCKET, *CLAIM_COLUMNS]
        return with_validity(current.select(*versions).unionByName(updates.select(*versions)).dropDuplicates(key))

    versions = with_validity(batch.select(*CLAIM_COLUMNS).dropDuplicates(key))
    upsert(spark, target, versions, key, merge=merge, bucket_keys=["claim_id"])


def read_claim_history(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target, HISTORY_SCHEMA).select(*CLAIM_COLUMNS, "valid_from", "valid_to", "is_current")


def claims_validity_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all claims as a table in which any past moment can be looked up."""
    target = fresh_output_dir(spark, "claims_history")
    merge_claim_history(spark, target, read_table(spark, tables_dir, "claims"))
    return read_claim_history(spark, target)


# The expected result as DuckDB SQL: the lake table holds every parsed line with its month.
INVOICE_LAKE_LOAD_SQL = (
    "WITH "
    + PARSED_INVOICES_SQL
    + "SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM dated"
)

# The expected result as DuckDB SQL: the lake copy holds exactly the source rows.
SNAPSHOT_CLAIMS_SQL = "SELECT * FROM claims"
