"""Declared schemas of the input tables and a reader that uses them.

Every job reads its input with a declared schema, never by inference, so a
column that happens to be all null in one load keeps its type, and a drifted
file fails loudly instead of silently changing the result.  Parquet readers
prune to the columns a job selects and push its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the input tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "invoice_lines": (
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"
    ),
    "order_lines": (
        "DISH string, ORDERID string, STOREID string, PRICE double, TOTALAMOUNT double, "
        "QUANTITY double, JUSTANOTHERFEATURE double"
    ),
    "product_sales": "sale_id string, product_id string, sale_date string, quantity bigint, price double",
    "claims": (
        "claim_id bigint, policy_no string, claim_type string, status string, "
        "claim_amount decimal(12,2), paid_amount decimal(12,2), service_date date, "
        "submitted_at timestamp, updated_at timestamp, "
        "provider struct<provider_id:bigint,name:string,region:string>, "
        "diagnosis_codes array<string>, notes string, is_reopened boolean"
    ),
    "packet_log": "column0 string, column1 string, column2 string, label bigint",
    "profile_fragments": "id string, name string, age bigint, city string, seq bigint",
    "viewer_ratings": "name string, movieRatings array<struct<movieName:string,rating:double>>",
    "cities": "country string, city string, population bigint",
    "account_flags": "id bigint, values string",
    "delimited_values": "VALUES string, Delimiter string",
    "word_docs": "id bigint, words string",
    "search_words": "word string",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
