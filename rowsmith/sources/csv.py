"""Headered CSV files that survive a round trip.

Values are quoted when they hold the separator, quotes or line breaks, and a
quote inside a value is doubled (RFC 4180).  Leading and trailing white space
is kept on both write and read (Spark's CSV writer trims it by default).  A
value that is an empty string comes back as an empty string when quoted; CSV
itself cannot tell an empty string from a missing value in general.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


LINES_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Overwrite ``path`` with headered CSV files of at most ``lines_per_file`` lines.

    Quoted values may span lines, so each file is read by one task; many files keep that task's share small.
    """
    df.write.mode("overwrite").options(**_COMMON).option("maxRecordsPerFile", lines_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headered CSV with a declared schema; no type inference.

    ``multiLine`` lets quoted values span lines.
    """
    return spark.read.schema(schema).options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read headered CSV; infers types only when no schema is given."""
    if schema is not None:
        return read_csv(spark, path, schema)
    return spark.read.options(**_COMMON).option("multiLine", "true").option("inferSchema", "true").csv(path)


INTEGER = r"-?[0-9]+"
INTEGER_PATTERN = rf"^{INTEGER}\z"
NUMBER_PATTERN = rf"^(?:{INTEGER}(?:\.[0-9]+)?(?:E{INTEGER})?|NaN|-?Infinity)\z"


def profile_columns(spark: SparkSession, path: str) -> DataFrame:
    """What each column of undocumented headered CSV files holds, and the narrowest type that fits all of it.

    Per column: ``filled`` fields (neither missing nor empty), different texts among them, and how many are integers
    and numbers.  ``column_type`` is ``bigint``, ``double`` or ``string``.  Every line counts, not a sample.  Equal
    texts are counted before they are shuffled or examined.
    """
    lines = spark.read.options(**_COMMON).option("multiLine", "true").csv(path)
    names = spark.createDataFrame([(name, k) for k, name in enumerate(lines.columns)], "column_name string, _place int")
    fields = lines.toDF(*[f"_{k}" for k in range(len(lines.columns))])
    texts = fields.select(F.posexplode(F.array(*fields.columns)).alias("_place", "text")).where(F.col("text") != "")
    texts = texts.groupBy("_place", "text").agg(F.count(F.lit(1)).alias("n"))
    is_integer, is_number = F.col("text").rlike(INTEGER_PATTERN), F.col("text").rlike(NUMBER_PATTERN)
    found = texts.groupBy("_place").agg(
        F.sum("n").alias("filled"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(is_integer, F.col("n")).otherwise(0)).alias("integers"),
        F.sum(F.when(is_number, F.col("n")).otherwise(0)).alias("numbers"),
        F.bool_and(is_integer & F.col("text").try_cast("bigint").isNotNull()).alias("_fits"),
    )
    counts = ["filled", "distinct_values", "integers", "numbers"]
    fits = F.when(F.col("_fits"), "bigint").when(F.col("numbers") == F.col("filled"), "double").otherwise("string")
    return names.join(found, "_place", "left").select(
        "column_name",
        (F.col("_place") + 1).alias("position"),
        fits.alias("column_type"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
    )
