"""Generated inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_source(spark: SparkSession, n: int, buckets: int) -> DataFrame:
    """Ids ``0..n-1`` with ``key = id % buckets``, generated in parallel."""
    return spark.range(n).withColumn("key", F.col("id") % buckets)
