"""Reading whole tables from an external warehouse through a Spark connector.

The connector is named by its format (``snowflake``, ``jdbc``, ``parquet``
...) and configured with options supplied by the caller -- typically fetched
from a secret store by the job's launcher.  Options carry credentials, so
nothing here prints or logs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Option naming the source table, per connector format.
_TABLE_OPTION = {"snowflake": "dbtable", "net.snowflake.spark.snowflake": "dbtable", "jdbc": "dbtable"}


def warehouse_scan(spark: SparkSession, fmt: str, table: str, options: dict[str, str]) -> DataFrame:
    """Read the whole of ``table`` through connector ``fmt``.

    For file formats the table is a path.  JDBC reads can be split across
    tasks by passing ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options``.
    """
    reader = spark.read.format(fmt).options(**options)
    option = _TABLE_OPTION.get(fmt)
    if option:
        return reader.option(option, table).load()
    return reader.load(table)
