"""The warehouse read path over JDBC, against an embedded in-memory Derby
database that lives inside the test's own JVM (no server, no port)."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from rowsmith.plans import lake
from rowsmith.sources.warehouse import warehouse_scan


def _derby_url():
    return f"jdbc:derby:memory:wh{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_scan_reads_whole_table_in_parallel(spark, odd_dir):
    cities = spark.read.parquet(f"{odd_dir}/cities.parquet").withColumn("row_id", F.monotonically_increasing_id())
    url = _derby_url()
    opts = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    cities.write.format("jdbc").options(**opts).option("dbtable", "APP.CITIES").save()
    bounds = cities.agg(F.min("row_id"), F.max("row_id")).first()
    read = warehouse_scan(
        spark,
        "jdbc",
        "APP.CITIES",
        {**opts, "partitionColumn": "row_id", "lowerBound": str(bounds[0]), "upperBound": str(bounds[1] + 1),
         "numPartitions": "4"},
    )
    assert read.rdd.getNumPartitions() == 4
    cols = ["country", "city", "population"]
    assert Counter(map(tuple, read.select(*[F.col(c.upper()).alias(c) for c in cols]).collect())) == \
        Counter(map(tuple, cities.select(*cols).collect()))


def test_snapshot_from_jdbc_source(spark, odd_dir, scratch):
    flags = spark.read.parquet(f"{odd_dir}/account_flags.parquet")
    url = _derby_url()
    opts = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    flags.write.format("jdbc").options(**opts).option("dbtable", "APP.FLAGS").save()
    copy = lake.snapshot_table(spark, "jdbc", "APP.FLAGS", opts, scratch + "/wh", "jdbcdb", "public", "flags")
    assert copy.count() == flags.count()
    assert str(copy.inputFiles()[0]).find("/jdbcdb/public/flags/") >= 0
