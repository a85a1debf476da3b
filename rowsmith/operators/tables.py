"""Writing and maintaining lake tables made of Parquet files.

* ``replace_partitions`` overwrites only the partitions a load contains
  (dynamic partition overwrite): Spark stages the new files and moves whole
  partitions into place at commit, so a load that stops part way leaves the
  table as it was, and a rerun replaces each partition whole.
* ``upsert`` keeps one row per key in a table partitioned by a hash bucket of
  the key.  A batch rewrites only the buckets it touches; the merged rows are
  written to a pending folder first, from which a stopped run is finished.
  Replaying a batch gives the same table, which makes it safe for retried
  jobs and for streaming micro-batches that run again after a restart.
* ``replace_table`` publishes a full snapshot under a new versioned folder and
  then points the catalog table at it, so readers see the old or the new copy,
  never a half-written one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
# Hash buckets of an upserted table; a batch rewrites the buckets it touches.
# Size it so one bucket holds on the order of a gigabyte: a large table wants
# thousands, a small one a few.  It is fixed for the life of a table.
DEFAULT_BUCKETS = 16


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the file system behind ``path``
    (local, HDFS or an object store) without listing the table."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system behind a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def spread(df: DataFrame, times: int) -> DataFrame:
    """Deal the rows evenly to ``times`` as many tasks as read them now, so that a task's share doesn't grow with the table.

    A task that scans compressed columns may hold many times their size in rows.
    """
    return df.repartition(times * max(1, df.rdd.getNumPartitions()))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions of ``by`` present in ``df``."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def rewrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite the partitions in ``df``, whose rows may come from the table itself.

    The rows are first written whole beside the table, from where ``finish_rewrite`` puts them in place, even if a
    run stops half way.  Afterwards neither place holds the old files.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}-rewrite")
    finish_rewrite(df.sparkSession, path, df.schema, by)


def finish_rewrite(spark: SparkSession, path: str, schema: StructType | str, by: Sequence[str]) -> None:
    """Put rewritten partitions in place that a stopped run left beside the table; call it before any other change."""
    waiting = f"{path.rstrip('/')}-rewrite"
    if not table_exists(spark, f"{waiting}/_SUCCESS"):
        return
    rows = spark.read.schema(schema).parquet(waiting)
    if not rows.isEmpty():
        replace_partitions(rows, path, by)
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(waiting)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    bucket_keys: Sequence[str] | None = None,
) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    ``merge(current, updates)`` returns the rows to keep for the touched
    buckets; by default an update replaces the stored row with the same key
    (null keys equal).  ``updates`` must hold at most one row per key.
    ``bucket_keys`` (a subset of ``keys``) places all rows sharing them in one
    bucket, so a later read of those rows prunes to that bucket.
    """
    staged = updates.withColumn(BUCKET, bucket_of(bucket_keys or keys, buckets))
    finish_pending(spark, path)
    if not table_exists(spark, path):
        replace_partitions(staged, path, [BUCKET])
        return
    # The touched bucket ids (at most ``buckets`` rows) are broadcast into a
    # semi join on the partition column, so dynamic partition pruning reads
    # only those buckets of the stored table.
    touched = F.broadcast(staged.select(BUCKET).distinct())
    current = spark.read.schema(staged.schema).parquet(path).join(touched, BUCKET, "left_semi")
    if merge is None:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(staged[k])
            cond = c if cond is None else cond & c
        kept = current.join(staged, cond, "left_anti").unionByName(staged)
    else:
        kept = merge(current, staged)
    pending = f"{pending_dir(path)}/{time.time_ns()}-{uuid.uuid4().hex}"
    kept.select(*staged.columns).write.parquet(pending)
    replace_partitions(spark.read.parquet(pending), path, [BUCKET])
    fs, folder = file_system(spark, pending)
    fs.delete(folder, True)


def pending_dir(path: str) -> str:
    """Where merged buckets of a table wait until they have replaced the old ones."""
    return f"{path.rstrip('/')}-pending"


def finish_pending(spark: SparkSession, path: str) -> None:
    """Put merged buckets in place that a stopped run had written whole but not yet moved.

    Spark replaces a partition by deleting the old folder and moving the new one in.  A
    run stopped in between leaves a bucket missing, and its rows only in the pending
    folder.  The folder is marked when done, not removed, as another run made it.
    """
    if not table_exists(spark, pending_dir(path)):
        return
    fs, folder = file_system(spark, pending_dir(path))
    for found in sorted(str(status.getPath()) for status in fs.listStatus(folder)):
        done = f"{found}/_applied"
        if table_exists(spark, f"{found}/_SUCCESS") and not table_exists(spark, done):
            replace_partitions(spark.read.parquet(found), path, [BUCKET])
            fs.create(file_system(spark, done)[1]).close()


def read_keyed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an upserted table without its bucket column.

    With a ``schema`` a table that only ever got empty batches, and so has no files, can be read too.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).drop(BUCKET)


def read_keyed_for(
    spark: SparkSession, path: str, wanted: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Rows of an upserted table whose ``keys`` appear in ``wanted``.

    ``keys`` must be the table's ``bucket_keys``: the wanted keys' bucket ids
    are broadcast into a semi join on the bucket column, so only those
    buckets are read, and a null-safe semi join on the keys keeps the rows.
    """
    wanted_keys = wanted.select(*keys).distinct()
    touched = F.broadcast(wanted_keys.select(bucket_of(keys, buckets).alias(BUCKET)).distinct())
    stored = spark.read.parquet(path).join(touched, BUCKET, "left_semi")
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(wanted_keys[k])
        cond = c if cond is None else cond & c
    return stored.join(wanted_keys, cond, "left_semi").drop(BUCKET)


def latest_wins(keys: Sequence[str], version: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: per key keep the row with the greatest ``version``; the
    stored row wins a tie, so an older or equal update changes nothing."""

    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        cols = updates.columns
        both = current.select(*cols, F.lit(1).alias("_stored")).unionByName(
            updates.select(*cols, F.lit(0).alias("_stored"))
        )
        best = both.groupBy(*keys).agg(
            F.max_by(F.struct(*cols), F.struct(F.col(version), F.col("_stored"))).alias("_row")
        )
        return best.select("_row.*")

    return merge


def table_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per key on which a table and its copy disagree, with what is wrong.

    ``difference`` is ``missing`` or ``surplus`` if the copy lacks the key or has it
    alone, else ``changed``, with the differing columns in the order of ``source``.
    Null equals null.  Both tables must hold each key once.
    """
    sides = [df.select(key, F.struct(*source.columns).alias(name)) for df, name in ((source, "_a"), (copy, "_b"))]
    missing, surplus = F.col("_b").isNull(), F.col("_a").isNull()
    differing = [
        F.when(~F.col(f"_a.`{c}`").eqNullSafe(F.col(f"_b.`{c}`")), F.lit(c)) for c in source.columns
    ]
    changed = F.when(missing | surplus, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    return (
        sides[0]
        .join(sides[1], key, "full")
        .select(
            key,
            F.when(missing, "missing").when(surplus, "surplus").otherwise("changed").alias("difference"),
            changed.alias("changed_columns"),
        )
        .where("difference <> 'changed' or size(changed_columns) > 0")
    )


def replace_table(
    df: DataFrame,
    name: str,
    table_dir: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Create or replace catalog table ``name`` with the full contents of ``df``.

    For a table format with atomic replace (for example ``iceberg`` in a V2
    catalog) this is ``writeTo(...).createOrReplace()``.  For plain Parquet
    the snapshot is written to a new folder under ``table_dir`` and the
    catalog entry is then pointed at it in one metadata change; a failed or
    stopped run leaves the previous snapshot in place, and a retry writes a
    complete new one.  Earlier snapshot folders are left for the table's
    retention policy to clear.
    """
    spark = df.sparkSession
    properties = dict(properties or {})
    if fmt != "parquet":
        writer = df.writeTo(name).using(fmt).tableProperty("location", table_dir)
        for k, v in properties.items():
            writer = writer.tableProperty(k, v)
        writer.createOrReplace()
        return spark.table(name)

    snapshot = f"{table_dir.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(snapshot)
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    exists = spark.catalog.tableExists(name)
    columns = [(f.name, f.dataType) for f in df.schema]
    if exists and [(f.name, f.dataType) for f in spark.table(name).schema] != columns:
        # The entry's columns can't be replaced in place.  It only points at files, which stay.
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
        if props:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        tblprops = f" TBLPROPERTIES ({props})" if props else ""
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{snapshot}'{tblprops}")
    return spark.table(name)

