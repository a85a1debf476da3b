"""Session helpers: where jobs keep checkpoints and written tables.

Jobs never choose a machine-local folder on a cluster.  Durable intermediate
results and job outputs go under the shared folder named by the session's
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def make_session(app_name: str = "rowsmith", master: str | None = None, **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions
    and split skewed join partitions at run time.  The session time zone is
    pinned to UTC so calendar dates of instants do not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set and the session runs in local mode, a
    fresh private folder is created and registered as the checkpoint folder.
    A cluster session without the setting is an error: executors could not
    share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="rowsmith-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` a
    single time (an eager ``checkpoint()`` evaluates it once for the job and
    again while saving) and stores it compressed and columnar, so later reads
    prune columns.  The folder belongs to this run and is never reused.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    _INTERMEDIATE.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


_INTERMEDIATE: list[str] = []  # folders that this process wrote through materialize


def remove_intermediate(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` wrote in this process.

    Call it once every result is written or collected: DataFrames that still read these tables fail afterwards.
    """
    while _INTERMEDIATE:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_INTERMEDIATE.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
