import os

from pyspark.sql import functions as F

from rowsmith.session import materialize, remove_intermediate, shared_dir


def test_materialize_writes_under_the_shared_folder(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    stored = materialize(df, "squares")
    folder = shared_dir(spark).rstrip("/").split("/")[-1]
    assert stored.inputFiles() and all(f"/{folder}/squares-" in f for f in stored.inputFiles())
    assert sorted(r.sq for r in stored.collect()) == [i * i for i in range(10)]


def test_intermediate_tables_can_be_removed(spark):
    stored = materialize(spark.range(3), "numbers")
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    remove_intermediate(spark)
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))
