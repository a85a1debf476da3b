"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node that each node of an edge can reach, as (node, root).

    Alternates two steps until nothing changes: neighbours greater than a node
    are linked to the least node around it, and then so are the lesser ones.
    Either step keeps the components, and the edges end as stars around each
    component's least node, after a number of rounds that grows with the
    logarithm of the graph.  Every round is written out, which cuts the lineage.
    """
    links = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(
            small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links"
        )
