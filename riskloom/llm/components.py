"""Connected components of a link table, by alternating star contraction.

Every round hooks each vertex to the smallest neighbour it knows, so the number
of rounds grows with the logarithm of the longest path.  Each round is written
to the shared folder: it cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import fresh_path


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Relink neighbours of each vertex to the smallest vertex among them and itself."""
    if both_ways:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = pairs.join(smallest, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``vertex, root`` for every vertex that has a link; root is the smallest reachable vertex.

    ``links`` has two comparable columns ``a`` and ``b``; repeated links, both
    directions and links of a vertex to itself are allowed.  Null ends are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        path = fresh_path(spark, "components")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("root"))).distinct()
        seen = state
        links = _towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False)
