"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node``, ``component`` (the smallest node reachable) for every node with an edge.

    Alternates two rewirings until every node points at the smallest node of its component: each
    node links its larger neighbours, then its smaller ones, to the smallest neighbour. The number
    of steps grows with the logarithm of the longest path. Steps are stored, so a lost executor
    costs one step, and a hub's neighbours are never gathered in one row.
    """
    spark = edges.sparkSession

    def settled(df: DataFrame) -> DataFrame:
        return write_and_reopen(df.where("a != b").distinct(), fresh_dir(spark, "components"))

    smallest = F.least("b", F.min("b").over(Window.partitionBy("a")))
    links = settled(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least(F.col("a"), F.min("b").over(Window.partitionBy("a")))
        large = both.withColumn("low", low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # a node without larger neighbours keeps its link to the smallest one
        own = both.withColumn("low", low).select("a", F.col("low").alias("b"))
        links = settled(large.unionByName(own))
        low_links = links.withColumn("low", smallest)
        links = settled(low_links.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(low_links.select("a", F.col("low").alias("b"))))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
