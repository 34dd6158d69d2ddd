"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import shared_scratch


def _hook(edges: DataFrame) -> DataFrame:
    """Link every neighbour of ``a`` (and ``a`` itself) to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = edges.join(least, "a")
    return met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    ``edges`` has integer columns ``a`` and ``b``; order, repeats and loops don't matter. Each round
    links first the larger neighbours and then the smaller ones of every node to its smallest
    neighbour, until every component is a star. Each round is written to the shared folder, so
    lineage stays short and a lost executor costs one round at most.
    """
    at, step, before = shared_scratch(spark, "components"), 0, None
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{at}/{step}")
        edges = spark.read.parquet(f"{at}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = now, step + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hook(both).where("a > b").distinct()
        edges = _hook(larger).where("a > b").distinct()
