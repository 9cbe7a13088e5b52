"""Connected components of a graph given by its links, by alternating star contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours (only larger ones if `upward`, else smaller ones) to its smallest."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upward:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    linked = near.join(least, "node")
    if upward:
        linked = linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for all nodes but the roots.

    `links` holds pairs `a`, `b`. Each round is written to `folder`, which all executors
    share, so a lost executor costs only tasks. The number of rounds grows with the
    logarithm of the number of nodes.
    """
    spark = links.sparkSession
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links, state = links.select(*pair).where("a > b").distinct(), None
    while True:
        path = f"{folder}/links-{uuid.uuid4().hex}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, links = now, _stars(_stars(links, upward=True), upward=False)
