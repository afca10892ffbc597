"""Connected components of links between rows, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str, rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of a component's size. Each round is stored
    below ``folder``, so that a lost executor repeats one round at most.
    """
    spark, before = links.sparkSession, None
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    for k in range(rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).where("a <> b").distinct()
        )
        edges.write.parquet(f"{folder}/{k}")
        edges = spark.read.parquet(f"{folder}/{k}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(edges.select("b", "b").distinct())
