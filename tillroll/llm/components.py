"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.llm.storage import stored


def _to_least(links: DataFrame, of: str, to: str) -> DataFrame:
    """Each link's ``of`` joined with the least ``to`` it is linked to, itself included.

    The hashed second key gives both sides a shuffle, so that a node with very
    many links can be split.
    """
    least = (links.groupBy(of).agg(F.min(to).alias("least"))
             .select(of, F.xxhash64(of).alias("spread"), F.least(of, "least").alias("least")))
    return links.withColumn("spread", F.xxhash64(of)).join(least, [of, "spread"]).drop("spread")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) with the smallest id that they reach.

    Links move to the smallest neighbour in turns, first those to larger nodes,
    then those to smaller ones, until every component is a star. Returns
    ``node`` and ``component``; links of a node to itself are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _to_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smaller = _to_least(larger, "a", "b")
        smaller = (smaller.select("a", F.col("least").alias("b"))
                   .union(smaller.where("b != least").select("b", "least")).distinct())
        links = stored(smaller, "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
