"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour, and
then its smaller ones. The graph keeps its components and turns into stars
around their smallest nodes in about log(n) rounds. A round is two joins and
two aggregations over links; no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialized


def contracted(links: DataFrame) -> DataFrame:
    """One round: ``links`` has rows (a, b) with a > b, each once, and so has the result."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node that a link joins to a smaller one; ``root`` is its component's smallest node.

    Links are undirected; links of a node to itself, null ends and repeats count for nothing.
    """
    spark = links.sparkSession
    ordered = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now, before = materialized(spark, ordered.distinct(), "component-links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now, before = materialized(spark, contracted(now), "component-links"), state
