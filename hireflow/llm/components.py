"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.config import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of links (a, b) the smallest node it can reach, as (node, component).

    Rounds alternate between two steps until nothing changes. First every node links its
    larger neighbours to its smallest one, then every node links its smaller neighbours
    to the smallest of them. Paths halve in about each round, and no node's neighbours are
    ever gathered in one row. Links from a node to itself and null nodes are left out."""
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        joined = spread.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(joined.union(least).distinct())
