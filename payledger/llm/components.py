"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.session import shared_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs ``a``, ``b`` of integers in any order, repeated or not; nulls link nothing.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node that isn't the
    smallest of its own component.  Each step is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = _smallest_neighbour(both).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        smallest = _smallest_neighbour(large)
        edges = (large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
