"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (a, b).

    Random contraction: each round every node joins the neighbour, or itself, that comes first in a
    random order, and the links move on to the joined nodes. A constant share of the nodes goes in
    each round, whatever the graph's shape. In the first round every ``b`` joins an ``a`` instead, so
    that groups whose members are all linked to one centre ``a`` take a single round. Rows with a null
    end and links from a node to itself are ignored; an empty table gives an empty result.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    joined = []
    while not links.isEmpty():
        turn = F.lit(len(joined))
        itself, away = (0, 0) if joined else (1, 2)
        both = links.select(F.col("b").alias("node"), F.col("a").alias("to"), F.lit(0).alias("rank")).union(links.select("a", "b", F.lit(away)))
        nearest = both.groupBy("node").agg(F.min(F.struct("rank", F.xxhash64("to", turn).alias("order"), "to")).alias("first"))
        own = F.struct(F.lit(itself).alias("rank"), F.xxhash64("node", turn).alias("order"), F.col("node").alias("to"))
        into = stored(nearest.select("node", F.least("first", own)["to"].alias("into")), "joined")
        joined.append(into)
        moved = links.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a").join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        links = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = joined.pop()
    while joined:
        later = ends.select(F.col("node").alias("into"), F.col("into").alias("end"))
        ends = joined.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
    ends = stored(ends, "component-ends")
    return ends.join(ends.groupBy("into").agg(F.min("node").alias("component")), "into").select("node", "component")
