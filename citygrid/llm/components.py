"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.llm.frames import stored


def star(edges: DataFrame, small: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: larger neighbours of each node, or smaller ones and itself.

    Minima are counted partially before the shuffle and joined back, so a node that very many
    others link to is no group of its own.
    """
    both = edges.select("u", "v") if small else edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    tied = both.join(least, "u")
    if small:
        moved = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    else:
        moved = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of edges (``a``, ``b``) but the smallest ones.

    Alternates the two star steps until nothing changes, in a number of rounds that grows with
    the logarithm of the longest chain.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    state = None
    while True:
        now = stored(star(star(now, small=False), small=True), "edges")
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
