"""Set operations on keyed rows: pooling ordered rankings and removing served keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remove_bag(rows: DataFrame, removals: DataFrame, key: str, order: list[Column], within: tuple[str, ...] = ()) -> DataFrame:
    """Multiset difference that keeps order: each removal line takes away the earliest
    remaining row with its key, and only that one; lines matching nothing do nothing.

    Row i (1-based, in ``order``) of a key survives when i exceeds the number of
    removal lines of that key. Only the keys' counts meet the rows, so a key
    with many removal lines costs one aggregated row. ``within`` names columns whose
    every value is a list of its own that all removals apply to.
    """
    k = removals.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__removed"))
    w = Window.partitionBy(*within, key).orderBy(*order)
    r = rows.withColumn("__pos", F.row_number().over(w)).join(k, key, "left")
    return r.where(F.col("__pos") > F.coalesce(F.col("__removed"), F.lit(0))).drop("__pos", "__removed")


def remove_set(rows: DataFrame, removals: DataFrame, key: str) -> DataFrame:
    """Drop every row whose key appears among the removals."""
    return rows.join(removals.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")
