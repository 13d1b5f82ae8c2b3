"""Top-k per group, ordered lists, and ordered numbering, as window and aggregate jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """At most k rows per group in the given order, numbered 1, 2, ... (no ties extend it).

    With ``row_number() <= k`` Spark plans a group limit before the shuffle, so
    each task keeps only k rows per group. ``k=None`` ranks every row.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def ranked_counts(counts: DataFrame, group: list[str], item: str, k: int | None, count_col: str = "n") -> DataFrame:
    """Rank items per group by count descending, ties to the lower item."""
    return top_k_per_group(counts, group, [F.col(count_col).desc(), F.col(item).asc()], k)


def nest_ranking(ranked: DataFrame, group: str, fields: list[str], rank_col: str = "rank", out: str = "blocks") -> DataFrame:
    """One row per group holding its entries as a list ordered by rank."""
    entry = F.struct(F.col(rank_col).alias(rank_col), *[F.col(f) for f in fields if f != rank_col])
    return ranked.groupBy(group).agg(F.array_sort(F.collect_list(entry)).alias(out))


def number_rows(df: DataFrame, order: list[Column], partition: list[str] | None = None, col: str = "feature_id") -> DataFrame:
    """Number rows 0, 1, 2, ... in the given order (within each partition if given).

    Used on bounded outputs such as a ranked map; a global numbering of an
    unbounded table would pass through one task.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(col, (F.row_number().over(w) - 1).cast("bigint"))
