"""Saved rankings and id lists as text files.

A ranking is saved as one line per borough in the compact form
``u'StatenIsland',[7,30,9,12]`` (borough name without spaces, then block id and
count pairs in rank order). Reloading accepts that form and the raw printed
form ``(u'Staten Island', [(7, 30), (9, 12)])``: the group is the quoted name
before the first ``[``, and the integers after it pair up as (block id, count);
an odd last integer is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.fields import parse_long


def ranking_lines(ranked: DataFrame, group: str = "borough", item: str = "block_id", count: str = "n") -> DataFrame:
    """(group, line): one compact text line per group, entries in rank order."""
    entry = F.struct(F.col("rank"), F.col(item).alias("item"), F.col(count).alias("n"))
    g = ranked.groupBy(group).agg(F.array_sort(F.collect_list(entry)).alias("e"))
    nums = F.flatten(F.transform("e", lambda x: F.array(x["item"].cast("string"), x["n"].cast("string"))))
    line = F.concat(F.lit("u'"), F.regexp_replace(F.col(group), " ", ""), F.lit("',["), F.array_join(nums, ","), F.lit("]"))
    return g.select(F.col(group), line.alias("line"))


def write_ranking_text(lines: DataFrame, path: str) -> None:
    """Write the lines as a text folder, replacing earlier output."""
    lines.select("line").write.mode("overwrite").text(path)


def parse_ranking_lines(text: DataFrame, line_col: str = "value") -> DataFrame:
    """(borough, rank, block_id, n) from saved ranking lines of either form."""
    line = F.col(line_col)
    head = F.substring_index(line, "[", 1)
    rest = F.expr(f"substr({line_col}, length(substring_index({line_col}, '[', 1)) + 1)")
    name = F.regexp_extract(head, r"'([^']*)'", 1)
    ints = F.regexp_extract_all(rest, F.lit(r"([0-9]+)"), 1)
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(ints) / 2).cast("int") - 1),
        lambda i: F.struct(
            (i + 1).alias("rank"),
            F.get(ints, i * 2).cast("bigint").alias("block_id"),
            F.get(ints, i * 2 + 1).cast("bigint").alias("n"),
        ),
    )
    rows = text.where(F.instr(line, "[") > 0).select(
        F.regexp_replace(name, " ", "").alias("borough"),
        F.when(F.size(ints) >= 2, pairs).alias("pairs"),
    )
    return rows.select("borough", F.inline("pairs")).select(
        "borough", F.col("rank").cast("int"), "block_id", "n"
    )


def read_rankings(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Saved ranking files of several periods, {period: path}, as (period, borough, rank, block_id, n)."""
    out = None
    for period, path in paths.items():
        df = parse_ranking_lines(spark.read.text(path)).withColumn("period", F.lit(period))
        out = df if out is None else out.unionByName(df)
    return out.select("period", "borough", "rank", "block_id", "n")


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Block ids, one per text line, trimmed; lines that are not integers drop; repeats stay."""
    t = spark.read.text(path)
    return t.select(parse_long(F.col("value")).alias("block_id")).where(F.col("block_id").isNotNull())
