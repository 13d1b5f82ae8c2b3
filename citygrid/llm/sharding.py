"""Deal documents to weighted shards through a hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from a hash of the
document's id and the child's name, stretched by the weight below that child, and the smallest
draw wins. A child's draw depends on its own weight alone, so when weights change, documents move
only out of branches that lost weight or into branches that gained some. A new shard that
stands in a region of its own therefore takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.llm.frames import stored, table

#: Region -> rack -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]
EIGHT_SHARDS: Tree = {
    "east": {"east-1": {0: 1.0, 1: 1.0}, "east-2": {2: 1.0, 3: 1.0}},
    "west": {"west-1": {4: 1.0, 5: 1.0}, "west-2": {6: 1.0, 7: 1.0}},
}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def levels(tree: Tree) -> list[list[list[tuple[str, float, int]]]]:
    """For each level, the children of every parent: name, weight and number. Branches without weight are left out."""
    regions, racks, shards = [], [], []
    for region, region_racks in tree.items():
        inside = []
        for rack, rack_shards in region_racks.items():
            own = [(f"{region}/{rack}/{shard}", float(weight), shard) for shard, weight in rack_shards.items() if weight > 0]
            if own:
                inside.append((f"{region}/{rack}", sum(w for _, w, _ in own), len(shards)))
                shards.append(own)
        if inside:
            regions.append((region, sum(w for _, w, _ in inside), len(racks)))
            racks.append(inside)
    if not regions:
        raise ValueError("no shard has a weight above 0")
    return [[regions], racks, shards]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``tree`` gives a key. Equal keys, and all null keys, share a shard."""

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(share) / child["weight"]).alias("draw"), child["number"].alias("number"))

    at = F.lit(0)
    for level in levels(tree):
        children = F.array(*[F.array(*[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight"), F.lit(i).alias("number")) for n, w, i in own]) for own in level])
        at = F.array_min(F.transform(F.get(children, at), draw))["number"]
    return at


def deal(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``law``, ``shard``, ``slot``
    and ``grown_shard``, its shard in the tree ``grown`` (null without one).

    ``law`` is "key": the id and the tree alone decide, so rows that repeat an id, and rows without one,
    share a shard. A null text counts as empty. Slots number each shard's rows from 0 without a gap, in the
    order in which the table is read: each input partition is numbered by itself, and starts after the
    rows that earlier partitions put in the shard.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        docs["doc_id"].alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(docs["doc_id"], tree).alias("shard"),
        (shard_of(docs["doc_id"], grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(rows, "dealt")  # numbers of partitions and rows must not change between the two uses
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("part", "shard").agg(F.count("*").alias("n")).select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part", "shard").orderBy("place")) - 1
    return rows.withColumn("nth", nth).join(before, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("before") + F.col("nth")).alias("slot"), "grown_shard"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight equal shards, and where each would lie with a ninth."""
    return deal(table(spark, folder, "documents"), EIGHT_SHARDS, with_shard(EIGHT_SHARDS, 8))
