"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal sets count as one. Two sets that similar share at least one of their
smallest shingle hashes, so documents meet in a block for each of these. A shingle that very many
documents have says little, so only documents with too few others meet there. Inside a block every
document is a point: its shingles are hashed to groups, and the number in each group is a
coordinate. The sum of the smaller coordinates of two points bounds their overlap, for single
points as for the corners of an R-tree's boxes, and only pairs that pass are verified on the
sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.components import components
from citygrid.llm.frames import KEY, keyed, map_texts, one_of_each, repeated_keys, stored, table, text_piece, whole_groups
from citygrid.llm.text import LOWER, Spans, Words, mix, signed, window_starts

GROUPS = 256
ONES = np.ones(GROUPS, np.float32)
#: Smallest hashes that bring a document to its blocks, and how many more are kept so that as many common
#: ones can be passed over. For similar sets (0.8) to share only these, 24 of 28 hashes must differ, which has
#: a probability under 1e-12; short sets share another for certain.
SKETCH, SPARE = 24, 4
LEAF = 64


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin."""
    data, offsets = text_piece(batch)
    words = Words(LOWER[data], offsets)
    spans, count = Spans(words.hashes()), np.diff(words.first)
    at = window_starts(words.first, size)
    short = np.flatnonzero((count > 0) & (count < size))
    start, stop = np.append(at, words.first[short]), np.append(at + size, words.first[short + 1])
    rows, values = np.searchsorted(words.first, start, "right") - 1, spans.hashes(start, stop)
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])])[: len(rows)]
    return values[new], np.searchsorted(rows[new], np.arange(batch.num_rows + 1))


def sketches(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Each document's set as its size, a 128-bit digest, its smallest hashes and its point."""
    values, first = shingle_sets(batch, size)
    n, rows = np.diff(first), np.repeat(np.arange(batch.num_rows), np.diff(first))
    digests = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(seed)))]) for seed in (3, 5)]
    points = np.bincount(rows * GROUPS + (values % np.uint64(GROUPS)).astype(np.int64), minlength=len(n) * GROUPS).reshape(-1, GROUPS).astype(np.uint32)
    # at most a fifth of a set is missing in a similar one
    sketch = np.minimum(n, np.minimum(n // 5 + 1, SKETCH) + SPARE)
    keep = np.arange(len(values)) - first[rows] < sketch[rows]
    tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sketch)]), pa.int32()), signed(values[keep]))
    wide = [np.uint8 if p.max(initial=0) < 256 else np.uint32 for p in points]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in KEY), pa.array(n), *(signed(d[first[1:]] - d[first[:-1]]) for d in digests), tokens, pa.array([p.astype(w).tobytes() for p, w in zip(points, wide)])],
        names=[*KEY, "n", "d1", "d2", "tokens", "point"],
    )


def overlap(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """The most shingles that each point can share with ``point``."""
    return np.minimum(points, point) @ ONES


class CountTree:
    """An R-tree over count vectors: boxes of ``LEAF`` points, by size. Points leave it once found."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:3], sizes))  # similar sizes and counts share a box
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.alive = np.ones(len(sizes), bool)
        cuts = np.arange(0, len(sizes), LEAF)
        self.tops, self.low = np.maximum.reduceat(self.points, cuts), np.minimum.reduceat(self.sizes, cuts)
        self.left = np.add.reduceat(self.alive.astype(np.int64), cuts)

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Positions of living points whose overlap with ``point`` may reach the limit of 4/9 of both sizes together."""
        low, high = np.searchsorted(self.sizes, (-(-4 * size // 5), 5 * size // 4 + 1))
        boxes = np.arange(low // LEAF, -(-high // LEAF))
        boxes = boxes[self.left[boxes] > 0]
        boxes = boxes[9 * overlap(self.tops[boxes], point) >= 4 * (size + self.low[boxes])]
        at = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[(at >= low) & (at < high)]
        at = at[self.alive[at]]
        return at[9 * overlap(self.points[at], point) >= 4 * (size + self.sizes[at])]

    def remove(self, at: np.ndarray) -> None:
        self.alive[at] = False
        np.subtract.at(self.left, at // LEAF, 1)


def block_pairs(points: np.ndarray, sizes: np.ndarray, parts: np.ndarray | None) -> list[tuple[int, int]]:
    """Candidate pairs of one block.

    Without ``parts``, enough pairs to connect all points that any chain of candidates connects:
    a found point leaves the tree, so a thousand copies make a thousand pairs. With ``parts``, the
    component of each point, every candidate pair between different ones.
    """
    tree, pairs = CountTree(points, sizes), []
    if parts is not None:
        names, size = np.unique(parts, return_counts=True)
        most = names[np.argmax(size)]  # its points are compared from the other side
        for i in np.flatnonzero(parts != most).tolist():
            others = tree.order[tree.near(points[i], sizes[i])]
            pairs += [(i, j) for j in others[((others > i) | (parts[others] == most)) & (parts[others] != parts[i])].tolist()]
        return pairs
    place = np.argsort(tree.order)
    # copies lie around what they were copied from, and each is nearer to it than to most others
    middle = np.abs(points - points.mean(axis=0)) @ ONES
    for root in np.argsort(middle).tolist():
        if tree.alive[place[root]]:
            tree.remove(place[root : root + 1])
            queue = [root]
            for i in queue:
                found = tree.near(points[i], sizes[i])
                tree.remove(found)
                queue += tree.order[found].tolist()
                pairs += [(i, j) for j in tree.order[found].tolist()]
    return pairs


def candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "block"):
        block, n, ids = batch.column("block").to_numpy(), batch.column("n").to_numpy(), batch.column("set_id").to_numpy()
        points = np.stack([np.frombuffer(p, np.uint8 if len(p) == GROUPS else np.uint32) for p in batch.column("point").to_pylist()]).astype(np.float32)
        parts = batch.column("part").to_numpy() if "part" in batch.schema.names else None
        cuts = np.append(np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])), len(block))
        two = cuts[:-1][np.diff(cuts) == 2]
        close = 9 * overlap(points[two], points[two + 1]) >= 4 * (n[two] + n[two + 1])
        if parts is not None:
            close &= parts[two] != parts[two + 1]
        a, b = two[close].tolist(), (two[close] + 1).tolist()
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if j - i > 2:
                for x, y in block_pairs(points[i:j], n[i:j], None if parts is None else parts[i:j]):
                    a.append(i + x)
                    b.append(i + y)
        x, y = ids[np.array(a, np.int64)], ids[np.array(b, np.int64)]
        pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets have a similarity of 0.8 or more."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def meetings(sets: DataFrame, crowd: int, common: int) -> DataFrame:
    """``block`` and ``set_id``: similar ``sets`` (``set_id``, ``n``, ``tokens``) share at least one block.

    A token of more than ``common`` sets brings only those together whose other tokens are so few that
    all of them could be missing in a similar set. Blocks of more than ``crowd`` sets are dealt into
    pairs of slices.
    """
    tokens = sets.select(F.explode("tokens").alias("token"), "set_id")
    counts = stored(tokens.groupBy("token").agg(F.count("*").alias("members")).where("members > 1"), "counts")
    often = tokens.join(counts.where(F.col("members") > common), "token").select("token", "set_id")
    missing = F.least(F.floor(F.col("n") / 5), F.lit(SKETCH - 1))
    passed = often.groupBy("set_id").agg(F.count("*").alias("passed")).join(sets.select("set_id", "n", F.size("tokens").alias("size")), "set_id")
    bound = passed.where(F.col("size") - F.col("passed") <= missing).select("set_id")
    rare = tokens.join(counts.where(F.col("members") <= common), "token").select("token", "set_id")
    members = stored(rare.union(often.join(bound, "set_id", "left_semi").select("token", "set_id")), "members")
    slices = members.groupBy("token").agg(F.count("*").alias("members")).where("members > 1").select("token", F.ceil(F.col("members") / crowd).alias("slices"))
    own = F.pmod(F.xxhash64("set_id"), F.col("slices"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other")
    dealt = members.join(slices, "token").select("token", "set_id", own.alias("own"), other)
    return dealt.select(F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "set_id")


def near_groups(docs: DataFrame, size: int = 5, crowd: int = 20_000, common: int = 1_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to, directly or through others.

    See ``linked_texts`` for what is linked.
    """
    return linked_texts(docs, size, crowd, common).select("doc_id", "n_shingles", "component_id")


def linked_texts(docs: DataFrame, size: int = 5, crowd: int = 20_000, common: int = 1_000) -> DataFrame:
    """The rows of ``near_groups`` with ``text_key``, and ``first``: whether this text stands for its group.

    A shingle is ``size`` words, lower-cased in ASCII; a shorter text is one shingle. Texts without
    words, and rows without a ``doc_id``, are linked with nothing. Rows that share an id are one
    document. ``meetings`` tells what ``crowd`` and ``common`` are.
    """
    rows = keyed(docs)
    schema = "doc_id long, text_key long, n long, d1 long, d2 long, tokens array<long>, point binary"
    found = stored(map_texts(rows, lambda b: sketches(b, size), schema), "sketches")
    linked = found.where("n > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "text_key", "n", "tokens", "point")).alias("first")
    # a set's own hash names it: equal ids with other texts stay apart
    sets = stored(linked.groupBy("d1", "d2").agg(first).select(F.xxhash64("d1", "d2").alias("set_id"), "d1", "d2", "first.*"), "sets")
    blocks = stored(meetings(sets, crowd, common).join(sets.select("set_id", "n", "point"), "set_id"), "blocks")

    def pairs(members: DataFrame) -> DataFrame:
        tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # rows say little about the work here
        sorted_ = members.repartition(tasks, "block").sortWithinPartitions("block", "set_id")
        return stored(sorted_.mapInArrow(candidate_pairs, "a long, b long").distinct(), "pairs")

    def whole_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, at = shingle_sets(batch, size)
        held = pa.array([values[i:j].tobytes() for i, j in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("set_id"), held], names=["set_id", "shingles"])

    def links(candidates: DataFrame) -> DataFrame:
        ends = candidates.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        texts = rows.join(sets.join(ends, "set_id").select("set_id", *KEY), KEY).dropDuplicates(["set_id"])
        held = stored(map_texts(texts.select("set_id", "text"), whole_sets, "set_id long, shingles binary"), "shingles")
        x, y = (held.select(F.col("set_id").alias(i), F.col("shingles").alias(j)) for i, j in (("a", "x"), ("b", "y")))
        return stored(candidates.join(x, "a").join(y, "b").mapInArrow(similar, "a long, b long"), "links")

    tried = pairs(blocks)
    true = links(tried)
    refused = tried.join(true, ["a", "b"], "left_anti")
    if not refused.isEmpty():  # such a pair may have stood between others: in its blocks, compare all that are still apart
        part = components(true)
        known = F.coalesce("component", "set_id").alias("part")
        ends = refused.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        open_ = blocks.join(blocks.join(ends, "set_id").select("block").distinct(), "block")
        rest = pairs(open_.join(part, open_["set_id"] == part["node"], "left").select("block", "set_id", "n", "point", known))
        true = true.union(links(rest.join(tried, ["a", "b"], "left_anti")))
    return labelled(found, sets, components(true))


def labelled(found: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Carry the components of sets over to documents and name each by its smallest ``doc_id``; of several texts under it, one is first."""
    own = sets.join(parts, sets["set_id"] == parts["node"], "left").select("d1", "d2", *KEY, F.coalesce("component", "set_id").alias("part"))
    names = own.groupBy("part").agg(F.min(F.struct(*KEY)).alias("best"))
    known = own.join(names, "part").select("d1", "d2", "best")
    apart: Column = F.when(F.col("n") > 0, F.col("best.doc_id")).otherwise(F.col("doc_id"))
    first = (F.col("n") == 0) | F.col("doc_id").isNull() | (F.struct(*KEY) == F.col("best"))
    return found.join(known, ["d1", "d2"], "left").select(
        *KEY, F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), apart).alias("component_id"), first.alias("first")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, with all its columns: the smallest id's.

    Texts are judged one by one, also where they share an id. Of rows that repeat both id and text
    one stays. Rows without a ``doc_id`` all do.
    """
    texts = stored(linked_texts(docs).select(*KEY, "first"), "texts")
    rows = keyed(docs, F.struct("*").alias("row")).select(*KEY, "row")
    left = rows.join(texts.where("not first").select(*KEY).distinct(), KEY, "left_anti")
    return one_of_each(left, repeated_keys(texts.where("first"))).select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_groups(table(spark, folder, "documents"))
