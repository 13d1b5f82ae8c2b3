"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only how many documents have each length matters for the plan, at most one number for each
token of a sequence, so it is made on the driver by linear grouping: large lengths are rounded
up to the largest of their group, groups holding equally many documents; a linear program over
the few sizes left chooses how to combine them; actual documents then take the places, and the
rest goes, largest first, wherever it fits best. Spark does everything that grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.llm.frames import kept, keyed, pieces, stored, table
from citygrid.llm.tokens import Encoder, vocabulary

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """The linear program of cutting stock: combinations of ``sizes`` and how many sequences take each.

    Columns are generated as needed: the best new combination under the current prices is a knapsack.
    """
    basis = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(basis)
    rest = np.arange(capacity + 1) - sizes[:, None]
    fits, rest = rest >= 0, np.maximum(rest, 0)
    for _ in range(50 * len(sizes)):  # an early end leaves a valid plan
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        # the best value in each room with one more document at a time
        value, choices = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            with_one = np.where(fits, value[rest] + price[:, None], 0)
            choices.append(np.argmax(with_one, axis=0))
            value = np.max(with_one, axis=0)
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        for choice in reversed(choices):
            if room >= sizes.min():
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        basis[:, out], used[out] = column, step
    return [(basis[:, i].astype(int), used[i]) for i in range(len(sizes))]


class Plan:
    """Sequences with equal contents are kept as one entry: free room -> [(first sequence, how many)]."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity, self.sequences = counts.copy(), capacity, 0
        self.rank = np.zeros_like(counts)
        self.room: dict[int, list[tuple[int, int]]] = {}
        #: length, rank of the first document, of the last, first sequence, documents in each sequence
        self.places: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, first: int, sequences: int, each: int) -> None:
        n, rank = sequences * each, int(self.rank[length])
        self.places.append((length, rank, rank + n - 1, first, each))
        self.rank[length] += n
        self.left[length] -= n

    def free(self, room: int, first: int, sequences: int) -> None:
        if sequences:
            self.room.setdefault(room, []).append((first, sequences))

    def combine(self, smallest: int, groups: int) -> None:
        """Linear grouping of the lengths from ``smallest`` on."""
        lengths = np.flatnonzero(self.left[smallest:])[::-1] + smallest
        if not len(lengths):
            return
        above = np.cumsum(self.left[lengths]) - self.left[lengths]
        group = above * groups // self.left[lengths].sum()
        members = [lengths[group == g].tolist() for g in np.unique(group)]
        sizes = np.array([m[0] for m in members])
        for combination, times in configurations(sizes, np.array([self.left[m].sum() for m in members], float), self.capacity):
            times = int(min([times + 1e-6, *(self.left[m].sum() // c for m, c in zip(members, combination) if c)]))
            alike = [(self.sequences, times, self.capacity)] if times else []
            self.sequences += times
            slots = np.repeat(np.arange(len(sizes)), combination).tolist()
            for slot, g in enumerate(slots, 1):
                split = []
                for first, n, room in alike:
                    while n:  # the longest document of each group takes its place, and the last place what fits it best
                        length = next((x for x in members[g] if self.left[x] and x <= room), 0)
                        if slot == len(slots) or not length:
                            length = int(np.max(np.flatnonzero(self.left[: room + 1]), initial=0))
                        if not length:
                            split.append((first, n, room))
                            break
                        k = int(min(n, self.left[length]))
                        self.place(length, first, k, 1)
                        split.append((first, k, room - length))
                        first, n = first + k, n - k
                alike = split
            for first, n, room in alike:
                self.free(room, first, n)

    def best_fit(self) -> None:
        """Put what is left, longest first, where the least room remains."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                room = min((r for r in self.room if r >= length), default=None)
                if room is None:
                    room, first = self.capacity, self.sequences
                    n = int(-(-self.left[length] // (room // length)))
                    self.sequences += n
                else:
                    first, n = self.room[room].pop()
                    if not self.room[room]:
                        del self.room[room]
                each = int(min(room // length, self.left[length]))
                k = int(min(n, self.left[length] // each))
                self.place(length, first, k, each)
                self.free(room - each * length, first, k)
                self.free(room, first + k, n - k)


def plan_sequences(counts: np.ndarray, capacity: int, groups: int = 48) -> Plan:
    """Places for ``counts[length]`` pieces of each length up to ``capacity``."""
    plan = Plan(counts, capacity)
    plan.combine(max(1, capacity // 6), groups)
    plan.best_fit()
    return plan


def cut_pieces(batches: Iterator[pa.RecordBatch], content: str, fold: bool, end: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = kept(("words", content, fold), lambda: Encoder(content, fold))
    seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in pieces(batches):
        tokens, first = encode.encode(batch.column("text"), end)
        count = -(-np.diff(first) // capacity)
        rows = np.repeat(np.arange(batch.num_rows), count)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        start = piece * capacity
        length = np.minimum(np.diff(first)[rows] - start, capacity)
        order = np.argsort(length, kind="stable")
        nth = np.empty(len(rows), np.int64)
        nth[order] = np.arange(len(rows)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
        seen += np.bincount(length, minlength=capacity + 1)
        held = tokens.astype("<u4")
        crc = [zlib.crc32(held[a : a + n]) for a, n in zip((first[rows] + start).tolist(), length.tolist())]
        columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), *map(pa.array, (start, length)), pa.array(crc, pa.int64()), pa.array(np.full(len(rows), task), pa.int32()), pa.array(nth)]
        yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")])


def pack(docs: DataFrame, tokenizer: str, end: int, capacity: int = 2048, fold: bool = False) -> DataFrame:
    """Place every token of every text in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file, and ``fold`` says that it ignores case. Each
    text is followed by the id ``end``; a null text is an empty one. Only documents of more than
    ``capacity`` tokens are cut. Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start``
    in its document, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence.
    Rows that repeat an id, or have none, are packed like others.
    """
    spark = docs.sparkSession
    found = stored(keyed(docs).mapInArrow(lambda b: cut_pieces(b, tokenizer, fold, end, capacity), PIECE_SCHEMA), "pieces")
    by_task = found.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[row.length] = row.n
    places = spark.createDataFrame(plan_sequences(counts, capacity).places, "length long, low long, high long, first long, each long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("nth")
    ranked = found.join(base, ["task", "length"]).withColumn("rank", rank)
    # the plan has a few thousand rows at any size of the corpus
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & F.col("rank").between(F.col("low"), F.col("high"))).drop(places["length"])
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as word-level BPE ids in sequences of up to 2,048 tokens."""
    return pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end=0, fold=True)
