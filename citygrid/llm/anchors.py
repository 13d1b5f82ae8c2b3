"""Bring together every passage that occurs more than once, without moving the rest of the corpus.

A window of ``k`` consecutive symbols (words or bytes) has an anchor: the ``m`` symbols in it
with the smallest hash. Equal windows have equal anchors, and consecutive windows mostly share
one, so they travel together as one packed string, to the bucket of that anchor; a run of one
repeated word is one string too. Only anchors that occur more than once matter, which a partial
count finds first; text without any of them stays where it is.

An anchor of a passage that a large part of all documents share would fill one bucket. Beyond
``crowd`` symbols the windows are told apart by their own 128-bit hashes instead: counted
partially before the shuffle, and joined back in a way that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.llm.frames import KEY, map_texts, stored, taken, text_piece, whole_groups
from citygrid.llm.text import BYTE_VALUES, Spans, Words, mix, signed, sliding_min, strings, window_starts

LOW = np.uint64(0xFFFFFFFF)
SPAN_SCHEMA = "doc_id long, text_key long, start long, stop long"


@dataclass
class Symbols:
    """A batch of texts as symbols: hashes by seed, the first symbol of each row, and their bytes."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: Callable[[int], np.ndarray]


def as_words(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    words = Words(data, offsets)
    return Symbols(data, words.first, words.starts, words.ends, words.hashes)


def as_bytes(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    at = np.arange(len(data) + 1)
    return Symbols(data, offsets, at[:-1], at[1:], lambda seed: BYTE_VALUES[seed][data])


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``k`` symbols make a window and ``m`` an anchor. ``across`` says that only windows of a
    document with a smaller ``doc_id`` count; otherwise any other occurrence does. ``sort``
    takes the packed strings of whole buckets and returns, for each window of each string,
    whether it is repeated. A bucket holds up to ``crowd`` symbols.
    """

    symbols: Callable[[np.ndarray, np.ndarray], Symbols]
    k: int
    m: int
    across: bool
    sort: Callable[[Symbols, np.ndarray, np.ndarray], np.ndarray]
    crowd: int

    def segments(self, s: Symbols) -> tuple[np.ndarray, ...]:
        """Runs of windows with one anchor: row, first symbol, symbol after the last, anchor, and at how many places it lies."""
        at = window_starts(s.first, self.k)
        if not len(at):
            return (at,) * 3 + (np.zeros(0, np.uint64), at)
        grams = Spans(s.values(0)).windows(self.m)
        # ties fall to the leftmost place, which depends on the window's content alone
        ranked = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
        place = (sliding_min(ranked, self.k - self.m + 1)[at] & LOW).astype(np.int64)
        anchor, moved = grams[place], np.concatenate([[True], place[1:] != place[:-1]])
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]))
        last = np.append(new[1:], len(at)) - 1
        start = at[new]
        return np.searchsorted(s.first, start, "right") - 1, start, at[last] + self.k, anchor[new], np.add.reduceat(moved.astype(np.int64), new)

    def anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, start, stop, anchor, places = self.segments(self.symbols(*text_piece(batch)))
        columns = [*(taken(batch.column(c), rows) for c in KEY), signed(anchor), pa.array(places), pa.array(stop - start)]
        return pa.RecordBatch.from_arrays(columns, names=[*KEY, "anchor", "places", "size"])

    def chosen(self, batch: pa.RecordBatch, column: str) -> tuple[Symbols, tuple[np.ndarray, ...]]:
        """The segments of a batch whose anchors its rows list in ``column``."""
        s = self.symbols(*text_piece(batch))
        rows, start, stop, anchor, _ = self.segments(s)
        lists = batch.column(column)
        wanted = mix(pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) ^ mix(pc.list_parent_indices(lists).to_numpy().astype(np.uint64))
        keep = np.isin(mix(anchor) ^ mix(rows.astype(np.uint64)), wanted)
        return s, (rows[keep], start[keep], stop[keep], anchor[keep])

    def packed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Segments as strings for their buckets."""
        batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("few")), 0), 0))
        s, (rows, start, stop, anchor) = self.chosen(batch, "few")
        a, b = (s.starts[start], s.ends[stop - 1]) if len(start) else (start, stop)
        ends = np.cumsum(b - a)
        inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(a - (ends - (b - a)), b - a)
        text = strings(s.data[inside], np.concatenate([[0], ends]), pa.binary())
        return pa.RecordBatch.from_arrays(
            [*(taken(batch.column(c), rows) for c in KEY), pa.array(start - s.first[rows]), signed(anchor), text], names=[*KEY, "start", "anchor", "text"]
        )

    def single(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Every window of crowded anchors by its own hash."""
        batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("many")), 0), 0))
        s, (_, start, stop, _) = self.chosen(batch, "many")
        count = stop - start - self.k + 1
        at = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
        rows = np.searchsorted(s.first, at, "right") - 1
        codes = [signed(Spans(s.values(seed)).windows(self.k)[at]) for seed in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [*(taken(batch.column(c), rows) for c in KEY), pa.array(at - s.first[rows]), pa.array(at - s.first[rows] + self.k), *codes],
            names=[*KEY, "start", "stop", "a", "b"],
        )

    def sorted_spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated passages of whole buckets, neighbouring windows joined."""
        for batch in whole_groups(batches, "anchor"):
            s = self.symbols(*text_piece(batch))
            at = window_starts(s.first, self.k)
            hit = at[self.sort(s, at, batch.column("doc_id").to_numpy())]
            rows = np.searchsorted(s.first, hit, "right") - 1
            new = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (rows[1:] != rows[:-1])])[: len(hit)]
            head = np.flatnonzero(new)
            last = np.append(head[1:], len(hit))[: len(head)] - 1
            rows = rows[head]
            shift = batch.column("start").to_numpy()[rows] - s.first[rows]
            yield pa.RecordBatch.from_arrays(
                [*(taken(batch.column(c), rows) for c in KEY), pa.array(hit[head] + shift), pa.array(hit[last] + shift + self.k)], names=[*KEY, "start", "stop"]
            )

    def find(self, docs: DataFrame, by_document: DataFrame) -> DataFrame:
        """All repeated passages as (``doc_id``, ``text_key``, ``start``, ``stop``), in symbols.

        ``docs`` is what ``keyed`` returns; ``by_document`` holds the same rows partitioned by key.
        """
        anchors = map_texts(docs.where("doc_id is not null"), self.anchors, "doc_id long, text_key long, anchor long, places long, size long")
        shared = anchors.groupBy("anchor").agg(F.sum("places").alias("n"), F.sum("size").alias("total"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        shared = stored(shared.where("low < high" if self.across else "n > 1").select("anchor", "total"), "anchors")
        few = F.col("total") <= self.crowd
        wanted = anchors.join(shared, "anchor").groupBy(*KEY).agg(
            F.collect_set(F.when(few, F.col("anchor"))).alias("few"), F.collect_set(F.when(~few, F.col("anchor"))).alias("many")
        )
        told = by_document.join(wanted, KEY, "left")
        buckets = map_texts(told, self.packed, "doc_id long, text_key long, start long, anchor long, text binary")
        spans = buckets.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(self.sorted_spans, SPAN_SCHEMA)
        if shared.where(~few).isEmpty():
            return spans
        windows = map_texts(told, self.single, f"{SPAN_SCHEMA}, a long, b long")
        known = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("doc_id").alias("low")).where("n > 1")
        again = windows.join(known, ["a", "b"]).where("doc_id > low" if self.across else "true")
        return spans.unionByName(again.select(*KEY, "start", "stop"))
