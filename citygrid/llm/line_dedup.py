"""Remove passages of three or more lines that an earlier document, or an earlier place, already has.

Every three consecutive lines form a window, and windows overlap. The first occurrence of a
window over the whole corpus, by ``doc_id`` and place, stays; the lines under all later ones
go, where overlapping windows merge into one cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import KEY, keyed, map_texts, pieces, span_arrays, table, taken, text_piece, with_spans
from citygrid.llm.text import Spans, Words, covered, cut, signed, strings, window_starts

NEWLINE = 0x0A
WINDOW_SCHEMA = "doc_id long, text_key long, start long, stop long, a long, b long"


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of each text begins, and the index of each text's first line. An empty text has none."""
    marks = np.zeros(len(data) + 1, bool)
    marks[1:][data == NEWLINE] = True
    marks[offsets] = True
    marks[-1] = False
    starts = np.flatnonzero(marks)
    return starts, np.searchsorted(starts, offsets)


def line_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Each ``window`` consecutive lines that hold words: their bytes, and a 128-bit hash of their words."""
    data, offsets = text_piece(batch)
    words = Words(data, offsets)
    starts, _ = line_starts(data, offsets)
    stops = np.append(starts[1:], len(data))
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, stops)
    full = b > a  # blank lines do not count, but go with the lines around them
    starts, stops, a, b = starts[full], stops[full], a[full], b[full]
    first = np.searchsorted(starts, offsets)
    at = window_starts(first, window)
    rows = np.searchsorted(first, at, "right") - 1
    codes = [Spans(Spans(words.hashes(seed)).hashes(a, b)).windows(window)[at] if len(at) else np.zeros(0, np.uint64) for seed in (0, 1)]
    return pa.RecordBatch.from_arrays(
        [*(taken(batch.column(c), rows) for c in KEY), pa.array(starts[at] - offsets[rows]), pa.array(stops[at + window - 1] - offsets[rows] if len(at) else at), *map(signed, codes)],
        names=["doc_id", "text_key", "start", "stop", "a", "b"],
    )


def later_occurrences(windows: DataFrame) -> DataFrame:
    """Windows whose hash (``a``, ``b``) has an earlier occurrence by ``doc_id``, then ``start``.

    Counting is partial before the shuffle, so a window that a third of all documents share costs
    one row a task; the join back is one that adaptive execution can split.
    """
    place = F.struct("doc_id", "start")
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(first, ["a", "b"]).where(place > F.col("first")).select(*KEY, "start", "stop")


def without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_piece(batch)
    starts, first = line_starts(data, offsets)
    gone = covered(len(data), *span_arrays(batch.column("spans"), offsets[:-1]))
    left = cut(data, offsets, gone)
    lost = np.concatenate([[0], np.cumsum(gone[starts])])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), strings(*left), pa.array(np.diff(first)), pa.array(lost[first[1:]] - lost[first[:-1]])],
        names=["doc_id", "text", "n_lines", "n_removed"],
    )


def repeated_lines(rows: DataFrame, window: int) -> DataFrame:
    """What ``keyed`` returns, with the byte ``spans`` to cut from each text."""
    found = map_texts(rows.select(*KEY, "text").where("doc_id is not null"), lambda b: line_windows(b, window), WINDOW_SCHEMA)
    return with_spans(rows, later_occurrences(found))


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut repeated passages of at least ``window`` lines out of every text.

    Returns one row per document: ``doc_id``, ``text`` (what is left), ``n_lines`` and ``n_removed``.
    Lines are equal when their words are; blank lines are no part of a window. Within one text a
    repeated passage goes too, so a line written again and again stays once. Texts with fewer
    lines than a window, empty and null texts come back unchanged (null as empty), as do rows
    without a ``doc_id``. Repeated rows count as one document.
    """
    return map_texts(repeated_lines(keyed(docs), window), without_spans, "doc_id long, text string, n_lines long, n_removed long")


def cut_text(text: str, spans: str) -> Column:
    """The text column without its spans."""

    @F.arrow_udf("string")
    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts, spans, pa.nulls(len(texts), pa.int64())], names=["text", "spans", "doc_id"])
        parts = [without_spans(p).column("text") for p in pieces([whole])]
        return pa.concat_arrays(parts) if parts else texts

    return cut_spans(text, spans)


def cut_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The rows of ``docs`` with all their columns, and ``text`` as ``drop_repeated_lines`` leaves it.

    A document of which nothing but white space is left goes; one that was empty before stays.
    """
    rows = repeated_lines(keyed(docs, F.struct("*").alias("row")), window)
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut_text("text", "spans"))
    left = rows.select(F.col("row").withField("text", text).alias("row"), "spans")
    return left.where(F.col("spans").isNull() | F.col("row.text").rlike(r"\S")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated passages of three or more lines removed."""
    return drop_repeated_lines(table(spark, folder, "documents"))
