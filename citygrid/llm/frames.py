"""What the corpus operators share on the DataFrame side.

A row of ``documents`` is known by its ``doc_id`` and a hash of its text, ``text_key``, so
repeated ids with other texts stay apart, and repeated rows get one decision. A row without
a ``doc_id`` cannot be compared with others: operators return it as it is. A null text is
empty. Columns other than ``doc_id`` and ``text`` are never read, whatever their names.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.text import text_bytes
from citygrid.session import scratch_path

#: Bytes of text that a task works on at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21
KEY = ["doc_id", "text_key"]


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` of every row, null texts as empty ones, and columns asked for."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"), *more)


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder, apart for each value of ``by``, and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_kept: dict[tuple, tuple[int | None, object]] = {}


def this_task() -> int | None:
    task = TaskContext.get()
    return task.taskAttemptId() if task else None


def kept(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, once for all tasks of a worker that ask for ``key`` one after another. Ask before reading ``pieces``."""
    found = _kept[key][1] if key in _kept else make()
    _kept[key] = this_task(), found
    return found


def give_back() -> None:
    """Drop what only earlier tasks asked to keep, and return freed memory to the system. Workers outlive tasks, and the C library keeps it."""
    for key in [k for k, (task, _) in _kept.items() if task != this_task()]:
        del _kept[key]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``."""
    give_back()
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    give_back()


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``df.mapInArrow`` over pieces of bounded size; ``function`` returns the rows of one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, pieces(batches))

    return df.mapInArrow(run, schema)


def taken(column: pa.Array, rows: np.ndarray) -> pa.Array:
    return column.take(pa.array(rows))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches in which no value of ``key`` is cut; rows come sorted by it. Holds ``size`` bytes and one group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) < size:
            continue
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = whole.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield whole.slice(0, last)
        held = [whole.slice(last)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of ``keyed`` with ``spans``, the different (``start``, ``stop``) found for each; null where there is none."""
    lists = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return docs.join(lists, KEY, "left")


def repeated_keys(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_key`` that several rows share. Rows without a ``doc_id`` share nothing."""
    counts = rows.where("doc_id is not null").groupBy(*KEY).agg(F.count("*").alias("n"))
    return stored(counts.where("n > 1").select(*KEY), "repeated")


def one_of_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with only one of those that share a key in ``repeated``."""
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, KEY, "left_anti").unionByName(rows.join(repeated, KEY, "left_semi").dropDuplicates(KEY))


def span_arrays(column: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of all spans of a batch, counted from the batch's first symbol."""
    rows = pc.list_parent_indices(column).to_numpy()
    flat = pc.list_flatten(column)
    return tuple(flat.field(i).to_numpy() + first[rows] for i in (0, 1)) if len(rows) else (np.zeros(0, np.int64),) * 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_piece(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(batch.column("text"))
