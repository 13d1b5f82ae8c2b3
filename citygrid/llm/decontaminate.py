"""Find benchmark texts inside documents by winnowing.

Of every ten consecutive words, the five-word sequence with the smallest hash is the window's
fingerprint. Two texts that share ten words in a row share that window's fingerprint too, so only
windows whose fingerprint occurs in the benchmark are compared in full. An item of fewer words
is one window of its own length. Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import keyed, pieces, stored, table
from citygrid.llm.text import LOWER, NOT_ALNUM, Spans, Words, covered, rows_of, sliding_min, text_bytes, window_starts

MATCH = "struct<n_words: bigint, hits: array<struct<start: bigint, stop: bigint>>, items: array<string>, leaked: boolean>"
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def words_of(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = Words(LOWER[data], offsets, NOT_ALNUM)
    return words, words.hashes()


def fingerprints(spans: Spans, at: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest hash of ``gram`` words in each window of ``window`` words."""
    return sliding_min(spans.windows(gram), window - gram + 1)[at] if len(at) else np.zeros(0, np.uint64)


class BenchmarkIndex:
    """Fingerprints and windows of a bounded block of benchmark items, by window length."""

    def __init__(self, ids: list[str], texts: list[str], window: int, gram: int):
        self.ids, self.by_length, self.window = np.array(ids, object), {}, window
        words, values = words_of(pa.array(texts, pa.string()))
        size, spans = np.diff(words.first), Spans(values)
        for n in np.unique(np.minimum(size[size > 0], window)).tolist():
            own = np.flatnonzero(np.minimum(size, window) == n)
            at = window_starts(words.first, n)
            rows = np.searchsorted(words.first, at, "right") - 1
            keep = np.isin(rows, own)
            at, rows, g = at[keep], rows[keep], gram if n == window else n
            codes = spans.windows(n)[at]
            order = np.lexsort((rows, codes))
            self.by_length[n] = g, np.unique(fingerprints(spans, at, n, g)), codes[order], rows[order]

    def hits(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts and stops of all windows found, pairs of row and item, and the rows that hold a full
        window, or consist for the most part of one item that is shorter."""
        spans, starts, stops, rows, items, leaked = Spans(values), [], [], [], [], []
        for n, (gram, prints, codes, owners) in self.by_length.items():
            at = window_starts(words.first, n)
            own = fingerprints(spans, at, n, gram)
            new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])[: len(own)])
            near = np.repeat(np.isin(own[new], prints), np.diff(np.append(new, len(own))))
            at = at[near]
            code = spans.windows(n)[at] if len(at) else own[:0]
            low = np.searchsorted(codes, code)
            count = np.searchsorted(codes, code, "right") - low
            at, code, low, count = (x[count > 0] for x in (at, code, low, count))
            starts.append(at)
            stops.append(at + n)
            row = np.searchsorted(words.first, at, "right") - 1
            leaked.append(row if n == self.window else mostly(row, code, at, n, np.diff(words.first)))
            _, once = np.unique(np.stack([row.astype(np.uint64), code]), axis=1, return_index=True)
            row, low, count = row[once], low[once], count[once]
            rows.append(np.repeat(row, count))
            items.append(owners[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)])
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, stops, rows, items, leaked))


def mostly(row: np.ndarray, code: np.ndarray, at: np.ndarray, n: int, size: np.ndarray) -> np.ndarray:
    """Rows of which one string of ``n`` words, found at ``at``, covers more than half of their ``size`` words."""
    order = np.lexsort((at, code, row))
    row, code, at = row[order], code[order], at[order]
    head = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])])[: len(row)])
    if not len(head):
        return row
    own = np.minimum(np.diff(at, append=at[-1] + n), n)  # occurrences may overlap
    own[np.append(head[1:], len(row)) - 1] = n
    return row[head][2 * np.add.reduceat(own, head) > size[row[head]]]


def lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def matched(texts: pa.Array, before: pa.Array, index: BenchmarkIndex) -> pa.Array:
    """The matches of each text, merged with those found by earlier blocks of items."""
    words, values = words_of(texts)
    starts, stops, rows, items, full = index.hits(words, values)
    leaked = np.zeros(len(texts), bool)
    leaked[full] = True
    found = {(r, i) for r, i in zip(rows.tolist(), index.ids[items].tolist())}
    old = [(r, x) for r, x in enumerate(before.to_pylist()) if x] if before.null_count < len(before) else []
    found |= {(r, i) for r, x in old for i in x["items"]}
    leaked[[r for r, x in old if x["leaked"]]] = True
    spans = [(words.first[r] + h["start"], words.first[r] + h["stop"]) for r, x in old for h in x["hits"]]
    if spans:
        starts, stops = np.append(starts, [a for a, _ in spans]), np.append(stops, [b for _, b in spans])
    hit = covered(len(values), starts, stops)
    row = rows_of(words.first)
    edge = np.concatenate([[True], (hit[1:] != hit[:-1]) | (row[1:] != row[:-1])])[: len(hit)]
    begin = np.flatnonzero(edge & hit)
    edges = np.append(np.flatnonzero(edge), len(hit))
    end = edges[np.searchsorted(edges, begin, "right")] if len(begin) else begin
    owner = row[begin]
    hits = pa.StructArray.from_arrays([pa.array(begin - words.first[owner]), pa.array(end - words.first[owner])], fields=list(SPAN))
    pairs = sorted(found)
    names = lists(np.array([r for r, _ in pairs], np.int64), pa.array([i for _, i in pairs], pa.string()), len(texts))
    return pa.StructArray.from_arrays([pa.array(np.diff(words.first)), lists(owner, hits, len(texts)), names, pa.array(leaked)], names=["n_words", "hits", "items", "leaked"])


def benchmark_blocks(benchmark: DataFrame, window: int, gram: int, block_chars: int) -> Iterator[BenchmarkIndex]:
    """Indexes over blocks of items of about ``block_chars`` characters; the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_chars:
            yield BenchmarkIndex(ids, texts, window, gram)
            ids, texts, size = [], [], 0
    if ids or not size:
        yield BenchmarkIndex(ids, texts, window, gram)


def match_column(index: BenchmarkIndex, text: Column, before: Column) -> Column:
    @F.arrow_udf(MATCH)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, earlier], names=["text", "before"])
        parts = [matched(p.column(0), p.column(1), index) for p in pieces([rows])]
        return pa.concat_arrays(parts) if parts else matched(texts, earlier, index)

    return match(text, before)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, block_chars: int = 4_000_000) -> DataFrame:
    """Every row of ``docs`` whole, as ``row``, with ``match``: its number of words, the word spans that
    occur in ``benchmark``, the ids of the items they occur in, and whether the text has ``leaked``: it holds
    a full window, or one shorter item makes up most of it.

    Words are runs of letters and digits, lower-cased in ASCII; any byte above ASCII counts as a
    letter. Null and empty texts have no words and match nothing. A null ``item_id`` is named by
    an empty string. A benchmark beyond ``block_chars`` is matched block by block.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(MATCH).alias("match"))
    held = None
    for index in benchmark_blocks(benchmark, window, gram, block_chars):
        if held is not None:  # one block's index in a task at a time
            found = stored(held, "matches")
        held = found.select("row", match_column(index, F.col("row.text"), F.col("match")).alias("match"))
    return held


def contamination(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside benchmark windows, ``n_items``, a digest of their sorted ids, and ``contaminated``."""
    n_hit = F.aggregate("match.hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    ids = F.array_join(F.array_sort("match.items"), ",")
    return benchmark_matches(keyed(docs).select("doc_id", "text"), benchmark, **options).select(
        "row.doc_id", "match.n_words", n_hit.alias("n_hit"), F.size("match.items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` without benchmark text.

    An item of fewer words than a window, such as a name, also occurs in clean texts. It only counts
    where it makes up more than half of the words.
    """
    return benchmark_matches(docs, benchmark, **options).where(~F.col("match.leaked")).select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
