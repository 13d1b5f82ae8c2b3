"""Remove passages of 50 or more words that a document with a smaller id already has.

The words of each text are cut into packed strings of neighbouring windows with one minimiser
(super-k-mers), each string goes to the bucket of its minimiser, and sorting the windows of a
bucket finds, exactly, the smallest document that holds each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citygrid.llm.anchors import Passages, Symbols, as_words
from citygrid.llm.frames import KEY, keyed, map_texts, one_of_each, repeated_keys, span_arrays, table, text_piece, with_spans
from citygrid.llm.text import Spans, Words, covered


def in_smaller_document(s: Symbols, at: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
    """Sort the windows of whole buckets; true for those that a smaller document holds too."""
    a, b = (Spans(s.values(seed)).windows(k)[at] for seed in (0, 1))
    doc = doc_ids[np.searchsorted(s.first, at, "right") - 1]
    order = np.lexsort((doc, b, a))
    a, b, doc = a[order], b[order], doc[order]
    head = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(at)])
    hit = np.zeros(len(at), bool)
    hit[order] = doc > np.repeat(doc[head], np.diff(np.append(head, len(at))))
    return hit


def kept_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_piece(batch)
    words = Words(data, offsets)
    gone = covered(len(words.starts), *span_arrays(batch.column("spans"), words.first[:-1]))
    texts = words.without(gone)
    kept = np.concatenate([[0], np.cumsum(~gone)])[words.first]
    n = np.diff(words.first)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept)), pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
        names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"],
    )


def drop_repeated_passages(docs: DataFrame, words: int = 50, minimiser: int = 8, crowd: int = 1_000_000) -> DataFrame:
    """Cut every word that lies in ``words`` consecutive words which a smaller ``doc_id`` has too.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``text``, the kept words joined by one space. Windows are judged on the texts as given. Words
    are separated by ASCII white space. Null, empty and short texts lose nothing; nor do rows
    without a ``doc_id`` or several rows with one id, which are no smaller than each other.
    """
    rows = keyed(docs)
    once = one_of_each(rows, repeated_keys(rows))
    by_document = once.repartition(*KEY)
    plan = Passages(as_words, words, minimiser, across=True, sort=lambda s, at, ids: in_smaller_document(s, at, ids, words), crowd=crowd)
    return map_texts(
        with_spans(by_document if once is rows else rows, plan.find(once, by_document)), kept_words, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words after removing 50-word passages of earlier documents, as counts and a digest."""
    return drop_repeated_passages(table(spark, folder, "documents")).drop("text")
