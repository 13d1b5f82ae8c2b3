"""A text quality classifier of learned subword embeddings.

A document is the average of the vectors of its words, word pairs and four-byte sequences, each
hashed to one of a fixed number of rows of a table, and a softmax over two classes reads that
average. Table and softmax are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled documents; then every whole text is scored where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import keyed, map_texts, pieces, table
from citygrid.llm.text import BYTE_VALUES, LOWER, Spans, Words, text_bytes, window_starts

BUCKETS = 1 << 17
#: Bytes of text whose features are held at once; they take many times the memory of their text.
SLICE_BYTES = 1 << 17
#: Stands for a word pair that says one word twice, whatever the word.
TWICE = 1


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all words, pairs and byte sequences, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = Words(data, offsets)
    single, found = words.hashes(), []
    bytes_at, pairs_at = window_starts(offsets, 4), window_starts(words.first, 2)
    grams = Spans(BYTE_VALUES[1][data]).windows(4)[bytes_at] if len(bytes_at) else single[:0]
    pairs = single[:0]
    if len(pairs_at):
        pairs = Spans(single).windows(2)[pairs_at]
        pairs[single[pairs_at] == single[pairs_at + 1]] = TWICE
    for values, first in (
        (single, words.first),
        (pairs, np.concatenate([[0], np.cumsum(np.maximum(np.diff(words.first) - 1, 0))])),
        (grams, np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - 3, 0))])),
        (np.zeros(len(texts), np.uint64), np.arange(len(texts) + 1)),  # one that every text has
    ):
        found.append(((values % np.uint64(BUCKETS)).astype(np.int64), first))
    return found


def bags(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For training, each text as its distinct table rows and how often it has them."""
    kinds, rows, weights = features(batch.column("text")), [], []
    for i in range(batch.num_rows):
        own, count = np.unique(np.concatenate([x[first[i] : first[i + 1]] for x, first in kinds]), return_counts=True)
        rows.append(own.astype(np.int32).tobytes())
        weights.append((count / count.sum()).astype(np.float32).tobytes())
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(rows), pa.array(weights)], names=["doc_id", "good", "rows", "weights"])


def trained(rows: list[np.ndarray], weights: list[np.ndarray], good: np.ndarray, size: int = 8, epochs: int = 8, rate: float = 0.5) -> np.ndarray:
    """Fit vectors and softmax; return what each table row adds to the log-odds of class 1."""
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((2, size), np.float32)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            pace = rate * (1 - done / steps)
            done += 1
            mean = weights[i] @ vectors[rows[i]]
            odds = np.exp(output @ mean - np.max(output @ mean))
            error = odds / odds.sum()
            error[good[i]] -= 1
            back = error @ output
            output -= pace * np.outer(error, mean)
            # the average spreads a step over all features; dividing by their squared weights restores its length
            vectors[rows[i]] -= np.outer(weights[i] * (pace / np.dot(weights[i], weights[i]) ** 0.5), back)
    return vectors @ (output[1] - output[0])


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = 6_000) -> np.ndarray:
    """Train on up to ``sample`` labelled documents, chosen by a hash of their id.

    ``learn_from`` is a condition on ``doc_id``. Ids whose labels are null or contradict each other are left out.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & learn_from).groupBy("doc_id")
    known = known.agg(F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.col("good").cast("long").alias("good"))
    texts = keyed(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text")  # at most ``sample`` rows of two numbers
    held = map_texts(texts, bags, "doc_id long, good long, rows binary, weights binary").toArrow().sort_by("doc_id")
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in held.column(name)]
    return trained(read("rows", np.int32), read("weights", np.float32), held.column("good").to_numpy())


def quality_score(text: Column, model: np.ndarray) -> Column:
    """The probability that a text is good, from all of it. Null counts as empty."""

    def scores(texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, first in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(model[rows], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / count, -50, 50)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scores(p.column(0)) for p in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])], size=SLICE_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def fifth(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, kept out of training to measure the classifier."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from ``threshold`` on."""
    model = fit_quality(docs, labels, ~fifth())
    scored = keyed(docs).select("doc_id", fifth().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject."""
    model = fit_quality(docs, labels, ~fifth())
    scored = docs.select(F.struct("*").alias("row"), quality_score(docs["text"], model).alias("score"))
    return scored.where(F.col("score") >= threshold).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside a held-out fifth."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
