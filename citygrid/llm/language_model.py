"""Score whole documents with a language model learned from the same corpus.

Word counts cover every training document. The most frequent words become the vocabulary of a
recurrent model (``recurrent``), which gives all others one class; among those, a word has the
probability that its count over the corpus says. Documents are dealt into shards of similar
size, and the distinct words of each shard are all that travels to meet the counts.

The recurrent weights are learned from every training document, in rounds. In each round, every
class of documents goes on from the same weights with its next documents, and the mean of what
the classes have learned is where the next round begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import keyed, map_texts, pieces, stored, table, text_piece, whole_groups
from citygrid.llm.recurrent import Recurrent
from citygrid.llm.text import LOWER, Words, kinds

END = np.uint64(0x0E4D0E4D0E4D0E4D)
SHARD_DOCS = 2_000
#: Documents that one copy of the weights learns from, one after another, and how often copies are averaged.
CLASS_DOCS = 16_000
ROUNDS = 8
#: Weights that are averaged together.
SLICE = 1 << 14


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text as hashes, followed by its end, and where each text's begin."""
    found, size = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for piece in pieces([batch]):
        data, offsets = text_piece(piece)
        words = Words(LOWER[data], offsets)
        found.append(np.insert(words.hashes(), words.first[1:], END))
        size.append(np.diff(words.first) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(size))


def shard_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each shard and how often its training documents have them."""
    for batch in whole_groups(batches, "shard"):
        tokens, first = tokens_of(batch)
        learn = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
        shard = batch.column("shard").to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = slice(first[i], first[j])
            word, at = kinds(tokens[own].view(np.int64))
            count = np.bincount(at, learn[own], len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), shard[i])), pa.array(word), pa.array(count)], names=["shard", "word", "n"])


def tenth() -> Column:
    """A fixed tenth of all documents, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def vocabulary_ids(tokens: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places in ``vocabulary``; its length for other words."""
    order = np.argsort(vocabulary)
    at = np.minimum(np.searchsorted(vocabulary[order], tokens), len(order) - 1)
    return np.where(vocabulary[order][at] == tokens, order[at], len(order))


def learned(texts: DataFrame, known: np.ndarray, classes: int, rounds: int) -> Recurrent:
    """A recurrent model of all ``texts`` (``doc_id``, ``text_key``, ``text``) with the vocabulary ``known``."""
    model, small = Recurrent(len(known)), np.min_scalar_type(len(known))
    rank = F.xxhash64("doc_id", "text_key")
    tasks = min(classes, 2 * texts.sparkSession.sparkContext.defaultParallelism)
    # another hash than that of the order, so that each class and round is a fair sample
    dealt = texts.select(F.pmod(F.xxhash64(rank), F.lit(classes * rounds)).alias("place"), rank.alias("rank"), "text")
    dealt = dealt.select(F.floor(F.col("place") / rounds).alias("class"), (F.col("place") % rounds).alias("round"), "rank", "text")

    def as_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, first = tokens_of(batch)
        words, at = kinds(tokens)
        ids = vocabulary_ids(words, known).astype(small)[at]
        held = pa.array([ids[i:j].tobytes() for i, j in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("class"), batch.column("rank"), held, batch.column("round")], names=["class", "rank", "ids", "round"])

    ids = stored(map_texts(dealt, as_ids, "class long, rank long, ids binary, round long"), "ids", "round")

    for n in range(rounds):
        start = model.p

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The sum of the weights that this task's classes end with, each as often as it has words."""
            total, size = 0, 0
            for batch in whole_groups(batches, "class"):
                own = batch.column("class").to_numpy()
                cuts = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
                for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    ids = np.frombuffer(b"".join(batch.column("ids").slice(i, j - i).to_pylist()), small).astype(np.int32)
                    copy = Recurrent(len(known))
                    copy.p = {k: v.copy() for k, v in start.items()}
                    copy.fit(np.append(np.int32(0), ids), part=(n / rounds, (n + 1) / rounds))
                    total += len(ids) * np.concatenate([v.ravel() for v in copy.p.values()]).astype(np.float64)
                    size += len(ids)
            if size:
                parts = [(total[a : a + SLICE] / size).astype(np.float32).tobytes() for a in range(0, len(total), SLICE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array([size] * len(parts), pa.int64()), pa.array(parts, pa.binary())], names=["slice", "n", "weights"])

        def mean(parts: pa.Table) -> pa.Table:
            n = parts.column("n").to_numpy()
            total = sum(k * np.frombuffer(w, np.float32).astype(np.float64) for k, w in zip(n, parts.column("weights").to_pylist()))
            return pa.table({"slice": parts.column("slice")[:1], "weights": pa.array([(total / n.sum()).astype(np.float32).tobytes()], pa.binary())})

        by_class = ids.where(F.col("round") == n).drop("round").repartitionById(tasks, (F.col("class") % tasks).cast("int")).sortWithinPartitions("class", "rank")
        ends = by_class.mapInArrow(learn, "slice long, n long, weights binary")
        found = ends.groupBy("slice").applyInArrow(mean, "slice long, weights binary").toArrow().sort_by("slice")
        if found.num_rows:
            flat, at = np.frombuffer(b"".join(found.column("weights").to_pylist()), np.float32), 0
            model.p = {}
            for k, v in start.items():
                model.p[k] = flat[at : at + v.size].reshape(v.shape)
                at += v.size
    return model


def score_documents(docs: DataFrame, vocabulary: int = 4096) -> DataFrame:
    """One row per document with the log10-probabilities of its whole text.

    ``score`` is the recurrent model's and ``base_score`` that of smoothed word counts alone.
    ``n_tokens`` counts words and one end, ``n_known`` those that training documents have, and
    ``train_tokens`` all tokens of these. ``held_out`` documents are never learned from; counts
    and recurrent weights cover all others. Null texts are empty. Without training documents all
    words are unknown.
    """
    rows = keyed(docs).withColumn("held_out", tenth())
    size = docs.count()
    shards, classes = max(1, -(-size // SHARD_DOCS)), max(1, -(-size // CLASS_DOCS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(shards))).select("shard", "doc_id", "held_out", "text")
    by_shard = dealt.repartition("shard").sortWithinPartitions("shard")
    words = stored(by_shard.mapInArrow(shard_words, "shard long, word long, n long"), "words")
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    end = int(END)
    top = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(vocabulary - 1).collect()
    known = np.array([end, *(r.word for r in top)], np.int64).view(np.uint64)
    ends = counts.where(F.col("word") == end).first()
    rare, kinds_left = total - sum(r.n for r in top) - (ends.n if ends else 0), distinct - len(top) - (1 if ends else 0)

    model = learned(rows.where(~F.col("held_out")), known, classes, ROUNDS)
    model.moments = {}

    def scored(key: tuple, documents: pa.Table, found: pa.Table) -> pa.Table:
        batch = documents.combine_chunks().to_batches()[0] if documents.num_rows else None
        if batch is None:
            return pa.Table.from_batches([], schema=OUT)
        tokens, first = tokens_of(batch)
        found = found.sort_by("word")
        word, n = found.column("word").to_numpy(), found.column("n").to_numpy()
        own, at = kinds(tokens)  # all that follows is worked out once for each different word
        place = np.minimum(np.searchsorted(word, own.view(np.int64)), max(0, len(word) - 1))
        count = np.where(word[place] == own.view(np.int64), n[place], 0) if len(word) else np.zeros(len(own), np.int64)
        ids = vocabulary_ids(own, known)
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))[at]
        other = np.where(ids == len(known), np.log10((count + 0.1) / (rare + 0.1 * (kinds_left + 1))), 0)[at]
        ids, count = ids[at], count[at]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
        score = model.score(ids, first) / np.log(10) + sums(other)
        n = len(first) - 1
        columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(sums((count > 0).astype(np.int64))), pa.array(np.full(n, total, np.int64)), pa.array(sums(base)), pa.array(score)]
        return pa.Table.from_arrays(columns, schema=OUT)

    told = words.select("shard", "word").join(counts.hint("shuffle_hash"), "word")  # far more rows than counts, and no order is needed
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(scored, schema)


OUT = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model of the corpus, next to word counts alone."""
    return score_documents(table(spark, folder, "documents"))
