"""Write a corpus as token ids with an index that finds any document's ids in constant time.

A file set is a Parquet table of blocks in ascending ``doc_id`` order. A block's ``payload`` is
nothing but the ids of its documents one after another, little-endian and two bytes wide where
the vocabulary allows. Beside it lies a minimal perfect hash of the documents' keys: ``seeds``
send each of the n keys to a slot of its own below n, where ``prints`` holds a fingerprint that
tells strangers from members, and ``places`` where the ids begin and how many they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import kept, keyed, pieces, table
from citygrid.llm.text import mix
from citygrid.llm.tokens import Encoder, vocabulary
from citygrid.session import scratch_path

BLOCK_SCHEMA = (
    "shard int, block int, first_id long, last_id long, before long, n_tokens long, width int, "
    "ids binary, seeds binary, prints binary, places binary, payload binary"
)
BLOCK_DOCS, BLOCK_TOKENS = 4096, 1 << 20
#: Stands for a missing ``doc_id``, which sorts first.
NO_ID = -(2**63)
SEEDS = np.arange(1, 65, dtype=np.uint64)


def document_keys(ids: np.ndarray) -> np.ndarray:
    """A 64-bit key for each id of an ascending list; the second, third ... row of one id has its own."""
    nth = np.arange(len(ids)) - np.searchsorted(ids, ids)
    return mix(ids.view(np.uint64) ^ mix(nth.astype(np.uint64)))


class KeyIndex:
    """A minimal perfect hash by buckets: a bucket's seed sends its keys to free slots."""

    def __init__(self, seeds: np.ndarray, prints: np.ndarray, places: np.ndarray):
        self.seeds, self.prints, self.places = seeds, prints, places

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        n = len(keys)
        seeds, taken, slots = np.zeros(n, np.int64), np.zeros(n, bool), np.zeros(n, np.int64)
        bucket = (keys % np.uint64(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        size = np.bincount(bucket, minlength=n)
        begin = np.cumsum(size) - size
        for b in np.argsort(-size, kind="stable")[: np.count_nonzero(size > 1)].tolist():
            own, base = order[begin[b] : begin[b] + size[b]], 0
            while not seeds[b]:
                tried = SEEDS + np.uint64(base)
                spots = (mix(keys[own] ^ mix(tried)[:, None]) % np.uint64(n)).astype(np.int64)
                ranked = np.sort(spots, axis=1)
                fits = ~taken[spots].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if fits.any():
                    at = int(np.argmax(fits))
                    seeds[b], slots[own] = tried[at], spots[at]
                    taken[spots[at]] = True
                base += len(SEEDS)
        single = np.flatnonzero(size == 1)  # a key alone in its bucket takes any free slot, named outright
        free = np.flatnonzero(~taken)[: len(single)]
        seeds[single], slots[order[begin[single]]] = -free - 1, free
        prints, at = np.zeros(n, np.uint32), np.zeros((n, 2), np.int64)
        prints[slots], at[slots] = mix(keys) >> np.uint64(32), places
        return cls(seeds, prints, at)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key's ids begin and how many they are; (-1, 0) for a key that is not there."""
        n = np.uint64(len(self.seeds))
        seed = self.seeds[(keys % n).astype(np.int64)]
        slot = np.where(seed < 0, -seed - 1, (mix(keys ^ mix(seed.astype(np.uint64))) % n).astype(np.int64))
        found = self.places[slot]
        return np.where((self.prints[slot] == (mix(keys) >> np.uint64(32)))[:, None], found, [[-1, 0]])


def blocks_of(batches: Iterator[pa.RecordBatch], content: str, end: int) -> Iterator[pa.RecordBatch]:
    """The blocks of one shard, whose documents come in order."""
    encode = kept(("words", content), lambda: Encoder(content))
    width = 2 if max(encode.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
    shard, number, before = TaskContext.get().partitionId(), 0, 0
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        ids, tokens, size = (np.concatenate(x) for x in zip(*held))
        index = KeyIndex.build(document_keys(ids), np.stack([np.cumsum(size) - size, size], axis=1))
        row = [shard, number, int(ids[0]), int(ids[-1]), before, len(tokens), width]
        row += [x.tobytes() for x in (ids, index.seeds, index.prints, index.places, tokens.astype(f"<u{width}"))]
        kinds = [pa.int32()] * 2 + [pa.int64()] * 4 + [pa.int32()] + [pa.binary()] * 5
        names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

    for piece in pieces(batches):
        ids = piece.column("doc_id").to_numpy()
        tokens, first = encode.encode(piece.column("text"), end)
        held.append((ids, tokens, np.diff(first)))
        full = sum(len(x[0]) for x in held) >= BLOCK_DOCS or sum(len(x[1]) for x in held) >= BLOCK_TOKENS
        if full:
            yield block()
            number, before, held = number + 1, before + sum(len(x[1]) for x in held), []
    if held:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Write the ids of every whole text, each followed by ``end``, to a new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file. Null texts are empty. Rows without a
    ``doc_id`` come first; rows with one id follow each other, and a search finds the first.
    """
    rows = keyed(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_key").select("doc_id", "text")
    ordered.mapInArrow(lambda batches: blocks_of(batches, tokenizer, end), BLOCK_SCHEMA).write.parquet(path)


def held_tokens(row: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and where those of each key lie."""
    index = KeyIndex(np.frombuffer(row["seeds"], np.int64), np.frombuffer(row["prints"], np.uint32), np.frombuffer(row["places"], np.int64).reshape(-1, 2))
    return np.frombuffer(row["payload"], f"<u{row['width']}"), index.find(keys)


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set, found by its key: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # one row for each task that wrote
    bases = dict(zip((r.shard for r in totals), np.cumsum([0, *(r.n for r in totals)]).tolist()))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            payload, places = held_tokens(row, document_keys(ids))
            crc = [zlib.crc32(payload[a : a + n].astype("<u4").tobytes()) for a, n in places.tolist()]
            columns = [pa.array(ids, mask=ids == NO_ID), pa.array(places[:, 0] + row["before"] + bases[row["shard"]]), pa.array(places[:, 1]), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(summary, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents: ``doc_id``, ``tokens``. Reads only blocks whose range holds one of them."""
    near = reduce(lambda a, b: a | b, [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in doc_ids], F.lit(False))
    wanted = np.array(sorted(doc_ids), np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            payload, places = held_tokens(row, document_keys(np.unique(wanted)))
            hits = [(i, payload[a : a + n]) for i, (a, n) in zip(np.unique(wanted).tolist(), places.tolist()) if a >= 0]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in hits], pa.int64()), pa.array([x.astype(np.int64) for _, x in hits], pa.list_(pa.int64()))], names=["doc_id", "tokens"])

    return spark.read.parquet(path).where(near).mapInArrow(found, "doc_id long, tokens array<long>")


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level BPE ids and return what the files hold for each."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end=2)
    return token_summary(spark, path)
