"""Align the tokens that two vocabularies make of the same texts.

Both token sequences cover the same bytes, so they are compared by where their tokens end. Mostly
one token stands for one: the end arrays then agree at a fixed shift between token numbers,
and blocks of doubling length are compared at that shift until one differs. There the few tokens up to the
next common end are walked one by one, which gives a group of several tokens and a new shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import keyed, pieces, stored, table
from citygrid.llm.text import kinds, mix, text_bytes
from citygrid.llm.tokens import Encoder, PieceEncoder, model_file, vocabulary

DOC_SCHEMA = "doc_id:long,n_a:long,n_b:long,n_groups:long,groups_sha256:string"
BLOCK_SCHEMA = f"block long, docs array<struct<{DOC_SCHEMA}>>, width int, links binary, pairs array<long>, counts array<long>"
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: Room for the second id in the number of a pair of ids.
PAIR = 1 << 32


class TokenBytes:
    """The bytes of every token of a vocabulary, and its id as decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def byte_level(cls, encoder: Encoder) -> TokenBytes:
        """For vocabularies that write each byte as a letter: printable ones as themselves, others from U+0100 on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(0x100) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        known = encoder.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        return cls(tokens)

    @classmethod
    def of_pieces(cls, encoder: PieceEncoder) -> TokenBytes:
        model = encoder.pieces
        single = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)])
        plain = lambda i: model.id_to_piece(i).replace("▁", " ").encode()
        return cls([single(i) if model.is_byte(i) else plain(i) for i in range(model.get_piece_size())])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[ids] - (ends - size), size)]


def common_ends(a: np.ndarray, b: np.ndarray, lane: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The token numbers, on both sides, at which tokens end together. Ends ascend, and the last ones are equal.

    Works on many stretches at once: a lane starts after a common end near every ``lane`` tokens. Blocks of ends
    are equal when sums of their hashes are.
    """
    near = np.arange(lane - 1, len(a) - 1, lane)
    other = np.searchsorted(b, a[near])
    near, other = (x[b[other] == a[near]] + 1 for x in (near, other))
    i, j = np.concatenate([[0], near])[: len(a)], np.concatenate([[0], other])[: len(a)]
    stop, step, grow = np.append(near, len(a))[: len(i)], np.ones(len(i), np.int64), np.ones(len(i), bool)
    sum_a, sum_b = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(x.astype(np.uint64)))]) for x in (a, b))
    found = [np.zeros((3, 0), np.int64)]  # first tokens on both sides, and how many pair up one to one
    while len(i):
        # step 0: the next tokens end apart, so the one that ends first joins the next of its side
        size = np.minimum(np.maximum(step, 1), np.minimum(stop - i, len(b) - j))
        same = sum_a[i + size] - sum_a[i] == sum_b[j + size] - sum_b[j]
        found.append(np.stack([i, j, size])[:, same])
        apart = ~same & (step == 0)
        behind = apart & (a[i] < b[j])
        grow = np.where(step == 0, same, grow & same)
        step = np.where(grow, np.maximum(2 * step, 1), step // 2)
        i, j = i + np.where(same, size, behind), j + np.where(same, size, apart & ~behind)
        left = i < stop
        if not left.all():
            i, j, stop, step, grow = (x[left] for x in (i, j, stop, step, grow))
    first, second, size = np.concatenate(found, axis=1)
    order = np.argsort(first)
    first, second, size = first[order], second[order], size[order]
    steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(first, size) + steps, np.repeat(second, size) + steps


def digits(n: int) -> np.ndarray:
    """The numbers below ``n`` in decimal, a row each: zero bytes, then the digits."""
    width = len(str(n - 1))
    numbers = np.arange(n)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    return np.where((numbers > 0) | (np.arange(width) == width - 1), numbers % 10 + 0x30, 0).astype(np.uint8)


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;``, and where each group's text ends."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    before_a = np.repeat(last_b - size_b + 1, size_a)  # tokens of the other side that come first
    before_b = np.repeat(last_a + 1, size_b)
    text = np.zeros((len(a) + len(b), names.shape[1] + 1), np.uint8)
    at_a, at_b = np.arange(len(a)) + before_a, np.arange(len(b)) + before_b
    text[at_a, :-1], text[at_b, :-1] = names[a], names[b]
    text[:, -1] = ord(",")
    text[at_a[last_a], -1], text[at_b[last_b], -1] = ord("|"), ord(";")
    written = text.ravel() != 0
    ends = np.cumsum(written.reshape(text.shape).sum(axis=1))
    return text.ravel()[written], ends[at_b[last_b]]


class Aligner:
    """Encodes pieces of text both ways and aligns the tokens."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a, self.b = Encoder(tokenizer, plain=True), PieceEncoder(model)
        self.bytes_a, self.bytes_b = TokenBytes.byte_level(self.a), TokenBytes.of_pieces(self.b)
        self.names = digits(max(len(self.bytes_a.size), len(self.bytes_b.size)))

    def same_bytes(self, texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Both sides' ids and first tokens, and which texts both give back byte for byte."""
        data, offsets = text_bytes(texts)
        sides, good = [], np.diff(offsets) > 1
        for encoder, held in ((self.a, self.bytes_a), (self.b, self.bytes_b)):
            ids, first = encoder.tokens(texts)
            joined = held.joined(ids)
            begin = np.concatenate([[0], np.cumsum(held.size[ids])])[first]
            if not np.array_equal(begin, offsets) or not np.array_equal(joined, data):
                good &= [np.array_equal(joined[a:b], data[c:d]) for a, b, c, d in zip(begin[:-1], begin[1:], offsets[:-1], offsets[1:])]
            sides.append((ids, first))
        return sides, good

    def aligned(self, batch: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray]:
        """The columns of ``DOC_SCHEMA``, and the linked pairs of ids of all texts."""
        texts = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(batch.column("text"), ""), pa.scalar(""))
        sides, good = self.same_bytes(texts)
        ids, counts, ends = [], [], []
        for (tokens, first), held in zip(sides, (self.bytes_a, self.bytes_b)):
            count = np.diff(first)
            tokens = tokens[np.repeat(good, count)].astype(np.int64)
            ids.append(tokens)
            counts.append(np.where(good, count, 0))
            ends.append(np.cumsum(held.size[tokens]))
        last_a, last_b = common_ends(*ends)
        groups = np.concatenate([[0], np.searchsorted(last_a, np.cumsum(counts[0]))])
        text, group_ends = written_groups(*ids, last_a, last_b, self.names)
        borders = np.concatenate([[0], group_ends])[groups].tolist()
        held = memoryview(text.tobytes())
        digests = [hashlib.sha256(held[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(borders[:-1], borders[1:])]
        columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (*counts, np.diff(groups))), pa.array(digests, pa.string())]
        return columns, ids[0][last_a] * PAIR + ids[1][last_b]


def blocks_of(batches: Iterator[pa.RecordBatch], tokenizer: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """One row for each few megabytes of text: its documents, its pairs of ids, and its links as numbers of these pairs."""
    aligner, names = Aligner(tokenizer, model), [f.split(":")[0] for f in DOC_SCHEMA.split(",")]
    for nth, piece in enumerate(pieces(batches)):
        columns, links = aligner.aligned(piece)
        pairs, links = kinds(links)
        counts = np.bincount(links, minlength=len(pairs))
        width = 2 if len(pairs) <= 1 << 16 else 4
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        row = [pa.array([(TaskContext.get().partitionId() << 32) + nth]), listed(pa.StructArray.from_arrays(columns, names=names)), pa.array([width], pa.int32())]
        row += [pa.array([links.astype(f"<u{width}").tobytes()]), listed(pa.array(pairs)), listed(pa.array(counts))]
        yield pa.RecordBatch.from_arrays(row, names=["block", "docs", "width", "links", "pairs", "counts"])


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for each document of a block, what the whole corpus says about its links."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        docs, found = row.column("docs").flatten(), row.column("found").flatten()
        links = np.frombuffer(row.column("links")[0].as_py(), f"<u{row.column('width')[0].as_py()}")
        count, best = np.zeros((2, len(found)), np.int64)
        if len(found):
            nth = found.field("nth").to_numpy()
            count[nth], best[nth] = found.field("count").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
        n_groups = docs.field("n_groups")
        ends = np.concatenate([[0], np.cumsum(n_groups.to_numpy())])
        sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[links])])[ends])) for x in (best, count)]
        columns = [docs.field("doc_id"), docs.field("n_a"), docs.field("n_b"), n_groups, n_groups, *sums, docs.field("groups_sha256")]
        yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RESULT_SCHEMA.split(", ")])


def align(docs: DataFrame, tokenizer: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align byte-level tokens A and pieces B of every whole text.

    ``tokenizer`` is the content of a ``tokenizers`` file with a byte-level vocabulary, ``model`` that of a
    ``sentencepiece`` model that puts a space before a text; A gets the same space. A link is a token of A and one of
    B that end at the same byte; it closes a group.

    Returns two tables. One row per document: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``,
    links whose pair of ids is the most frequent one of its B id in the corpus, ties included; ``count_sum``, the
    corpus-wide counts of its links' pairs; ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``. And
    one row per linked pair of ids: ``a``, ``b``, ``count`` and ``best``.

    Null and empty texts, and texts that one side does not give back byte for byte, have no tokens: zeros and an
    empty digest. Each row is aligned by itself, so ids may repeat or be null; repeated rows count again.
    """
    blocks = stored(keyed(docs).select("doc_id", "text").mapInArrow(lambda batches: blocks_of(batches, tokenizer, model), BLOCK_SCHEMA), "aligned")
    own = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("nth", "own")).select("block", "nth", "own.pairs", "own.counts")
    counts = own.groupBy("pairs").agg(F.sum("counts").alias("count")).withColumn("b", F.col("pairs") % PAIR)
    counts = stored(counts, "pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(most), "b").withColumn("best", F.col("count") == F.col("most"))  # a row for each id of the vocabulary at most
    found = own.join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("nth", "count", "best")).alias("found"))  # a block's pairs
    known = blocks.select("block", "docs", "width", "links").join(found, "block", "left").drop("block")
    table_of_pairs = counts.select(F.floor(F.col("pairs") / PAIR).alias("a"), "b", "count", "best")
    return known.mapInArrow(summed, RESULT_SCHEMA), table_of_pairs


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentence-piece model lie over each other in every document."""
    return align(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model"))[0]
