"""Remove every string of 200 or more bytes that occurs more than once in the corpus.

Strings that may be repeated meet in buckets (``anchors``). There their suffixes are sorted
deep-shallow: a multikey quicksort orders them by their first bytes, eight at a time, and
blind tries order the groups that still agree after that. Neighbours in that order which
agree on all 200 bytes are repetitions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.anchors import Passages, Symbols, as_bytes
from citygrid.llm.frames import KEY, keyed, map_texts, one_of_each, repeated_keys, span_arrays, table, text_piece, with_spans
from citygrid.llm.text import covered, cut, strings

STEP = 8


class BlindTrie:
    """Orders strings of one length by storing only the places where they part.

    A node is ``[depth, {byte: child}]`` and a leaf the list of suffixes with one string. A
    string is led down by the bytes at the nodes' depths alone, compared once with the leaf it
    reaches, and hung in where the two part.
    """

    def __init__(self, text: bytes, length: int):
        self.text, self.length, self.root = text, length, None

    def add(self, at: int) -> None:
        text, node = self.text, self.root
        if node is None:
            self.root = ([at],)
            return
        path = []
        while len(node) == 2:
            path.append(node)
            node = node[1].get(text[at + node[0]]) or next(iter(node[1].values()))
        other = node[0][0]
        if text[at : at + self.length] == text[other : other + self.length]:
            node[0].append(at)
            return
        low, high = 0, self.length
        while high - low > 1:  # the longest common prefix, by halves
            middle = (low + high) // 2
            if text[at : at + middle] == text[other : other + middle]:
                low = middle
            else:
                high = middle
        above = [n for n in path if n[0] < low]
        if len(path) > len(above) and path[len(above)][0] == low:
            path[len(above)][1][text[at + low]] = ([at],)
            return
        below = path[len(above)] if len(path) > len(above) else node
        fork = (low, {text[other + low]: below, text[at + low]: ([at],)})
        if above:
            above[-1][1][text[at + above[-1][0]]] = fork
        else:
            self.root = fork

    def leaves(self) -> list[list[int]]:
        """Suffixes in order; those with equal strings share a list."""
        found, left = [], [self.root] if self.root else []
        while left:
            node = left.pop()
            if len(node) == 1:
                found.append(node[0])
            else:
                left.extend(node[1][b] for b in sorted(node[1], reverse=True))
        return found


def suffix_order(data: np.ndarray, at: np.ndarray, length: int, shallow: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes at ``at`` in order, and for each whether it equals the one before.

    All open groups of the quicksort advance together: each pass orders them by the next eight
    bytes and splits them where these differ; a suffix alone in its group is in its final place.
    """
    padded = np.concatenate([data, np.zeros(STEP, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, STEP), (1, 1))
    order, same = np.arange(len(at)), np.ones(len(at), bool)
    same[:1] = False
    for depth in range(0, shallow, STEP):
        group = np.cumsum(~same)
        open_ = np.flatnonzero(same | np.append(same[1:], False))
        if not len(open_):
            return order, same
        key = eight[at[order[open_]] + depth].copy().view(">u8").ravel().astype(np.uint64)
        inner = np.lexsort((key, group[open_]))
        order[open_] = order[open_][inner]
        key, owner = key[inner], group[open_][inner]
        same[open_[1:]] = (owner[1:] == owner[:-1]) & (key[1:] == key[:-1])
    text = data.tobytes()
    heads = np.flatnonzero(~same & np.append(same[1:], False))
    stops = np.append(np.flatnonzero(~same), len(at))
    for head, stop in zip(heads.tolist(), stops[np.searchsorted(stops, heads, "right")].tolist()):
        trie = BlindTrie(text, length)
        members = {int(at[i]): i for i in order[head:stop].tolist()}
        for place in members:
            trie.add(place)
        spot = head
        for leaf in trie.leaves():
            for n, place in enumerate(leaf):
                order[spot], same[spot] = members[place], n > 0
                spot += 1
    return order, same


def repeated_strings(s: Symbols, at: np.ndarray, length: int, shallow: int) -> np.ndarray:
    """True for each window of whole buckets whose string occurs at two places or more.

    Packed strings that arrive in equal copies are repeated throughout; one of each is sorted.
    """
    size = np.diff(s.first)
    text = s.data.tobytes()
    kinds: dict[bytes, int] = {}
    kind = np.array([kinds.setdefault(text[a : a + n], len(kinds)) for a, n in zip(s.first[:-1].tolist(), size.tolist())], np.int64)
    count = np.bincount(kind, minlength=len(kinds))
    _, sample = np.unique(kind, return_index=True)
    row = np.searchsorted(s.first, at, "right") - 1
    one = np.flatnonzero(np.isin(row, sample))
    order, same = suffix_order(s.data, at[one], length, shallow)
    twice = np.zeros(len(one), bool)
    twice[order] = same | np.append(same[1:], False)
    twice |= count[kind[row[one]]] > 1
    # windows of the other copies take the answer of the sample's
    begin = np.zeros(len(size), np.int64)
    windows = np.maximum(size - length + 1, 0)
    rows = np.sort(sample)
    begin[rows] = np.cumsum(windows[rows]) - windows[rows]
    return twice[begin[sample[kind[row]]] + at - s.first[row]]


def kept_bytes(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_piece(batch)
    gone = covered(len(data), *span_arrays(batch.column("spans"), offsets[:-1]))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = gone[heads]
    runs = np.concatenate([[0], np.cumsum(begins)])[offsets]
    rest, borders = cut(data, offsets, gone)
    text, n = rest.tobytes(), np.diff(offsets)
    digests = [hashlib.sha256(text[i:j]).hexdigest() for i, j in zip(borders[:-1].tolist(), borders[1:].tolist())]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(borders)), pa.array(np.diff(runs)), pa.array(digests), strings(rest, borders, pa.binary())],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
    )


def drop_repeated_strings(docs: DataFrame, length: int = 200, anchor: int = 24, shallow: int = 128, crowd: int = 6_000_000) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept``, the remaining bytes. Every copy goes, the first
    too, and occurrences may overlap or lie in one text. Matches never cross documents. A cut may
    fall inside a character, so ``kept`` is binary. Null, empty and short texts lose nothing; nor
    do rows without a ``doc_id``.
    """
    rows = keyed(docs)
    repeated = repeated_keys(rows)
    once = one_of_each(rows, repeated)
    by_document = once.repartition(*KEY)
    plan = Passages(as_bytes, length, anchor, across=False, sort=lambda s, at, _: repeated_strings(s, at, length, shallow), crowd=crowd)
    spans = plan.find(once, by_document)
    if once is not rows:  # a text that comes again is a repetition from end to end
        size = F.octet_length("text").cast("long")
        again = once.join(repeated, KEY, "left_semi").where(size >= length)
        spans = spans.unionByName(again.select(*KEY, F.lit(0).cast("long").alias("start"), size.alias("stop")))
    return map_texts(
        with_spans(by_document if once is rows else rows, spans),
        kept_bytes,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes after removing 200-byte strings that occur again, as counts and a digest."""
    return drop_repeated_strings(table(spark, folder, "documents")).drop("kept")
