"""Array kernels over the bytes of many texts at once: words, hashes of every span,
window minima and cutting. They run inside Spark tasks, on a few megabytes at a time.

A span's hash is a polynomial in the values of its symbols, read off prefix sums, so all
windows of a text cost one pass. Powers are kept for the longest text seen by the worker.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that are not part of a word of letters and digits; every byte above ASCII is.
NOT_ALNUM = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, (2, 256), np.uint64)
HASHED_BYTES = 1 << 17
#: Long words of few different letters can share a polynomial modulo 2**64, so beyond this size a digest is used.
LONG_WORD = 256
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def kinds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in the order in which they first appear, and each value's number among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


class Spans:
    """Hashes of any span of a sequence of 64-bit symbol values."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, k: int) -> np.ndarray:
        """The hash of each ``k`` consecutive symbols, by start."""
        n = len(self.sums) - k
        return mix((self.sums[k:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row begins (one more at the end). Null is empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    first = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[first[0] : first[-1]], first - first[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """The hash of each of the words, which follow each other. Works on a few at a time: it takes many times the memory of their bytes."""
    found = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES)))
    for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        a, b = starts[i], ends[j - 1]
        found[i:j] = Spans(BYTE_VALUES[seed][data[a:b]]).hashes(starts[i:j] - a, ends[i:j] - a)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8, salt=bytes([seed]))
        found[i] = int.from_bytes(digest.digest(), "little")
    return found


class Words:
    """The words of a batch of texts: byte spans, and ``first``, the index of each row's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~apart[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets] = inside[offsets]
        self.data, self.starts = data, np.flatnonzero(begins)
        stops = np.zeros(len(data) + 1, bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        heads = offsets[offsets > 0]
        stops[heads] = inside[heads - 1]
        self.ends = np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends, seed)

    def without(self, gone: np.ndarray) -> list[bytes]:
        """Each row's words but for those marked in ``gone``, joined by one space."""
        a, size = self.starts[~gone], (self.ends - self.starts)[~gone] + 1
        ends = np.cumsum(size)
        text = np.append(self.data, np.uint8(0x20))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(a - (ends - size), size)]
        text[ends - 1] = 0x20
        borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(~gone)])[self.first]]
        held = text.tobytes()
        return [held[i : max(i, j - 1)] for i, j in zip(borders[:-1].tolist(), borders[1:].tolist())]


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of every symbol, from where each row begins."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_starts(first: np.ndarray, k: int) -> np.ndarray:
    """Where a window of ``k`` symbols begins and ends in the same row."""
    count = np.maximum(np.diff(first) - k + 1, 0)
    before = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(first[:-1] - before, count)


def sliding_min(values: np.ndarray, w: int) -> np.ndarray:
    """The minimum of each ``w`` consecutive values, by start."""
    n = len(values) - w + 1
    if n <= 0:
        return values[:0]
    table = np.full(-(-len(values) // w) * w, np.iinfo(values.dtype).max, values.dtype)
    table[: len(values)] = values
    table = table.reshape(-1, w)
    left = np.minimum.accumulate(table, axis=1).ravel()
    right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[w - 1 : w - 1 + n])


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans; overlapping spans merge."""
    steps = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def cut(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that are left, and where each row then begins."""
    return data[~gone], offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A column of the texts that ``data`` holds one after another."""
    kind = kind or pa.string()
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def signed(x: np.ndarray) -> pa.Array:
    """A hash as Spark's long."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
