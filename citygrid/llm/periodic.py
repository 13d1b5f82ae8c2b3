"""Find stretches of a text in which the same few words repeat over and over.

The words of many texts become one sequence, which recompression turns into a grammar: a level
replaces blocks of one symbol, the next replaces pairs, and so on, so equal stretches get equal
symbols. How far two places agree is then read off in a few steps a level. A run of period ``p``
and exponent 4 holds three places, ``p`` apart, the first a multiple of ``2 * p``; wherever three
such words are equal, the grammar says how far the period reaches both ways. All of that costs
little more than one pass over the words for each level, whatever the texts repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citygrid.llm.frames import keyed, map_texts, text_piece
from citygrid.llm.text import Words, covered, kinds

#: How often a run must say its period, and how many words it must have.
EXPONENT, SHORTEST = 4, 6
#: Candidates that are extended at once.
LANES = 1 << 19
RUN_SCHEMA = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string, text string"


class Level(NamedTuple):
    """Symbols of one level and how they lie in phrases, which are the symbols of the next."""

    symbols: np.ndarray
    same: np.ndarray  #: how many equal symbols follow from here, this one included
    head: np.ndarray  #: whether a phrase begins here
    phrase: np.ndarray  #: the phrase that holds the symbol
    begin: np.ndarray  #: where each phrase begins


class Grammar:
    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def build(cls, symbols: np.ndarray) -> Grammar:
        """``symbols`` are small numbers; the first and the last must occur nowhere else."""
        random, levels, idle = np.random.default_rng(5), [], 0
        blocks = True
        while idle < 8:  # a few symbols that no step joins any more may be left
            n = len(symbols)
            head = np.ones(n, bool)
            if blocks:
                head[1:] = symbols[1:] != symbols[:-1]
            else:
                first = random.integers(0, 2, int(symbols.max()) + 1).astype(bool)[symbols]
                head[1:] = ~(first[:-1] & ~first[1:])
            begin = np.flatnonzero(head).astype(np.int32)
            if len(begin) < n:
                idle = 0
                size = np.diff(np.append(begin, n))
                phrase = np.cumsum(head, dtype=np.int32) - 1
                same = (begin + size)[phrase] - np.arange(n) if blocks else np.ones(n)
                levels.append(Level(symbols, same.astype(np.int32), head, phrase, begin))
                second = size if blocks else np.where(size == 2, symbols[np.minimum(begin + 1, n - 1)] + 1, 0)
                names = symbols[begin].astype(np.int64) * (int(second.max()) + 1) + second
                symbols = kinds(names)[1]
            elif not blocks:
                idle += 1
            blocks = not blocks
        n = len(symbols)
        levels.append(Level(symbols, np.ones(n, np.int32), np.zeros(n, bool), np.arange(n), np.arange(n)))
        return cls(levels)

    def mirrored(self) -> Grammar:
        """The same grammar read from the end."""
        levels = []
        for x in self.levels:
            n, m = len(x.symbols), len(x.begin)
            last = np.append(x.begin[1:], n) - 1
            tail = np.zeros(n, bool)
            tail[last] = x.head.any()
            blocks = bool((x.same > 1).any())
            before = np.arange(n) - x.begin[x.phrase] + 1 if blocks else x.same
            levels.append(Level(x.symbols[::-1], before[::-1], tail[::-1], m - 1 - x.phrase[::-1], n - 1 - last[::-1]))
        return Grammar(levels)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place ``a`` on equal those from ``b`` on; ``a`` is below ``b``."""
        x, y = a.astype(np.int64), b.astype(np.int64)
        top = np.full(len(x), len(self.levels) - 1)
        rising = np.arange(len(x))
        for h, level in enumerate(self.levels[:-1]):
            inside = rising[~(level.head[x[rising]] & level.head[y[rising]])]
            while len(inside):  # go on to where a phrase begins on both sides
                equal = level.symbols[x[inside]] == level.symbols[y[inside]]
                top[inside[~equal]] = h
                inside = inside[equal]
                step = np.minimum(level.same[x[inside]], level.same[y[inside]])
                x[inside] += step
                y[inside] += step
                inside = inside[~(level.head[x[inside]] & level.head[y[inside]])]
            rising = rising[top[rising] > h]
            x[rising], y[rising] = level.phrase[x[rising]], level.phrase[y[rising]]
        for h in range(len(self.levels) - 1, -1, -1):
            level, falling = self.levels[h], np.flatnonzero(top >= h)
            if h < len(self.levels) - 1:
                from_above = falling[top[falling] > h]
                x[from_above], y[from_above] = level.begin[x[from_above]], level.begin[y[from_above]]
            while len(falling):
                falling = falling[level.symbols[x[falling]] == level.symbols[y[falling]]]
                step = np.minimum(level.same[x[falling]], level.same[y[falling]])
                x[falling] += step
                y[falling] += step
        return x - a


def candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run may lie, some at a time, shorter periods first."""
    places, periods, held = [], [], 0
    for p in range(1, longest // EXPONENT + 1):
        third = words[2 * p :: 2 * p]
        at = np.flatnonzero((words[: -2 * p : 2 * p] == third) & (words[p : -p : 2 * p][: len(third)] == third)) * (2 * p)
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), p))
            held += len(at)
        if held >= LANES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Every run as a row (start, end, period), by start and period. ``first``: where each text begins.

    Words are numbers; those of a run are its text's, counted over all texts.
    """
    n, texts = len(words), len(first) - 1
    runs = np.zeros((0, 3), np.int64)
    if not n:
        return runs
    # a symbol of its own stands before each text and after the last
    different, known = kinds(words)
    line = np.insert(known, first, len(different) + np.arange(texts + 1)).astype(np.int32)
    ahead, last = None, len(line) - 1
    for at, period in candidates(line, int(np.diff(first).max())):
        if ahead is None:
            ahead = Grammar.build(line)
            back = ahead.mirrored()
        end = at + period + ahead.agree(at, at + period)
        start = at + 1 - back.agree(last - at - period, last - at)
        good = end - start >= np.maximum(SHORTEST, EXPONENT * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[good]])
        # multiples of a run's period find the same stretch again
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    text = np.searchsorted(first + np.arange(texts + 1), runs[:, 0], "right")
    runs[:, :2] -= text[:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(*text_piece(batch))
    runs = find_runs(words.hashes(), words.first)
    texts = words.without(covered(len(words.starts), runs[:, 0] + runs[:, 2], runs[:, 1]))
    cuts = np.searchsorted(runs[:, 0], words.first)
    best, digests = [], []
    for at, i, j in zip(words.first.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        own = [(a - at, b - a, p) for a, b, p in runs[i:j].tolist()]
        digests.append(hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in own).encode()).hexdigest())
        best.append(min(((a, n, p, 1000 * n // p) for a, n, p in own), key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 4))
    longest = [pa.array(x, pa.int64()) for x in zip(*best)] if best else [pa.array([], pa.int64())] * 4
    columns = [batch.column("doc_id"), pa.array(np.diff(cuts)), *longest, pa.array(digests, pa.string())]
    columns += [pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RUN_SCHEMA.split(", ")])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find words that repeat periodically and keep one period of each run.

    A run is a longest stretch of at least 6 words that says its smallest period 4 times or more.
    Returns one row per document: ``doc_id``, ``n_runs``; ``start`` (word number from 0), ``length``,
    ``period`` and ``exponent_milli`` of the longest run, the earliest of equally long ones, null
    without a run; ``runs_sha256`` over all runs as lines ``start,length,period``; ``text``, the kept
    words joined by one space, and its digest ``collapsed_sha256``. Words are separated by ASCII white
    space. Null and empty texts have no words. Each row is judged by itself, so ids may repeat or be null.
    """
    return map_texts(keyed(docs), collapsed, RUN_SCHEMA)
