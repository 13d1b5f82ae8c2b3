"""Token ids of whole texts with the ``tokenizers`` and ``sentencepiece`` libraries, encoding each distinct word once.

The vocabularies used here split a text at white space, and between a letter or digit and a
mark, before they merge bytes. So a text's ids are those of its words one after another, and a
task remembers the words it has met. Texts with white space beyond ASCII are encoded whole, and
so are those that hold the string of an added token such as ``<|endoftext|>``, which gets its own id
(or is taken as plain text, where asked).
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citygrid.llm.text import LOWER, SPACE, kinds, text_bytes, word_hashes

PLAIN = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
#: Marks that end a word; an apostrophe may begin one of the endings that stay together.
MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
KNOWN_WORDS = 2_000_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def model_file(name: str, folder: str | None = None) -> bytes:
    """The same for a file that is not text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """The words met so far, and their ids.

    ``fold``: the vocabulary ignores case. ``plain``: the strings of added tokens are plain text.
    """

    def __init__(self, content: str, fold: bool = False, plain: bool = False):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = plain
        self.fold = fold
        added = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = [LOWER[np.frombuffer(t.encode(), np.uint8)].tobytes() if fold else t.encode() for t in added]
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.place = np.zeros((0, 2), np.int64)
        self.pool = np.zeros(0, np.uint32)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts in one array, and how many each has."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def with_added(self, data: np.ndarray, offsets: np.ndarray) -> set[int]:
        """Texts that may hold the string of an added token."""
        text, found = data.tobytes(), set()
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                found.add(row)
                at = text.find(token, int(offsets[row + 1]))
        return found

    def learn(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        text = data.tobytes()
        ids, size = self.ids([text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        place = np.stack([len(self.pool) + np.cumsum(size) - size, size], axis=1)
        self.pool = np.concatenate([self.pool, ids])
        at = np.searchsorted(self.words, words)  # both are in order
        self.words, self.place = np.insert(self.words, at, words), np.insert(self.place, at, place, axis=0)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Before which bytes, from the second on, no token of these vocabularies goes on."""
        return SPACE[data[1:]] & ~SPACE[data[:-1]] | MARK[data[1:]] & PLAIN[data[:-1]]

    def whole(self, data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> dict[int, str]:
        """Texts whose ids are not those of their words."""
        added = self.with_added(data, offsets)
        return {i: t for i, t in enumerate(texts.to_pylist()) if t and (i in added or OTHER_SPACE.search(t))}

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text's begin (one more at the last)."""
        ids, first = self.tokens(texts)
        stops = first[1:]
        return np.insert(ids, stops, end), first + np.arange(len(first))

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's begin (one more at the last)."""
        data, offsets = text_bytes(texts)
        if self.fold:
            data = LOWER[data]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = self.cuts(data)
        cuts[offsets] = True
        cuts[-1] = False
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        words = word_hashes(data, starts, ends)
        distinct, kind = kinds(words)
        if len(self.words) + len(distinct) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.words, distinct)
        new = np.append(self.words, np.uint64(0))[at] != distinct
        new |= at == len(self.words)
        first = np.zeros(len(distinct), np.int64)
        first[kind[::-1]] = np.arange(len(kind) - 1, -1, -1)
        order = np.flatnonzero(new)[np.argsort(distinct[new])]
        self.learn(data, distinct[order], starts[first[order]], ends[first[order]])
        place = self.place[np.searchsorted(self.words, distinct)][kind]
        size = place[:, 1]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.arange(after[-1]) + np.repeat(place[:, 0] - after[:-1], size)]
        borders = after[np.searchsorted(starts, offsets)]
        parts, own = [], np.diff(borders)
        last = 0
        for i, text in self.whole(data, offsets, texts).items():
            exact, _ = self.ids([text])
            parts += [ids[borders[last] : borders[i]], exact]
            own[i], last = len(exact), i + 1
        ids = np.concatenate([*parts, ids[borders[last] :]])
        return ids, np.concatenate([[0], np.cumsum(own)])


class PieceEncoder(Encoder):
    """The same for a ``sentencepiece`` model, which puts a space before a text. No piece goes on after a word's end."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.space = self.pieces.piece_to_id("\u2581")
        self.fold, self.added = False, []
        self.forget()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return (data[1:] == 0x20) & (data[:-1] != 0x20)

    def whole(self, data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> dict[int, str]:
        return {}

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that begin with a space, which the library adds by itself."""
        found = self.pieces.encode([t[1:] for t in texts], num_threads=1)
        found = [own if len(t) > 1 else [self.space] for own, t in zip(found, texts)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)
