import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citygrid.llm.frames import keyed
from citygrid.llm.language_model import document_likelihood, learned, score_documents, tokens_of
from citygrid.llm.recurrent import Recurrent


def test_gradients_match_differences():
    model, random = Recurrent(70, size=3), np.random.default_rng(1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    text = random.integers(0, 71, 41)
    loss = lambda: -model.score(text[1:], np.array([0, 40]))[0]
    text[0], grads = 0, {}
    model.moments = {k: (np.zeros_like(v), np.ones_like(v)) for k, v in model.p.items()}
    before = {k: v.copy() for k, v in model.p.items()}
    model.learn(text[:, None], np.zeros((1, 3)), 0.0)
    grads = {k: m / 0.1 * 40 / 50 for k, (m, _) in model.moments.items()}
    for name in ("input", "state", "class", "word", "class_bias"):
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        model.p[name][at] = before[name][at] + 1e-5
        high = loss()
        model.p[name][at] = before[name][at] - 1e-5
        low = loss()
        model.p[name][at] = before[name][at]
        assert abs((high - low) / 2e-5 - grads[name][at]) < 1e-3 * abs(grads[name][at]) + 1e-5, name


@pytest.mark.parametrize("scale", [1, 400])
def test_scores_match_reading_word_by_word(scale):
    random, n = np.random.default_rng(4), 3
    model = Recurrent(130, size=n)
    p = model.p = {k: v.astype(np.float64) * scale for k, v in model.p.items()}
    chance = lambda x: np.exp(np.clip(x, -60, 60)) / np.exp(np.clip(x, -60, 60)).sum()
    text, first, want = random.integers(0, 131, 2500), [0, 1, 1300, 2500], []
    for i, j in zip(first[:-1], first[1:]):
        h, before, total = np.zeros(n), 0, 0.0
        for word in text[i:j]:
            h = h * (before != 0)
            x, s = p["input"][before], h @ p["state"]
            z, r = np.split((np.tanh((x + s)[: 2 * n] / 2) + 1) / 2, 2)
            new = np.tanh(x[2 * n :] + r * s[2 * n :])
            h, before, kind = z * h + (1 - z) * new, word, 3 if word == 130 else word // 64
            total += np.log(chance(h @ p["class"] + p["class_bias"][0])[kind])
            if kind < 3:
                total += np.log(chance(h @ p["word"][kind] + p["word_bias"][kind][0])[word % 64])
        want.append(total)
    assert np.allclose(model.score(text, np.array(first)), want, rtol=1e-9)


def test_scores_are_probabilities_and_beat_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in r.text or "")), None] for r in docs.collect()}
    count = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total, distinct = sum(count.values()), len(count)
    got = document_likelihood(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0, len(words), sum(w in count for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), rel_tol=1e-9)
    own = [r for r in got if r.held_out]
    print("bits", sum(r.score for r in own), sum(r.base_score for r in own))
    assert sum(r.score for r in own) > sum(r.base_score for r in own)


def test_weights_are_learned_from_every_document(documents):
    rows = [(i, f"word{i}") for i in range(4000)]
    tokens, _ = tokens_of(pa.RecordBatch.from_pydict({"text": [t for _, t in rows]}))
    known = np.concatenate([tokens[1:2], tokens[::2]])  # the end, then each document's only word
    before = Recurrent(len(known)).p["input"][: len(known)]
    after = learned(keyed(documents(rows)), known, classes=3, rounds=2).p["input"][: len(known)]
    assert (before != after).any(axis=1).all()


def test_odd_rows(documents):
    got = score_documents(documents([(1, None), (1, None), (None, "A b"), (3, "a  B\n")])).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 3), (1, 1), (1, 1), (3, 3)]
    assert all(r.score < 0 for r in got) and score_documents(documents([])).collect() == []
