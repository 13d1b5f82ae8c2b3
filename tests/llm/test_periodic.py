import hashlib
import re

import numpy as np
import pytest

from citygrid.llm.periodic import Grammar, collapse_runs, find_runs


def plain_runs(words):
    """Every run by trying each period at each place."""
    n, runs = len(words), {}
    for p in range(1, n // 4 + 1):
        start = 0
        while start + p < n:
            end = start + p
            while end < n and words[end] == words[end - p]:
                end += 1
            if end - start >= max(6, 4 * p):
                runs.setdefault((start, end), p)
            start = end - p + 1
    return sorted((a, b, p) for (a, b), p in runs.items())


def made_up_words(random, n):
    """Words with nested and neighbouring repetitions."""
    words = random.integers(0, 3, 3).tolist()
    while len(words) < n:
        piece = words[-int(random.integers(1, min(len(words), 12) + 1)) :]
        words += piece * int(random.integers(1, 7)) if random.random() < 0.7 else random.integers(0, 4, 5).tolist()
    return words[:n]


def test_grammar_extensions_equal_comparison():
    random = np.random.default_rng(3)
    for n in (1, 2, 9, 60, 400):
        line = np.array([90, *made_up_words(random, n), 91], np.int32)
        a = random.integers(0, n + 1, 300)
        b = random.integers(0, n + 1, 300) + 1
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]

        def plain(x, i, j):
            k = 0
            while j + k < len(x) and x[i + k] == x[j + k]:
                k += 1
            return k

        grammar = Grammar.build(line)
        assert grammar.agree(a, b).tolist() == [plain(line, i, j) for i, j in zip(a, b)]
        assert grammar.mirrored().agree(a, b).tolist() == [plain(line[::-1], i, j) for i, j in zip(a, b)]


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    random = np.random.default_rng(seed)
    texts = [made_up_words(random, int(n)) for n in random.integers(0, 150, 40)]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = find_runs(np.array([w for t in texts for w in t], np.uint64), first)
    want = [(a + at, b + at, p) for t, at in zip(texts, first.tolist()) for a, b, p in plain_runs(t)]
    assert got.tolist() == [list(r) for r in sorted(want, key=lambda r: (r[0], r[2]))]


def test_documents(spark, documents):
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "x " * 20_000, "b a b a b a b a", "p q r " * 5 + "end", "é é " * 6, "one two three four", "a b a b a b a b b b b b b b"]
    got = collapse_runs(documents(list(enumerate(texts)) + [(None, "z " * 9), (3, "a"), (3, "a")])).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", ("z " * 9 if r.doc_id is None else texts[r.doc_id]) or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert r.n_runs == len(runs)
        best = min(((a, b - a, p, 1000 * (b - a) // p) for a, b, p in runs), key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 4)
        assert (r.start, r.length, r.period, r.exponent_milli) == best
        gone = {i for a, b, p in runs for i in range(a + p, b)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b - a},{p}\n" for a, b, p in sorted(runs, key=lambda x: (x[0], x[2]))).encode()).hexdigest()


def test_empty_table(documents):
    assert collapse_runs(documents([(1, "a")]).where("doc_id > 1")).count() == 0
