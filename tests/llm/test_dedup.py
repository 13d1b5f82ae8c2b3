import hashlib
import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from citygrid.llm.exact_dedup import EXACT_COPIES_SQL, exact_copies, exact_groups
from citygrid.llm.frames import keyed
from citygrid.llm.line_dedup import drop_repeated_lines, repeated_lines
from citygrid.llm.passage_dedup import drop_repeated_passages
from citygrid.llm.substring_dedup import drop_repeated_strings, suffix_order


def sha(data):
    return hashlib.sha256(data).hexdigest()


def made_up_texts(seed, n=60):
    """Texts made up for the test: shared passages, copies, periodic runs, odd spaces, null and empty ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 4)))
    passages = [" ".join(word() for _ in range(r.randint(5, 40))) for _ in range(5)]
    texts = [None, "", " \n ", "x", "a" * 90, "ab " * 40, "ab " * 41]
    while len(texts) < n:
        parts = [r.choice(passages) if r.random() < 0.4 else word() for _ in range(r.randint(1, 30))]
        texts.append(r.choice([" ", "\n", "  "]).join(parts))
        if r.random() < 0.2:
            texts.append(texts[r.randrange(len(texts))])
    return list(zip(r.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("crowd", [1_000_000, 100, 2])
def test_repeated_passages_match_brute_force(documents, crowd):
    rows, k = made_up_texts(1), 8
    first = {}
    words = {i: [w for w in (t or "").replace("\n", " ").split(" ") if w] for i, t in rows}
    for i in sorted(words):
        for a in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][a : a + k]), i)
    want = {}
    for i, w in words.items():
        gone = {b for a in range(len(w) - k + 1) if first[tuple(w[a : a + k])] < i for b in range(a, a + k)}
        want[i] = (len(w), len(gone), sha(" ".join(x for b, x in enumerate(w) if b not in gone).encode()))
    got = drop_repeated_passages(documents(rows), words=k, minimiser=3, crowd=crowd).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert len(got) == len(rows) and sum(x[1] for x in want.values()) > 100
    assert all(sha(r.text.encode()) == r.kept_sha256 for r in got)


@pytest.mark.parametrize("crowd", [1_000_000, 300, 2])
def test_repeated_strings_match_brute_force(documents, crowd):
    rows, k = made_up_texts(2), 30
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[a : a + k] for t in texts.values() for a in range(len(t) - k + 1))
    want = {}
    for i, t in texts.items():
        gone = {b for a in range(len(t) - k + 1) if count[t[a : a + k]] > 1 for b in range(a, a + k)}
        want[i] = (len(t), len(gone), sum(b - 1 not in gone for b in gone), sha(bytes(x for b, x in enumerate(t) if b not in gone)))
    got = drop_repeated_strings(documents(rows), length=k, anchor=7, shallow=8, crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert len(got) == len(rows) and sum(x[1] for x in want.values()) > 100


def test_spans_of_repeated_rows_are_found_once(documents):
    # a made-up document that was sent 300 times, which also holds an earlier one
    early = " ".join(f"w{i}" for i in range(60))
    rows = [(1, early), (3, "short"), (3, "short")] + [(2, f"{early} and more")] * 300
    docs = documents(rows)
    found = repeated_lines(keyed(documents([(i, t.replace(" ", "\n")) for i, t in rows])), 3).where("doc_id = 2").collect()
    assert len(found) == 300 and {len(r.spans) for r in found} == {58}
    strings, passages = drop_repeated_strings(docs).collect(), drop_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes - r.n_removed, r.n_spans) for r in strings) == {(1, 0, 1): 1, (2, 0, 1): 300, (3, 5, 0): 2}
    assert Counter((r.doc_id, r.text) for r in passages) == {(1, early): 1, (2, "and more"): 300, (3, "short"): 2}


@pytest.mark.parametrize("shallow", [8, 16, 32])
def test_suffixes_are_ordered(shallow):
    r = np.random.default_rng(3)
    data = np.concatenate([r.integers(97, 99, 300, np.uint8), np.full(80, 97, np.uint8), np.tile(r.integers(97, 123, 50, np.uint8), 3)])
    text, at = data.tobytes(), np.arange(len(data) - 31)
    order, same = suffix_order(data, at, 32, shallow)
    sorted_texts = [text[at[i] : at[i] + 32] for i in order]
    assert sorted(order) == list(at) and sorted_texts == sorted(sorted_texts)
    assert list(same) == [False] + [a == b for a, b in zip(sorted_texts, sorted_texts[1:])]


def test_later_line_passages_go(documents):
    rows = [(5, "a\nb\nc\nd"), (3, "x\nb \n\n c\nd\ny"), (9, "b\nc\nd\ne\nf\nq\nb\nc\nd"), (10, "b\nc"), (11, None), (12, ""), (13, "z\nz\nz\nz\nz"), (None, "b\nc\nd"), (5, "a\nb\nc\nd")]
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(documents(rows)).collect())
    assert got == sorted(
        [(5, "a\n", 4, 3), (3, rows[1][1], 6, 0), (9, "e\nf\nq\n", 9, 6), (10, "b\nc", 2, 0), (11, "", 0, 0), (12, "", 0, 0), (13, "z\n", 5, 4), (0, "b\nc\nd", 3, 0), (5, "a\n", 4, 3)]
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(documents, keep):
    rows = made_up_texts(4) + [(2000 + i, "same") for i in range(50)] + [(5000, None), (5000, None)] + [(6000, "sent again")] * 40
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    best = min if keep == "smallest" else max
    want = [(i, best(ids), len(ids), i == best(ids), sha(t.encode())) for t, ids in groups.items() for i in ids]
    got = exact_groups(documents(rows), keep, fan_in=2).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_empty_tables(documents):
    for find in (drop_repeated_lines, drop_repeated_passages, drop_repeated_strings, exact_groups):
        assert find(documents([])).collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, data_root, table):
    folder = os.path.join(data_root, table)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        want = sorted(db.execute(EXACT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_copies(spark, folder).collect()) == want
