import hashlib
import os
import random
import re

import pytest

from citygrid.llm.decontaminate import contamination, drop_contaminated
from citygrid.llm.quality import document_quality, drop_poor


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_chars", [4_000_000, 100])
def test_contamination_matches_brute_force(spark, documents, block_chars):
    # made-up benchmark items, some too short for a window, one null
    r = random.Random(5)
    word = lambda: "".join(r.choice("ABcdé") for _ in range(r.randint(1, 3)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([30, 12, 10, 9, 6, 6, 25, 11])] + [(8, ""), (9, None), (10, "the end, at last!"), (11, "x " * 30)]
    rows = [(0, None), (1, ""), (2, "x-" * 11), (3, "X x x")]
    for i in range(4, 60):
        parts = [word() for _ in range(r.randint(0, 20))]
        for _, text in r.sample(items, 2):
            own = (text or "").split(" ")
            a = r.randrange(len(own))
            parts += own[a : a + r.choice([5, 9, 10, 11, 30])]
        rows.append((i, ", ".join(parts)))
    want, clean = {}, set()
    for i, text in rows:
        w, hit, ids, leaked = words_of(text), set(), set(), False
        for item, t in items:
            v = words_of(t)
            n = min(10, len(v))
            windows, own = {tuple(v[a : a + n]) for a in range(len(v) - n + 1)} if n else set(), set()
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in windows:
                    own.update(range(a, a + n))
                    ids.add(str(item))
            hit |= own
            leaked |= bool(own) and (n == 10 or 2 * len(own) > len(w))
        if not leaked:
            clean.add(i)
        want[i] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(rows)
    got = contamination(docs, benchmark, block_chars=block_chars).collect()
    assert {x.doc_id: tuple(x)[1:] for x in got} == want and len(got) == len(rows)
    assert 0 < sum(x[-1] for x in want.values()) < len(rows)
    left = drop_contaminated(docs, benchmark, block_chars=block_chars)
    assert left.columns == docs.columns and {x.doc_id for x in left.collect()} == clean
    assert {i for i in want if not want[i][-1]} < clean < set(want)


def test_short_items_leave_clean_documents(spark, documents):
    benchmark = spark.createDataFrame([(1, "yes"), (2, "New York")], "item_id int, text string")
    rows = [(1, "yes, I saw New York in the rain and went home"), (2, "Yes!"), (3, "in New York"), (4, "yes yes no yes"), (5, "no"), (6, "yes or New York or no")]
    assert sorted(x.doc_id for x in drop_contaminated(documents(rows), benchmark).collect()) == [1, 5, 6]
    assert sum(x.contaminated for x in contamination(documents(rows), benchmark).collect()) == 5


def test_nothing_to_match(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(x)[1:4] for x in contamination(documents([(1, "a b")]), none).collect()] == [(2, 0, 0)]
    assert contamination(documents([]), none).collect() == []


def test_quality_on_held_out_documents(spark, data_root, documents):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.quality for r in got) / len(got)
    good, bad = [r.score for r in got if r.quality], [r.score for r in got if not r.quality]
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    print("accuracy", right, "area", area)
    assert right > 0.97 and area > 0.98
    made = documents([(1, None), (2, ""), (None, "The plain words of a text.")]).withColumnsRenamed({"n_chars": "score"})
    kept = drop_poor(made, labels)
    assert kept.columns == made.columns and kept.count() <= 3
