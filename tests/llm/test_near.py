import random
import re

import pytest

from citygrid.llm.components import components
from citygrid.llm.near_dedup import drop_near_copies, meetings, near_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(sets):
    own = {i: i for i in sets}

    def top(i):
        while own[i] != i:
            i = own[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                own[y] = x
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("crowd, often", [(20_000, 1_000), (7, 1_000), (20_000, 3)])
def test_groups_match_brute_force(documents, crowd, often):
    # made-up families of texts, each changed again and again so that many pairs lie close to the limit
    r = random.Random(9)
    word = lambda: "".join(r.choice("ABcdé") for _ in range(r.randint(2, 6)))
    rows, common = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a b c"), (5, " \t")], [word() for _ in range(30)]
    for _ in range(12):
        text = [word() for _ in range(r.choice([5, 12, 60, 200]))] + common * r.randint(0, 1)
        for _ in range(20):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(r.randint(0, 1 + len(text) // 60)):
                text[r.randrange(len(text))] = word()
    want = brute_force({i: shingles(t) for i, t in rows})
    docs = documents(rows)
    got = near_groups(docs, crowd=crowd, common=often).collect()
    assert {x.doc_id: x.component_id for x in got} == want and len(got) == len(rows)
    assert all(x.n_shingles == len(shingles(dict(rows)[x.doc_id])) for x in got)
    assert 20 < len(set(want.values())) < len(rows) - 40


def test_a_common_shingle_brings_only_those_together_that_have_little_else(spark):
    own = [(i, 300, [0, *range(100 * i, 100 * i + 27)]) for i in range(1, 101)]
    copies = [(i, 300, list(range(28))) for i in range(101, 151)]
    sets = spark.createDataFrame(own + copies, "set_id long, n long, tokens array<long>")
    met = meetings(sets, crowd=1_000, common=20).groupBy("block").count().collect()
    assert [r["count"] for r in met] == [50] * 28


def test_odd_rows_stay(documents):
    rows = [(None, "one two three"), (7, "one two three"), (7, "one two three"), (9, "one two THREE"), (3, None)]
    got = sorted(tuple(-1 if x is None else x for x in r) for r in near_groups(documents(rows)).collect())
    assert got == [(-1, 1, -1), (3, 0, 3), (7, 1, 7), (7, 1, 7), (9, 1, 7)]
    left = drop_near_copies(documents(rows)).collect()
    assert sorted(x.doc_id or 0 for x in left) == [0, 3, 7]
    assert near_groups(documents([])).collect() == []


def test_texts_under_one_id_are_judged_apart(documents):
    copy, other = "one two three four five six", "quite another text that nobody else has"
    rows = [(1, copy), (5, copy), (5, other), (5, other), (6, other), (7, None), (7, None)]
    left = drop_near_copies(documents(rows)).collect()
    assert sorted((x.doc_id, x.text or "") for x in left) == [(1, copy), (5, other), (7, "")]


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, 400), (500, 600)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {500: 400, 600: 400}
