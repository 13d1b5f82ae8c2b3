import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from citygrid.llm.sharding import EIGHT_SHARDS, deal, shard_of, with_shard


def descend(key, tree):
    """The same draws in plain Python."""

    def winner(children):
        def draw(name, weight):
            seed = 42 if key is None else xxhash.xxh64(key.to_bytes(8, "little", signed=True), 42).intdigest()
            share = ((xxhash.xxh64(name.encode(), seed).intdigest() >> 11) + 0.5) / 2**53
            return -math.log(share) / weight

        return min((draw(n, w), child) for n, w, child in children if w > 0)[1]

    total = lambda rack: sum(rack.values())
    region = winner([(r, sum(map(total, racks.values())), r) for r, racks in tree.items()])
    rack = winner([(f"{region}/{r}", total(shards), r) for r, shards in tree[region].items()])
    return winner([(f"{region}/{rack}/{s}", w, s) for s, w in tree[region][rack].items()])


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).select((F.col("id") * 7 - 5_000).alias("key"))


def shards(keys, tree):
    return {r.key: r.shard for r in keys.select("key", shard_of(F.col("key"), tree).alias("shard")).collect()}


def test_shards_equal_plain_draws(keys):
    tree = {"a": {"x": {0: 1.0, 1: 3.0}, "y": {2: 0.0}}, "b": {"z": {3: 2.0}, "w": {4: 1.0, 5: 1.0}}}
    got = shards(keys, tree)
    assert all(got[k] == descend(k, tree) for k in list(got)[::7])
    counts, total = Counter(got.values()), 8.0
    assert 2 not in counts
    for shard, weight in {0: 1, 1: 3, 3: 2, 4: 1, 5: 1}.items():
        assert abs(counts[shard] / len(got) - weight / total) < 0.015


def test_weights_move_rows_only_through_their_branch(keys):
    before = shards(keys, EIGHT_SHARDS)
    heavier = {**EIGHT_SHARDS, "east": {**EIGHT_SHARDS["east"], "east-1": {0: 2.0, 1: 1.0}}}
    moved = [(before[k], s) for k, s in shards(keys, heavier).items() if s != before[k]]
    assert moved and all(new in (0, 1, 2, 3) for _, new in moved)  # only into the region that gained weight
    assert all(new in (0, 1) for old, new in moved if old < 4)  # inside it, only into the rack
    assert all(new == 0 for old, new in moved if old < 2)  # and inside that, only into the shard
    grown = shards(keys, with_shard(EIGHT_SHARDS, 8))
    assert {s for k, s in grown.items() if s != before[k]} == {8} and abs(Counter(grown.values())[8] / len(grown) - 1 / 9) < 0.01


def test_deal_numbers_every_row(spark, documents):
    # made-up rows: repeated ids, missing ids and texts, clashing names
    rows = [(i, "text %d" % (i % 5)) for i in range(500)] + [(7, "again"), (7, "again"), (None, "x"), (None, None), (900, None), (901, ""), (902, "é" * 1000)]
    docs = documents(rows).withColumn("shard", F.lit("a")).withColumn("slot", F.lit("b")).withColumn("part", F.lit(1))
    got = deal(docs, EIGHT_SHARDS, with_shard(EIGHT_SHARDS, 8)).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), descend(i, EIGHT_SHARDS)) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32, r.shard) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table_and_weightless_tree(documents):
    assert deal(documents([(1, "a")]).where("doc_id > 1"), EIGHT_SHARDS).count() == 0
    with pytest.raises(ValueError):
        shard_of(F.lit(1), {"a": {"b": {0: 0.0}}})
