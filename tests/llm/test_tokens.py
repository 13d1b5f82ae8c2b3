import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citygrid.llm.packing import pack, plan_sequences
from citygrid.llm.token_files import KeyIndex, find_documents, token_summary, write_tokens
from citygrid.llm.tokens import Encoder, vocabulary

# made-up texts with every kind of break: marks, other spaces, endings, combining signs, special tokens
TEXTS = [
    None, "", " ", "\n\n a  b\t", "It's the dog's; don't!! stop...now", "x \n y　z   q", "café ́a É. €, 5€,6", "<|endoftext|> <|startoftext|>a", "a<|endoftext|>b <|ENDOFTEXT|>", "<|endoftext|>",
    "ab1,c_d--e'f 'll ''s", "Σίσυφος ΣΑΣ. İI K", "🙂🙂 🙂, a🙂.", "\x00\x1c a\x1fb\x85c \x0b\x0c", "word " * 3000, "trailing \n", "tab\t\tword \r\n next", "a​ b  c",
]


@cache
def library(content):
    return Tokenizer.from_str(content)


def plain(content, text, end):
    return library(content).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name,fold", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_ids_equal_the_library_on_whole_texts(data_root, name, fold):
    import pyarrow.parquet as pq

    content = vocabulary(name)
    texts = TEXTS + pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    ids, first = Encoder(content, fold).encode(pa.array(texts, pa.string()), 2)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == plain(content, text, 2), repr(text)[:80]


def test_key_index_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 2**64, 5001, np.uint64)
    places = np.stack([np.arange(5000), np.ones(5000, np.int64)], axis=1)
    index = KeyIndex.build(keys[:5000], places)
    assert len(index.places) == 5000 and (index.find(keys[:5000]) == places).all() and index.find(keys[5000:])[0, 0] == -1


def test_token_files_hold_every_document(spark, documents, tmp_path):
    content, path = vocabulary("byte_bpe_50k.json"), str(tmp_path / "tokens")
    rows = [(7 * i % 101, t) for i, t in enumerate(TEXTS)] + [(200, "again"), (200, "again"), (200, "other"), (None, "no id")]
    write_tokens(documents(rows), path, content, 2)
    got = sorted(token_summary(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(plain(content, t, 2))
    at = 0
    for r in got:
        want = {(len(x), zlib.crc32(np.array(x, "<u4"))) for x in texts[r.doc_id]}
        assert r.start == at and (r.n_tokens, r.ids_crc32) in want
        at += r.n_tokens
    found = {r.doc_id: r.tokens for r in find_documents(spark, path, [7, 14, 5000]).collect()}
    assert found == {i: texts[i][0] for i in (7, 14)}


def test_packing_loses_nothing(spark, documents):
    content = vocabulary("word_bpe_49k.json")
    rows = [(i, t) for i, t in enumerate(TEXTS * 8)] + [(1000 + i, "some words " * (i % 60)) for i in range(300)] + [(None, "x"), (5, "x")]
    got = pack(documents(rows), content, 0, capacity=256, fold=True).collect()
    want = sorted((i or -1, zlib.crc32(np.array(x[a : a + 256], "<u4")), a // 256, a) for i, t in rows for x in [plain(content, t, 0)] for a in range(0, len(x), 256))
    assert sorted((r.doc_id or -1, r.ids_crc32, r.piece, r.start) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 256
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 256 + 1


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_complete_and_tight(seed):
    random = np.random.default_rng(seed)
    lengths = np.clip(random.lognormal([6, 6.5, 5, 7, 4, 6.9][seed], [0.5, 0.3, 1, 0.2, 1, 0.05][seed], 20_000).astype(int), 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_sequences(counts, 2048)
    load = np.zeros(plan.sequences, np.int64)
    for length, low, high, first, each in plan.places:
        for r in range(low, high + 1):
            load[first + (r - low) // each] += length
    assert load.max() <= 2048 and load.sum() == lengths.sum() and load.min() > 0
    # no two texts of more than half a sequence fit together
    least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    assert plan.sequences <= 1.04 * least


def test_no_documents(spark, documents, tmp_path):
    assert pack(documents([]), vocabulary("word_bpe_49k.json"), 0).collect() == []
    write_tokens(documents([]), str(tmp_path / "none"), vocabulary("byte_bpe_50k.json"), 2)
    assert token_summary(spark, str(tmp_path / "none")).collect() == []
