import hashlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citygrid.llm.alignment import align, common_ends
from citygrid.llm.tokens import model_file, vocabulary

# made-up texts with added tokens' strings, other spaces, characters of several bytes and signs the piece model rewrites
TEXTS = [
    None, "", " ", "  ", "a", "a ", "The naïve café costs 12,50 €.", "x \n y\n\n  z\t\tq", "🙂🙂 Σίσυφος, ﬁne ²", "<|endoftext|> and <s> </s>", "under▁score", "word " * 500,
    "it's don't\r\n;\r", "\x00 zero", "a b c", "internationalisation antidisestablishmentarianism", "日本語 のテキスト", "end  ", "\nfirst line", "ab" * 700,
]


@cache
def letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_tokens(text, a, b):
    """Ids and end bytes by the libraries on the whole text, or nothing where bytes differ."""
    if not text:
        return None
    want = (" " + text).encode()
    one = a.encode(" " + text, add_special_tokens=False).ids
    two = b.encode(text)
    bytes_a = [bytes(letters()[c] for c in a.id_to_token(i)) for i in one]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
    if b"".join(bytes_a) != want or b"".join(bytes_b) != want:
        return None
    return [(i, int(e)) for i, e in zip(one, np.cumsum([len(x) for x in bytes_a]))], [(i, int(e)) for i, e in zip(two, np.cumsum([len(x) for x in bytes_b]))]


def plain_groups(tokens):
    one, two = tokens
    groups, links, a, b = [], [], [], []
    ends = {e for _, e in one} & {e for _, e in two}
    two = iter(two)
    for i, e in one:
        a.append(i)
        if e in ends:
            for j, f in two:
                b.append(j)
                if f == e:
                    break
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.append((a[-1], b[-1]))
            a, b = [], []
    return ";".join(groups), links


def test_alignment_equals_the_libraries(spark, documents, small_dir):
    rows = list(enumerate(TEXTS)) + [(None, "no id here"), (3, "again"), (3, "again")]
    rows += [(1000 + r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    content, model = vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(content), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    got, pairs = align(documents(rows), content, model)
    tokens = [(i, plain_tokens(t, a, b)) for i, t in rows]
    assert sum(t is None for _, t in tokens) < len(TEXTS) / 2
    found = [(i, t, *plain_groups(t)) if t else (i, ([], []), "", []) for i, t in tokens]
    counts = Counter(link for *_, links in found for link in links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    want = Counter(
        (i, len(t[0]), len(t[1]), len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for i, t, text, links in found
    )
    assert Counter(map(tuple, got.collect())) == want
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {x: (n, n == most[x[1]]) for x, n in counts.items()}


def test_common_ends_equal_set_intersection():
    random = np.random.default_rng(2)
    for _ in range(300):
        n = int(random.integers(1, 200))
        a, b = (np.flatnonzero(np.append(random.random(n) < share, True)) + 1 for share in random.choice([0.1, 0.5, 0.95, 1.0], 2))
        _, i, j = np.intersect1d(a, b, return_indices=True)
        x, y = common_ends(a, b)
        assert x.tolist() == i.tolist() and y.tolist() == j.tolist()
    assert [len(x) for x in common_ends(a[:0], b[:0])] == [0, 0]


def test_empty_table(documents):
    got, pairs = align(documents([(1, "a")]).where("doc_id > 1"), vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model"))
    assert got.count() == 0 and pairs.count() == 0
