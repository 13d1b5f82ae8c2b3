import numpy as np
import pyarrow as pa

from citygrid.llm.near_dedup import near_groups
from citygrid.llm.passage_dedup import drop_repeated_passages
from citygrid.llm.text import Words, text_bytes
from citygrid.llm.tokens import Encoder, vocabulary

# made-up words of two letters whose plain polynomial hashes are equal modulo 2**64
ONE = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
OTHER = ONE.translate(str.maketrans("ab", "ba"))


def test_long_words_of_two_letters_have_their_own_hashes_and_ids():
    texts = pa.array([f"{ONE} {OTHER}"])
    for seed in (0, 1):
        a, b = Words(*text_bytes(texts)).hashes(seed)
        assert a != b
    encoder = Encoder(vocabulary("byte_bpe_50k.json"))
    ids, _ = encoder.encode(texts, 2)
    assert ids.tolist() == encoder.tokenizer.encode(f"{ONE} {OTHER}", add_special_tokens=False).ids + [2]


def test_texts_of_such_words_are_not_copies(documents):
    docs = documents([(1, ONE), (2, OTHER), (3, " ".join([ONE] * 60)), (4, " ".join([OTHER] * 60))])
    assert {r.component_id for r in near_groups(docs).collect()} == {1, 2, 3, 4}
    assert {r.n_removed for r in drop_repeated_passages(docs).collect()} == {0}
