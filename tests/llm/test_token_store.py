"""Token ids read back from the store equal those of the tokenizer, document by document."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from kinetiq.llm.token_store import WordCache, perfect_hash, slots, write_token_store

TEXTS = [
    "The cat's  sat, on 12 mats.", None, "", " \n\t", "ÉCOLE école É", "a.b,c. It's. 'S", "x y z ́a \x1cq",
    "<|endoftext|>a b<|endoftext|>", "ΌΣΟΣ σ İstanbul ﬁ", "a" * 3000, "word, " * 30_000, "日本語 テキスト。", "🙂🙂 ok..",
]


def encoder(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_ids(name):
    path, encode = encoder(name)
    cache = WordCache(path)
    assert cache.by_word == name.startswith("word")
    rng = random.Random(1)
    marks = [f"a {c}{m} b" for c in "JHTWYjhtwyAÉ" for m in "\u030c\u0331\u0308\u030a\u0301"]
    marks += ["<|EndOfText|>", "a <|ENDOFTEXT|> B", "<|StartOfText|>x"]  # made up for the test
    texts = TEXTS + marks + ["".join(rng.choice("aB9é.,'s \n-İ́") for _ in range(60)) for _ in range(400)]
    for text, ids in zip(texts, cache.encode(texts), strict=True):
        assert np.frombuffer(ids, cache.dtype).tolist() == encode(text), text


def test_round_trip(table):
    path, encode = encoder("word_bpe_49k.json")
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS * 3)] + [(None, "null id"), (None, "again"), (1, "a"), (1, "b"), (1, "b")]
    store, keys = write_token_store(table(rows, "doc_id long, text string"), path, 1)
    got = sorted(store.read(keys).collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert [i for i, _ in ids] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert sorted(ids, key=repr) == sorted([(i, [*encode(t), 1]) for i, t in rows], key=repr)
    absent = table([(10**9 + i, 0) for i in range(200)], "doc_id long, copy int")
    assert store.read(absent).collect() == []
    store, keys = write_token_store(table([], "doc_id long, text string"), path, 1)
    assert store.read(keys).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(slots(perfect_hash(keys), keys)) == list(range(5000))
    with pytest.raises(ValueError):
        perfect_hash(np.array([3, 3], dtype=np.uint64))
