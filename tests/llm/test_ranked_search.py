"""Ranked search against scores of all documents in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kinetiq.llm import ranked_search as module
from kinetiq.llm.ranked_search import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS, QUERIES = "doc_id long, text string, score string", "item_id string, text string, rank int"


def by_hand(documents, queries, k):
    counts = [(d[0], Counter(WORD.findall((d[1] or "").translate(LOWER)))) for d in documents if d[0] is not None]
    held = Counter(w for _, c in counts for w in c)
    n_texts, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in {(q[0], q[1]) for q in queries if q[0] is not None}:
        scored = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * n_texts // max(total, 1)
            score = 0
            for word in set(WORD.findall((text or "").translate(LOWER))) & c.keys():
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[word] + 1)))
                score += weight * (10**9 * c[word] // (1000 * c[word] + 20 * norm))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def search(documents, queries, k=50):
    return sorted(tuple(r) for r in ranked_search(documents, queries, k).collect())


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: frequent and rare words, copies, and a few very long documents."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    rows = [(i, text(rng.choice([3, 20, 60, 200])), None) for i in range(1500)]
    rows += [(2000 + i, rows[7][1], None) for i in range(60)] + [(3000, text(40000), None)]
    return rows, [(f"q{i}", text(rng.choice([1, 5, 40])), i) for i in range(30)]


def test_ranks_like_a_scan_of_all_documents_in_any_layout(table, corpus, monkeypatch):
    documents, queries = corpus
    expected = by_hand(documents, queries, 10)
    assert search(table(documents, DOCUMENTS, 1), table(queries, QUERIES), 10) == expected
    assert search(table(documents, DOCUMENTS, 9), table(queries, QUERIES), 10) == expected
    monkeypatch.setattr(module, "WORDS_AT_ONCE", 50)  # queries take turns
    assert search(table(documents, DOCUMENTS, 2), table(queries, QUERIES), 10) == expected


def test_odd_rows(table):
    documents = [
        (1, "The cat, the CAT!", "x"), (2, None, ""), (3, "", ""), (4, "... --", ""), (5, "ÉTÉ été cat", ""), (None, "cat cat", ""),
        (1, "The cat, the CAT!", "x"), (6, "dog_house 9", ""), (7, "nothing of it", ""),
    ]
    queries = [("a", "Cat cat", 1), ("a", "Cat cat", 1), ("b", None, 1), ("c", "?!", 1), (None, "cat", 1), ("d", "été house 9 unseen", 1)]
    found = search(table(documents, DOCUMENTS), table(queries, QUERIES))
    assert found == by_hand(documents, queries, 50)
    assert [r[2] for r in found if r[0] == "a"] == [1, 1, 5]
    assert search(table([], DOCUMENTS), table(queries, QUERIES)) == []
    assert search(table(documents, DOCUMENTS), table([], QUERIES)) == []


def test_skipping_rejects_blocks_unread(corpus):
    """With a high score to beat, a shard answers exactly but leaves blocks of frequent words packed."""
    documents, _ = corpus
    flags = np.ones(module.FILTER_SIZE, dtype=bool)
    import pyarrow as pa

    texts = pa.array([d[1] for d in documents])
    lengths, row, word, times = module._counted(texts, flags)
    shard_row = module._shard(np.array([d[0] for d in documents]), lengths, row, word, times).to_pylist()[0]
    query = np.unique(module._counted(pa.array(["w0 w1 w150 w390"]), flags)[2]).view(np.int64)
    weights = np.array([[40, 30, 4000, 7000][i % 4] for i in range(len(query))])
    full = module.Shard(shard_row, len(documents), int(lengths.sum()))
    ids, scores = full.best(query, weights, 5, 0)
    again = module.Shard(shard_row, len(documents), int(lengths.sum()))
    ids2, scores2 = again.best(query, weights, 5, int(scores[-1]))
    assert ids.tolist() == ids2.tolist() and scores.tolist() == scores2.tolist()
    assert len(again.blocks) < len(full.blocks)
