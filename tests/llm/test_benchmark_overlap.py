"""Benchmark passages in documents, against a brute-force search of every window."""

from __future__ import annotations

import random
import re

from kinetiq.llm.benchmark_overlap import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    out = []
    for doc_id, text in docs:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            known = words(item)
            n = min(size, len(known))
            windows = {tuple(known[i : i + n]) for i in range(len(known) - n + 1)} if n else set()
            for i in range(len(have) - n + 1):
                if tuple(have[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item_id))
        out.append((doc_id, len(have), len(hit), sorted(ids)))
    return sorted(out, key=repr)


def found(docs, items, table, size=10):
    df = benchmark_overlap(
        table(docs, "doc_id long, text string"), table(items, "item_id long, text string"), window=size
    )
    return sorted([(r.doc_id, r.n_words, r.n_hit, list(r.items)) for r in df.collect()], key=repr)


def test_random_texts_match_brute_force(table):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c3", "dé", "E-f"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(rng.choice([0, 1, 3, 9, 10, 11, 25, 40]))) for i in range(25)]
    docs = [(i, prose(rng.choice([0, 2, 8, 60, 200]))) for i in range(25)]
    docs += [(100 + i, f"{prose(7)} {items[i][1].upper()}, {prose(9)}") for i in range(25)]
    for size in (10, 7, 2, 1):
        assert found(docs, items, table, size) == brute_force(docs, items, size)


def test_odd_rows(table):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, None), (None, passage), (2, ""), (3, "x " * 50_000 + passage), (3, passage), (3, passage), (4, "...")]
    items = [(7, passage), (7, passage), (8, None), (None, passage), (9, "")]
    kept = [i for i in items if i[0] is not None]
    assert found(docs, items, table) == brute_force(docs, kept, 10)


def test_empty_tables(table):
    assert found([], [(1, "a b")], table) == []
    assert found([(1, "a b")], [], table) == [(1, 2, 0, [])]


def test_extra_columns_with_clashing_names(table):
    docs = table([(1, "a b c", "x", 2)], "doc_id long, text string, item_id string, row long")
    items = table([(5, "b", 1)], "item_id long, text string, doc_id long")
    row = benchmark_overlap(docs, items).collect()[0]
    assert (row.doc_id, row.n_hit, list(row["items"])) == (1, 1, ["5"])
