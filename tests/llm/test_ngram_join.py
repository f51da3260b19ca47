"""The n-gram Jaccard join against a comparison of all pairs, and its parts on chosen input."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from kinetiq.llm import ngram_join as nj
from kinetiq.llm.graphs import connected_components
from kinetiq.llm.words import NON_SPACE


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(size, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min((x for x in (least.get(top(i)), doc_id) if x is not None), default=None)
    return sorted([(d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))], key=repr)


def found(df, **kw):
    rows = nj.ngram_join(df, word_bytes=NON_SPACE, **kw).collect()
    return sorted([(r.doc_id, r.n_shingles, r.component_id) for r in rows], key=repr)


def corpus(seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([5, 30, 120, 700]))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 40))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [1 << 21, 600])
def test_components_match_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(nj, "BLOCK_GRAMS", block)  # 600: neighbourhoods span many tiles
    rows = corpus()
    assert found(table(rows, "doc_id long, text string"), size=4, threshold=0.85) == brute_force(rows, 4, 85)


def test_odd_rows(table):
    long = " ".join(f"a{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a B"), (6, "a b c"), (9, long), (8, long + " end"), (4, "A b"), (None, "a b"), (None, "z")]
    assert found(table(rows, "doc_id long, text string"), size=4, threshold=0.85) == brute_force(rows, 4, 85)
    assert found(table([], "doc_id long, text string")) == []


def test_clashing_columns_are_kept(table):
    df = table([(2, "a b", "x", 5), (1, "a b", "y", 6)], "doc_id long, text string, near string, block int")
    rows = nj.ngram_join(df, keep=("near", "block")).collect()
    assert {(r.doc_id, r.near, r.block, r.component_id) for r in rows} == {(2, "x", 5, 1), (1, "y", 6, 1)}


def test_bit_counts_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64))
    sets = sorted((np.unique(np.concatenate([base[i:], rng.integers(0, 1 << 63, i).astype(np.uint64)])) for i in range(60)), key=len)
    links = nj.links_in_tile(np.arange(60), sets, Fraction(4, 5))
    root = dict(enumerate(range(60)))
    for a, b in links:
        x, y = root[a], root[b]
        root = {k: x if v == y else v for k, v in root.items()}
    for i in range(60):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 5 * both >= 4 * (len(sets[i]) + len(sets[j]) - both):
                assert root[i] == root[j]


def test_connected_components(table):
    chain = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 530)] + [(3, 3), (9, 7), (7, 9)]
    roots = {r.node: r.root for r in connected_components(table(chain, "a long, b long")).collect()}
    assert {roots[i] for i in range(100, 161)} == {100}
    assert {roots[i] for i in range(500, 530)} == {500}
    assert (roots[3], roots[7], roots[9]) == (3, 7, 7)
