"""Vector search against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from kinetiq.llm.vector_search import products, segments, vector_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def by_hand(rows, k):
    """Every query's best scores from all pairs, in plain Python numbers."""
    usable = [
        (i, r[0], [math.floor(256 * x) for x in r[1]])
        for i, r in enumerate(rows)
        if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    out = []
    for i, q, v in usable:
        if q % 50 == 0:
            scored = [(-sum(a * b for a, b in zip(v, w, strict=True)), c) for j, c, w in usable if j != i and len(w) == len(v)]
            out += [(q, rank, c, -s) for rank, (s, c) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def search(df, k=5):
    return sorted(tuple(r) for r in vector_search(df, F.col("vec_id") % 50 == 0, k).collect())


def test_finds_the_best_of_all_pairs_in_any_layout(table):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + random.normal(size=24) * 0.3).tolist(), "x") for i in range(1000)]
    rows += [(1000 + i, rows[50][1], "copy") for i in range(40)]  # ties go to the smaller id
    expected = by_hand(rows, 5)
    assert len(expected) == 21 * 5
    assert search(table(rows, SCHEMA, 1)) == expected
    assert search(table(rows, SCHEMA, 7)) == expected


def test_odd_rows(table):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.001], None), (0, [1.0, -0.001], None),  # a repeated row: each is the other's candidate
        (50, [0.5, 0.5], "q"), (None, [9.0, 9.0], "no id"), (1, None, ""), (2, [], ""), (3, [nan, 1.0], ""), (4, [1.0, inf], ""),
        (5, [None, 1.0], ""), (6, [-3.0, 2.0], ""), (7, [0.0, 0.0], ""), (100, [1.0, 2.0, 3.0], "the only one of its length"),
        (8, [3e6, -4e6], "large"), (150, [5e6, 1e5], "large query"),
    ]
    assert search(table(rows, SCHEMA)) == by_hand(rows, 5)
    assert search(table([r for r in rows if r[0] != 0][:1], SCHEMA)) == []
    assert search(table([], SCHEMA)) == []


def test_scores_beyond_64_bits_are_the_nearest_number(table):
    rows = [(50, [1e17, 1.0], ""), (1, [1e17, 0.0], ""), (2, [-1e17, 0.0], "")]
    assert search(table(rows, SCHEMA)) == [(50, 1, 1, 2**63 - 1), (50, 2, 2, -(2**63))]


def test_segment_bounds_hold_and_products_are_exact():
    random = np.random.default_rng(5)
    values = np.floor(random.normal(size=(200, 37)) * 256)
    exact = values @ values.T
    for parts in (1, 4, 16, 37, 64):
        bound = segments(values, parts)
        assert (bound @ bound.T >= exact - 1e-6).all()
    large = np.array([[2.0**40, 3.0], [2.0**40, 4.0]])
    assert products(large, np.array([2.0**40, 5.0])).tolist() == [2**80 + 15, 2**80 + 20]


def test_works_in_blocks(table, monkeypatch):
    monkeypatch.setattr("kinetiq.llm.vector_search.BLOCK_QUERIES", 4)
    monkeypatch.setattr("kinetiq.llm.vector_search.LANE_ROWS", 100)
    random = np.random.default_rng(7)
    rows = [(i, random.normal(size=8).tolist(), "") for i in range(800)]
    assert search(table(rows, SCHEMA, 9)) == by_hand(rows, 5)
