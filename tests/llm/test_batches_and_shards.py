"""Length buckets against an exhaustive choice of boundaries; shards by their promises."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinetiq.llm.balanced_shards import balanced_shards, quotas
from kinetiq.llm.length_buckets import best_boundaries, length_buckets
from kinetiq.llm.queries import word_tokens


def test_boundaries_are_optimal():
    rng = random.Random(3)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 90), 9)))
        texts = np.array([rng.randrange(1, 30) for _ in lengths])
        cost = lambda bounds: sum(min(b for b in bounds if b >= n) * t for n, t in zip(lengths, texts, strict=True))
        best = min(cost([*c, lengths[-1]]) for c in itertools.combinations(lengths[:-1], 2))
        assert cost(best_boundaries(lengths, texts, 3)) == best


def test_batches_hold_every_row_within_budget(table):
    rng = random.Random(1)
    rows = [(i % 380, int(rng.paretovariate(0.7)) * 5, "x") for i in range(400)] + [(None, None, None), (1, 0, "y"), (1, 0, "y")]
    got = length_buckets(table(rows, "doc_id long, n long, bucket string"), F.col("n"), buckets=5, token_budget=200).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_length
        batches[r.bucket, r.batch].append(r)
    for batch in batches.values():
        assert sorted(r.place for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 200
    assert length_buckets(table([], "doc_id long, n long"), F.col("n")).collect() == []


def check_shards(rows, got, shards):
    assert Counter((r.doc_id, r.link) for r in got) == Counter((i, k) for i, k, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_keep_links(table):
    links = [k for k in range(60) for _ in range(1 + k % 7)] + list(range(100, 400)) + [None] * 5
    rows = [(i, k, 0) for i, k in enumerate(links)]
    got = balanced_shards(table(rows, "doc_id long, link long, shard int"), "link", 6).collect()
    check_shards(rows, got, 6)
    where = defaultdict(set)
    for r in got:
        where[r.link].add(r.shard)
    assert sum(len(where[k]) > 1 for k in range(60)) <= 3


def test_a_link_with_most_rows_is_spread(table):
    rows = [(i, 7 if i % 3 else i + 100) for i in range(600)] + [(5, 7), (5, 7)]
    got = balanced_shards(table(rows, "doc_id long, link long"), "link", 5).collect()
    check_shards(rows, got, 5)
    assert balanced_shards(table([], "doc_id long, link long"), "link", 5).collect() == []
    few = [(1, 7), (2, 7)]
    check_shards(few, balanced_shards(table(few, "doc_id long, link long"), "link", 5).collect(), 5)


def test_pairs_stay_together_when_every_row_has_a_partner(table):
    rows = [(i, i // 2) for i in range(4000)]
    got = balanced_shards(table(rows, "doc_id long, link long"), "link", 24).collect()
    check_shards(rows, got, 24)
    where = defaultdict(set)
    for r in got:
        where[r.link].add(r.shard)
    assert sum(len(w) > 1 for w in where.values()) <= 100  # of 2,000


@pytest.mark.parametrize(
    "edges",
    [
        [*itertools.combinations(range(6), 2), *itertools.combinations(range(6, 12), 2), (0, 6)],
        [(i, i + 1) for i in range(0, 12, 2)],
        [*itertools.combinations(range(4), 2), *itertools.combinations(range(4, 8), 2), (3, 4), (8, 0), (9, 1), (10, 5), (11, 6)],
    ],
)
def test_edges_are_cut_little_more_than_in_the_best_split(table, edges):
    rows = [(i, i) for i in range(12)]
    odd = [(a, b) for a, b in edges] + [(b, a) for a, b in edges[:2]] + [(3, 3), (None, 1), (5, 99)]
    got = balanced_shards(table(rows, "doc_id long, link long"), "link", 2, rounds=12, edges=table(odd, "a long, b long")).collect()
    check_shards(rows, got, 2)
    cut = lambda half: sum((a in half) != (b in half) for a, b in edges)
    best = min(cut(set(half)) for half in itertools.combinations(range(12), 6))
    assert cut({r.doc_id for r in got if r.shard == 0}) <= best + 2


def test_quotas_keep_counts_even():
    wanted = np.array([[0, 5, 0], [2, 0, 4], [3, 0, 0]])
    for free in ([0, 0, 0], [0, 1, 0], [9, 9, 9]):
        moves = quotas(wanted, np.array(free))
        assert (moves <= wanted).all() and (moves.sum(0) - moves.sum(1) <= free).all()
        assert moves.sum() >= 4 + 9 and (free[0] < 9 or (moves == wanted).all())


def test_tokens_are_white_space_words_and_an_end(table):
    texts = ["\na b\n", "\t\ta  b\r\n c ", "", "  ", "a", " \x0b\x0ca\x0b", None, "é\u00a0b c"]
    rows = table([(t,) for t in texts], "text string").select("text", word_tokens().alias("n")).collect()
    assert {r.text: r.n for r in rows} == {t: len(re.findall(r"[^ \t\n\r\x0b\x0c]+", t or "")) + 1 for t in texts}
