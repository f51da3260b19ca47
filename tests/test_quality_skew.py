"""Key and copy reports on skewed input, against brute-force counts in Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from kinetiq.operators import quality


def _key(v):
    return tuple("nan" if (x is not None and math.isnan(x)) else (0.0 if x == 0.0 else x) for x in v)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up scoring windows: one sender id holds a third of the rows, with
    # exact copies, NaN and null cells, -0.0 and a null id.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        measure = "unassigned" if i % 3 == 0 else f"m-{rng.randrange(400):04x}"
        if i % 97 == 0:
            measure = None
        base = [float(rng.randrange(5)), float(rng.randrange(3)), rng.choice([0.5, -0.0, 0.0, None, float("nan")])]
        rows.append((measure, base))
        if i % 10 == 0:
            rows.append((measure, list(base)))
    return spark.createDataFrame(rows, "measure string, features array<double>").repartition(6), rows


def test_key_repeats_brute_force(skewed):
    df, rows = skewed
    per_key = defaultdict(list)
    for m, f in rows:
        if m is not None:
            per_key[m].append(_key(f))
    want = {m: (len(v), len(set(v))) for m, v in per_key.items() if len(v) > 1}
    got = {r.measure: (r.rows, r.distinct_windows) for r in quality.key_repeats(df, "measure").collect()}
    assert got == want


def test_hot_keys_brute_force(skewed):
    df, rows = skewed
    counts = Counter(m for m, _ in rows if m is not None)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.measure, r.rows, r.share) for r in quality.hot_keys(df, "measure", 10).collect()]
    assert got == [(i + 1, m, n, n / len(rows)) for i, (m, n) in enumerate(order)]
    assert got[0][1] == "unassigned"


def test_repeated_copies_brute_force(skewed):
    df, rows = skewed
    groups = Counter((m, _key(f)) for m, f in rows)
    want = sorted(((m, k, n) for (m, k), n in groups.items() if n > 1), key=repr)
    got = sorted(((r.measure, _key(r.features), r.copies) for r in quality.repeated_copies(df, "measure").collect()), key=repr)
    assert got == want


def test_conflicting_labels_brute_force(spark):
    # Made-up labelled windows: most rows share one vector under one label,
    # some vectors carry two or three labels (case and spaces distinguish).
    rng = random.Random(11)
    labels = ["WALKING", "walking", "WALKING ", "SITTING"]
    rows = [("SITTING", [0.1, 0.2, 0.3])] * 900
    for _ in range(1800):
        rows.append((rng.choice(labels), [float(rng.randrange(4)), float(rng.randrange(4)), 0.5]))
    df = spark.createDataFrame(rows, "activity string, features array<double>").repartition(5)
    by_vector = defaultdict(Counter)
    for a, f in rows:
        by_vector[tuple(f)][a] += 1
    want = sorted(
        (k, tuple(sorted(c)), sum(c.values())) for k, c in by_vector.items() if len(c) >= 2
    )
    got = sorted(
        (tuple(r.features), tuple(r.activities), r.rows) for r in quality.conflicting_labels(df, "activity").collect()
    )
    assert got == want
