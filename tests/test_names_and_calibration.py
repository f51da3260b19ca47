"""Written activity names against edit distances by hand; calibration against the best rising values."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kinetiq.operators.calibration import calibrate, confidence_groups


def best_rising(groups):
    """Isotonic values by their definition: the largest, over starts, of the smallest mean up to any end."""
    n = len(groups)
    mean = lambda a, b: sum(c for _, c in groups[a : b + 1]) / sum(r for r, _ in groups[a : b + 1])
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


@pytest.mark.parametrize("batch", [10000, 7])
def test_calibrated_values_are_the_closest_that_never_fall(spark, batch):
    rng = random.Random(batch)
    rows = []
    for i in range(3000):
        p = rng.randrange(30, 101) / 100
        rows.append((i % 2 if i % 5 else 7, 1.0, float(rng.random() < p**2), [1 - p, p]))
    rows += [(1, None, 1.0, [0.5]), (1, 1.0, None, [0.5]), (1, 1.0, 1.0, None), (1, 1.0, 1.0, []), (1, 1.0, 1.0, [None, 0.4]), (1, 1.0, 1.0, [float("nan"), 0.4])]
    scores = spark.createDataFrame(rows, "run_id long, label double, prediction double, probability array<double>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        groups, mapping = calibrate(confidence_groups(scores))
        found = groups.join(mapping, ["run_id", "step"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    runs = defaultdict(list)
    for r in sorted(found, key=lambda r: r.confidence):
        runs[r.run_id].append(r)
    assert sum(r.rows for r in found) == 3000 and runs.keys() == {0, 1, 7}
    for run in runs.values():
        assert [r.calibrated for r in run] == pytest.approx(best_rising([(r.rows, r.correct) for r in run]))
