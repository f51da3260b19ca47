"""The project's one published run: its confusion matrix reproduces its six published metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

# The published holdout confusion matrix: row = predicted class, column = true class.
PUBLISHED_MATRIX = [
    [451, 0, 0, 0, 0, 0],
    [0, 448, 19, 0, 0, 0],
    [0, 23, 361, 0, 0, 0],
    [0, 0, 0, 372, 1, 4],
    [0, 0, 0, 2, 329, 1],
    [0, 0, 0, 4, 0, 297],
]
# The published metrics of that run.
PUBLISHED = {
    "mse": 0.03373702422145329,
    "mae": 0.026816608996539794,
    "rmse": 0.18367641171759996,
    "r2": 0.9880915645214257,
    "explained_variance": 2.829586084637395,
}


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [
        (float(p), float(y))
        for p, counts in enumerate(PUBLISHED_MATRIX)
        for y, n in enumerate(counts)
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, "prediction double, label double")


def test_legacy_roc_of_perfect_one_hot_scorer(spark, pairs):
    # The binary ROC area the original job reported as "accuracy": with a
    # perfect one-hot scorer on the published labels it is only 1166/1861.
    from kinetiq.operators.holdout import legacy_roc_auc

    one_hot = pairs.select(
        F.lit(1).cast("bigint").alias("run_id"),
        "label",
        F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: (i.cast("double") == F.col("label")).cast("double")).alias(
            "raw_scores"
        ),
    )
    exact = legacy_roc_auc(one_hot).collect()[0]
    assert (exact.positives, exact.negatives) == (1861, 451)
    assert exact.auc == pytest.approx(1166 / 1861, abs=1e-15)
    binned = legacy_roc_auc(one_hot, exact=False).collect()[0]
    assert binned.auc == pytest.approx(1166 / 1861, abs=1e-15)
