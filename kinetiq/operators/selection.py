"""Choosing features that do not repeat each other."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from kinetiq.operators.models import VECTOR_COL


def correlations(assembled: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Which features vary, and the Pearson correlations of all pairs; None without rows.

    Both are as large as the number of features makes them, whatever the number
    of rows. Features are scaled to 0..1 first, so that the variance of one
    with tiny values does not count as none.
    """
    if assembled.isEmpty():
        return None
    scaler = MinMaxScaler(inputCol=VECTOR_COL, outputCol="_scaled").fit(assembled)
    varies = scaler.originalMin.toArray() < scaler.originalMax.toArray()
    if not varies.any():
        return varies, np.full((len(varies), len(varies)), np.nan)
    return varies, Correlation.corr(scaler.transform(assembled).select("_scaled"), "_scaled").first()[0].toArray()


def without_repeats(varies: np.ndarray, correlation: np.ndarray, limit: float) -> list[tuple[bool, int | None, float | None]]:
    """Per feature, in order: whether it is kept, else the first kept feature that covers it and their correlation.

    A feature is kept if it varies and no feature kept before it correlates with
    it by ``limit`` or more, in either direction.
    """
    kept: list[int] = []
    found = []
    for i, varying in enumerate(varies):
        cover = next((j for j in kept if abs(correlation[i, j]) >= limit), None) if varying else None
        if varying and cover is None:
            kept.append(i)
        found.append((bool(varying and cover is None), cover, None if cover is None else float(correlation[i, cover])))
    return found
