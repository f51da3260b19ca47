"""Reasons for a class, repeated features, doubted labels and weekly drift against plain computations."""

from __future__ import annotations

import itertools
import math
import random
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from kinetiq.functions.windows import features_array
from kinetiq.operators import models as M
from kinetiq.operators.selection import correlations, without_repeats
from kinetiq.operators.windows import clean, usable
from kinetiq.plans import training as T


def grow(rng, tree, depth, features):
    """A made-up tree: splits may use a feature again further down, and leaves hold rows of three classes."""
    nodes = []

    def node(level):
        me = SimpleNamespace(tree_id=tree, id=len(nodes), left=-1, right=-1, feature=-1, threshold=None)
        nodes.append(me)
        if level == depth or (level and rng.random() < 0.2):
            me.stats = [rng.randrange(5), rng.randrange(5), rng.randrange(1, 5)]
        else:
            me.feature, me.threshold = rng.randrange(features), rng.random()
            left, right = node(level + 1), node(level + 1)
            me.left, me.right = left.id, right.id
            me.stats = [a + b for a, b in zip(left.stats, right.stats, strict=True)]
        return me

    node(0)
    return nodes


def test_features_are_kept_unless_an_earlier_kept_one_covers_them(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 9))
    x[:, 1] = x[:, 0] * -2 + 1
    x[:, 2] = 4
    x[:, 3] = x[:, 0] + rng.normal(size=300) * 0.2
    x[:, 5] = x[:, 4] * 1e-9
    x[:, 7] = x[:, 6] + rng.normal(size=300) * 0.6
    x[:, 8] = x[:, 7] + rng.normal(size=300) * 0.4
    frame = spark.createDataFrame([(row.tolist(),) for row in x], "f array<double>").select(array_to_vector("f").alias(M.VECTOR_COL))
    got = without_repeats(*correlations(frame), 0.9)
    r = np.corrcoef(np.delete(x, 2, axis=1).T)
    assert [k for k, _, _ in got] == [True, False, False, False, True, False, True, True, bool(abs(r[7, 6]) < 0.9)]
    assert [c for _, c, _ in got][:8] == [None, 0, None, 0, None, 4, None, None]
    assert got[3][2] == pytest.approx(r[2, 0]) and got[1][2] == pytest.approx(-1)
    assert correlations(frame.where("false")) is None
    assert without_repeats(*correlations(frame.limit(1)), 0.9) == [(False, None, None)] * 9
