"""Window statistics of readings against a plain calculation, reading by reading."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from kinetiq.operators.signals import burg, signal_windows

EPOCH = datetime(1970, 1, 1)
SCHEMA = "user_id long, ts timestamp_ntz, value double, window int"


def by_hand(rows):
    """Per user and window start, the 128 hourly values."""
    signals = {}
    for user, ts, value, _ in rows:
        if user is not None and ts is not None and value is not None and math.isfinite(value):
            signals.setdefault(user, {}).setdefault((ts - EPOCH) / timedelta(hours=1), []).append(value)
    out = {}
    for user, readings in signals.items():
        at = sorted(readings)
        mean = [sum(readings[t]) / len(readings[t]) for t in at]
        hours = {}
        for h in range(math.floor(at[0]), math.ceil(at[-1]) + 1):
            before = [i for i, t in enumerate(at) if t <= h]
            after = [i for i, t in enumerate(at) if t >= h]
            if before and after and at[after[0]] - at[before[-1]] <= 48:
                i, j = before[-1], after[0]
                hours[h] = mean[i] if i == j else mean[i] + (h - at[i]) / (at[j] - at[i]) * (mean[j] - mean[i])
        for k in range(min(hours, default=0) // 64 - 2, max(hours, default=0) // 64 + 1):
            x = [hours.get(h) for h in range(64 * k, 64 * k + 128)]
            if None not in x:
                out[user, EPOCH + timedelta(hours=64 * k)] = np.array(x)
    return out


@pytest.fixture(scope="module")
def readings():
    """Made-up readings: gaps, several at one time, whole hours, odd values, and times before 1970."""
    rng = random.Random(6)
    rows = []
    for user, start in ((1, datetime(2024, 1, 1)), (2, datetime(1969, 12, 20)), (3, datetime(2024, 3, 25))):
        at = start
        for _ in range(300):
            at += timedelta(hours=rng.choice([0, 0.25, 1, 3, 7.5] + ([60] if rng.random() < 0.03 else [])))
            rows.append((user, at, rng.gauss(0, 5), 0))
    rows += [(4, datetime(2024, 1, 1) + timedelta(hours=i), 2.0, 0) for i in range(0, 260, 20)]
    rows += [(None, datetime(2024, 1, 1), 1.0, 0), (1, None, 1.0, 0), (1, datetime(2024, 1, 2), math.nan, 0), (1, datetime(2024, 1, 2), math.inf, 0), (5, datetime(2024, 1, 2), None, 0)]
    return rows


def test_windows_and_statistics(spark, readings):
    found = {(r.user_id, r.window_start): r for r in signal_windows(spark.createDataFrame(readings, SCHEMA).repartition(5)).collect()}
    expected = by_hand(readings)
    assert found.keys() == expected.keys() and {u for u, _ in found} == {1, 2, 3, 4}
    for key, x in expected.items():
        r, s = found[key], np.sort(x)
        median = (s[63] + s[64]) / 2
        iqr = (s[95] + 0.25 * (s[96] - s[95])) - (s[31] + 0.75 * (s[32] - s[31]))
        plain = [x.mean(), math.sqrt(((x - x.mean()) ** 2).mean()), np.median(abs(x - median)), s[-1], s[0], abs(x).mean(), (x**2).mean(), iqr]
        assert [r["mean"], r["std"], r["mad"], r["max"], r["min"], r["sma"], r["energy"], r["iqr"]] == pytest.approx(plain, abs=1e-9)
        if s[0] == s[-1]:
            assert r.arCoeff is None and r.bandsEnergy is None
            continue
        wave = [abs(sum(v * np.exp(-2j * np.pi * k * t / 128) for t, v in enumerate(x))) ** 2 for k in range(65)]
        assert r.bandsEnergy == pytest.approx([sum(wave[k : k + 8]) for k in range(1, 65, 8)])
        assert r.arCoeff == pytest.approx(burg(x[None])[0])
    assert signal_windows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_burg_finds_the_weights_of_a_long_signal():
    rng = np.random.default_rng(1)
    x, weights = np.zeros(20000), [0.5, -0.3, 0.2, 0.1]
    for t in range(4, len(x)):
        x[t] = sum(w * x[t - i] for i, w in enumerate(weights, 1)) + rng.normal()
    assert burg(x[None])[0] == pytest.approx(weights, abs=0.03)
