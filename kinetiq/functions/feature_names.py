"""The 561 sensor-feature column names, generated from their naming grammar.

A name is ``<signal>_<statistic>``. The order is by block (time-domain axis
signals, time-domain magnitudes, frequency-domain axis signals,
frequency-domain magnitudes, angles), then by signal, then by statistic.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

AXES = ("X", "Y", "Z")

# Time-domain signals measured on three axes, in column order.
TIME_AXIS_SIGNALS = ("tBodyAcc", "tGravityAcc", "tBodyAccJerk", "tBodyGyro", "tBodyGyroJerk")

# Frequency-domain signals measured on three axes, in column order.
FREQ_AXIS_SIGNALS = ("fBodyAcc", "fBodyAccJerk", "fBodyGyro")

# Frequency-domain magnitude signals, in column order (the doubled "BodyBody" is part of the names).
FREQ_MAG_SIGNALS = ("fBodyAccMag", "fBodyBodyAccJerkMag", "fBodyBodyGyroMag", "fBodyBodyGyroJerkMag")

# Statistics computed once per axis, then the single-valued "sma", then more per-axis statistics.
BASE_BEFORE_SMA = ("mean", "std", "mad", "max", "min")
BASE_AFTER_SMA = ("energy", "iqr", "entropy")

# Vectors whose angle with the gravity mean is a feature, after the first angle.
ANGLE_VECTORS = ("tBodyAccJerkMean", "tBodyGyroMean", "tBodyGyroJerkMean", "X", "Y", "Z")

# Frequency-band boundaries of the band-energy statistics: eight bands of
# width 8, four of width 16, two of width 24, each run starting at 1.
BAND_WIDTH_RUNS = ((8, 8), (16, 4), (24, 2))
EXPECTED_SHA256 = "33e6bb8886ccc826b0817abe62e5e30a9b146c5d5cbd2177634cfb8519c3e6eb"


def _base(axis_suffixes: tuple[str, ...]) -> list[str]:
    stats = []
    for stat in BASE_BEFORE_SMA:
        stats += [f"{stat}{s}" for s in axis_suffixes]
    stats.append("sma")
    for stat in BASE_AFTER_SMA:
        stats += [f"{stat}{s}" for s in axis_suffixes]
    return stats


def _bands() -> list[str]:
    bands = []
    for width, count in BAND_WIDTH_RUNS:
        for i in range(count):
            lo = 1 + i * width
            bands.append(f"bandsEnergy_{lo}_{lo + width - 1}")
    return bands


@lru_cache(maxsize=1)
def feature_names() -> tuple[str, ...]:
    """All 561 feature names in table column order."""
    axis = tuple(f"_{a}" for a in AXES)
    names: list[str] = []
    for sig in TIME_AXIS_SIGNALS:
        stats = _base(axis)
        for a in AXES:
            stats += [f"arCoeff_{a}_{i}" for i in range(1, 5)]
        stats += ["correlation_X_Y", "correlation_X_Z", "correlation_Y_Z"]
        names += [f"{sig}_{s}" for s in stats]
    for sig in TIME_AXIS_SIGNALS:
        stats = _base(("",)) + [f"arCoeff{i}" for i in range(1, 5)]
        names += [f"{sig}Mag_{s}" for s in stats]
    for sig in FREQ_AXIS_SIGNALS:
        stats = _base(axis)
        stats += [f"maxInds{s}" for s in axis]
        stats += [f"meanFreq{s}" for s in axis]
        for a in AXES:
            stats += [f"skewness_{a}", f"kurtosis_{a}"]
        bands = _bands()
        stats += bands + [f"{b}_1" for b in bands] + [f"{b}_2" for b in bands]
        names += [f"{sig}_{s}" for s in stats]
    for sig in FREQ_MAG_SIGNALS:
        stats = _base(("",)) + ["maxInds", "meanFreq", "skewness", "kurtosis"]
        names += [f"{sig}_{s}" for s in stats]
    names.append("angle_tBodyAccMean_gravity")
    names += [f"angle_{v}_gravityMean" for v in ANGLE_VECTORS]
    return tuple(names)


def names_checksum(names: tuple[str, ...] | list[str]) -> str:
    """SHA-256 of the names joined by commas, as used to check a schema."""
    return hashlib.sha256(",".join(names).encode("utf-8")).hexdigest()


NUM_FEATURES = 561
