"""Validation and shaping of window tables (a key column plus 561 features)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import feature_names
from kinetiq.functions.windows import features_array, is_valid, is_valid_array, quoted, status_of_array


def with_validity(windows: DataFrame, key: str, names: Sequence[str] | None = None) -> DataFrame:
    """``key``, ``features`` (array in column order, nulls in place) and ``valid``."""
    framed = windows.select(F.col(key), features_array(names).alias("features"))
    return framed.select(key, "features", is_valid_array(key, "features").alias("valid"))


def usable(windows: DataFrame, key: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows with a key and 561 finite features, still in wide (named column) form."""
    return windows.where(is_valid(key, names))


@dataclass
class CleanedWindows:
    """Usable rows as ``key, features`` and a one-row report of how many were dropped."""

    kept: DataFrame
    report: DataFrame


def clean(windows: DataFrame, key: str, names: Sequence[str] | None = None) -> CleanedWindows:
    """Keep rows with a key (not null, not empty) and finite features; report the drops."""
    flagged = with_validity(windows, key, names)
    kept = flagged.where("valid").select(key, "features")
    report = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("valid")).alias("kept"),
        F.count_if(~F.col("valid")).alias("dropped"),
    )
    return CleanedWindows(kept, report)


def status_counts(windows: DataFrame, key: str, table_name: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows per first-failing status (null_key ... valid) of one table."""
    return (
        windows.select(F.col(key), features_array(names).alias("_features"))
        .select(status_of_array(key, "_features").alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "status", "rows")
    )


def expand_features(frame: DataFrame, array_col: str = "features", names: Sequence[str] | None = None) -> DataFrame:
    """Replace an array of feature values by the named feature columns."""
    cols = list(feature_names() if names is None else names)
    others = [c for c in frame.columns if c != array_col]
    arr = quoted(array_col)
    return frame.selectExpr(*[quoted(c) for c in others], *[f"{arr}[{i}] AS {quoted(n)}" for i, n in enumerate(cols)])
