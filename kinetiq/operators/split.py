"""Repeatable holdout split and cross-validation folds.

Both come from hashes of the row's own values, so every run, every cluster
layout and every row order gives the same answer, identical rows land
together, and the fold hash is independent of the holdout hash (every fold
receives rows). The split is unstratified, as the project has always done it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions.hashing import unit_hash
from kinetiq.functions.windows import features_array
from kinetiq.operators.labels import number_classes

HOLDOUT_FRACTION = 0.3
NUM_FOLDS = 10
HOLDOUT_SALT = "kinetiq-holdout"
FOLD_SALT = "kinetiq-fold"


def _content(key: str, names: Sequence[str] | None) -> list:
    return [F.col(key), features_array(names)]


def assign_side(
    windows: DataFrame,
    key: str = "activity",
    names: Sequence[str] | None = None,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add ``side``: 'holdout' for about ``holdout_fraction`` of rows, else 'train'."""
    u = unit_hash(HOLDOUT_SALT, _content(key, names))
    return windows.withColumn(
        "side", F.when(u < F.lit(holdout_fraction), F.lit("holdout")).otherwise(F.lit("train"))
    )


def assign_fold(
    windows: DataFrame,
    key: str = "activity",
    names: Sequence[str] | None = None,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``fold`` in 0..num_folds-1 on the training side, null on the holdout side."""
    u = unit_hash(FOLD_SALT, _content(key, names))
    fold = F.least(F.floor(u * F.lit(num_folds)), F.lit(num_folds - 1)).cast("int")
    return windows.withColumn("fold", F.when(F.col("side") == F.lit("train"), fold))


def side_balance(split: DataFrame) -> DataFrame:
    """Per class: index, rows, holdout rows and the holdout share."""
    counts = split.groupBy("activity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("side") == F.lit("holdout")).alias("holdout_rows"),
    )
    return number_classes(counts, "rows").select(
        "label",
        "activity",
        "rows",
        "holdout_rows",
        (F.col("holdout_rows") / F.col("rows")).alias("holdout_share"),
    )
