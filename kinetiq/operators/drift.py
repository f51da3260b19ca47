"""How far delivered windows have moved from the training data, from small summaries of every feature's values.

Delivered lines are read once: what is kept of them is which lines were counted
and, per week and feature, a quantile sketch that later ones are merged with.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kinetiq.functions.feature_names import NUM_FEATURES
from kinetiq.operators.deliveries import capture_date
from kinetiq.operators.profile import feature_name_at
from kinetiq.sources import landing
from kinetiq.sources.versions import complete_versions, write_version

#: Size of the sketches: shares read from one are off by about 0.4 %, in at most 20 kB a feature.
SKETCH_SIZE = 800
#: Distributions are compared at this many steps of their share.
STEPS = 1000
#: Tasks whose sketches are merged in one place before all are merged per feature.
MERGED_TASKS = 100


def capture_week(file_name: Column) -> Column:
    """The Monday on or before the file's capture date; null where the name has none."""
    return F.date_sub(F.next_day(capture_date(file_name), "Mon"), 7)


def _merged(sketches: Column) -> Column:
    return F.reduce(F.slice(sketches, 2, F.size(sketches)), sketches[0], F.kll_sketch_merge_double)


def value_sketches(windows: DataFrame, *by: str) -> DataFrame:
    """Per group and feature position: ``windows`` counted and a ``sketch`` of the feature's values.

    Each group keeps one sketch a feature while rows are read, so no row is
    multiplied. Groups of tasks are merged first and features apart from each
    other after that, so that one large group isn't merged in one task.
    """
    sketches = ", ".join(f"kll_sketch_agg_double(features[{i}], {SKETCH_SIZE})" for i in range(NUM_FEATURES))
    tasks = F.floor(F.spark_partition_id() / MERGED_TASKS).alias("_tasks")
    partial = windows.select(*by, "features", tasks).groupBy(*by, "_tasks").agg(F.count("*").alias("_n"), F.expr(f"array({sketches})").alias("_all"))
    apart = partial.select(*by, "_n", F.posexplode("_all").alias("_at", "_sketch"))
    return apart.groupBy(*by, (F.col("_at") + 1).alias("position")).agg(
        F.sum("_n").alias("windows"), _merged(F.collect_list("_sketch")).alias("sketch")
    )


def add_deliveries(lines: DataFrame, path: str) -> str:
    """Count the accepted ones of delivered ``lines`` that ``path`` has not seen yet; returns the folder written.

    A line is known by its file and number, from the first call that brought it,
    also if it was rejected. Files without a capture date are left out.
    """
    spark = lines.sparkSession
    dated = lines.where(capture_week(F.col("file_name")).isNotNull())
    seen = [f"{folder}/lines" for folder in complete_versions(spark, path)]
    if seen:
        dated = dated.join(spark.read.parquet(*seen), landing.LINE_KEYS, "left_anti")
    new = landing.earliest_delivery(dated).persist()

    def write(folder: str) -> None:
        new.select(landing.LINE_KEYS).write.parquet(f"{folder}/lines")
        accepted = landing.parsed(landing.check_lines(new), "key")
        value_sketches(accepted.withColumn("week", capture_week(F.col("file_name"))), "week").write.parquet(f"{folder}/sketches")

    try:
        return write_version(spark, path, write)
    finally:
        new.unpersist()


@F.pandas_udf(DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Largest difference between two distributions given by their values at equal steps."""

    def of_one(x: np.ndarray | None, y: np.ndarray | None) -> float | None:
        if x is None or y is None:
            return None
        values = np.concatenate([x, y])
        return float(np.abs(np.searchsorted(x, values, "right") - np.searchsorted(y, values, "right")).max() / STEPS)

    return pd.Series([of_one(x, y) for x, y in zip(a, b, strict=True)], dtype=object)


def drift_by_week(spark: SparkSession, path: str, training: DataFrame) -> DataFrame:
    """Per week and feature, the windows counted at ``path`` and their distance from ``training`` (with ``features``).

    The distance is the largest difference, over all numbers, between the shares
    of both that are at most that number; null without training rows.
    """
    steps = "array(" + ", ".join(f"{i / STEPS}D" for i in range(1, STEPS + 1)) + ")"
    values = f"kll_sketch_get_quantile_double(sketch, {steps})"
    stored = spark.read.parquet(*[f"{folder}/sketches" for folder in complete_versions(spark, path)])
    weeks = stored.groupBy("week", "position").agg(F.sum("windows").alias("windows"), _merged(F.collect_list("sketch")).alias("sketch"))
    expected = value_sketches(training).selectExpr("position", f"{values} AS _expected")
    found = weeks.selectExpr("week", "position", "windows", f"{values} AS _found")
    # One row a feature, so it is small whatever the size of the training table.
    return found.join(F.broadcast(expected), "position", "left").select(
        "week", "position", feature_name_at(F.col("position")).alias("name"), "windows", _distance("_found", "_expected").alias("distance")
    )
