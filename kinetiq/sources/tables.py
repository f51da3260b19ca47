"""Readers for the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinetiq.sources.versions import complete_versions

TRAIN_WINDOWS = "train_windows"
SCORE_WINDOWS = "score_windows"
LANDING_LINES = "landing_lines"
LOADED_WINDOWS = "loaded_windows"
HOLDOUT_SCORES = "holdout_scores"
MODEL_RUNS = "model_runs"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan.

    Where ``data_dir`` grows by versions, such as a log of runs, the table is in all of them.
    """
    folders = complete_versions(spark, data_dir.rstrip("/")) or [data_dir]
    return spark.read.parquet(*[table_path(folder, name) for folder in folders])
