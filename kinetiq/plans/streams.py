"""Streaming jobs over ``landing_lines``, run to completion over what has arrived.

Each function starts the stream over the ``landing_lines`` Parquet file(s) in
``data_dir`` with an available-now trigger into a new job folder, waits for it
to finish, and returns the job's output table. A production deployment runs
the same streams with a processing-time trigger and a fixed checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinetiq.plans.training import saved_mlp
from kinetiq.session import fresh_dir
from kinetiq.sources.storage import is_folder
from kinetiq.sources.tables import LANDING_LINES, table_path
from kinetiq.streaming import landing_stream as LS


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, LANDING_LINES)
    if is_folder(spark, path):
        return LS.landing_stream(spark, path)
    # A file source reads folders only: the table's single file is picked out of its folder by name.
    return LS.landing_stream(spark, data_dir, f"{LANDING_LINES}.parquet")


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered lines as a stream into labelled/unlabelled tables, each file line once."""
    base = fresh_dir(spark, "ingest-stream")
    LS.ingest_stream(spark, _lines(spark, data_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return LS.ingested_lines(spark, f"{base}/out")


def stream_score_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled delivered lines as a stream with the saved perceptron, each line once."""
    model = saved_mlp(spark, data_dir)
    base = fresh_dir(spark, "score-stream")
    LS.score_stream(spark, _lines(spark, data_dir), model, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return LS.scored_lines(spark, f"{base}/out")


def stream_line_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per arrival hour and kind, accepted and rejected, kept by a stream."""
    base = fresh_dir(spark, "hourly-stream")
    LS.hourly_line_counts_stream(spark, _lines(spark, data_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return LS.current_hourly_counts(spark, f"{base}/out")
