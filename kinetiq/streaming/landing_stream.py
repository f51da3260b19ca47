"""Structured Streaming over delivered CSV lines.

Delivered lines arrive as Parquet files of ``file_name, line_no, received_at,
line`` rows in a landing folder. Three streaming jobs read them:

- :func:`ingest_stream` parses new lines into the labelled and unlabelled
  tables and quarantines rejected lines;
- :func:`score_stream` parses new unlabelled lines and appends predictions of
  a saved perceptron;
- :func:`hourly_line_counts_stream` keeps per-hour, per-kind line counts.

Progress lives in the checkpoint folder, so a stopped job resumes where it
left off. All three jobs write each micro-batch into its own
``batch=<id>`` folder with overwrite, so a batch that is run again after a
failure replaces its own output instead of adding to it. A batch keeps the
earliest delivery of each file line and skips lines of which an earlier or
equal delivery was seen before. Deliveries may arrive in any order: readers
take a line's outcome, accepted or rejected, from its earliest delivery seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinetiq.functions import numbers as N
from kinetiq.functions.windows import SCORE_KEY, TRAIN_KEY, features_array
from kinetiq.operators import models as M
from kinetiq.operators.windows import expand_features
from kinetiq.sources import landing
from kinetiq.sources.storage import path_exists

LANDING_SCHEMA = "file_name string, line_no bigint, received_at timestamp, line string"
# Read with an explicit schema so the capture-date partition stays a string
# ('unknown' included) instead of being inferred as a date.
SEEN_SCHEMA = "file_name string, line_no bigint, received_at timestamp, capture_day string, batch int"
MICROS_PER_HOUR = 3_600_000_000


def landing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of delivered lines from the Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def capture_day(file_name: F.Column) -> F.Column:
    """The capture date segment of a delivery path ('unknown' when there is none).

    Re-deliveries keep their path, so every delivery of a line shares this
    value; the seen-lines table is partitioned by it.
    """
    segment = F.try_element_at(F.split(file_name, "/"), F.lit(3))
    return F.when(segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), segment).otherwise(F.lit("unknown"))


def _deliveries(batch: DataFrame) -> DataFrame:
    """A batch's earliest delivery of each line, with its capture date."""
    return landing.earliest_delivery(batch).withColumn("capture_day", capture_day(F.col("file_name")))


def _seen_before(rows: DataFrame, seen_path: str, schema: str, part: str, batch_id: int) -> DataFrame | None:
    """What earlier batches recorded in the partitions (by column ``part``) that ``rows`` touch.

    Only the folders of these partitions are listed and read, so a lookup does
    not grow with the whole history.
    """
    spark = rows.sparkSession
    touched = [f"{seen_path}/{part}={r[0]}" for r in rows.select(part).distinct().collect()]
    touched = [path for path in touched if path_exists(spark, path)]
    if not touched:
        return None
    seen = spark.read.schema(schema).option("basePath", seen_path).parquet(*touched)
    return seen.where(F.col("batch") < F.lit(batch_id))


def _new_lines(deliveries: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The deliveries of lines of which no earlier or equal delivery was seen."""
    seen = _seen_before(deliveries, seen_path, SEEN_SCHEMA, "capture_day", batch_id)
    if seen is None:
        return deliveries
    keys = ["capture_day", "file_name", "line_no"]
    first = seen.groupBy(*keys).agg(F.min("received_at").alias("_seen_at"), F.lit(True).alias("_seen"))
    return deliveries.join(first, keys, "left").where(
        F.col("_seen").isNull() | (F.col("_seen_at") > F.col("received_at"))
    ).drop("_seen_at", "_seen")


def _remember(rows: DataFrame, seen_path: str, part: str, batch_id: int) -> None:
    """Record this batch's lines by ``part`` and batch (a replayed batch replaces its own record)."""
    (
        rows.select(part, "file_name", "line_no", "received_at", F.lit(batch_id).alias("batch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part, "batch")
        .parquet(seen_path)
    )


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    frame.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def earliest_stored(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of a stream's output ``table`` that come from their line's earliest delivery seen.

    That delivery counts whether its line was accepted or rejected, so a line
    is in one output table at most, whatever order deliveries arrived in.
    """
    seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{out_dir}/seen")
    first = seen.groupBy(F.col("file_name").alias("_file"), F.col("line_no").alias("_line")).agg(F.min("received_at").alias("_first"))
    rows = spark.read.parquet(f"{out_dir}/{table}")
    same = [rows[a].eqNullSafe(first[b]) for a, b in (("file_name", "_file"), ("line_no", "_line"), ("received_at", "_first"))]
    return rows.join(first, same[0] & same[1] & same[2], "left_semi")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that an ingestion or scoring stream rejected: ``file_name, line_no, received_at, reason, line``."""
    if not path_exists(spark, f"{out_dir}/seen"):
        return spark.createDataFrame([], "file_name string, line_no bigint, received_at timestamp, reason string, line string")
    return earliest_stored(spark, out_dir, "quarantine").drop("batch")


# ---------------------------------------------------------------- ingestion


def ingest_batch(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """The micro-batch function of :func:`ingest_stream`."""
    labelled, unlabelled, quarantine = f"{out_dir}/labelled", f"{out_dir}/unlabelled", f"{out_dir}/quarantine"
    seen = f"{out_dir}/seen"

    def run(batch: DataFrame, batch_id: int) -> None:
        deliveries = _deliveries(batch).persist()
        checked = landing.check_lines(_new_lines(deliveries, batch_id, seen)).persist()
        try:
            for kind, path, key in ((N.LABELLED, labelled, TRAIN_KEY), (N.UNLABELLED, unlabelled, SCORE_KEY)):
                rows = checked.where(F.col("kind") == F.lit(kind))
                _write_batch(expand_features(landing.parsed(rows, key, "received_at")), path, batch_id)
            _write_batch(landing.rejected(checked), quarantine, batch_id)
            _remember(checked, seen, "capture_day", batch_id)
        finally:
            checked.unpersist()
            deliveries.unpersist()

    return run


def ingest_stream(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of delivered lines into ``out_dir`` (labelled, unlabelled, quarantine)."""
    writer = lines.writeStream.foreachBatch(ingest_batch(spark, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All ingested lines: ``file_name, line_no, kind, key, features``, one row per file line."""
    parts = []
    for kind, key in ((N.LABELLED, TRAIN_KEY), (N.UNLABELLED, SCORE_KEY)):
        if path_exists(spark, f"{out_dir}/seen"):
            rows = earliest_stored(spark, out_dir, kind)
            parts.append(
                rows.select(
                    "file_name", "line_no", F.lit(kind).alias("kind"), F.col(key).alias("key"),
                    features_array().alias("features"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "file_name string, line_no bigint, kind string, key string, features array<double>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- scoring


def score_batch(spark: SparkSession, model: PipelineModel, out_dir: str) -> Callable[[DataFrame, int], None]:
    """The micro-batch function of :func:`score_stream`; the model is loaded once per run."""
    predictions, quarantine = f"{out_dir}/predictions", f"{out_dir}/quarantine"
    seen = f"{out_dir}/seen"
    names = F.array(*[F.lit(x) for x in M.labels_of(model)])
    classifier = M.classifier_of(model)

    def run(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(F.col("file_name").startswith(N.UNLABELLED_PREFIX))
        deliveries = _deliveries(mine).persist()
        checked = landing.check_lines(_new_lines(deliveries, batch_id, seen)).persist()
        try:
            parsed = landing.parsed(checked, SCORE_KEY, "received_at")
            scored = classifier.transform(parsed.withColumn(M.VECTOR_COL, array_to_vector("features")))
            out = scored.select(
                "file_name", "line_no", "received_at", SCORE_KEY, "prediction",
                F.element_at(names, F.col("prediction").cast("int") + 1).alias("activity"),
            )
            _write_batch(out, predictions, batch_id)
            _write_batch(landing.rejected(checked), quarantine, batch_id)
            _remember(checked, seen, "capture_day", batch_id)
        finally:
            checked.unpersist()
            deliveries.unpersist()

    return run


def score_stream(
    spark: SparkSession,
    lines: DataFrame,
    model: PipelineModel,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring unlabelled delivered lines with ``model`` into ``out_dir``."""
    M.require_kind(model, M.MLP)
    writer = lines.writeStream.foreachBatch(score_batch(spark, model, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All streamed predictions: ``file_name, line_no, measure, prediction, activity``."""
    if not path_exists(spark, f"{out_dir}/seen"):
        return spark.createDataFrame([], "file_name string, line_no bigint, measure string, prediction double, activity string")
    rows = earliest_stored(spark, out_dir, "predictions")
    return rows.select("file_name", "line_no", SCORE_KEY, "prediction", "activity")


# ---------------------------------------------------------------- hourly counts

HOURLY_SEEN_SCHEMA = "file_name string, line_no bigint, received_at timestamp, hour_index bigint, batch int"


def _hour_index(received_at: F.Column) -> F.Column:
    """Whole hours since the epoch (UTC), independent of the session time zone."""
    return F.floor(F.unix_micros(received_at) / F.lit(MICROS_PER_HOUR)).cast("long")


def hourly_batch(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """The micro-batch function of :func:`hourly_line_counts_stream`.

    Copies share file, line number and arrival time, hence the arrival hour;
    rows already counted are looked up in a seen-rows table partitioned by
    that hour, reading only the hours this batch touches. No watermark drops
    anything, so a late row still counts. Each batch writes its count
    increments to ``counts/batch=<id>``.
    """
    seen, counts = f"{out_dir}/seen", f"{out_dir}/counts"

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["file_name", "line_no", "received_at"]).withColumn(
            "hour_index", _hour_index(F.col("received_at"))
        ).persist()
        counted = _seen_before(rows, seen, HOURLY_SEEN_SCHEMA, "hour_index", batch_id)
        new = rows if counted is None else rows.join(counted, ["hour_index", "file_name", "line_no", "received_at"], "left_anti")
        checked = landing.check_lines(new).persist()
        try:
            increments = checked.groupBy("hour_index", F.coalesce("kind", F.lit("other")).alias("kind")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            )
            _write_batch(increments, counts, batch_id)
            _remember(checked, seen, "hour_index", batch_id)
        finally:
            checked.unpersist()
            rows.unpersist()

    return run


def hourly_line_counts_stream(
    spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the hourly line counts of a stream of delivered lines into ``out_dir``."""
    writer = lines.writeStream.foreachBatch(hourly_batch(spark, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines, accepted and rejected per arrival hour (UTC) and file kind, summed over all batches."""
    path = f"{out_dir}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "hour timestamp, kind string, lines bigint, accepted bigint, rejected bigint")
    totals = spark.read.parquet(path).groupBy("hour_index", "kind").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("accepted").cast("long").alias("accepted"),
        F.sum("rejected").cast("long").alias("rejected"),
    )
    return totals.select(
        F.timestamp_micros(F.col("hour_index") * F.lit(MICROS_PER_HOUR)).alias("hour"),
        "kind", "lines", "accepted", "rejected",
    )
