"""What each device's wearer did each day: a kept report that new deliveries bring up to date.

A device day is all that one device captured on one date. An update classifies
only lines that it has not seen, and counts only the device days of those lines
anew, also when a file arrives weeks late.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.operators import models as M
from kinetiq.operators.deliveries import capture_date
from kinetiq.sources import landing
from kinetiq.sources.versions import complete_versions, write_version

DAY = ["device", "capture_date"]
_OUTCOMES = "device string, capture_date date, file_name string, line_no bigint, received_at timestamp, activity string"
_REPORT = "device string, capture_date date, activity string, windows bigint, day_windows bigint, updated bigint"


def device(file_name: Column) -> Column:
    """The fourth '/'-separated segment of the path; null where it is empty or the file itself."""
    parts = F.split(file_name, "/")
    return F.when((F.size(parts) > 4) & (parts[3] != ""), parts[3])


def _read(spark: SparkSession, folders: list[str], table: str, schema: str) -> DataFrame:
    paths = [f"{folder}/{table}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _unseen(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines without an outcome, and those that arrived earlier than the copy that their outcome is from."""
    known = outcomes.groupBy(landing.LINE_KEYS).agg(F.min("received_at").alias("_known"))
    found = lines.join(known, landing.LINE_KEYS, "left")
    return found.where("_known is null or received_at < _known").drop("_known")


def _days(outcomes: DataFrame, classes: list[str], update: int) -> DataFrame:
    """Per device day and class, the windows classified as it; days on which no line is valid have zeros."""
    lines = outcomes.groupBy(*DAY, *landing.LINE_KEYS).agg(F.min_by(F.struct("activity"), "received_at").alias("_first"))
    counts = lines.groupBy(*DAY, "_first.activity").agg(F.count("*").alias("windows"))
    totals = counts.groupBy(DAY).agg(F.coalesce(F.sum(F.when(F.col("activity").isNotNull(), F.col("windows"))), F.lit(0)).alias("day_windows"))
    every = totals.withColumn("activity", F.explode(F.lit(classes)))
    return every.join(counts, [*DAY, "activity"], "left").select(
        *DAY, "activity", F.coalesce("windows", F.lit(0)).alias("windows"), "day_windows", F.lit(update).cast("bigint").alias("updated")
    )


def update_device_days(lines: DataFrame, path: str, model: PipelineModel) -> str:
    """Add delivered ``lines`` to the report kept at ``path``; returns the folder written.

    A line counts once, as its earliest delivery has it, in whatever order
    deliveries come. Files without a valid capture date or a device in their
    path are left out. Rejected lines are written with the reason to ``rejected``
    in that folder. All updates of one report need models with the same classes.
    """
    spark, classes = lines.sparkSession, M.labels_of(model)
    before = complete_versions(spark, path)
    named = lines.where(capture_date(F.col("file_name")).isNotNull() & device(F.col("file_name")).isNotNull())
    dates = [r[0] for r in named.select(capture_date(F.col("file_name"))).distinct().collect()]  # as many as there are days in a calendar
    seen = _read(spark, before, "outcomes", _OUTCOMES).where(F.col("capture_date").isin(dates))
    checked = landing.check_lines(_unseen(landing.earliest_delivery(named), seen)).persist()
    day = [device(F.col("file_name")).alias("device"), capture_date(F.col("file_name")).alias("capture_date")]

    def write(folder: str) -> None:
        rejected = landing.rejected(checked)
        rejected.write.parquet(f"{folder}/rejected")
        windows = landing.parsed(checked, "_key", "received_at").where("features is not null")
        scored = M.classifier_of(model).transform(windows.withColumn(M.VECTOR_COL, array_to_vector("features")))
        named_class = F.element_at(F.lit(classes), F.col("prediction").cast("int") + 1).alias("activity")
        outcomes = scored.select(*landing.LINE_KEYS, "received_at", named_class).unionByName(
            rejected.select(*landing.LINE_KEYS, "received_at", F.lit(None).cast("string").alias("activity"))
        )
        # In order of date, so that later updates skip the parts of other dates.
        outcomes.select(*day, *outcomes.columns).sortWithinPartitions("capture_date").write.parquet(f"{folder}/outcomes")
        new = _read(spark, [folder], "outcomes", _OUTCOMES)
        touched = seen.unionByName(new).join(new.select(DAY).distinct(), DAY, "left_semi")
        _days(touched, classes, len(before)).write.parquet(f"{folder}/report")

    try:
        return write_version(spark, path, write)
    finally:
        checked.unpersist()


def device_days(spark: SparkSession, path: str) -> DataFrame:
    """The report as it stands: per device day and class of the model, its windows and their share of the day."""
    rows = _read(spark, complete_versions(spark, path), "report", _REPORT)
    latest = rows.groupBy(*DAY, "activity").agg(F.max_by(F.struct("windows", "day_windows"), "updated").alias("_now"))
    return latest.select(*DAY, "activity", "_now.*").where("day_windows > 0").withColumn("share", F.col("windows") / F.col("day_windows"))
