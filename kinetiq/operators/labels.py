"""Class indexes for activity labels: most frequent first, ties in code-point order.

Labels are used exactly as stored, so 'WALKING', 'walking' and 'WALKING '
are three classes. The mapping is fitted on usable rows only.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.operators.ranking import ordered_index

#: Labels that are sent to every executor; names may be long notes, so this stays in the tens of megabytes.
BROADCAST_LABELS = 10_000


def activity_counts(windows: DataFrame, key: str = "activity", valid_col: str = "valid") -> DataFrame:
    """Per stored activity value (null is a group): all rows and usable rows."""
    return windows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(valid_col)).alias("valid_rows"),
    )


def number_classes(counts: DataFrame, count_col: str, key: str = "activity") -> DataFrame:
    """Add ``label``: 0 for the largest ``count_col``, ties by ``key`` ascending;
    null where the count is 0 (such values come last, so they take no number).
    """
    numbered = ordered_index(counts, [F.desc(count_col), F.asc(key)], "label")
    return numbered.withColumn("label", F.when(F.col(count_col) > F.lit(0), F.col("label").cast("double")))


def label_index(valid_windows: DataFrame, key: str = "activity") -> DataFrame:
    """``activity, label, rows`` for the usable rows' activities."""
    counts = valid_windows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return number_classes(counts, "rows", key).select(key, "label", "rows")


def class_labels(index: DataFrame, key: str = "activity") -> list[str]:
    """The class names in index order (position i names class i).

    For model fits only: a classifier has one output per class, so it needs the
    names on the driver. Reports use :func:`join_labels`.
    """
    return [r[0] for r in index.where(F.col("label").isNotNull()).orderBy("label").select(key).collect()]


def indexer(labels: list[str], input_col: str = "activity", output_col: str = "label") -> StringIndexerModel:
    """A fitted indexer for ``labels`` (in index order); unknown names raise."""
    return StringIndexerModel.from_labels(
        labels, inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def decoder(labels: list[str], input_col: str = "prediction", output_col: str = "predicted_activity") -> IndexToString:
    """The inverse mapping, from class index to name, as a pipeline stage."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def join_labels(rows: DataFrame, index: DataFrame, key: str = "activity") -> DataFrame:
    """Attach ``label`` from a :func:`label_index` frame, however many labels there are.

    Spark's size estimate of an index grows with the table it was counted from,
    so up to ``BROADCAST_LABELS`` labels are broadcast by count, and wide rows stay in place.
    """
    index = index.select(key, "label")
    if index.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS:
        index = F.broadcast(index)
    return rows.join(index, key)


def index_labels(valid_windows: DataFrame, labels: list[str], key: str = "activity") -> DataFrame:
    """Attach ``label`` to every usable row (with class metadata for Spark ML)."""
    return indexer(labels, key, "label").transform(valid_windows)
