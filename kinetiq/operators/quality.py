"""Data-quality reports on window tables: copies, conflicts, keys.

Reports that group by the 561-value feature vector count (key, vector) pairs
with partial aggregation, so a vector or key that holds a large share of the
rows is combined on the map side before any shuffle. Where vectors only need
telling apart (conflicts, per-key distinct counts), a 128-bit digest stands in
for them, so the shuffles carry a few bytes per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.functions.hashing import vector_digest

HOT_KEY_RSD = 0.01


def copies(frame: DataFrame, key: str) -> DataFrame:
    """Groups of rows equal in ``key`` and ``features`` (null = null, NaN = NaN), with their count."""
    return frame.groupBy(key, "features").agg(F.count(F.lit(1)).alias("copies"))


def repeated_copies(frame: DataFrame, key: str) -> DataFrame:
    """Groups of copies with more than one row."""
    return copies(frame, key).where(F.col("copies") > F.lit(1))


def conflicting_labels(valid: DataFrame, key: str = "activity") -> DataFrame:
    """Feature vectors that carry at least two distinct label strings.

    The smallest and the largest label hash of every vector's digest tell
    whether labels differ, so the first shuffle carries a few numbers per row.
    Only rows of such vectors are then counted by label and vector, which also
    undoes any collision of digests.
    """
    tagged = valid.select(F.col(key), "features", vector_digest("features").alias("_digest"))
    label = F.xxhash64(key)
    differing = tagged.groupBy("_digest").agg(F.min(label).alias("_low"), F.max(label).alias("_high"))
    flagged = differing.where(F.col("_low") < F.col("_high")).select("_digest")
    return (
        copies(tagged.join(flagged, "_digest", "left_semi"), key)
        .groupBy("features")
        .agg(F.array_sort(F.collect_list(key)).alias("activities"), F.sum("copies").alias("rows"))
        .where(F.size("activities") >= F.lit(2))
    )


def key_repeats(frame: DataFrame, key: str = "measure") -> DataFrame:
    """Keys used by more than one row, with the number of distinct feature vectors among them.

    Vectors are told apart by a 128-bit digest, so the shuffle carries 16
    bytes per row instead of 561 doubles.
    """
    pairs = (
        frame.where(F.col(key).isNotNull())
        .groupBy(key, vector_digest("features").alias("_digest"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_windows"))
        .where(F.col("rows") > F.lit(1))
    )


def hot_keys(frame: DataFrame, key: str = "measure", top: int = 10) -> DataFrame:
    """The ``top`` keys by rows (ties by key), with their share of all rows (null keys included)."""
    total = frame.select(F.count(F.lit(1))).scalar()
    counts = frame.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.desc("rows"), F.asc(key)).limit(top)
    order = Window.orderBy(F.desc("rows"), F.asc(key))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        key,
        "rows",
        (F.col("rows") / total.cast("double")).alias("share"),
    )


def distinct_keys_approx(frame: DataFrame, key: str = "measure", rsd: float = HOT_KEY_RSD) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null keys."""
    return frame.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("distinct_measures"),
    )


def first_rows(valid: DataFrame, key: str = "measure", top: int = 10) -> DataFrame:
    """The first ``top`` rows ordered by key, then the feature values element by element."""
    ranked = valid.orderBy(F.asc(key), F.asc("features")).limit(top)
    order = Window.orderBy(F.asc(key), F.asc("features"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), key, "features")
