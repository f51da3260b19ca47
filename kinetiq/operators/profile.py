"""Per-feature statistics of window tables.

For means and counts the feature array is exploded into (position, value) pairs and aggregated by
position with partial aggregation: one scan, 561 small groups per task, and
the work spreads evenly however the keys are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import feature_names
from kinetiq.functions.windows import quoted
from kinetiq.operators.labels import join_labels

INFINITIES = (float("inf"), float("-inf"))


def feature_name_at(position: Column, names: Sequence[str] | None = None) -> Column:
    """The name of the 1-based feature ``position``."""
    cols = list(feature_names() if names is None else names)
    names_sql = "array(" + ", ".join("'" + n.replace("'", "\\'") + "'" for n in cols) + ")"
    return F.element_at(F.expr(names_sql), position)


def _long(frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    return frame.select(*keep, F.posexplode("features").alias("_pos", "x")).select(
        *keep, (F.col("_pos") + F.lit(1)).cast("int").alias("position"), "x"
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & ~x.isin(*INFINITIES)


def column_profile(frame: DataFrame, table_name: str) -> DataFrame:
    """Per position: rows, nulls, nans, infinities, finite, and min/max/mean/stddev of finite values."""
    x = F.col("x")
    fin = F.when(_finite(x), x)
    long = _long(frame, [])
    return long.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x.isNull()).alias("nulls"),
        F.count_if(F.isnan(x)).alias("nans"),
        F.count_if(x.isin(*INFINITIES)).alias("infinities"),
        F.count(fin).alias("finite"),
        F.min(fin).alias("min"),
        F.max(fin).alias("max"),
        F.avg(fin).alias("mean"),
        F.stddev_samp(fin).alias("stddev"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "position",
        feature_name_at(F.col("position")).alias("name"),
        "rows",
        "nulls",
        "nans",
        "infinities",
        "finite",
        "min",
        "max",
        "mean",
        "stddev",
    )


def grouped_feature_stats(frame: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and feature position: rows, mean and sample standard deviation."""
    long = _long(frame, list(group_cols))
    return long.groupBy(*group_cols, "position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
    )


def class_feature_stats(valid: DataFrame, index: DataFrame, key: str = "activity") -> DataFrame:
    """Per class and position: index, rows, mean and sample standard deviation.

    ``index`` is the label index; it meets the aggregated rows only.
    """
    return join_labels(grouped_feature_stats(valid, [key]), index, key).select(
        "label",
        key,
        "position",
        feature_name_at(F.col("position")).alias("name"),
        "rows",
        "mean",
        "stddev",
    )


def mean_shift(reference: DataFrame, current: DataFrame, key: str = "activity") -> DataFrame:
    """Per class and feature present in both frames: how far the current mean moved.

    ``shift`` is current mean minus reference mean; ``standardized_shift``
    divides it by the reference sample standard deviation (null when that is
    null or 0).
    """
    ref = grouped_feature_stats(reference, [key]).select(
        key, "position", F.col("rows").alias("reference_rows"),
        F.col("mean").alias("reference_mean"), F.col("stddev").alias("reference_stddev"),
    )
    cur = grouped_feature_stats(current, [key]).select(
        key, "position", F.col("rows").alias("current_rows"), F.col("mean").alias("current_mean"),
    )
    joined = ref.join(cur, [key, "position"])
    shift = F.col("current_mean") - F.col("reference_mean")
    return joined.select(
        key,
        "position",
        feature_name_at(F.col("position")).alias("name"),
        "reference_rows",
        "reference_mean",
        "reference_stddev",
        "current_rows",
        "current_mean",
        shift.alias("shift"),
        F.when(F.col("reference_stddev") != F.lit(0.0), shift / F.col("reference_stddev")).alias("standardized_shift"),
    )


def quartiles(frame: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per position: finite values counted and approximate 25/50/75 % quantiles (actual values).

    ``frame`` has the features as columns. Each column keeps its own small
    summary in one aggregate without groups, so no row is multiplied or sorted.
    Written as SQL text, which takes Spark far less time to read than thousands
    of Column calls.
    """
    names = feature_names()
    finite = frame.selectExpr(*[f"if(abs({quoted(n)}) < double('Infinity'), {quoted(n)}, null) AS x{i}" for i, n in enumerate(names, 1)])
    summaries = ", ".join(
        f"struct({i} AS position, count(x{i}) AS n, percentile_approx(x{i}, array(0.25D, 0.5D, 0.75D), {int(accuracy)}) AS _q)"
        for i in range(1, len(names) + 1)
    )
    q = finite.selectExpr(f"array({summaries}) AS columns").selectExpr("inline(columns)")
    return q.select(
        "position",
        feature_name_at(F.col("position")).alias("name"),
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )
