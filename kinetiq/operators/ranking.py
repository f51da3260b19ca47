"""Area under the ROC curve from ranked scores, exact or binned, per group.

The area is the chance that a random positive scores above a random negative,
ties counting one half. The exact area is computed from counts per distinct
score, so repeated scores collapse before any shuffle, and the running count of
lower negatives is built in two levels: score ranges (from approximate
quantiles of each group's distinct scores) and positions within a range. A
group that holds most of the rows is thereby spread over many tasks instead of
one sorted partition. The binned area only needs counts per score range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 256
#: Range bounds of all groups together that may be broadcast: 8 MB.
BROADCAST_BOUNDS = 1 << 20


def _bucketed(rows: DataFrame, groups: list[str], buckets: int) -> DataFrame:
    """Add ``_bucket``, the range of the group's approximate quantiles that ``_score`` lies in."""
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy(*groups).agg(
        F.percentile_approx("_score", fractions, 10 * buckets).alias("_bounds")
    ).checkpoint(eager=True)
    if bounds.count() * buckets <= BROADCAST_BOUNDS:
        bounds = F.broadcast(bounds)
    # A binary search for the number of bounds below the score.
    steps = ", ".join(str(1 << i) for i in reversed(range(buckets.bit_length())))
    below = F.expr(
        f"aggregate(array({steps}), 0, (at, step) -> if(coalesce(get(_bounds, at + step - 1) < _score, false), at + step, at))"
    )
    return rows.join(bounds, on=groups, how="inner").withColumn("_bucket", below).drop("_bounds")


def _totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))


def _finish(contrib: DataFrame, groups: list[str]) -> DataFrame:
    out = contrib.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum("_wins").alias("_wins"),
    )
    return out.select(
        *groups,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def rank_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    positive_col: str,
    exact: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per group: ``positives``, ``negatives`` and ``auc``.

    ``positive_col`` is a boolean column. With ``exact=False`` the curve is
    reduced to about ``buckets`` points and pairs inside one point count one
    half, which is the binned estimate for very large inputs: rows are counted
    per range on the map side and never shuffled by score.
    """
    groups = list(group_cols)
    ensure_checkpoint_dir(df.sparkSession)
    positive = F.coalesce(F.col(positive_col), F.lit(False)).cast("long")
    rows = df.select(*groups, F.col(score_col).alias("_score"), positive.alias("_pos"), (F.lit(1) - positive).alias("_neg"))
    if exact:
        # The per-score counts feed three branches (range bounds, range totals,
        # positions in a range); checkpointing them means the scored table is
        # scanned and shuffled once.
        rows = _totals(rows, [*groups, "_score"]).checkpoint(eager=True)
    pts = _bucketed(rows, groups, buckets)
    per_bucket = _totals(pts, [*groups, "_bucket"]).withColumnsRenamed({"_pos": "_bpos", "_neg": "_bneg"})
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "_neg_before", F.coalesce(F.sum("_bneg").over(before), F.lit(0))
    )
    if not exact:
        contrib = per_bucket.select(
            *groups,
            F.col("_bpos").alias("_pos"),
            F.col("_bneg").alias("_neg"),
            (F.col("_bpos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_bneg"))).alias("_wins"),
        )
        return _finish(contrib, groups)
    inside = (
        Window.partitionBy(*groups, "_bucket").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    )
    pts = pts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    contrib = pts.join(per_bucket.select(*groups, "_bucket", "_neg_before"), on=[*groups, "_bucket"]).select(
        *groups,
        "_pos",
        "_neg",
        (
            F.col("_pos")
            * (F.col("_neg_before") + F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))
        ).alias("_wins"),
    )
    return _finish(contrib, groups)


def ordered_index(df: DataFrame, order: Sequence, name: str = "index") -> DataFrame:
    """Add a consecutive 0-based ``name`` following ``order``, without a single-partition window.

    The rows are range-partitioned and sorted, tagged with their partition
    and position, and checkpointed so both uses below see the same order;
    each partition's offset is the running count of the partitions before
    it (one small row per partition).
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_mid", "_part", "_first", "_offset")
    )
