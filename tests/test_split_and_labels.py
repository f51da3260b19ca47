"""Laws of the label index, the repeatable split and the folds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import EXPECTED_SHA256, feature_names, names_checksum
from kinetiq.functions.windows import is_valid
from kinetiq.operators import labels as lab
from kinetiq.operators import split
from kinetiq.plans import window_reports as wr


def test_feature_names_checksum():
    names = feature_names()
    assert len(names) == 561 and len(set(names)) == 561
    assert names_checksum(names) == EXPECTED_SHA256


def test_label_ties_by_code_point(spark):
    # Made-up labels: two tied counts and case variants that are distinct classes.
    rows = [("b",), ("a",), ("B",), ("a",), ("b",), ("WALKING ",), ("WALKING",)]
    idx = lab.label_index(spark.createDataFrame(rows, "activity string")).orderBy("label").collect()
    assert [(r.activity, r.label, r.rows) for r in idx] == [
        ("a", 0.0, 2), ("b", 1.0, 2), ("B", 2.0, 1), ("WALKING", 3.0, 1), ("WALKING ", 4.0, 1),
    ]


def test_index_then_decode_is_identity(spark, sf001):
    frame, labels = wr.prepared_split(spark, sf001)
    for r in frame.select("activity", "label").collect():
        assert labels[int(r.label)] == r.activity


def _sides(df):
    return sorted((r.activity, tuple(r.features), r.side) for r in df.collect())


def test_split_share_and_repeatability(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    a = wr.holdout_split(spark, data_dir)
    n = a.count()
    holdout = a.where(F.col("side") == "holdout").count()
    assert abs(holdout / n - 0.3) <= max(0.02, 3 * math.sqrt(0.21 / n))
    # Same sides under another partitioning and row order.
    shuffled = spark.read.parquet(f"{data_dir}/train_windows.parquet").repartition(7).orderBy(F.rand(3))
    valid = shuffled.where(wr.is_valid("activity"))
    labels = lab.class_labels(lab.label_index(valid))
    b = split.assign_side(lab.index_labels(valid, labels)).select(
        "activity", wr.features_array().alias("features"), "side"
    )
    assert _sides(a.select("activity", "features", "side")) == _sides(b)


def test_identical_rows_same_side_and_fold(spark, sf001):
    folds = wr.cv_folds(spark, sf001).collect()
    seen = {}
    for r in folds:
        key = (r.activity, tuple(r.features))
        assert seen.setdefault(key, (r.side, r.fold)) == (r.side, r.fold)
        assert (r.fold is None) == (r.side == "holdout")


def test_every_fold_gets_rows(spark, data_root):
    folds = wr.cv_folds(spark, f"{data_root}/sf0.1").where("side = 'train'")
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    m = sum(counts.values())
    assert sorted(counts) == list(range(10))
    for c in counts.values():
        assert abs(c / m - 0.1) <= max(0.02, 3 * math.sqrt(0.09 / m))


def test_split_balance_consistent(spark, sf001):
    bal = wr.split_class_balance(spark, sf001).collect()
    hs = wr.holdout_split(spark, sf001).where("side = 'holdout'").count()
    assert sum(r.holdout_rows for r in bal) == hs
    idx = {r.activity: r.rows for r in wr.label_index(spark, sf001).collect()}
    assert {r.activity: r.rows for r in bal} == idx


def test_ordered_index_is_consecutive_across_partitions(spark):
    from kinetiq.operators.ranking import ordered_index

    df = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("v")).repartition(9)
    out = ordered_index(df, [F.desc("v")], "i").collect()
    got = sorted((r.i, r.v) for r in out)
    assert [i for i, _ in got] == list(range(5000))
    assert [v for _, v in got] == sorted((r.v for r in out), reverse=True)
    empty = ordered_index(df.where("v < 0"), [F.asc("v")], "i")
    assert empty.count() == 0


def test_vector_digest_equality_rules(spark):
    from kinetiq.functions.hashing import vector_digest

    rows = [
        (1, [0.0, 1.0, None]),
        (2, [-0.0, 1.0, None]),
        (3, [0.0, None, 1.0]),
        (4, [float("nan"), 1.0, None]),
        (5, [float("nan"), 1.0, None]),
    ]
    df = spark.createDataFrame(rows, "id int, f array<double>")
    d = {r.id: (r.d.a, r.d.b) for r in df.select("id", vector_digest("f").alias("d")).collect()}
    assert d[1] == d[2]
    assert d[1] != d[3]
    assert d[4] == d[5] and d[4] != d[1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_split_class_shares_within_tolerance(spark, data_root, scale):
    for r in wr.split_class_balance(spark, f"{data_root}/{scale}").collect():
        assert abs(r.holdout_share - 0.3) <= max(0.03, 3 * math.sqrt(0.21 / r.rows)), r


def test_reports_take_any_number_of_labels(spark, sf001, scratch):
    # Made up for the test: every row is a class of its own, as with free notes in the label column.
    row = spark.read.parquet(f"{sf001}/train_windows.parquet").where(is_valid("activity")).limit(1)
    many = row.crossJoin(spark.range(10_001)).withColumn("activity", F.concat(F.lit("WALKING # note "), "id")).drop("id")
    many.write.parquet(f"{scratch}/train_windows.parquet")
    for report in (wr.index_labels, wr.holdout_split, wr.cv_folds, wr.split_class_balance):
        assert report(spark, scratch).select("label").distinct().count() == 10_001


def test_few_labels_leave_wide_rows_in_place(spark, monkeypatch):
    """Whatever size Spark expects, rows are not shuffled to meet a small label index; a large one still joins."""
    from kinetiq.operators import labels

    rows = spark.range(200).selectExpr("concat('c', id % 7) AS activity", "array_repeat(id, 50) AS features")
    index = labels.label_index(rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        joined = labels.join_labels(rows, index)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(labels, "BROADCAST_LABELS", 6)
        large = labels.join_labels(rows, index)
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, large.collect())) == sorted(map(str, joined.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
