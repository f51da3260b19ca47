"""Reports on a few rows made up for the test, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from kinetiq.operators import deliveries, holdout, labels, profile, windows

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def runs(spark):
    names = ["SITTING", "WALKING", "LAYING"]
    rows = [(1, "mlp", dt.datetime(2024, 1, 1), names), (2, "mlp", dt.datetime(2024, 1, 2), names[:2]), (3, "mlp", dt.datetime(2024, 1, 3), names)]
    return spark.createDataFrame(rows, "run_id long, model string, trained_at timestamp, class_names array<string>")


@pytest.fixture(scope="module")
def scores(spark):
    pairs = {1: [(0, 0), (0, 1), (0, 1), (1, 0), (1, 1), (1, None), (None, 1)], 2: [(0, 0), (1, 1)]}
    rows = [(10 * run + i, run, label, guess) for run, found in pairs.items() for i, (label, guess) in enumerate(found)]
    rows = [(i, run, *(None if x is None else float(x) for x in pair)) for i, run, *pair in rows]
    return spark.createDataFrame(rows, "score_id long, run_id long, label double, prediction double").repartition(3)


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_precision_and_recall(scores, runs):
    got = collected(holdout.precision_recall(scores, runs).where("run_id = 1"), "activity", "support", "predicted", "true_positives", "precision", "recall", "f1")
    assert got == [
        ("LAYING", 0, 0, 0, None, None, None),
        ("SITTING", 3, 2, 1, 1 / 2, 1 / 3, pytest.approx(0.4)),
        ("WALKING", 2, 3, 1, 1 / 3, 1 / 2, pytest.approx(0.4)),
    ]


def test_class_mix_counts_rows_that_lack_one_side(scores, runs):
    got = collected(holdout.class_mix(scores, runs).where("run_id = 1"), "activity", "true_rows", "predicted_rows")
    assert got == [("LAYING", 0, 0), ("SITTING", 3, 2), ("WALKING", 3, 4)]


def test_mistakes_by_frequency(scores, runs):
    got = collected(holdout.top_confusions(scores, runs), "run_id", "rank", "true_activity", "predicted_activity", "rows")
    assert got == [(1, 1, "SITTING", "WALKING", 2), (1, 2, "WALKING", "SITTING", 1)]


def test_runs_side_by_side(scores, runs):
    got = collected(holdout.compare_runs(scores, runs), "run_id", "classes", "scored", "accuracy", "rmse", "rank_in_model")
    assert got == [(1, 3, 5, 0.4, pytest.approx(0.6**0.5), 2), (2, 2, 2, 1.0, 0.0, 1), (3, 3, 0, None, None, None)]


def test_decoded_predictions(scores, runs):
    got = collected(holdout.decode_predictions(scores, runs).where("score_id in (11, 15, 16)"), "score_id", "true_activity", "predicted_activity", "correct")
    assert got == [(11, "SITTING", "WALKING", False), (15, "WALKING", None, None), (16, None, "WALKING", None)]


def test_classes_are_numbered_by_usable_rows(spark):
    rows = [("b", True)] * 2 + [("a", True)] * 2 + [("c", True)] * 3 + [("c", False), ("z", False), (None, False), (None, False)]
    counts = labels.activity_counts(spark.createDataFrame(rows, "activity string, valid boolean"))
    got = collected(labels.number_classes(counts, "valid_rows"), "activity", "rows", "valid_rows", "label")
    assert got == sorted([("c", 4, 3, 0.0), ("a", 2, 2, 1.0), ("b", 2, 2, 2.0), ("z", 1, 0, None), (None, 2, 0, None)], key=repr)


def test_profile_of_a_column(spark):
    values = [[1.0, None], [3.0, NAN], [INF, -INF], [None, None]]
    first, second = sorted(profile.column_profile(spark.createDataFrame([(v,) for v in values], "features array<double>"), "t").collect(), key=lambda r: r.position)
    assert tuple(first)[3:] == (4, 1, 0, 1, 2, 1.0, 3.0, 2.0, pytest.approx(2**0.5))
    assert tuple(second)[3:] == (4, 2, 1, 1, 0, None, None, None, None)


def test_first_failing_status_counts(spark):
    rows = [(None, None, 1.0), ("", 1.0, 1.0), ("k", None, NAN), ("k", NAN, INF), ("k", 1.0, -INF), (" ", 1.0, 1.0), ("k", 0.0, 0.0)]
    got = windows.status_counts(spark.createDataFrame(rows, "k string, x double, y double"), "k", "t", ["x", "y"])
    assert {r.status: r.rows for r in got.collect()} == {"null_key": 1, "empty_key": 1, "null_feature": 1, "nan_feature": 1, "infinite_feature": 1, "valid": 2}


def test_shift_of_means(spark):
    schema = "activity string, features array<double>"
    before = spark.createDataFrame([("a", [1.0, 5.0]), ("a", [3.0, 5.0]), ("b", [0.0, 0.0])], schema)
    now = spark.createDataFrame([("a", [4.0, 6.0]), ("c", [0.0, 0.0])], schema)
    got = collected(profile.mean_shift(before, now), "activity", "position", "reference_rows", "current_rows", "shift", "standardized_shift")
    assert got == [("a", 1, 2, 1, 2.0, pytest.approx(2 / 2**0.5)), ("a", 2, 2, 1, 1.0, None)]


def at(hour):
    return dt.datetime(2024, 5, 1, hour)


def test_repeated_deliveries(spark):
    rows = [
        ("once", 1, at(1), "x"), ("once", 2, at(2), "y"),  # two lines, one arrival each
        ("double", 1, at(1), "x"), ("double", 1, at(1), "x"),
        ("again", 1, at(1), "x"), ("again", 1, at(3), "x"), ("again", 2, at(1), "y"),
        ("changed", 1, at(1), "x"), ("changed", 1, at(2), "z"), ("changed", 1, at(5), "x"),
        ("clash", 1, at(1), "x"), ("clash", 1, at(1), "z"),  # one arrival with two texts is no repeat
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string").repartition(3)
    assert collected(deliveries.redeliveries(lines), "file_name", "deliveries", "repeated_rows", "same_text", "first_received", "last_received") == [
        ("again", 2, 0, True, at(1), at(3)),
        ("changed", 3, 0, False, at(1), at(5)),
        ("double", 1, 1, True, at(1), at(1)),
    ]
