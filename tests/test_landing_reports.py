"""Delivered-line checks and ingestion against their SQL statements."""

from __future__ import annotations

import pytest


def _line(key, values):
    return ";".join([key, *values])


def test_late_files_dates_and_limit(spark):
    import datetime as dt

    from kinetiq.operators import deliveries

    # Made-up deliveries: a valid capture date, an impossible date, a path
    # without a date, and a re-delivery that must not change first arrival.
    t = dt.datetime(2026, 1, 4, 6, 0, 0)
    rows = [
        ("incoming/labelled/2026-01-01/d/a.csv", 1, t, "x"),
        ("incoming/labelled/2026-01-01/d/a.csv", 1, t + dt.timedelta(days=3), "x"),
        ("incoming/labelled/2026-02-30/d/b.csv", 1, t, "x"),
        ("incoming/labelled/latest/d/c.csv", 1, t, "x"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")
    late = deliveries.late_files(lines, 48.0).collect()
    assert [(r.file_name, r.capture_date, r.lateness_hours) for r in late] == [
        ("incoming/labelled/2026-01-01/d/a.csv", dt.date(2026, 1, 1), 78.0)
    ]
    assert deliveries.late_files(lines, 80.0).count() == 0


def test_loaded_rows_against_their_lines(spark):
    from kinetiq.operators import deliveries

    # Made-up lines and loaded rows, one case for each line number.
    line = [0.0] + [0.5] * 560
    accepted = [("f", n, "WALKING", line) for n in range(1, 8)]
    loaded = [
        ("f", 2, "WALKING", [-0.0] + line[1:]),
        ("f", 3, "WALKING", line), ("f", 3, "WALKING", line),
        ("f", 4, "walking", line),
        ("f", 5, "WALKING", [1.0] + line[1:]), ("f", 5, "WALKING", line[:-1] + [float("nan")]), ("f", 5, "WALKING", line[:-1]),
        ("f", 6, None, None),
        ("f", 7, "WALKING", [*line, 0.5, None]),
        ("f", 8, "WALKING", line),
    ]
    schema = "file_name string, line_no bigint, key string, features array<double>"
    found = deliveries.compare_with_loaded(spark.createDataFrame(accepted, schema), spark.createDataFrame(loaded, schema))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, "missing", 0, None, None),
        (2, "matched", 1, True, 0),
        (3, "repeated", 2, True, 0),
        (4, "changed", 1, False, 0),
        (5, "changed", 3, True, 2),
        (6, "changed", 1, False, 561),
        (7, "changed", 1, True, 2),
        (8, "unexpected", 1, None, None),
    ]
