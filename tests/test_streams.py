"""Streaming jobs give the batch results however the input is split and restarted."""

from __future__ import annotations

import os
import time

import pytest
from kinetiq.plans import streams
from kinetiq.plans import training as T
from kinetiq.streaming import landing_stream as LS


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    """The sf0.1 deliveries plus two made-up odd rows."""
    lines = spark.read.parquet(f"{data_root}/sf0.1/landing_lines.parquet")
    first = lines.orderBy("received_at", "file_name", "line_no").limit(3).collect()
    # Made up for the test: copies of real rows, one with altered text.
    extra = [
        # A doubly recorded row (same file, line and arrival time).
        (first[0].file_name, first[0].line_no, first[0].received_at, first[0].line),
        # A later re-delivery of a line with altered text: the earliest text must win.
        (first[1].file_name, first[1].line_no, first[2].received_at.replace(year=2030), "altered;text"),
    ]
    extra_df = spark.createDataFrame(extra, lines.schema)
    return lines.unionByName(extra_df)


def _write_parts(deliveries, folder, parts, only=None):
    pdf = deliveries.toPandas().sort_values(["received_at", "file_name", "line_no"]).reset_index(drop=True)
    pdf["received_at"] = pdf["received_at"].dt.tz_localize("UTC")
    bounds = [round(i * len(pdf) / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        pdf.iloc[bounds[i]:bounds[i + 1]].to_parquet(
            f"{folder}/part-{i:02d}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )
        time.sleep(1.1)


def _stream_rows(df):
    return sorted((r.file_name, r.line_no, r.kind, r.key, tuple(r.features)) for r in df.collect())


def test_undated_files_and_restart(spark, scratch):
    # Made-up deliveries: a dated and an undated labelled file, then a later
    # re-delivery of the undated one in a second run.
    good = ";".join(["0.5"] * 561)
    schema = "file_name string, line_no bigint, received_at timestamp, line string"
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1, 10, 0, 0)
    first = [
        ("incoming/labelled/2026-01-01/d/a.csv", 1, t0, "WALKING;" + good),
        ("incoming/labelled/no-date/d/b.csv", 1, t0, "SITTING;" + good),
    ]
    again = [("incoming/labelled/no-date/d/b.csv", 1, t0 + dt.timedelta(hours=5), "SITTING;" + good)]
    folder = f"{scratch}/landing"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/p1")
    stream = lambda: LS.landing_stream(spark, f"{folder}/*", "*.parquet")
    LS.ingest_stream(spark, stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    spark.createDataFrame(again, schema).coalesce(1).write.parquet(f"{folder}/p2")
    LS.ingest_stream(spark, stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    rows = sorted((r.file_name, r.line_no, r.key) for r in LS.ingested_lines(spark, f"{scratch}/out").collect())
    assert rows == [
        ("incoming/labelled/2026-01-01/d/a.csv", 1, "WALKING"),
        ("incoming/labelled/no-date/d/b.csv", 1, "SITTING"),
    ]
    stored = spark.read.parquet(f"{scratch}/out/labelled").count()
    assert stored == 2


def test_hourly_counts_copies_across_batches_and_late_rows(spark, scratch):
    # Made-up deliveries: a copy of a counted row arrives in a later batch,
    # and a row for an hour already counted arrives late.
    import datetime as dt

    good = "WALKING;" + ";".join(["0.5"] * 561)
    schema = "file_name string, line_no bigint, received_at timestamp, line string"
    t = dt.datetime(2026, 3, 1, 9, 15, 0)
    part1 = [("incoming/labelled/2026-03-01/d/a.csv", 1, t, good), ("elsewhere/x.csv", 1, t, good)]
    part2 = [
        ("incoming/labelled/2026-03-01/d/a.csv", 1, t, good),
        ("incoming/labelled/2026-03-01/d/a.csv", 2, t - dt.timedelta(minutes=10), "bad line"),
        ("incoming/labelled/2026-03-01/d/a.csv", 3, t + dt.timedelta(hours=2), good),
    ]
    folder = f"{scratch}/landing"
    spark.createDataFrame(part1, schema).coalesce(1).write.parquet(f"{folder}/p1")
    stream = lambda: LS.landing_stream(spark, f"{folder}/*", "*.parquet")
    LS.hourly_line_counts_stream(spark, stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    spark.createDataFrame(part2, schema).coalesce(1).write.parquet(f"{folder}/p2")
    LS.hourly_line_counts_stream(spark, stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(tuple(r) for r in LS.current_hourly_counts(spark, f"{scratch}/out").collect())
    nine, eleven = dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 1, 11)
    assert got == sorted([(nine, "labelled", 2, 1, 1), (nine, "other", 1, 0, 1), (eleven, "labelled", 1, 1, 0)])


def _made_up_lines(spark, *rows):
    """Made-up deliveries of line 1 of one labelled file: (hours after the first, text)."""
    import datetime as dt

    start = dt.datetime(2026, 1, 1, 10, 0, 0)
    rows = [("incoming/labelled/2026-01-01/d/a.csv", 1, start + dt.timedelta(hours=h), text) for h, text in rows]
    return spark.createDataFrame(rows, LS.LANDING_SCHEMA).coalesce(1)


@pytest.mark.parametrize("first_is_valid", [True, False])
def test_outcome_does_not_depend_on_arrival_order(spark, scratch, first_is_valid):
    good = "WALKING;" + ";".join(["0.5"] * 561)
    early, late = (good, "cut off") if first_is_valid else ("cut off", good)
    folder = f"{scratch}/landing"
    for part, row in enumerate([(5, late), (0, early), (9, late)]):  # the earliest delivery arrives second
        _made_up_lines(spark, row).write.parquet(f"{folder}/p{part}")
        stream = LS.landing_stream(spark, f"{folder}/*")
        LS.ingest_stream(spark, stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert LS.ingested_lines(spark, f"{scratch}/out").count() == first_is_valid
    assert LS.quarantined_lines(spark, f"{scratch}/out").count() == (not first_is_valid)


def test_table_of_part_files_is_streamed_like_one_file(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/landing_lines.parquet")
    rows = lambda folder: sorted(map(tuple, streams.stream_line_counts_hourly(spark, folder).collect()))
    assert rows(scratch) == rows(sf001) != []
