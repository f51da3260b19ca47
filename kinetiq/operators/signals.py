"""Statistics of overlapping windows over irregular readings: the kinds of numbers that window features consist of.

Readings are first reduced to those next to a whole hour, so that a signal with
very many readings is as small as any other before its rows meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_HOURS, STRIDE_HOURS, LONGEST_GAP_HOURS = 128, 64, 48
AR_ORDER, BAND_WIDTH = 4, 8
_HOUR = 3_600_000_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_STATISTICS = ["mean", "std", "mad", "max", "min", "sma", "energy", "iqr"]


def hourly_values(readings: DataFrame, signal: str, ts: str, value: str) -> DataFrame:
    """``signal, hour, x``: each whole hour on the straight line between the readings around it.

    ``hour`` counts from 1970. Readings of one time are averaged; those without
    a signal, a time or a finite value are left out. Hours between readings more
    than ``LONGEST_GAP_HOURS`` apart have no value.
    """
    since = F.expr(f"cast(`{ts}` AS TIMESTAMP_NTZ) - {_EPOCH}")
    micros = "extract(DAY FROM t) * 86400000000L + extract(HOUR FROM t) * 3600000000L + extract(MINUTE FROM t) * 60000000L + cast(extract(SECOND FROM t) * 1000000 AS BIGINT)"
    clean = readings.select(F.col(signal), since.alias("t"), F.col(value).cast("double").alias("v"))
    clean = clean.where(F.col(signal).isNotNull() & F.col("t").isNotNull() & (F.abs("v") < float("inf")))
    once = clean.withColumn("at", F.expr(micros)).groupBy(signal, "at").agg(F.avg("v").alias("v"))
    hour = F.expr(f"(at - pmod(at, {_HOUR})) div {_HOUR}")
    ends = once.groupBy(signal, hour.alias("hour")).agg(
        F.min(F.struct("at", "v")).alias("first"), F.max(F.struct("at", "v")).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy(signal).orderBy("hour"))
    ends = ends.withColumn("before", before)
    exact = ends.where(F.col("first.at") == F.col("hour") * _HOUR).select(signal, "hour", F.col("first.v").alias("x"))
    # Whole hours strictly between the last reading of an earlier hour and this hour's first reading.
    near = ends.where((F.col("first.at") - F.col("before.at") <= LONGEST_GAP_HOURS * _HOUR))
    start, end = F.expr(f"(before.at - pmod(before.at, {_HOUR})) div {_HOUR} + 1"), F.expr(f"if(first.at = hour * {_HOUR}, hour - 1, hour)")
    near = near.withColumns({"start": start, "end": end}).where("start <= end")
    near = near.select(signal, "before", "first", F.explode(F.sequence("start", "end")).alias("hour"))
    share = (F.col("hour") * _HOUR - F.col("before.at")) / (F.col("first.at") - F.col("before.at"))
    between = near.select(signal, "hour", (F.col("before.v") + share * (F.col("first.v") - F.col("before.v"))).alias("x"))
    return exact.unionByName(between)


def burg(x: np.ndarray, order: int = AR_ORDER) -> np.ndarray:
    """Autoregression coefficients of each row by Burg's method, as weights of the values 1, 2, ... steps before."""
    ahead, behind = x[:, 1:], x[:, :-1]
    weights = np.zeros((len(x), 0))
    for _ in range(order):
        power = (ahead**2 + behind**2).sum(1)
        k = np.divide(2 * (ahead * behind).sum(1), power, out=np.zeros(len(x)), where=power > 0)[:, None]
        weights = np.concatenate([weights - k * weights[:, ::-1], k], axis=1)
        ahead, behind = (ahead - k * behind)[:, 1:], (behind - k * ahead)[:, :-1]
    return weights


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
        median = np.median(x, axis=1, keepdims=True)
        low, high = np.percentile(x, [25, 75], axis=1)
        columns = [
            x.mean(1), x.std(1), np.median(np.abs(x - median), axis=1), x.max(1), x.min(1), np.abs(x).mean(1), (x**2).mean(1), high - low,
        ]
        power = np.abs(np.fft.rfft(x, axis=1)[:, 1:]) ** 2
        flat = x.max(1) == x.min(1)
        columns[1][flat] = 0.0
        bands = power.reshape(len(x), -1, BAND_WIDTH).sum(2)
        lists = [pa.array([None if f else row for f, row in zip(flat, rows.tolist(), strict=True)], pa.list_(pa.float64())) for rows in (burg(x), bands)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns), *lists], [*batch.schema.names[:2], *_STATISTICS, "arCoeff", "bandsEnergy"])


def signal_windows(readings: DataFrame, signal: str = "user_id", ts: str = "ts", value: str = "value") -> DataFrame:
    """One row per signal and window of ``WINDOW_HOURS`` hourly values; a new window starts every ``STRIDE_HOURS``.

    Besides plain statistics, ``arCoeff`` has the autoregression coefficients and
    ``bandsEnergy`` the energy of each band of ``BAND_WIDTH`` frequencies; both are
    null where all values are equal. Windows that lack a value are left out.
    """
    hours = hourly_values(readings, signal, ts, value)
    last = F.expr(f"(hour - pmod(hour, {STRIDE_HOURS})) div {STRIDE_HOURS}")
    windows = WINDOW_HOURS // STRIDE_HOURS
    placed = hours.withColumn("window", F.explode(F.sequence(last - (windows - 1), last)))
    full = placed.groupBy(signal, "window").agg(F.sort_array(F.collect_list(F.struct("hour", "x"))).alias("values")).where(F.size("values") == WINDOW_HOURS)
    start = F.expr(f"{_EPOCH} + make_dt_interval(0, cast(window * {STRIDE_HOURS} AS INT))").alias("window_start")
    full = full.select(signal, start, F.col("values.x").alias("x"))
    numbers = ", ".join(f"`{c}` double" for c in _STATISTICS)
    kind = readings.schema[signal].dataType.simpleString()
    return full.mapInArrow(_describe, f"`{signal}` {kind}, window_start timestamp_ntz, {numbers}, arCoeff array<double>, bandsEnergy array<double>")
