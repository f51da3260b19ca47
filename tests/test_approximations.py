"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from kinetiq.functions.feature_names import feature_names
from kinetiq.plans import window_reports as wr


def test_quartiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = {r.position: r for r in wr.feature_quantiles_approx(spark, data_dir).collect()}
    names = feature_names()
    con = duckdb.connect()
    for pos in (1, 17, 200, 333, 561):
        col = names[pos - 1]
        values = sorted(
            v for (v,) in con.execute(f'SELECT "{col}" FROM read_parquet(\'{data_dir}/train_windows.parquet\')').fetchall()
            if v is not None and math.isfinite(v)
        )
        r = got[pos]
        assert r.n == len(values) and r.name == col
        assert r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * r.n and at_or_below >= (q - 0.01) * r.n
            assert v in values


def test_distinct_measures_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    r = wr.measure_distinct_approx(spark, data_dir).collect()[0]
    exact_rows, exact_distinct = duckdb.sql(
        f"SELECT count(*), count(DISTINCT measure) FROM read_parquet('{data_dir}/score_windows.parquet')"
    ).fetchall()[0]
    assert r.rows == exact_rows
    assert abs(r.distinct_measures - exact_distinct) <= 0.05 * exact_distinct
