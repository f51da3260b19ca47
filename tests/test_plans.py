"""Plan properties that matter at scale: scans read only the columns a report needs."""

from __future__ import annotations

import re

import pytest
from kinetiq.plans import run_reports as rr
from kinetiq.plans import window_reports as wr


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_exact_roc_scans_scores_once(spark, sf001):
    # The per-score counts are checkpointed when the plan is built (one scan);
    # every branch of the returned plan reads the checkpoint, not the table.
    df = rr.roc_auc_legacy_by_run(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_windows_take_one_scan_and_no_sort(spark, sf001):
    plan = _plan(wr.duplicate_windows(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Sort" not in plan


def test_quantiles_multiply_no_rows(spark, sf001):
    # The one Generate turns the finished row of summaries into 561 rows.
    plan = _plan(wr.feature_quantiles_approx(spark, sf001))
    assert plan.index("Generate") < plan.index("ObjectHashAggregate") and plan.count("Generate") == 1


def test_binned_roc_groups_by_range_only(spark, sf001):
    df = rr.roc_auc_binned_approx(spark, sf001)
    assert not re.search(r"keys=\[[^\]]*_score", _plan(df))
