"""Window-table reports against their SQL statements, on the test tables."""

from __future__ import annotations

import pytest

from kinetiq.plans import window_reports as wr
from tests.oracle import assert_same_rows

CASES = [
    ("assemble_features", wr.ASSEMBLE_FEATURES_SQL),
    ("class_distribution", wr.CLASS_DISTRIBUTION_SQL),
    ("label_index", wr.LABEL_INDEX_SQL),
    ("index_labels", wr.INDEX_LABELS_SQL),
    ("duplicate_windows", wr.DUPLICATE_WINDOWS_SQL),
    ("conflicting_labels", wr.CONFLICTING_LABELS_SQL),
    ("dedupe_score_windows", wr.DEDUPE_SCORE_WINDOWS_SQL),
    ("measure_hot_keys", wr.MEASURE_HOT_KEYS_SQL),
    ("measure_repeats", wr.MEASURE_REPEATS_SQL),
    ("window_validation_summary", wr.WINDOW_VALIDATION_SUMMARY_SQL),
    ("clean_train_windows", wr.CLEAN_TRAIN_WINDOWS_SQL),
    ("clean_score_windows", wr.CLEAN_SCORE_WINDOWS_SQL),
    ("feature_profile", wr.FEATURE_PROFILE_SQL),
    ("feature_means_by_class", wr.FEATURE_MEANS_BY_CLASS_SQL),
    ("schema_report", wr.SCHEMA_REPORT_SQL),
    ("schema_conformance", wr.SCHEMA_CONFORMANCE_SQL),
    ("window_drop_report", wr.WINDOW_DROP_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(wr, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_in_order(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(wr.preview_score_windows(spark, data_dir), data_dir, wr.PREVIEW_SCORE_WINDOWS_SQL, ordered=True)
