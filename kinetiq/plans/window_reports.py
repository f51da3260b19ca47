"""Validation, labelling, splitting and profiling of the window tables.

``train_windows`` holds labelled sensor windows (``activity`` + 561 features),
``score_windows`` windows to classify (``measure`` + the same features). A
window is usable when its key is neither null nor empty and all 561 features
are non-null and finite. Each function takes ``(spark, data_dir)`` and returns
a DataFrame; the ``*_SQL`` constants state the same result in SQL for tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinetiq.functions.feature_names import NUM_FEATURES, feature_names
from kinetiq.functions.windows import SCORE_KEY, TRAIN_KEY, features_array, is_valid
from kinetiq.operators import labels as lab
from kinetiq.operators import profile, quality, split, windows
from kinetiq.session import fresh_dir
from kinetiq.sources.tables import SCORE_WINDOWS, TRAIN_WINDOWS, read_table

_LOG = logging.getLogger("kinetiq")

# ---------------------------------------------------------------- SQL pieces

_FEATURES = feature_names()
FEATURE_COLUMNS_SQL = ", ".join(f'"{n}"' for n in _FEATURES)
FEATURES_LIST_SQL = "[" + FEATURE_COLUMNS_SQL + "]"


def valid_sql(key: str) -> str:
    """SQL (DuckDB dialect) for a usable window with key column ``key``."""
    return _valid_sql(key)


def _valid_sql(key: str) -> str:
    finite = " AND ".join(f'isfinite("{n}")' for n in _FEATURES)
    return f"coalesce({key} IS NOT NULL AND {key} <> '' AND {finite}, false)"


NAMES_VALUES_SQL = "(VALUES " + ", ".join(f"('{n}', {i + 1})" for i, n in enumerate(_FEATURES)) + ") AS fn(name, position)"

LABEL_INDEX_SQL = f"""
WITH v AS (SELECT activity FROM train_windows WHERE {_valid_sql('activity')}),
     c AS (SELECT activity, count(*) AS rows FROM v GROUP BY activity)
SELECT activity, (row_number() OVER (ORDER BY rows DESC, activity) - 1)::DOUBLE AS label, rows::BIGINT AS rows
FROM c
"""

# ---------------------------------------------------------------- helpers


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_WINDOWS)


def _score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_WINDOWS)


def split_windows(labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """The usable ones of ``labelled`` windows in wide form with ``label`` and ``side``, and the class names."""
    valid = windows.usable(labelled, TRAIN_KEY)
    labels = lab.class_labels(lab.label_index(valid))
    return split.assign_side(lab.index_labels(valid, labels)), labels


def prepared_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """:func:`split_windows` of the labelled table."""
    return split_windows(_train(spark, data_dir))


def _labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled windows with ``side`` and their class index."""
    valid = windows.usable(_train(spark, data_dir), TRAIN_KEY)
    rows = split.assign_side(valid)
    return lab.join_labels(rows, lab.label_index(valid))


def _narrow(frame: DataFrame, *extra: str) -> DataFrame:
    return frame.select(TRAIN_KEY, "label", features_array().alias("features"), *extra)


# ---------------------------------------------------------------- queries


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled window as ``activity``, its 561-value ``features`` array and ``valid``."""
    return windows.with_validity(_train(spark, data_dir), TRAIN_KEY)


ASSEMBLE_FEATURES_SQL = f"""
SELECT activity, {FEATURES_LIST_SQL} AS features, {_valid_sql('activity')} AS valid FROM train_windows
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and usable rows per stored activity value, with the class index usable values get."""
    flagged = _train(spark, data_dir).select(TRAIN_KEY, is_valid(TRAIN_KEY).alias("valid"))
    counts = lab.activity_counts(flagged)
    return lab.number_classes(counts, "valid_rows").select(TRAIN_KEY, "rows", "valid_rows", "label")


CLASS_DISTRIBUTION_SQL = f"""
WITH t AS (SELECT activity, {_valid_sql('activity')} AS valid FROM train_windows),
     g AS (SELECT activity, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows FROM t GROUP BY activity)
SELECT activity, rows::BIGINT AS rows, valid_rows::BIGINT AS valid_rows,
       CASE WHEN valid_rows > 0 THEN (row_number() OVER (PARTITION BY valid_rows > 0
            ORDER BY valid_rows DESC, activity) - 1)::DOUBLE END AS label
FROM g
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted mapping from activity to class index over usable rows."""
    return lab.label_index(windows.usable(_train(spark, data_dir), TRAIN_KEY))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable labelled window with its class index and feature vector."""
    valid = windows.usable(_train(spark, data_dir), TRAIN_KEY)
    return _narrow(lab.join_labels(valid, lab.label_index(valid)))


INDEX_LABELS_SQL = f"""
WITH li AS ({LABEL_INDEX_SQL})
SELECT t.activity, li.label, {FEATURES_LIST_SQL} AS features
FROM train_windows t JOIN li ON li.activity = t.activity
WHERE {_valid_sql('t.activity')}
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled windows with ``side`` 'train' (about 70 %) or 'holdout'."""
    return _narrow(_labelled_split(spark, data_dir), "side")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout split with ``fold`` 0-9 on the training side and null on the holdout side."""
    return _narrow(split.assign_fold(_labelled_split(spark, data_dir)), "side", "fold")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: usable rows, holdout rows and the holdout share of the split."""
    valid = windows.usable(_train(spark, data_dir), TRAIN_KEY)
    return split.side_balance(split.assign_side(valid).select(TRAIN_KEY, "side"))


def duplicate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled windows stored more than once (activity and all features equal)."""
    frame = _train(spark, data_dir).select(TRAIN_KEY, features_array().alias("features"))
    return quality.repeated_copies(frame, TRAIN_KEY)


DUPLICATE_WINDOWS_SQL = f"""
SELECT activity, features, count(*)::BIGINT AS copies
FROM (SELECT activity, {FEATURES_LIST_SQL} AS features FROM train_windows)
GROUP BY activity, features HAVING count(*) > 1
"""


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable feature vectors that carry two or more distinct activity strings."""
    valid = windows.usable(_train(spark, data_dir), TRAIN_KEY)
    return quality.conflicting_labels(valid.select(TRAIN_KEY, features_array().alias("features")))


CONFLICTING_LABELS_SQL = f"""
SELECT features, list_sort(list(DISTINCT activity)) AS activities, count(*)::BIGINT AS rows
FROM (SELECT activity, {FEATURES_LIST_SQL} AS features FROM train_windows WHERE {_valid_sql('activity')})
GROUP BY features HAVING count(DISTINCT activity) >= 2
"""


def dedupe_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (measure, features) scoring window, with its number of copies."""
    frame = _score(spark, data_dir).select(SCORE_KEY, features_array().alias("features"))
    return quality.copies(frame, SCORE_KEY)


DEDUPE_SCORE_WINDOWS_SQL = f"""
SELECT measure, features, count(*)::BIGINT AS copies
FROM (SELECT measure, {FEATURES_LIST_SQL} AS features FROM score_windows)
GROUP BY measure, features
"""


def preview_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten usable scoring windows by measure, then feature values."""
    cleaned = windows.clean(_score(spark, data_dir), SCORE_KEY)
    return quality.first_rows(cleaned.kept, SCORE_KEY, 10)


PREVIEW_SCORE_WINDOWS_SQL = f"""
SELECT row_number() OVER (ORDER BY measure, features)::INT AS rank, measure, features
FROM (SELECT measure, {FEATURES_LIST_SQL} AS features FROM score_windows WHERE {_valid_sql('measure')})
ORDER BY measure, features LIMIT 10
"""


def measure_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an approximate count of distinct sender identifiers."""
    return quality.distinct_keys_approx(_score(spark, data_dir).select(SCORE_KEY), SCORE_KEY)


def measure_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten identifiers carrying the most scoring windows, with their share of all rows."""
    return quality.hot_keys(_score(spark, data_dir).select(SCORE_KEY), SCORE_KEY, 10)


MEASURE_HOT_KEYS_SQL = """
WITH c AS (SELECT measure, count(*) AS rows FROM score_windows WHERE measure IS NOT NULL GROUP BY measure),
     r AS (SELECT row_number() OVER (ORDER BY rows DESC, measure)::INT AS rank, measure, rows::BIGINT AS rows,
                  rows / (SELECT count(*) FROM score_windows)::DOUBLE AS share FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def measure_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers used by more than one window, with how many distinct windows they carry."""
    frame = _score(spark, data_dir).select(SCORE_KEY, features_array().alias("features"))
    return quality.key_repeats(frame, SCORE_KEY)


MEASURE_REPEATS_SQL = f"""
SELECT measure, count(*)::BIGINT AS rows, count(DISTINCT features)::BIGINT AS distinct_windows
FROM (SELECT measure, {FEATURES_LIST_SQL} AS features FROM score_windows WHERE measure IS NOT NULL)
GROUP BY measure HAVING count(*) > 1
"""


def window_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both window tables by first failing status (or valid)."""
    return windows.status_counts(_train(spark, data_dir), TRAIN_KEY, TRAIN_WINDOWS).unionByName(
        windows.status_counts(_score(spark, data_dir), SCORE_KEY, SCORE_WINDOWS)
    )


def _nan_sql(x: str) -> str:
    # Some NaN bit patterns escape isnan() in DuckDB; "not finite and not infinite" catches all.
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


def _status_sql(key: str) -> str:
    any_null = " OR ".join(f'"{n}" IS NULL' for n in _FEATURES)
    any_nan = " OR ".join(_nan_sql(f'"{n}"') for n in _FEATURES)
    any_inf = " OR ".join(f'isinf("{n}")' for n in _FEATURES)
    return (
        f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN {key} = '' THEN 'empty_key' "
        f"WHEN {any_null} THEN 'null_feature' WHEN {any_nan} THEN 'nan_feature' "
        f"WHEN {any_inf} THEN 'infinite_feature' ELSE 'valid' END"
    )


WINDOW_VALIDATION_SUMMARY_SQL = f"""
SELECT 'train_windows' AS table_name, status, count(*)::BIGINT AS rows
FROM (SELECT {_status_sql('activity')} AS status FROM train_windows) GROUP BY status
UNION ALL
SELECT 'score_windows' AS table_name, status, count(*)::BIGINT AS rows
FROM (SELECT {_status_sql('measure')} AS status FROM score_windows) GROUP BY status
"""


def _clean_and_report(spark: SparkSession, frame: DataFrame, key: str, table: str) -> DataFrame:
    """Usable rows of ``frame``; the kept and dropped counts are written to a job
    folder and logged."""
    cleaned = windows.clean(frame, key)
    path = f"{fresh_dir(spark, 'cleaning')}/{table}"
    cleaned.report.write.parquet(path)
    counts = spark.read.parquet(path).first()
    _LOG.info("%s: %d rows, %d kept, %d dropped", table, counts["rows"], counts["kept"], counts["dropped"])
    return cleaned.kept


def clean_train_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled windows that can be trained on, as ``activity, features``; reports the drops."""
    return _clean_and_report(spark, _train(spark, data_dir), TRAIN_KEY, TRAIN_WINDOWS)


CLEAN_TRAIN_WINDOWS_SQL = f"""
SELECT activity, {FEATURES_LIST_SQL} AS features FROM train_windows WHERE {_valid_sql('activity')}
"""


def clean_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that can be scored, as ``measure, features``; reports the drops."""
    return _clean_and_report(spark, _score(spark, data_dir), SCORE_KEY, SCORE_WINDOWS)


CLEAN_SCORE_WINDOWS_SQL = f"""
SELECT measure, {FEATURES_LIST_SQL} AS features FROM score_windows WHERE {_valid_sql('measure')}
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and feature column: missing, non-finite and range statistics."""
    train = _train(spark, data_dir).select(features_array().alias("features"))
    score = _score(spark, data_dir).select(features_array().alias("features"))
    return profile.column_profile(train, TRAIN_WINDOWS).unionByName(profile.column_profile(score, SCORE_WINDOWS))


def _profile_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, fn.position::INT AS position, u.name,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE x IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE {_nan_sql('x')})::BIGINT AS nans,
       count(*) FILTER (WHERE isinf(x))::BIGINT AS infinities,
       count(*) FILTER (WHERE isfinite(x))::BIGINT AS finite,
       min(x) FILTER (WHERE isfinite(x)) AS min,
       max(x) FILTER (WHERE isfinite(x)) AS max,
       avg(x) FILTER (WHERE isfinite(x)) AS mean,
       stddev_samp(x) FILTER (WHERE isfinite(x)) AS stddev
FROM (FROM {table} UNPIVOT INCLUDE NULLS (x FOR name IN ({FEATURE_COLUMNS_SQL}))) u
JOIN {NAMES_VALUES_SQL} ON fn.name = u.name
GROUP BY fn.position, u.name
"""


FEATURE_PROFILE_SQL = _profile_sql("train_windows", "activity") + " UNION ALL " + _profile_sql("score_windows", "measure")


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and feature: usable rows, mean and sample standard deviation."""
    valid = windows.usable(_train(spark, data_dir), TRAIN_KEY)
    narrow = valid.select(TRAIN_KEY, features_array().alias("features"))
    return profile.class_feature_stats(narrow, lab.label_index(valid), TRAIN_KEY)


FEATURE_MEANS_BY_CLASS_SQL = f"""
WITH li AS ({LABEL_INDEX_SQL}),
     v AS (SELECT * FROM train_windows WHERE {_valid_sql('activity')}),
     u AS (FROM v UNPIVOT INCLUDE NULLS (x FOR name IN ({FEATURE_COLUMNS_SQL})))
SELECT li.label, u.activity, fn.position::INT AS position, u.name, count(*)::BIGINT AS rows,
       avg(x) AS mean, stddev_samp(x) AS stddev
FROM u JOIN li ON li.activity = u.activity JOIN {NAMES_VALUES_SQL} ON fn.name = u.name
GROUP BY li.label, u.activity, fn.position, u.name
"""


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every feature over finite labelled values, in one pass."""
    return profile.quartiles(_train(spark, data_dir))


def _schema_rows(frame: DataFrame) -> list[tuple[int, str, str]]:
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(frame.schema.fields)]


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table's columns: position (key at 0), name and short type name."""
    rows = _schema_rows(_train(spark, data_dir))
    schema = "position int, name string, type string"
    return spark.createDataFrame(rows, schema)


def _type_sql(col: str) -> str:
    return f"CASE {col} WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE lower({col}) END"


SCHEMA_REPORT_SQL = f"""
SELECT (column_index - 1)::INT AS position, column_name AS name, {_type_sql('data_type')} AS type
FROM duckdb_columns() WHERE table_name = 'train_windows'
"""


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window table: whether it has its key first and exactly the 561 features as doubles."""
    expected = list(feature_names())
    rows = []
    for table, key in ((TRAIN_WINDOWS, TRAIN_KEY), (SCORE_WINDOWS, SCORE_KEY)):
        fields = read_table(spark, data_dir, table).schema.fields
        first = fields[0] if fields else None
        matching = sum(
            1
            for i, name in enumerate(expected, start=1)
            if i < len(fields) and fields[i].name == name and isinstance(fields[i].dataType, T.DoubleType)
        )
        key_column = first.name if first else None
        key_type = first.dataType.simpleString() if first else None
        conforms = (
            len(fields) == NUM_FEATURES + 1
            and key_column == key
            and key_type == "string"
            and matching == NUM_FEATURES
        )
        rows.append((table, len(fields), key_column, key_type, matching, conforms))
    schema = "table_name string, n_columns int, key_column string, key_type string, matching_features int, conforms boolean"
    return spark.createDataFrame(rows, schema)


SCHEMA_CONFORMANCE_SQL = f"""
WITH c AS (SELECT table_name, (column_index - 1) AS position, column_name, data_type FROM duckdb_columns()
           WHERE table_name IN ('train_windows', 'score_windows')),
     e AS (SELECT * FROM {NAMES_VALUES_SQL}),
     s AS (SELECT c.table_name, count(*)::INT AS n_columns,
                  max(CASE WHEN c.position = 0 THEN c.column_name END) AS key_column,
                  max(CASE WHEN c.position = 0 THEN {_type_sql('c.data_type')} END) AS key_type,
                  (count(*) FILTER (WHERE e.name IS NOT NULL AND c.data_type = 'DOUBLE'))::INT AS matching_features
           FROM c LEFT JOIN e ON e.position = c.position AND e.name = c.column_name
           GROUP BY c.table_name)
SELECT table_name, n_columns, key_column, key_type, matching_features,
       n_columns = 562 AND key_type = 'string'
       AND key_column = CASE table_name WHEN 'train_windows' THEN 'activity' ELSE 'measure' END
       AND matching_features = 561 AS conforms
FROM s
"""


def window_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each window table the cleaning steps keep and drop."""
    train = windows.clean(_train(spark, data_dir), TRAIN_KEY).report.select(F.lit(TRAIN_WINDOWS).alias("table_name"), "*")
    score = windows.clean(_score(spark, data_dir), SCORE_KEY).report.select(F.lit(SCORE_WINDOWS).alias("table_name"), "*")
    return train.unionByName(score)


WINDOW_DROP_REPORT_SQL = f"""
SELECT 'train_windows' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_valid_sql('activity')})::BIGINT AS kept,
       count(*) FILTER (WHERE NOT {_valid_sql('activity')})::BIGINT AS dropped
FROM train_windows
UNION ALL
SELECT 'score_windows' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_valid_sql('measure')})::BIGINT AS kept,
       count(*) FILTER (WHERE NOT {_valid_sql('measure')})::BIGINT AS dropped
FROM score_windows
"""
