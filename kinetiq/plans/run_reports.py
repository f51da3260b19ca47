"""Reports on stored holdout predictions of past model runs.

Each function reads ``holdout_scores`` (and ``model_runs`` where class names or
settings are needed) from ``data_dir`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables of the same names;
the test suite runs them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinetiq.operators import holdout
from kinetiq.sources.tables import HOLDOUT_SCORES, MODEL_RUNS, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLDOUT_SCORES)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: holdout rows, failed scorings, scored rows and accuracy."""
    return holdout.accuracy_by_run(_scores(spark, data_dir), _runs(spark, data_dir))


ACCURACY_BY_RUN_SQL = """
SELECT s.run_id, r.model,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.prediction IS NULL)::BIGINT AS failed,
       count(*) FILTER (WHERE s.label IS NOT NULL AND s.prediction IS NOT NULL)::BIGINT AS scored,
       CASE WHEN count(*) FILTER (WHERE s.label IS NOT NULL AND s.prediction IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE s.prediction = s.label))::DOUBLE
                 / count(*) FILTER (WHERE s.label IS NOT NULL AND s.prediction IS NOT NULL) END AS accuracy
FROM holdout_scores s LEFT JOIN model_runs r ON r.run_id = s.run_id
GROUP BY s.run_id, r.model
"""


def error_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: mse, mae, rmse, r2 and explained variance on class indexes."""
    return holdout.error_metrics_by_run(_scores(spark, data_dir))


ERROR_METRICS_BY_RUN_SQL = """
WITH s AS (SELECT run_id, prediction AS p, label AS y FROM holdout_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
     m AS (SELECT run_id, avg(y) AS my FROM s GROUP BY run_id)
SELECT run_id, count(*)::BIGINT AS n,
       avg((p - y) * (p - y)) AS mse,
       avg(abs(p - y)) AS mae,
       sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN sum((y - my) * (y - my)) = 0 THEN NULL
            ELSE 1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) END AS r2,
       avg((p - my) * (p - my)) AS explained_variance
FROM s JOIN m USING (run_id)
GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counts for every (prediction, label) pair of its classes, zeros included."""
    return holdout.confusion_counts(_scores(spark, data_dir), _runs(spark, data_dir))


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT run_id, prediction, label FROM holdout_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
     seen AS (SELECT run_id, prediction, label, count(*) AS rows FROM s GROUP BY ALL),
     k AS (SELECT a.run_id, coalesce(len(r.class_names), 0) AS k
           FROM (SELECT DISTINCT run_id FROM s) a LEFT JOIN model_runs r ON r.run_id = a.run_id),
     gp AS (SELECT run_id, k, unnest(range(k)) AS p FROM k),
     grid AS (SELECT run_id, p::DOUBLE AS prediction, unnest(range(k))::DOUBLE AS label FROM gp)
SELECT coalesce(g.run_id, s.run_id) AS run_id,
       coalesce(g.prediction, s.prediction) AS prediction,
       coalesce(g.label, s.label) AS label,
       coalesce(s.rows, 0)::BIGINT AS rows
FROM grid g FULL OUTER JOIN seen s
  ON g.run_id = s.run_id AND g.prediction = s.prediction AND g.label = s.label
"""


def confusion_matrix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest run's matrix: a row per predicted class 0-5, a column per true class."""
    scores = _scores(spark, data_dir)
    return holdout.confusion_pivot(scores, holdout.busiest_run(scores))


CONFUSION_MATRIX_PIVOT_SQL = """
WITH s AS (SELECT run_id, prediction, label FROM holdout_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
     best AS (SELECT run_id FROM s GROUP BY run_id ORDER BY count(*) DESC, run_id ASC LIMIT 1),
     r AS (SELECT prediction, label FROM s WHERE run_id = (SELECT run_id FROM best)),
     spine AS (SELECT i::DOUBLE AS prediction FROM range(6) t(i))
SELECT spine.prediction,
       (count(r.label) FILTER (WHERE r.label = 0))::BIGINT AS label_0,
       (count(r.label) FILTER (WHERE r.label = 1))::BIGINT AS label_1,
       (count(r.label) FILTER (WHERE r.label = 2))::BIGINT AS label_2,
       (count(r.label) FILTER (WHERE r.label = 3))::BIGINT AS label_3,
       (count(r.label) FILTER (WHERE r.label = 4))::BIGINT AS label_4,
       (count(r.label) FILTER (WHERE r.label = 5))::BIGINT AS label_5
FROM spine LEFT JOIN r ON r.prediction = spine.prediction
GROUP BY spine.prediction
ORDER BY spine.prediction
"""


def roc_auc_legacy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: exact binary ROC area of the second raw score against true index above 0.5."""
    return holdout.legacy_roc_auc(_scores(spark, data_dir))


ROC_AUC_LEGACY_BY_RUN_SQL = """
WITH b AS (SELECT run_id, raw_scores[2] AS score, label > 0.5 AS pos FROM holdout_scores
           WHERE label IS NOT NULL AND raw_scores IS NOT NULL),
     pts AS (SELECT run_id, score,
                    sum(CASE WHEN pos THEN 1 ELSE 0 END) AS p,
                    sum(CASE WHEN pos THEN 0 ELSE 1 END) AS n
             FROM b GROUP BY run_id, score),
     cum AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM pts)
SELECT run_id, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE sum(p * (nb + 0.5 * n)) / (sum(p)::DOUBLE * sum(n)) END AS auc
FROM cum GROUP BY run_id
"""


def roc_auc_binned_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the legacy ROC area from a curve reduced to about a thousand points."""
    return holdout.legacy_roc_auc(_scores(spark, data_dir), exact=False, buckets=1000)


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: exact ROC area of the class probability against class membership."""
    return holdout.one_vs_rest_roc_auc(_scores(spark, data_dir), _runs(spark, data_dir))


ROC_AUC_ONE_VS_REST_SQL = """
WITH b AS (SELECT s.run_id, s.label, s.probability, len(r.class_names) AS k FROM holdout_scores s
           JOIN model_runs r ON r.run_id = s.run_id
           WHERE s.label IS NOT NULL AND s.probability IS NOT NULL),
     e AS (SELECT run_id, label, probability, unnest(range(k)) AS c FROM b),
     x AS (SELECT run_id, c::DOUBLE AS cls, probability[c + 1] AS score, label = c AS pos FROM e),
     pts AS (SELECT run_id, cls, score,
                    sum(CASE WHEN pos THEN 1 ELSE 0 END) AS p,
                    sum(CASE WHEN pos THEN 0 ELSE 1 END) AS n
             FROM x GROUP BY run_id, cls, score),
     cum AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, cls ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM pts),
     agg AS (SELECT run_id, cls, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
                    CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
                         ELSE sum(p * (nb + 0.5 * n)) / (sum(p)::DOUBLE * sum(n)) END AS auc
             FROM cum GROUP BY run_id, cls)
SELECT a.run_id, a.cls AS label, r.class_names[a.cls::INT + 1] AS activity,
       a.positives, a.negatives, a.auc
FROM agg a JOIN model_runs r ON r.run_id = a.run_id
"""


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: support, predicted, true positives, precision, recall and F1."""
    return holdout.precision_recall(_scores(spark, data_dir), _runs(spark, data_dir))


PER_CLASS_PRECISION_RECALL_SQL = """
WITH s AS (SELECT run_id, label, prediction FROM holdout_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
     g AS (SELECT a.run_id, r.class_names, unnest(range(len(r.class_names)))::DOUBLE AS c
           FROM (SELECT DISTINCT run_id FROM s) a JOIN model_runs r ON r.run_id = a.run_id),
     sup AS (SELECT run_id, label AS c, count(*) AS n FROM s GROUP BY ALL),
     prd AS (SELECT run_id, prediction AS c, count(*) AS n FROM s GROUP BY ALL),
     tp AS (SELECT run_id, label AS c, count(*) AS n FROM s WHERE label = prediction GROUP BY ALL),
     t AS (SELECT g.run_id, g.c AS label, g.class_names[g.c::INT + 1] AS activity,
                  coalesce(sup.n, 0)::BIGINT AS support,
                  coalesce(prd.n, 0)::BIGINT AS predicted,
                  coalesce(tp.n, 0)::BIGINT AS true_positives
           FROM g
           LEFT JOIN sup ON sup.run_id = g.run_id AND sup.c = g.c
           LEFT JOIN prd ON prd.run_id = g.run_id AND prd.c = g.c
           LEFT JOIN tp ON tp.run_id = g.run_id AND tp.c = g.c),
     u AS (SELECT *,
                  CASE WHEN predicted = 0 THEN NULL ELSE true_positives::DOUBLE / predicted END AS precision,
                  CASE WHEN support = 0 THEN NULL ELSE true_positives::DOUBLE / support END AS recall
           FROM t)
SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
               WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM u
"""


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the three most frequent mistakes, named by true and predicted activity."""
    return holdout.top_confusions(_scores(spark, data_dir), _runs(spark, data_dir))


def _name_sql(idx: str) -> str:
    return (
        f"CASE WHEN {idx} >= 0 AND {idx} = floor({idx}) AND {idx} < len(mr.class_names) "
        f"THEN mr.class_names[{idx}::INT + 1] END"
    )


TOP_CONFUSIONS_SQL = f"""
WITH m AS (SELECT run_id, label, prediction, count(*)::BIGINT AS rows FROM holdout_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL AND prediction <> label
           GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rows DESC, label, prediction) AS rank
           FROM m)
SELECT r.run_id, r.rank::INT AS rank, r.label, r.prediction,
       {_name_sql('r.label')} AS true_activity,
       {_name_sql('r.prediction')} AS predicted_activity,
       r.rows
FROM r LEFT JOIN model_runs mr ON mr.run_id = r.run_id
WHERE r.rank <= 3
"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs side by side: settings, holdout accuracy, RMSE and rank within model kind."""
    return holdout.compare_runs(_scores(spark, data_dir), _runs(spark, data_dir))


COMPARE_RUNS_SQL = """
WITH s AS (SELECT run_id, count(*) AS scored,
                  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
                  sqrt(avg((prediction - label) * (prediction - label))) AS rmse
           FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id),
     j AS (SELECT r.run_id, r.model, r.trained_at, len(r.class_names)::INT AS classes,
                  coalesce(s.scored, 0)::BIGINT AS scored, s.accuracy, s.rmse
           FROM model_runs r LEFT JOIN s ON s.run_id = r.run_id)
SELECT j.*, CASE WHEN j.accuracy IS NULL THEN NULL
                 ELSE (1 + (SELECT count(*) FROM j j2
                            WHERE j2.model = j.model AND j2.accuracy > j.accuracy))::INT END AS rank_in_model
FROM j
"""


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout row's true and predicted class as activity names of its run."""
    return holdout.decode_predictions(_scores(spark, data_dir), _runs(spark, data_dir))


DECODE_PREDICTIONS_SQL = f"""
SELECT s.score_id, s.run_id,
       {_name_sql('s.label')} AS true_activity,
       {_name_sql('s.prediction')} AS predicted_activity,
       s.prediction = s.label AS correct
FROM holdout_scores s LEFT JOIN model_runs mr ON mr.run_id = s.run_id
"""


def run_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's saved label mapping: class index to activity name."""
    return holdout.run_label_map(_runs(spark, data_dir))


RUN_LABEL_MAP_SQL = """
SELECT run_id, (i - 1)::DOUBLE AS label, class_names[i] AS activity
FROM (SELECT run_id, class_names, unnest(range(1, len(class_names) + 1)) AS i FROM model_runs)
"""


def holdout_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: holdout rows truly of the class and rows predicted as it."""
    return holdout.class_mix(_scores(spark, data_dir), _runs(spark, data_dir))


HOLDOUT_CLASS_MIX_SQL = """
WITH g AS (SELECT a.run_id, r.class_names, unnest(range(len(r.class_names)))::DOUBLE AS c
           FROM (SELECT DISTINCT run_id FROM holdout_scores) a JOIN model_runs r ON r.run_id = a.run_id),
     tr AS (SELECT run_id, label AS c, count(*) AS n FROM holdout_scores WHERE label IS NOT NULL GROUP BY ALL),
     pr AS (SELECT run_id, prediction AS c, count(*) AS n FROM holdout_scores
            WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT g.run_id, g.c AS label, g.class_names[g.c::INT + 1] AS activity,
       coalesce(tr.n, 0)::BIGINT AS true_rows, coalesce(pr.n, 0)::BIGINT AS predicted_rows
FROM g
LEFT JOIN tr ON tr.run_id = g.run_id AND tr.c = g.c
LEFT JOIN pr ON pr.run_id = g.run_id AND pr.c = g.c
"""
