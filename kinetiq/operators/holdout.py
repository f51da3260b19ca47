"""Reports over scored holdout rows of many model runs.

``scores`` has ``run_id, label, prediction, raw_scores, probability`` (one row
per scored holdout window); ``runs`` has ``run_id, model, class_names, ...``
(one row per trained model). Every report aggregates the scores first and only
then meets the small per-run table, so the join carries per-run rows, not
per-window rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.functions.classes import class_indexes, class_name
from kinetiq.operators.metrics import confusion_wide, error_measures
from kinetiq.operators.ranking import rank_auc

def _scored() -> Column:
    return F.col("label").isNotNull() & F.col("prediction").isNotNull()


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows with both a true and a predicted class index."""
    return scores.where(_scored())


def _class_counts(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.size("class_names").alias("k"), "class_names")


def accuracy_by_run(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: rows, failed scorings, scored rows and the share predicted correctly."""
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("failed"),
        F.count_if(_scored()).alias("scored"),
        F.count_if(_scored() & (F.col("prediction") == F.col("label"))).alias("_correct"),
    )
    return per_run.join(runs.select("run_id", "model"), "run_id", "left").select(
        "run_id",
        "model",
        "rows",
        "failed",
        "scored",
        F.try_divide(F.col("_correct").cast("double"), F.col("scored").cast("double")).alias("accuracy"),
    )


def error_metrics_by_run(scores: DataFrame) -> DataFrame:
    """Per run with scored rows: n, mse, mae, rmse, r2, explained_variance on class indexes."""
    return scored_rows(scores).groupBy("run_id").agg(*error_measures("prediction", "label"))


def confusion_counts(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with scored rows: every (prediction, label) pair of its classes,
    zeros included, plus any other pair that occurs."""
    seen = scored_rows(scores).groupBy("run_id", "prediction", "label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    active = seen.select("run_id").distinct()
    grid = (
        active.join(_class_counts(runs), "run_id", "left")
        .select("run_id", F.explode(class_indexes(F.coalesce("k", F.lit(0)))).alias("p"), "k")
        .select(
            "run_id",
            F.col("p").cast("double").alias("prediction"),
            F.explode(class_indexes(F.col("k"))).alias("y"),
        )
        .select("run_id", "prediction", F.col("y").cast("double").alias("label"))
    )
    return grid.join(seen, ["run_id", "prediction", "label"], "full_outer").select(
        "run_id", "prediction", "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def busiest_run(scores: DataFrame) -> DataFrame:
    """The one run with the most scored rows, ties to the smallest run_id."""
    return (
        scored_rows(scores)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("run_id"))
        .limit(1)
        .select("run_id")
    )


def confusion_pivot(scores: DataFrame, run: DataFrame, classes: int = 6) -> DataFrame:
    """One run's matrix as printed: a row per predicted class 0..classes-1 and a
    column ``label_<i>`` per true class; empty cells are 0."""
    rows = scored_rows(scores).join(F.broadcast(run), "run_id", "left_semi")
    return confusion_wide(rows, classes)


def legacy_roc_auc(scores: DataFrame, exact: bool = True, buckets: int = 1000) -> DataFrame:
    """Binary ROC area per run: the second raw score ranks rows, positives have
    a true index above 0.5 (every class but 0)."""
    base = scores.where(F.col("label").isNotNull() & F.col("raw_scores").isNotNull()).select(
        "run_id",
        F.try_element_at("raw_scores", F.lit(2)).alias("score"),
        (F.col("label") > F.lit(0.5)).alias("positive"),
    )
    if exact:
        return rank_auc(base, ["run_id"], "score", "positive")
    return rank_auc(base, ["run_id"], "score", "positive", exact=False, buckets=buckets)


def one_vs_rest_roc_auc(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and class c: ROC area of probability c against membership of c."""
    base = scores.where(F.col("label").isNotNull() & F.col("probability").isNotNull()).join(
        _class_counts(runs), "run_id", "inner"
    )
    exploded = base.select(
        "run_id", "label", "probability", F.explode(class_indexes(F.col("k"))).alias("c")
    ).select(
        "run_id",
        F.col("c").cast("double").alias("class_index"),
        F.try_element_at("probability", F.col("c") + F.lit(1)).alias("score"),
        (F.col("label") == F.col("c").cast("double")).alias("positive"),
    )
    auc = rank_auc(exploded, ["run_id", "class_index"], "score", "positive")
    return auc.join(_class_counts(runs), "run_id", "left").select(
        "run_id",
        F.col("class_index").alias("label"),
        class_name(F.col("class_names"), F.col("class_index")).alias("activity"),
        "positives",
        "negatives",
        "auc",
    )


def _per_class_tallies(rows: DataFrame) -> DataFrame:
    """Per (run, class index): rows truly of it, rows predicted as it, and both."""
    tagged = rows.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("c"),
                    F.lit(1).alias("t"),
                    F.lit(0).alias("p"),
                    (F.col("label") == F.col("prediction")).cast("int").alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("c"),
                    F.lit(0).alias("t"),
                    F.lit(1).alias("p"),
                    F.lit(0).alias("tp"),
                ),
            )
        ).alias("e"),
    ).where(F.col("e.c").isNotNull())
    return tagged.groupBy("run_id", F.col("e.c").alias("label")).agg(
        F.sum("e.t").cast("long").alias("true_rows"),
        F.sum("e.p").cast("long").alias("predicted_rows"),
        F.coalesce(F.sum("e.tp"), F.lit(0)).cast("long").alias("true_positives"),
    )


def _class_grid(active: DataFrame, runs: DataFrame) -> DataFrame:
    return active.join(_class_counts(runs), "run_id", "inner").select(
        "run_id",
        "class_names",
        F.explode(class_indexes(F.col("k"))).alias("c"),
    ).select("run_id", "class_names", F.col("c").cast("double").alias("label"))


def precision_recall(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and class: support, predicted, true positives, precision, recall, F1."""
    tallies = _per_class_tallies(scored_rows(scores))
    grid = _class_grid(tallies.select("run_id").distinct(), runs)
    joined = grid.join(tallies, ["run_id", "label"], "left").select(
        "run_id",
        "label",
        class_name(F.col("class_names"), F.col("label")).alias("activity"),
        F.coalesce("true_rows", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted_rows", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("true_positives", F.lit(0)).cast("long").alias("true_positives"),
    )
    precision = F.try_divide(F.col("true_positives").cast("double"), F.col("predicted").cast("double"))
    recall = F.try_divide(F.col("true_positives").cast("double"), F.col("support").cast("double"))
    out = joined.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull(),
        F.when(
            (F.col("precision") + F.col("recall")) == F.lit(0.0), F.lit(0.0)
        ).otherwise(
            F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    )
    return out.withColumn("f1", f1)


def class_mix(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and class: rows truly of the class and rows predicted as it, all holdout rows."""
    tallies = _per_class_tallies(scores)
    grid = _class_grid(scores.select("run_id").distinct(), runs)
    return grid.join(tallies, ["run_id", "label"], "left").select(
        "run_id",
        "label",
        class_name(F.col("class_names"), F.col("label")).alias("activity"),
        F.coalesce("true_rows", F.lit(0)).cast("long").alias("true_rows"),
        F.coalesce("predicted_rows", F.lit(0)).cast("long").alias("predicted_rows"),
    )


def top_confusions(scores: DataFrame, runs: DataFrame, top: int = 3) -> DataFrame:
    """Per run: the ``top`` most frequent (true, predicted) mistakes, named."""
    mistakes = (
        scored_rows(scores)
        .where(F.col("prediction") != F.col("label"))
        .groupBy("run_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("run_id").orderBy(F.desc("rows"), F.asc("label"), F.asc("prediction"))
    ranked = mistakes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(runs.select("run_id", "class_names"), "run_id", "left").select(
        "run_id",
        F.col("rank").cast("int").alias("rank"),
        "label",
        "prediction",
        class_name(F.col("class_names"), F.col("label")).alias("true_activity"),
        class_name(F.col("class_names"), F.col("prediction")).alias("predicted_activity"),
        "rows",
    )


def compare_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Every run with its settings, holdout accuracy, RMSE and accuracy rank within its model kind."""
    per_run = scored_rows(scores).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
    )
    joined = runs.join(per_run, "run_id", "left").select(
        "run_id",
        "model",
        "trained_at",
        F.size("class_names").cast("int").alias("classes"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        "accuracy",
        "rmse",
    )
    by_kind = Window.partitionBy("model", F.col("accuracy").isNull()).orderBy(F.desc("accuracy"))
    return joined.withColumn(
        "rank_in_model",
        F.when(F.col("accuracy").isNotNull(), F.rank().over(by_kind)).cast("int"),
    )


def decode_predictions(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Each holdout row's true and predicted indexes as activity names of its run."""
    return scores.join(runs.select("run_id", "class_names"), "run_id", "left").select(
        "score_id",
        "run_id",
        class_name(F.col("class_names"), F.col("label")).alias("true_activity"),
        class_name(F.col("class_names"), F.col("prediction")).alias("predicted_activity"),
        (F.col("prediction") == F.col("label")).alias("correct"),
    )


def run_label_map(runs: DataFrame) -> DataFrame:
    """Each run's saved mapping: class index to activity name."""
    return runs.select("run_id", F.posexplode("class_names").alias("pos", "activity")).select(
        "run_id", F.col("pos").cast("double").alias("label"), "activity"
    )
