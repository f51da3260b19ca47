"""Training, tuning, saving and scoring the activity classifiers.

Models are kept in a model store under the shared job folder, keyed by a
signature of the labelled table (path, size, modification time), so a job
that needs "the model the training job saved" finds it, and retrains only when
it is missing. Every save makes a new version of its slot, so a job lost while
saving never leads to a broken load.
Slots:

- ``mlp``: the perceptron fitted on the training side of the holdout split;
- ``forest-baseline``: the baseline forest (20 trees, depth 3, gini);
- ``forest-search``: the cross-validated accuracies of the forest grid;
- ``forest-tuned``: the grid winner refitted on all training rows.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kinetiq.functions.feature_names import feature_names
from kinetiq.functions.windows import SCORE_KEY, TRAIN_KEY
from kinetiq.operators import labels as lab
from kinetiq.operators import models as M
from kinetiq.operators import split, tuning
from kinetiq.operators.metrics import confusion_wide, error_measures, holdout_quality
from kinetiq.operators.ranking import rank_auc
from kinetiq.operators.windows import clean, expand_features, usable
from kinetiq.plans.window_reports import prepared_split, split_windows
from kinetiq.session import fresh_dir, stable_dir
from kinetiq.sources import delimited, landing
from kinetiq.sources.storage import path_signature
from kinetiq.sources.tables import LANDING_LINES, SCORE_WINDOWS, TRAIN_WINDOWS, read_table, table_path
from kinetiq.sources.versions import current_version, write_version
from kinetiq.functions import numbers as N

MLP_SLOT = "mlp"
FOREST_BASELINE_SLOT = "forest-baseline"
FOREST_SEARCH_SLOT = "forest-search"
FOREST_TUNED_SLOT = "forest-tuned"
SEARCH_FOLDS = split.NUM_FOLDS

# ---------------------------------------------------------------- model store


# Bumped whenever the layout of stored models or search results changes.
STORE_VERSION = "v3"


def store_path(spark: SparkSession, data_dir: str, slot: str) -> str:
    """Where ``slot`` is kept for the labelled table under ``data_dir``."""
    signature = path_signature(spark, table_path(data_dir, TRAIN_WINDOWS))
    return stable_dir(spark, "models", f"{STORE_VERSION}/{signature}/{slot}")


def save_model(model: PipelineModel, path: str) -> str:
    """Make ``model``, with its label mapping, the current one at ``path``; returns the folder that holds it."""
    return write_version(SparkSession.active(), path, lambda folder: M.save(model, folder, overwrite=False))


def load_model(spark: SparkSession, path: str, kind: str) -> PipelineModel:
    """The current model at ``path``; fails if there is none or it is not of ``kind`` ('mlp' or 'forest')."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return M.load(folder, kind)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return prepared_split(spark, data_dir)


def _one_row(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    """A report row computed by the job, as a DataFrame."""
    return spark.createDataFrame([tuple(row.values())], schema)


def _train_side(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("side") == F.lit("train"))


def _holdout_side(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("side") == F.lit("holdout"))


def train_mlp_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, list[str]]:
    """Fit the perceptron on the training side, save it to the store, return it with the split."""
    frame, labels = _split(spark, data_dir)
    model = M.fit_mlp(_train_side(frame), labels)
    save_model(model, store_path(spark, data_dir, MLP_SLOT))
    return model, frame, labels


def saved_mlp(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored perceptron for this labelled table, training it first if there is none."""
    slot = store_path(spark, data_dir, MLP_SLOT)
    if current_version(spark, slot) is None:
        train_mlp_model(spark, data_dir)
    return load_model(spark, slot, M.MLP)


def train_baseline_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, list[str]]:
    """Fit the baseline forest on the training side and save it to the store."""
    frame, labels = _split(spark, data_dir)
    model = M.fit_forest(_train_side(frame), labels)
    save_model(model, store_path(spark, data_dir, FOREST_BASELINE_SLOT))
    return model, frame, labels


def saved_baseline_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    slot = store_path(spark, data_dir, FOREST_BASELINE_SLOT)
    if current_version(spark, slot) is None:
        train_baseline_forest(spark, data_dir)
    path = current_version(spark, slot)
    return M.load(path, M.FOREST), path


def _search_path(spark: SparkSession, data_dir: str, grid: list[tuning.ForestSetting], num_folds: int) -> str:
    """Each grid and number of folds has its own place, so no job picks a winner from another job's grid."""
    settings = hashlib.sha256(repr((grid, num_folds)).encode()).hexdigest()[:16]
    return store_path(spark, data_dir, f"{FOREST_SEARCH_SLOT}-{settings}")


def search_forest(frame: DataFrame, path: str, grid: list[tuning.ForestSetting] | None = None,
                  num_folds: int = SEARCH_FOLDS) -> DataFrame:
    """Cross-validate every grid setting on the training side of ``frame``; save the accuracies at ``path`` and return them."""
    spark = frame.sparkSession
    folded = split.assign_fold(_train_side(frame), num_folds=num_folds)
    assembled = M.training_input(folded, extra=["fold"])
    results = tuning.cross_validate(spark, assembled, grid or tuning.forest_grid(), num_folds, seed=M.FOREST_SEED)
    return spark.read.parquet(write_version(spark, path, results.coalesce(1).write.parquet))


def run_forest_search(spark: SparkSession, data_dir: str, frame: DataFrame | None = None,
                      grid: list[tuning.ForestSetting] | None = None, num_folds: int = SEARCH_FOLDS) -> DataFrame:
    """Search on the labelled table and keep the accuracies in the model store."""
    if frame is None:
        frame, _ = _split(spark, data_dir)
    grid = grid or tuning.forest_grid()
    return search_forest(frame, _search_path(spark, data_dir, grid, num_folds), grid, num_folds)


def saved_forest_search(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    found = current_version(spark, _search_path(spark, data_dir, tuning.forest_grid(), SEARCH_FOLDS))
    return spark.read.parquet(found) if found else run_forest_search(spark, data_dir, frame)


def refit_winner(frame: DataFrame, labels: list[str], search: DataFrame,
                 path: str) -> tuple[tuning.ForestSetting, PipelineModel]:
    """Refit the search winner on all training rows and save it at ``path``, with its label mapping."""
    best = tuning.winner(search)
    model = M.fit_forest(_train_side(frame), labels, seed=M.FOREST_SEED, **best.as_params())
    save_model(model, path)
    return best, model


def saved_tuned_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    slot = store_path(spark, data_dir, FOREST_TUNED_SLOT)
    if current_version(spark, slot) is None:
        frame, labels = _split(spark, data_dir)
        refit_winner(frame, labels, saved_forest_search(spark, data_dir, frame), slot)
    return load_model(spark, slot, M.FOREST)


def _valid_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_table(spark, data_dir, SCORE_WINDOWS), SCORE_KEY)


def _accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))


# ---------------------------------------------------------------- perceptron


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the perceptron on the training side; describe the network and its training accuracy."""
    model, frame, _ = train_mlp_model(spark, data_dir)
    d = M.describe_mlp(model)
    acc = _accuracy(model.transform(_train_side(frame).select("label", *feature_names()))).collect()[0][0]
    row = {"classes": d.classes, "layers": d.layers, "weights": d.weights, "iterations": d.iterations,
           "train_accuracy": acc}
    return _one_row(spark, row, "classes int, layers array<int>, weights bigint, iterations int, train_accuracy double")


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable scoring windows with the perceptron's class index and class probabilities."""
    model = saved_mlp(spark, data_dir)
    return M.score(model, _valid_scoring_rows(spark, data_dir), [SCORE_KEY]).select(
        SCORE_KEY, "prediction", "probability"
    )


def _score_twice(first: PipelineModel, second: PipelineModel, frame: DataFrame) -> DataFrame:
    """Score every row with two models in one pass (no join needed between the two results)."""
    assembled = M.assemble(frame.select(SCORE_KEY, *feature_names()))
    a = M.classifier_of(first).copy()
    a.setPredictionCol("prediction_before").setProbabilityCol("_prob_before").setRawPredictionCol("_raw_before")
    b = M.classifier_of(second).copy()
    b.setPredictionCol("prediction_after").setProbabilityCol("_prob_after").setRawPredictionCol("_raw_after")
    scored = b.transform(a.transform(assembled))
    decode = lab.decoder(M.labels_of(second), "prediction_after", "activity_after")
    return decode.transform(scored).select(
        SCORE_KEY,
        "prediction_before",
        "prediction_after",
        "activity_after",
        (vector_to_array("_prob_before") == vector_to_array("_prob_after")).alias("same_probability"),
    )


def _roundtrip(spark: SparkSession, data_dir: str, model: PipelineModel, kind: str) -> DataFrame:
    path = fresh_dir(spark, f"{kind}-roundtrip")
    M.save(model, path, overwrite=True)
    M.save(model, path, overwrite=True)
    loaded = M.load(path, kind)
    return _score_twice(model, loaded, _valid_scoring_rows(spark, data_dir))


def mlp_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted perceptron, load it back, and score every usable window with both."""
    return _roundtrip(spark, data_dir, saved_mlp(spark, data_dir), M.MLP)


def train_mlp(spark: SparkSession, windows: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Train the perceptron on labelled ``windows``, save it at ``model_path`` and report its holdout quality.

    ``windows`` has ``activity`` and the 561 features. Writes to the new folder
    ``report_path`` the row counts of the cleaning step, the class counts with
    their indexes, the holdout confusion matrix (rows predictions, columns true
    labels; also as counts per pair, which suit many classes) and the returned
    report row.
    """
    clean(windows, TRAIN_KEY).report.write.parquet(f"{report_path}/cleaning")
    frame, labels = split_windows(windows)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lab.label_index(frame.select(TRAIN_KEY)).write.parquet(f"{report_path}/class_counts")
        model = M.fit_mlp(_train_side(frame), labels)
        save_model(model, model_path)
        scored = model.transform(_holdout_side(frame).select("label", *feature_names())).select("label", "prediction")
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        scored.groupBy("prediction", "label").count().write.parquet(f"{report_path}/confusion_counts")
        confusion_wide(scored, len(labels)).write.parquet(f"{report_path}/confusion_matrix")
        sides = {r.side: r["count"] for r in frame.groupBy("side").count().collect()}
        n_train, n_holdout = int(sides.get("train", 0)), int(sides.get("holdout", 0))
        report = holdout_quality(scored).select(
            F.lit(n_train + n_holdout).cast("long").alias("n_valid"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.lit(n_holdout).cast("long").alias("n_holdout"),
            F.lit(len(labels)).cast("int").alias("classes"),
            "accuracy", "mse", "mae", "rmse", "r2", "explained_variance",
        )
        report.write.parquet(f"{report_path}/report")
        scored.unpersist()
    finally:
        frame.unpersist()
    return spark.read.parquet(f"{report_path}/report")


def train_mlp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the perceptron from the labelled table, save it in the model store, report holdout quality."""
    windows = read_table(spark, data_dir, TRAIN_WINDOWS)
    return train_mlp(spark, windows, store_path(spark, data_dir, MLP_SLOT), fresh_dir(spark, "train-mlp"))


def predict_mlp(spark: SparkSession, windows: DataFrame, model: PipelineModel, output_path: str,
                overwrite: bool = False) -> DataFrame:
    """Score usable windows with a saved perceptron and export them as ';' text with a header.

    Returns ``measure, prediction, activity`` read back from the export.
    """
    M.require_kind(model, M.MLP)
    valid = usable(windows, SCORE_KEY)
    scored = model.transform(valid.select(SCORE_KEY, *feature_names()))
    delimited.write_predictions(scored, output_path, SCORE_KEY, overwrite=overwrite)
    labels = M.labels_of(model)
    back = delimited.read_predictions(spark, output_path, SCORE_KEY)
    names = F.array(*[F.lit(x) for x in labels])
    return back.select(
        SCORE_KEY, "prediction", F.element_at(names, F.col("prediction").cast("int") + 1).alias("activity")
    )


def predict_mlp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score windows with the saved perceptron and export predictions as ';' CSV.

    The export goes to the input table's name plus '.predictions.csv' inside a
    new job folder (the input folder itself is treated as read-only).
    """
    model = saved_mlp(spark, data_dir)
    windows = read_table(spark, data_dir, SCORE_WINDOWS)
    out = fresh_dir(spark, "predict-mlp")
    clean(windows, SCORE_KEY).report.write.parquet(f"{out}/cleaning")
    target = delimited.predictions_path(f"{out}/{SCORE_WINDOWS}.parquet")
    return predict_mlp(spark, windows, model, target)


def evaluate_saved_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the saved perceptron on delivered labelled lines, counting unseen activities."""
    model = saved_mlp(spark, data_dir)
    labels = M.labels_of(model)
    lines = read_table(spark, data_dir, LANDING_LINES).where(F.col("file_name").startswith(N.LABELLED_PREFIX))
    rows = landing.parsed(landing.check_lines(landing.earliest_delivery(lines)), TRAIN_KEY)
    known = F.col(TRAIN_KEY).isin(*labels)
    flagged = rows.select(TRAIN_KEY, "features", known.alias("_known")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_known")).alias("unseen")).collect()[0]
        seen = expand_features(flagged.where("_known").drop("_known"))
        scored = model.transform(lab.index_labels(seen, labels)).select("label", "prediction")
        quality = scored.agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            *error_measures("prediction", "label"),
        ).collect()[0]
    finally:
        flagged.unpersist()
    row = {"rows": counts["rows"], "unseen": counts["unseen"], "scored": quality["n"], "accuracy": quality["accuracy"],
           "mse": quality["mse"], "mae": quality["mae"], "rmse": quality["rmse"], "r2": quality["r2"],
           "explained_variance": quality["explained_variance"]}
    return _one_row(
        spark, row,
        "rows bigint, unseen bigint, scored bigint, accuracy double, mse double, mae double, rmse double, "
        "r2 double, explained_variance double",
    )


# ---------------------------------------------------------------- forest


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline forest on the training side; describe the ensemble and its training accuracy."""
    model, frame, _ = train_baseline_forest(spark, data_dir)
    d = M.describe_forest(model)
    acc = _accuracy(model.transform(_train_side(frame).select("label", *feature_names()))).collect()[0][0]
    row = {"num_trees": d.num_trees, "classes": d.classes, "features_per_node": d.features_per_node,
           "max_depth": d.max_depth, "total_nodes": d.total_nodes, "train_accuracy": acc}
    return _one_row(
        spark, row,
        "num_trees int, classes int, features_per_node int, max_depth int, total_nodes bigint, train_accuracy double",
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable scoring windows with the baseline forest's class index and averaged tree probabilities."""
    model, _ = saved_baseline_forest(spark, data_dir)
    return M.score(model, _valid_scoring_rows(spark, data_dir), [SCORE_KEY]).select(
        SCORE_KEY, "prediction", "probability"
    )


def forest_tree_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the baseline forest, with split feature names and thresholds or leaf classes."""
    model, path = saved_baseline_forest(spark, data_dir)
    return M.forest_nodes(spark, path, model)


def forest_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline forest, load it back, and score every usable window with both."""
    model, _ = saved_baseline_forest(spark, data_dir)
    return _roundtrip(spark, data_dir, model, M.FOREST)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated accuracy (mean, min, max) of each of the 16 forest settings."""
    return run_forest_search(spark, data_dir)


def best_forest_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search winner refitted on all training rows (and saved), with its holdout accuracy."""
    frame, labels = _split(spark, data_dir)
    search = saved_forest_search(spark, data_dir, frame)
    best, model = refit_winner(frame, labels, search, store_path(spark, data_dir, FOREST_TUNED_SLOT))
    mean = search.where(
        (F.col("max_bins") == best.max_bins) & (F.col("max_depth") == best.max_depth)
        & (F.col("num_trees") == best.num_trees) & (F.col("impurity") == best.impurity)
    ).select("mean_accuracy").collect()[0][0]
    holdout = model.transform(_holdout_side(frame).select("label", *feature_names()))
    acc = holdout.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    row = {**best.as_params(), "mean_accuracy": mean, "holdout_accuracy": acc}
    return _one_row(
        spark, row,
        "max_bins int, max_depth int, num_trees int, impurity string, mean_accuracy double, holdout_accuracy double",
    )


def _forest_report(name: str, setting: tuning.ForestSetting, model: PipelineModel, holdout: DataFrame) -> DataFrame:
    scored = M.score_with_raw(model, holdout.select("label", *feature_names()), ["label"])
    quality = holdout_quality(scored)
    auc_input = scored.select(
        F.lit(name).alias("model"),
        F.try_element_at("raw_scores", F.lit(2)).alias("score"),
        (F.col("label") > F.lit(0.5)).alias("positive"),
    )
    auc = rank_auc(auc_input, ["model"], "score", "positive").select("model", F.col("auc").alias("roc_auc_legacy"))
    row = quality.select(
        F.lit(name).alias("model"),
        F.lit(setting.max_bins).cast("int").alias("max_bins"),
        F.lit(setting.max_depth).cast("int").alias("max_depth"),
        F.lit(setting.num_trees).cast("int").alias("num_trees"),
        F.lit(setting.impurity).alias("impurity"),
        "accuracy", "mse", "mae", "rmse", "r2", "explained_variance",
    )
    return row.join(auc, "model", "left")


def train_forest(spark: SparkSession, windows: DataFrame, model_path: str, baseline_path: str, search_path: str,
                 report_path: str) -> DataFrame:
    """Train the baseline forest on labelled ``windows``, tune it by cross-validated grid search and compare both.

    Saves the tuned and the baseline model and the accuracy of every grid
    setting at their paths. Writes to the new folder ``report_path`` the row
    counts of the cleaning step and the returned comparison on the holdout.
    """
    clean(windows, TRAIN_KEY).report.write.parquet(f"{report_path}/cleaning")
    frame, labels = split_windows(windows)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        baseline = M.fit_forest(_train_side(frame), labels)
        save_model(baseline, baseline_path)
        best, tuned = refit_winner(frame, labels, search_forest(frame, search_path), model_path)
        holdout = _holdout_side(frame)
        base_setting = tuning.ForestSetting(32, M.FOREST_DEPTH, M.FOREST_TREES, M.FOREST_IMPURITY)
        report = _forest_report("baseline", base_setting, baseline, holdout).unionByName(
            _forest_report("tuned", best, tuned, holdout)
        )
        report.write.parquet(f"{report_path}/comparison")
    finally:
        frame.unpersist()
    return spark.read.parquet(f"{report_path}/comparison")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and compare forests on the labelled table; the models and the search go to the model store."""
    return train_forest(
        spark,
        read_table(spark, data_dir, TRAIN_WINDOWS),
        store_path(spark, data_dir, FOREST_TUNED_SLOT),
        store_path(spark, data_dir, FOREST_BASELINE_SLOT),
        _search_path(spark, data_dir, tuning.forest_grid(), SEARCH_FOLDS),
        fresh_dir(spark, "train-forest"),
    )


def predict_forest_rows(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Usable windows with all their columns, the forest's class index and the class name."""
    M.require_kind(model, M.FOREST)
    return M.score(model, usable(windows, SCORE_KEY), [SCORE_KEY, *feature_names()])


def predict_forest(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Classify usable windows with a saved forest: key, class index and class name."""
    M.require_kind(model, M.FOREST)
    return M.score(model, usable(windows, SCORE_KEY), [SCORE_KEY]).select(SCORE_KEY, "prediction", "activity")


def predict_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the windows to score with the saved tuned forest.

    The counts of kept and dropped windows are written under a new job folder.
    """
    windows = read_table(spark, data_dir, SCORE_WINDOWS)
    clean(windows, SCORE_KEY).report.write.parquet(f"{fresh_dir(spark, 'predict-forest')}/cleaning")
    return predict_forest(windows, saved_tuned_forest(spark, data_dir))
