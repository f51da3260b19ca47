"""Activity classifiers on Spark ML: multilayer perceptron and random forest.

A trained model is one ``PipelineModel``: a ``VectorAssembler`` over the 561
named feature columns, the classifier, and an ``IndexToString`` that holds the
label mapping, so a saved model decodes its own predictions. Training and
scoring take wide frames (named feature columns); the assembler builds the
vector inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import feature_names
from kinetiq.operators import perceptrons
from kinetiq.operators.labels import decoder
from kinetiq.session import ensure_checkpoint_dir

VECTOR_COL = "features_vector"
DECODED_COL = "predicted_activity"

# Settings of the project's perceptron and baseline forest.
MLP_HIDDEN = (50, 40)
MLP_BLOCK_SIZE = 128
MLP_SEED = 1234
MLP_MAX_ITER = 1000
FOREST_TREES = 20
FOREST_DEPTH = 3
FOREST_IMPURITY = "gini"
FOREST_SUBSET = "sqrt"
FOREST_SEED = 5043

#: Fewer training rows than this in a task take less time than the task itself.
ROWS_PER_TASK = 2000

MLP = "mlp"
FOREST = "forest"


def assembler(names: Sequence[str] | None = None) -> VectorAssembler:
    """Packs the named feature columns into one vector column, in order."""
    cols = list(feature_names() if names is None else names)
    return VectorAssembler(inputCols=cols, outputCol=VECTOR_COL, handleInvalid="error")


def mlp_classifier(
    num_features: int,
    num_classes: int,
    hidden: Sequence[int] = MLP_HIDDEN,
    block_size: int = MLP_BLOCK_SIZE,
    seed: int = MLP_SEED,
    max_iter: int = MLP_MAX_ITER,
) -> MultilayerPerceptronClassifier:
    """Sigmoid hidden layers and a softmax output; layer widths follow the data."""
    return MultilayerPerceptronClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        layers=[num_features, *hidden, num_classes],
        blockSize=block_size,
        seed=seed,
        maxIter=max_iter,
    )


def forest_classifier(
    num_trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    impurity: str = FOREST_IMPURITY,
    max_bins: int = 32,
    seed: int = FOREST_SEED,
    subset: str = FOREST_SUBSET,
) -> RandomForestClassifier:
    """Bootstrap-sampled trees with a square-root feature subset per node."""
    return RandomForestClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity=impurity,
        maxBins=max_bins,
        featureSubsetStrategy=subset,
        seed=seed,
    )


def features_per_node(num_features: int, subset: str = FOREST_SUBSET) -> int:
    """How many candidate features each split considers."""
    if subset in ("sqrt", "auto"):
        return int(math.ceil(math.sqrt(num_features)))
    if subset == "log2":
        return max(1, int(math.ceil(math.log2(num_features))))
    if subset == "onethird":
        return int(math.ceil(num_features / 3.0))
    if subset == "all":
        return num_features
    value = float(subset)
    return int(math.ceil(value * num_features)) if value <= 1.0 else int(value)


def assemble(frame: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Add the feature vector column."""
    return assembler(names).transform(frame)


class NoTrainingData(ValueError):
    """Raised when no usable labelled window is left to train on."""


def fit_assembled(classifier, assembled: DataFrame, labels: list[str], names: Sequence[str] | None = None) -> PipelineModel:
    """Fit ``classifier`` on an assembled frame; return assembler + model + label decoder."""
    if not labels:
        raise NoTrainingData("no usable labelled windows (key present, 561 finite features) to train on")
    model = classifier.fit(assembled)
    return PipelineModel(stages=[assembler(names), model, decoder(labels, "prediction", DECODED_COL)])


def training_input(train: DataFrame, names: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """``label``, the feature vector and ``extra`` columns, checkpointed.

    Iterative fits run one distributed job per step; checkpointing to the
    cluster's checkpoint folder first means every task reads the stored rows
    instead of carrying (and replaying) the whole validation lineage. Larger
    inputs are dealt evenly, one partition per core at most: a step then takes
    one round of tasks, and the partial results that it sends to the driver
    grow with the cluster, not with the data.
    """
    cols = list(feature_names() if names is None else names)
    ensure_checkpoint_dir(train.sparkSession)
    assembled = assemble(train.select("label", *extra, *cols), cols).select("label", *extra, VECTOR_COL)
    stored = assembled.checkpoint(eager=True)
    cores = train.sparkSession.sparkContext.defaultParallelism
    wanted, found = max(1, min(cores, stored.count() // ROWS_PER_TASK)), stored.rdd.getNumPartitions()
    return stored if wanted <= found <= cores else stored.repartition(wanted).checkpoint(eager=True)


def fit_mlp(train: DataFrame, labels: list[str], names: Sequence[str] | None = None, **settings) -> PipelineModel:
    """Fit the perceptron on wide training rows with ``label``."""
    cols = list(feature_names() if names is None else names)
    if not labels:
        raise NoTrainingData("no usable labelled windows (key present, 561 finite features) to train on")
    clf = mlp_classifier(len(cols), len(labels), **settings)
    model = perceptrons.fit(clf, training_input(train, cols))[0]
    return PipelineModel(stages=[assembler(cols), model, decoder(labels, "prediction", DECODED_COL)])


def fit_forest(train: DataFrame, labels: list[str], names: Sequence[str] | None = None, **settings) -> PipelineModel:
    """Fit a random forest on wide training rows with ``label``."""
    cols = list(feature_names() if names is None else names)
    return fit_assembled(forest_classifier(**settings), training_input(train, cols), labels, cols)


def classifier_of(model: PipelineModel):
    """The fitted classifier stage of a saved activity model."""
    for stage in model.stages:
        if isinstance(stage, (MultilayerPerceptronClassificationModel, RandomForestClassificationModel)):
            return stage
    raise TypeError("not an activity model: no classifier stage")


def labels_of(model: PipelineModel) -> list[str]:
    """The label mapping saved with the model (position i names class i)."""
    return list(model.stages[-1].getLabels())


def kind_of(model: PipelineModel) -> str:
    clf = classifier_of(model)
    return MLP if isinstance(clf, MultilayerPerceptronClassificationModel) else FOREST


def require_kind(model: PipelineModel, kind: str) -> PipelineModel:
    """Raise unless the model's classifier is of ``kind`` ('mlp' or 'forest')."""
    found = kind_of(model)
    if found != kind:
        raise TypeError(f"expected a {kind} model, found a {found} model")
    return model


def score(model: PipelineModel, frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prediction``, ``probability`` (array) and ``activity``."""
    scored = model.transform(frame)
    return scored.select(
        *keep,
        F.col("prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        F.col(DECODED_COL).alias("activity"),
    )


def score_with_raw(model: PipelineModel, frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like :func:`score`, plus ``raw_scores`` (the classifier's raw output as an array)."""
    scored = model.transform(frame)
    return scored.select(
        *keep,
        F.col("prediction"),
        vector_to_array(F.col("rawPrediction")).alias("raw_scores"),
        vector_to_array(F.col("probability")).alias("probability"),
        F.col(DECODED_COL).alias("activity"),
    )


def save(model: PipelineModel, path: str, overwrite: bool = True) -> str:
    """Persist the model (classifier and label mapping together)."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load(path: str, kind: str | None = None) -> PipelineModel:
    """Load a saved activity model; with ``kind`` set, refuse any other classifier."""
    model = PipelineModel.load(path)
    classifier_of(model)
    if kind is not None:
        require_kind(model, kind)
    return model


@dataclass
class MlpDescription:
    classes: int
    layers: list[int]
    weights: int
    iterations: int


def describe_mlp(model: PipelineModel) -> MlpDescription:
    """Classes, layer widths, trainable values and iterations run of a fitted perceptron."""
    clf = classifier_of(model)
    layers = [int(x) for x in clf.getLayers()]
    iterations = getattr(clf, "steps", None)
    if iterations is None and clf.hasSummary:
        summary = clf.summary() if callable(clf.summary) else clf.summary
        iterations = int(summary.totalIterations)
    return MlpDescription(layers[-1], layers, int(clf.weights.size), iterations)


@dataclass
class ForestDescription:
    num_trees: int
    classes: int
    features_per_node: int
    max_depth: int
    total_nodes: int


def describe_forest(model: PipelineModel) -> ForestDescription:
    """Trees, classes, candidate features per node, deepest leaf and node count of a forest."""
    clf = classifier_of(model)
    depth = max(int(t.depth) for t in clf.trees)
    per_node = features_per_node(int(clf.numFeatures), clf.getFeatureSubsetStrategy())
    return ForestDescription(int(clf.getNumTrees), int(clf.numClasses), per_node, depth, int(clf.totalNumNodes))


def stored_nodes(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The node table that Spark ML stores with a saved forest: ``tree_id`` and the fields of each node."""
    clf = classifier_of(model)
    index = next(i for i, s in enumerate(model.stages) if s is clf)
    data = spark.read.parquet(f"{model_path}/stages/{index}_{clf.uid}/data")
    return data.select(F.col("treeID").alias("tree_id"), "nodeData.*")


def forest_nodes(spark: SparkSession, model_path: str, model: PipelineModel, names: Sequence[str] | None = None) -> DataFrame:
    """Every node of a saved forest: tree, node id, depth, leaf flag, split feature and threshold, leaf class.

    Reads the node table Spark ML stores with the model and derives depths by
    walking down one level per step (as many steps as the forest's maximum depth).
    """
    cols = list(feature_names() if names is None else names)
    clf = classifier_of(model)
    nodes = stored_nodes(spark, model_path, model)
    edges = nodes.where(F.col("leftChild") >= 0).select(
        "tree_id", F.col("id").alias("parent"), F.explode(F.array("leftChild", "rightChild")).alias("child")
    )
    level = nodes.where(F.col("id") == 0).select("tree_id", "id", F.lit(0).alias("depth"))
    depths = level
    for d in range(1, int(clf.getMaxDepth()) + 1):
        level = (
            level.select("tree_id", F.col("id").alias("parent"))
            .join(edges, ["tree_id", "parent"])
            .select("tree_id", F.col("child").alias("id"), F.lit(d).alias("depth"))
        )
        depths = depths.unionByName(level)
    is_leaf = F.col("leftChild") < 0
    name_at = F.element_at(F.array(*[F.lit(n) for n in cols]), F.col("split.featureIndex") + 1)
    return nodes.join(depths, ["tree_id", "id"]).select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.col("depth").cast("int").alias("depth"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, name_at).alias("feature"),
        F.when(~is_leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(is_leaf, F.col("prediction")).alias("prediction"),
    )
