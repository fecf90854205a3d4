"""Feature assembly, random-forest pipelines, saving, loading and scoring."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.names import quoted
from strideflow.workspace import checkpoint_root, current_path, fresh_path, move, path_exists, record_current


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest parameters; the defaults are MLlib's."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset_strategy: str = "auto"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 100
    max_memory_mb: int = 256
    # Remember each row's node per tree instead of sending all trees to every task and walking down them in
    # each pass. The trees stay the same. What is remembered is checkpointed every so many passes.
    cache_node_ids: bool = True
    checkpoint_interval: int = 20


# Binary moving/still forest on the twelve narrow samples.
BINARY_FOREST = ForestSettings(num_trees=20, max_depth=5)
# Six-activity forest on the wide features.
MULTICLASS_FOREST = ForestSettings(num_trees=90, max_depth=13)
# Training sets of up to this many rows are not worth dealing out anew.
SMALL = 10_000
# On more rows, forests of more trees than this are grown in groups.
GROUP_TREES = 20
# What one part of a training set may take in memory while trees grow.
PART_BYTES = 512 << 20


def assembler(features: list[str], output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    """Pack columns, in list order, into one vector.

    ``handle_invalid``: 'error' fails on null or NaN (the strict policy), 'skip'
    drops such rows. Names with dots are quoted so they are not read as struct access.
    """
    return VectorAssembler(inputCols=[quoted(c) if "." in c else c for c in features],
                           outputCol=output, handleInvalid=handle_invalid)


def forest(label: str, settings: ForestSettings, features: str = "features") -> RandomForestClassifier:
    s = settings
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=s.num_trees, maxDepth=s.max_depth,
        maxBins=s.max_bins, impurity=s.impurity, featureSubsetStrategy=s.feature_subset_strategy,
        bootstrap=s.bootstrap, subsamplingRate=s.subsampling_rate,
        minInstancesPerNode=s.min_instances_per_node, minInfoGain=s.min_info_gain, seed=s.seed,
        maxMemoryInMB=s.max_memory_mb, cacheNodeIds=s.cache_node_ids,
        checkpointInterval=s.checkpoint_interval)


def forest_pipeline(features: list[str], label: str, settings: ForestSettings) -> Pipeline:
    """Assembler then forest: one savable model that takes the raw feature columns."""
    return Pipeline(stages=[assembler(features), forest(label, settings)])


def feature_pipeline(features: list[str]) -> Pipeline:
    """The feature step alone, shared by batch and stream before a separate forest."""
    return Pipeline(stages=[assembler(features)])


class NoTrainingRows(ValueError):
    """Raised when no usable row is left to fit a model on."""


def dealt_by_likeness(training: DataFrame, keys: list[str], parts: int | None = None) -> DataFrame:
    """A large training set in equal parts, one per core by default, with rows of like ``keys`` together.

    Growing a forest adds up statistics per part and exchanges them. Like rows count towards the
    same ones, so less is exchanged, and no core waits for a larger part. Unless ``parts`` is given,
    up to ``SMALL`` rows stay as they are.
    """
    if parts is None:
        if training.limit(SMALL + 1).count() <= SMALL:
            return training
        parts = training.sparkSession.sparkContext.defaultParallelism
    # the last key cuts rows that agree in all others
    return (training.withColumn("_place", F.monotonically_increasing_id())
            .repartitionByRange(parts, *[quoted(k) for k in keys], "_place").drop("_place"))


def fit(pipeline: Pipeline | RandomForestClassifier, training: DataFrame, alike: list[str]) -> PipelineModel | RandomForestClassificationModel:
    """Fit a forest, alone or after its feature steps; fails with ``NoTrainingRows`` when ``training`` is empty.

    ``alike`` names columns that tell which rows are like each other, the label first.
    """
    spark = training.sparkSession
    checkpoint_root(spark)
    *steps, estimator = pipeline.getStages() if isinstance(pipeline, Pipeline) else [pipeline]
    for step in steps:
        training = step.transform(training)
    needed = dict.fromkeys([estimator.getLabelCol(), estimator.getFeaturesCol(), *alike])
    # the table is read and its vectors are made once, not in every pass over the rows
    made = training.select(*[quoted(c) for c in needed]).persist()
    try:
        rows = made.count()
        if not rows:
            raise NoTrainingRows("no usable training rows: every row has a missing or NaN feature or no label")
        grown = estimator.fit(made) if rows <= SMALL else _grown_from_many(estimator, made, rows, alike)
    finally:
        made.unpersist()
    return PipelineModel(stages=[*steps, grown]) if isinstance(pipeline, Pipeline) else grown


def _grown_from_many(estimator: RandomForestClassifier, made: DataFrame, rows: int, alike: list[str]) -> RandomForestClassificationModel:
    """Deal out a large training set and grow the forest on it, in groups if it has many trees."""
    groups = -(-estimator.getNumTrees() // GROUP_TREES)
    size = rows * (4 * _width(made, estimator.getFeaturesCol()) + 12 * estimator.getNumTrees() // groups + 100)
    cores = made.sparkSession.sparkContext.defaultParallelism
    parts = max(2, cores // groups, -(-size // PART_BYTES))
    if groups > 1:
        groups = min(estimator.getNumTrees(), max(groups, cores // parts))  # no core stays idle
    dealt = dealt_by_likeness(made, alike, parts).persist()
    try:
        return estimator.fit(dealt) if groups == 1 else grown_in_groups(estimator, dealt, groups, cores // parts + 1)
    finally:
        dealt.unpersist()


def _width(rows: DataFrame, vector: str) -> int:
    return rows.select(F.size(vector_to_array(vector))).first()[0]


def grown_in_groups(estimator: RandomForestClassifier, training: DataFrame, groups: int, at_once: int) -> RandomForestClassificationModel:
    """One forest whose trees are grown in equal ``groups``, up to ``at_once`` of them at the same time.

    Each pass over the rows costs time for every tree of its forest, also for those it does not
    grow, and large forests take many passes. Groups that run side by side also keep all cores busy with few
    parts, so that fewer copies of each node's statistics are filled, exchanged and merged.
    """
    spark, trees = training.sparkSession, estimator.getNumTrees()

    def grow(group: int) -> RandomForestClassificationModel:
        own = trees // groups + (group < trees % groups)
        # seeds far apart, as each part of the rows adds its number to the seed
        return estimator.copy({estimator.numTrees: own, estimator.seed: estimator.getSeed() + 1_000_003 * group}).fit(training)

    with ThreadPool(min(groups, at_once)) as pool:
        grown = pool.map(inheritable_thread_target(spark)(grow), range(groups))
    made = [tree for forest in grown for tree in forest._java_obj.trees()]
    kinds = spark.sparkContext._jvm.org.apache.spark.ml.classification
    together = spark.sparkContext._gateway.new_array(kinds.DecisionTreeClassificationModel, trees)
    for i, tree in enumerate(made):
        together[i] = tree
    return estimator._copyValues(RandomForestClassificationModel(kinds.RandomForestClassificationModel(
        estimator.uid, together, grown[0].numFeatures, grown[0].numClasses)))


def save_model(spark: SparkSession, model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write a fitted pipeline; refuse to replace an existing one unless asked.

    A new model appears under its path only when it is complete.
    """
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"a model already exists at {path}; pass overwrite=True to replace it")
    if overwrite:
        model.write().overwrite().save(path)
        return path
    unfinished = f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex[:12]}"
    model.write().save(unfinished)
    if not move(spark, unfinished, path):
        raise FileExistsError(f"a model was saved at {path} meanwhile; this one is at {unfinished}")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_model(spark: SparkSession, name: str, path: str | None, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model at ``path``, which must exist, or else the current one of its name.

    Without a path and a current model, one is trained, saved and made current.
    """
    if path:
        if not path_exists(spark, f"{path}/metadata"):
            raise FileNotFoundError(f"there is no saved model at {path}")
        return load_model(path)
    current = current_path(spark, name)
    return load_model(current or save_current(spark, name, train()))


def save_current(spark: SparkSession, name: str, model: PipelineModel) -> str:
    """Save to a new path and make that the current model of its name."""
    path = save_model(spark, model, fresh_path(spark, "models", name))
    record_current(spark, name, path)
    return path


def forest_stage(model: PipelineModel) -> RandomForestClassificationModel:
    for stage in model.stages:
        if isinstance(stage, RandomForestClassificationModel):
            return stage
    raise ValueError("the pipeline has no random-forest stage")


def feature_names(model: PipelineModel) -> list[str]:
    """The feature columns a pipeline was fitted on, in the order of its vector."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c.strip("`") for c in stage.getInputCols()]
    raise ValueError("the pipeline has no assembler stage")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append rawPrediction, probability and prediction; votes and probabilities
    also as arrays (``raw`` and ``prob``) for output and comparison."""
    scored = model.transform(df)
    return scored.withColumns({"raw": vector_to_array("rawPrediction"),
                               "prob": vector_to_array("probability")})


def forest_params(model: PipelineModel) -> list[tuple[int, str, str, str]]:
    """(stage_index, stage_kind, param, value) for the assembler and forest stages."""
    rows: list[tuple[int, str, str, str]] = []

    def text(v) -> str:
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    for i, stage in enumerate(model.stages):
        if isinstance(stage, VectorAssembler):
            cols = [c.strip("`") for c in stage.getInputCols()]
            rows += [(i, "assembler", "inputCols", ",".join(cols)),
                     (i, "assembler", "outputCol", stage.getOutputCol())]
        elif isinstance(stage, RandomForestClassificationModel):
            for p in ["numTrees", "maxDepth", "maxBins", "impurity", "featureSubsetStrategy",
                      "bootstrap", "subsamplingRate", "minInstancesPerNode", "minInfoGain",
                      "seed", "labelCol", "featuresCol"]:
                rows.append((i, "forest", p, text(stage.getOrDefault(p))))
            rows += [(i, "forest", "numFeatures", text(stage.numFeatures)),
                     (i, "forest", "numClasses", text(stage.numClasses))]
    return rows
