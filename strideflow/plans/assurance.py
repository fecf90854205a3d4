"""Jobs that tell how far a model can be trusted: error bars, explanations, calibration, smaller models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import metrics as M
from strideflow.operators import model as ML
from strideflow.operators import quality as Q
from strideflow.operators.bootstrap import RESAMPLES, resampled_auc
from strideflow.operators.explain import explained
from strideflow.plans import activity as A
from strideflow.plans import har as H
from strideflow.sources.tables import har_test, har_train
from strideflow.workspace import checkpoint_root, current_path, fresh_path, refuse_existing

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "calibrate_activity_model",
    "confirm_model_gain",
    "explain_activity_predictions",
    "slim_har_model",
]

# Feature counts that slimming tries; a smaller one is good enough if it loses at most this much accuracy.
FEATURE_COUNTS = [16, 64, 256]
ACCURACY_LOSS = 0.02


def confirm_model_gain(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       candidate_path: str | None = None, resamples: int = RESAMPLES) -> DataFrame:
    """Whether a candidate really beats the current binary model on the held-out windows, with error bars.

    One row each for the AUC of both models and for the ``gain``, with the limits between which
    95% of resampled test parts put it. A gain whose ``lower`` is above 0 is no accident. Without
    ``candidate_path``, the candidate is a forest of 90 trees of depth 13 on the same windows.
    """
    checkpoint_root(spark)
    train, test = A.split_windows(spark, data_dir)
    models = {"current": A.saved_activity_model(spark, data_dir, model_path),
              "candidate": ML.load_model(candidate_path) if candidate_path
              else A.fit_activity_model(train, replace(ML.BINARY_FOREST, num_trees=90, max_depth=13))}
    values, drawn = {}, None
    for name, model in models.items():
        scored = ML.score(model, test).select("window_id", A.LABEL, F.get("raw", F.lit(1)).alias("vote")).checkpoint()
        values[name] = M.roc_auc(scored, "vote", A.LABEL).first()["auc"]
        found = resampled_auc(scored, "window_id", "vote", A.LABEL, resamples).withColumnRenamed("auc", name)
        drawn = found if drawn is None else drawn.join(found, "resample")
    known = None not in values.values()
    values["gain"] = values["candidate"] - values["current"] if known else None
    limits = drawn.withColumn("gain", F.col("candidate") - F.col("current")).agg(
        *[F.percentile(name, F.array(F.lit(0.025), F.lit(0.975))).alias(name) for name in values]).first()
    rows, out = test.count(), []
    for name, value in values.items():
        low, high = limits[name] if known else (None, None)
        out.append((name, rows, value, *((min(low, value), max(high, value)) if known else (None, None))))
    return spark.createDataFrame(out, "measure string, test_rows long, value double, lower double, upper double")


def explain_activity_predictions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each of a window's samples pushed the saved binary model towards moving (or, below 0, still).

    ``base`` and the twelve credits add up to ``probability_1``.
    """
    if not model_path:
        A.saved_activity_model(spark, data_dir)  # makes one current if there is none
        model_path = current_path(spark, A.activity_model_name(data_dir))
    usable = A.labelled_windows(spark, data_dir).where("usable")
    model, rows = explained(spark, model_path, usable)
    credits = [F.get("credits", F.lit(i)).alias(f"credit_{name}") for i, name in enumerate(ML.feature_names(model))]
    return rows.select("window_id", "base", *credits, F.get("prob", F.lit(1)).alias("probability_1"))


def calibrate_activity_model(spark: SparkSession, data_dir: str, save_path: str | None = None) -> DataFrame:
    """The binary model with probabilities that mean what they say, saved as one model, and its held-out windows.

    The forest learns from buckets 0 to 69 of the windows. On buckets 70 to 84, the rising step
    function of its probability that fits the labels best is found (isotonic regression) and added
    to the pipeline. Returns the windows of buckets 85 to 99 with both probabilities.
    """
    refuse_existing(spark, save_path)
    rows = A.labelled_windows(spark, data_dir).where("usable")
    forest = A.fit_activity_model(rows.where("bucket < 70"))
    one = vector_to_array("probability")[1]
    # windows of one probability count as one, however many there are
    grouped = (forest.transform(rows.where("bucket BETWEEN 70 AND 84")).groupBy(one.alias("p")).agg(
        F.avg(A.LABEL).alias("share"), F.count(F.lit(1)).cast("double").alias("windows"))
        .select("share", "windows", array_to_vector(F.array(1 - F.col("p"), "p")).alias("probability")))
    model = forest
    if not grouped.isEmpty():
        isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="share", weightCol="windows",
                                      predictionCol="calibrated_1").fit(grouped)
        model = PipelineModel(stages=[*forest.stages, isotonic])
    path = ML.save_model(spark, model, save_path or fresh_path(spark, "models", "activity-calibrated"))
    scored = ML.load_model(path).transform(rows.where("bucket >= 85"))
    calibrated = F.col("calibrated_1") if "calibrated_1" in scored.columns else F.lit(None).cast("double")
    return scored.select("window_id", A.LABEL, one.alias("probability_1"), calibrated.alias("calibrated_1"))


def slim_har_model(spark: SparkSession, data_dir: str, save_path: str | None = None) -> DataFrame:
    """How few wide features keep the six-activity model's accuracy, and that smaller model.

    Features are ranked by how much a forest on all of them gains from each. Candidates are
    compared on people that none of them learned from; the smallest that is at most 2 points
    worse than the full model is fitted on all training rows and saved with its feature list.
    """
    refuse_existing(spark, save_path)
    checkpoint_root(spark)
    features = H.feature_columns(spark, data_dir)
    rows = har_train(spark, data_dir).where(Q.usable_sample(features)).select("subject", H.LABEL, *features).checkpoint()
    test = har_test(spark, data_dir).where(Q.usable_sample(features))

    def fitted(learn: DataFrame, counts: list[int]) -> dict[int, PipelineModel]:
        """A forest per number of features, ranked on the same rows."""
        def fit(names: list[str]) -> PipelineModel:
            return ML.fit(ML.forest_pipeline(names, H.LABEL, ML.MULTICLASS_FOREST), learn, [H.LABEL, "subject"])

        full = fit(features)
        gains = ML.forest_stage(full).featureImportances.toArray()
        ranked = sorted(range(len(features)), key=lambda i: (-gains[i], i))
        smaller = {k: fit([features[i] for i in sorted(ranked[:k])]) for k in counts if k < len(features)}
        return smaller | {len(features): full}

    held_out = F.coalesce(F.col("subject") % 5 == 0, F.lit(False))
    validation, learn = rows.where(held_out), rows.where(~held_out)
    size, found = validation.count(), {}
    if size and not learn.isEmpty():
        found = {k: M.accuracy(m.transform(validation), H.LABEL).first()["accuracy"] for k, m in fitted(learn, FEATURE_COUNTS).items()}
    whole = len(features)
    chosen = min((k for k, a in found.items() if a >= found[whole] - ACCURACY_LOSS), default=whole)
    path = ML.save_model(spark, fitted(rows, [chosen])[chosen], save_path or fresh_path(spark, "models", "har-slim"))
    test_accuracy = M.accuracy(ML.load_model(path).transform(test), H.LABEL).first()["accuracy"]
    return spark.createDataFrame(
        [(k, size, found.get(k), k == chosen, test_accuracy if k == chosen else None) for k in [*FEATURE_COUNTS, whole]],
        "num_features int, validation_rows long, validation_accuracy double, chosen boolean, test_accuracy double")
