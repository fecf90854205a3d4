"""The binary moving/still model: train, save, reload, score and evaluate.

Usable windows (twelve features present, label 0 or 1) are split by key hash, so
the held-out part is the same on every cluster and rerun. The model is one
pipeline (assembler, then a 20-tree forest of depth 5) saved below the session's
checkpoint folder; scoring jobs load it from there, and train it first when it is
not there yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import metrics as M
from strideflow.operators import model as ML
from strideflow.operators import quality as Q
from strideflow.operators.split import TEST, TRAIN, with_keyed_part
from strideflow.sources.tables import NARROW_FEATURES, windows
from strideflow.workspace import checkpoint_root, dataset_tag, fresh_path, path_exists

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "train_activity_model",
    "evaluate_saved_activity_model",
    "score_windows_batch",
    "score_all_windows",
    "prediction_preview",
    "activity_confusion_counts",
    "holdout_roc_auc",
    "model_roundtrip_parity",
    "model_parameters_report",
]

LABEL = "activity"


def activity_model_name(data_dir: str) -> str:
    """The name under which a data folder's binary models are kept."""
    return f"activity-{dataset_tag(data_dir)}"


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with ``usable`` flag, key-hash ``bucket`` and ``part``."""
    w = windows(spark, data_dir).select("window_id", *NARROW_FEATURES, LABEL)
    return with_keyed_part(w.withColumn("usable", Q.usable_window()), "window_id")


def split_windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable (train, test) windows."""
    lw = labelled_windows(spark, data_dir).where("usable")
    return lw.where(F.col("part") == TRAIN), lw.where(F.col("part") == TEST)


def fit_activity_model(train: DataFrame, settings: ML.ForestSettings = ML.BINARY_FOREST) -> PipelineModel:
    return ML.fit(ML.forest_pipeline(NARROW_FEATURES, LABEL, settings), train, [LABEL, NARROW_FEATURES[0]])


def saved_activity_model(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The binary model at ``path``, or the current one of a data folder, trained first if there is none."""
    return ML.saved_model(spark, activity_model_name(data_dir), path,
                          lambda: fit_activity_model(split_windows(spark, data_dir)[0]))


def auc(model: PipelineModel, rows: DataFrame) -> float | None:
    """ROC AUC of the summed class-1 vote; None unless both labels occur.

    Votes are written once to the checkpoint folder, as the area passes over them several times.
    """
    checkpoint_root(rows.sparkSession)
    scored = ML.score(model, rows).select(F.get("raw", F.lit(1)).alias("vote"), LABEL).checkpoint()
    return M.roc_auc(scored, "vote", LABEL).first()["auc"]


def _scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = ML.score(model, df)
    return scored.withColumns({
        "raw_0": F.col("raw")[0], "raw_1": F.col("raw")[1],
        "probability_1": F.col("prob")[1]})


def train_activity_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Train on the usable train part, save, reload, and report the saved model's held-out
    ROC AUC with the row counts and model shape. Unusable rows are counted, not fatal.

    ``overwrite`` replaces a model already at ``model_path``; without it an existing
    model makes the job fail before anything is written. Without a path the model is saved
    to a new one and becomes the data folder's current model.
    """
    if model_path and path_exists(spark, model_path) and not overwrite:
        raise FileExistsError(f"a model already exists at {model_path}; pass overwrite=True to replace it")
    fitted = fit_activity_model(split_windows(spark, data_dir)[0])
    saved = ML.load_model(ML.save_model(spark, fitted, model_path, overwrite=overwrite) if model_path
                          else ML.save_current(spark, activity_model_name(data_dir), fitted))
    lw = labelled_windows(spark, data_dir)
    counts = lw.agg(F.count_if(F.col("usable") & (F.col("part") == TRAIN)).alias("train_rows"),
                    F.count_if(F.col("usable") & (F.col("part") == TEST)).alias("test_rows"),
                    F.count_if(~F.col("usable")).alias("rejected_rows"))
    _, test = split_windows(spark, data_dir)
    auc = M.roc_auc(_scores(saved, test), "raw_1", LABEL).select("auc")
    rf = ML.forest_stage(saved)
    return counts.select(
        "train_rows", "test_rows", "rejected_rows",
        F.lit(rf.numFeatures).cast("int").alias("num_features"),
        F.lit(rf.numClasses).cast("int").alias("num_classes"),
        F.lit(rf.getNumTrees).cast("int").alias("num_trees"), auc.scalar().alias("auc"))


def evaluate_saved_activity_model(spark: SparkSession, data_dir: str,
                                  model_path: str | None = None) -> DataFrame:
    """Reload the saved model and re-measure its held-out ROC AUC."""
    model = saved_activity_model(spark, data_dir, model_path)
    _, test = split_windows(spark, data_dir)
    return M.roc_auc(_scores(model, test), "raw_1", LABEL).select(
        F.col("rows").alias("test_rows"), "auc")


_SCORE_COLUMNS = ["window_id", LABEL, "raw_0", "raw_1", "probability_1", "prediction"]


def score_windows_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out windows with votes per class, class-1 probability and predicted class."""
    model = saved_activity_model(spark, data_dir, model_path)
    _, test = split_windows(spark, data_dir)
    return _scores(model, test).select(*_SCORE_COLUMNS)


def score_all_windows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every usable window, train and test parts alike, scored by the saved model."""
    model = saved_activity_model(spark, data_dir, model_path)
    usable = labelled_windows(spark, data_dir).where("usable")
    return _scores(model, usable).select("window_id", "part", *_SCORE_COLUMNS[1:])


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 3,
                       model_path: str | None = None) -> DataFrame:
    """The first ``n`` held-out predictions by window id.

    The top-n is taken before scoring, so only n rows reach the model.
    """
    model = saved_activity_model(spark, data_dir, model_path)
    _, test = split_windows(spark, data_dir)
    first = test.orderBy("window_id").limit(n)
    return _scores(model, first).select(*_SCORE_COLUMNS)


def activity_confusion_counts(spark: SparkSession, data_dir: str,
                              model_path: str | None = None) -> DataFrame:
    """Held-out windows counted by true and predicted activity."""
    scored = score_windows_batch(spark, data_dir, model_path)
    return M.confusion_counts(scored, LABEL, count_name="windows")


def holdout_roc_auc(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    num_bins: int = 1000) -> DataFrame:
    """Held-out ROC AUC of the saved model, exactly and by the binned approximation.

    Votes are written once to the checkpoint folder, as both areas pass over them several times.
    """
    checkpoint_root(spark)
    scored = score_windows_batch(spark, data_dir, model_path).select("raw_1", LABEL).checkpoint()
    binned = M.roc_auc_binned(scored, "raw_1", LABEL, num_bins).select("auc")
    return M.roc_auc(scored, "raw_1", LABEL).select(
        F.col("rows").alias("test_rows"), "positives", "auc",
        binned.scalar().alias("auc_binned"))


def model_roundtrip_parity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, save to a fresh path, reload, and compare both models on held-out windows."""
    train, test = split_windows(spark, data_dir)
    fitted = fit_activity_model(train)
    path = model_path or fresh_path(spark, "models", "activity-roundtrip")
    ML.save_model(spark, fitted, path)
    reloaded = ML.load_model(path)
    a = _scores(fitted, test).select("window_id", F.col("prediction").alias("p_a"),
                                     F.col("probability_1").alias("q_a"))
    b = _scores(reloaded, test).select("window_id", F.col("prediction").alias("p_b"),
                                       F.col("probability_1").alias("q_b"))
    both = a.join(b, "window_id", "full_outer")
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("p_a").eqNullSafe(F.col("p_b"))).alias("mismatched_predictions"),
        F.coalesce(F.max(F.abs(F.col("q_a") - F.col("q_b"))), F.lit(0.0)).alias("max_probability_diff"))


def model_parameters_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's stages and settings, one row per (stage, parameter)."""
    model = saved_activity_model(spark, data_dir, model_path)
    return spark.createDataFrame(
        ML.forest_params(model), "stage_index int, stage_kind string, param string, value string")
