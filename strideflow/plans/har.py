"""The six-activity model on the wide tables and the wide topic.

Features are the training table's columns other than its id and label columns,
in table order (561); their names are the manifest names in plain form, so wide
messages, whose fields carry the manifest names, decode straight into the same
columns and are scored by the same saved pipeline (assembler, then a 90-tree
forest of depth 13).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.json_decode import VALID
from strideflow.functions.names import plain_name, quoted
from strideflow.operators import metrics as M
from strideflow.operators import model as ML
from strideflow.operators import quality as Q
from strideflow.operators.decode import COORDINATES, decode_payload, one_per_record
from strideflow.plans.streams import parity
from strideflow.sources.manifest import (manifest_names, manifest_types, wide_feature_names,
                                         wide_message_schema)
from strideflow.sources.tables import feature_manifest, har_test, har_train, wide_feature_columns
from strideflow.sources.topic import har_topic_path, read_export, stream_export
from strideflow.streaming.runner import StreamRun, new_run, read_output
from strideflow.workspace import dataset_tag, fresh_path, path_exists

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "har_message_schema",
    "har_feature_columns",
    "har_split_summary",
    "assemble_har_features",
    "har_feature_profile",
    "har_activity_names",
    "har_subject_overlap",
    "har_duplicate_samples",
    "train_har_model",
    "score_har_test",
    "evaluate_saved_har_model",
    "har_confusion_counts",
    "har_decode_outcomes",
    "quarantine_har_messages",
    "decode_har_stream",
    "score_har_stream",
    "har_stream_batch_parity",
    "har_stream_live_accuracy",
]

LABEL = "activity"
TRAIN, TEST = "train", "test"


def feature_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The wide feature columns, from the training table's header."""
    return wide_feature_columns(har_train(spark, data_dir).columns)


def har_model_name(data_dir: str) -> str:
    """The name under which a data folder's six-activity models are kept."""
    return f"har-{dataset_tag(data_dir)}"


def _usable(df: DataFrame, features: list[str]) -> DataFrame:
    return df.where(Q.usable_sample(features))


def both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return (har_train(spark, data_dir).withColumn("part", F.lit(TRAIN))
            .unionByName(har_test(spark, data_dir).withColumn("part", F.lit(TEST))))


# -- tables ------------------------------------------------------------------------------

def har_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide message schema from the manifest: position, name, type."""
    return manifest_types(feature_manifest(spark, data_dir))


def har_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature list taken from the training table's header, 1-based positions."""
    cols = feature_columns(spark, data_dir)
    return spark.createDataFrame(list(enumerate(cols, start=1)), "position int, column_name string")


def har_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part: rows, usable rows, feature count, classes among usable rows, subjects."""
    features = feature_columns(spark, data_dir)
    usable = Q.usable_sample(features)
    both = both_tables(spark, data_dir).select("part", "subject", LABEL, usable.alias("usable"))
    return both.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("usable").alias("usable_rows"),
        F.lit(len(features)).cast("int").alias("num_features"),
        F.count_distinct(F.when(F.col("usable"), F.col(LABEL))).alias("classes"),
        F.count_distinct("subject").alias("subjects"))


def _manifest_ordered_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Table feature columns in manifest position order (their plain names must match)."""
    cols = feature_columns(spark, data_dir)
    by_plain = {c: c for c in cols}
    ordered = [by_plain.get(plain_name(n)) for n in wide_feature_names(manifest_names(spark, data_dir))]
    missing = [n for n, c in zip(wide_feature_names(manifest_names(spark, data_dir)), ordered) if c is None]
    if missing:
        raise ValueError(f"manifest features without a table column: {missing}")
    return ordered


def assemble_har_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of both tables with the 561 features in one array, manifest order."""
    ordered = _manifest_ordered_features(spark, data_dir)
    both = _usable(both_tables(spark, data_dir), ordered)
    packed = F.expr(f"array({', '.join(quoted(c) for c in ordered)})")
    return both.select("part", "sample_id", packed.alias("features"), LABEL)


def har_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the training table: present values, mean, stddev, min, max.

    The table is unpivoted to (position, value) pairs and grouped by position: the
    plan stays small for any number of features, and each task pre-aggregates its
    rows to one partial row per feature before the shuffle.
    """
    cols = feature_columns(spark, data_dir)
    pairs = ", ".join(f"named_struct('position', {i + 1}, 'column_name', '{c}', "
                      f"'v', nanvl({quoted(c)}, CAST(NULL AS DOUBLE)))" for i, c in enumerate(cols))
    long = har_train(spark, data_dir).select(F.expr(f"inline(array({pairs}))"))
    profile = long.groupBy("position").agg(
        F.count("v").alias("present"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    # an empty table still has its features
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")
    return names.join(profile, "position", "left").withColumn("present", F.coalesce("present", F.lit(0)))


def har_activity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (activity, name) with names trimmed and upper-cased."""
    both = both_tables(spark, data_dir).where(F.col("activity_name").isNotNull())
    name = F.upper(F.regexp_replace("activity_name", r"^\s+|\s+$", ""))
    return both.groupBy(LABEL, name.alias("activity_name")).agg(F.count(F.lit(1)).alias("rows"))


def har_subject_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: rows in the training and in the test table."""
    both = both_tables(spark, data_dir).select("subject", "part")
    return both.groupBy("subject").agg(
        F.count_if(F.col("part") == TRAIN).alias("train_rows"),
        F.count_if(F.col("part") == TEST).alias("test_rows"))


def har_duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples stored more than once under different ids, within or across the tables."""
    both = both_tables(spark, data_dir)
    groups = Q.repeated_groups(both, ["sample_id", "part"], extra={
        "in_train": F.count_if(F.col("part") == TRAIN), "in_test": F.count_if(F.col("part") == TEST)})
    return groups.select(F.col("first_id").alias("first_sample_id"), "copies", "in_train", "in_test")


# -- model -------------------------------------------------------------------------------

def fit_har_model(spark: SparkSession, data_dir: str,
                  settings: ML.ForestSettings = ML.MULTICLASS_FOREST) -> PipelineModel:
    features = feature_columns(spark, data_dir)
    train = _usable(har_train(spark, data_dir), features)
    return ML.fit(ML.forest_pipeline(features, LABEL, settings), train, [LABEL, features[0]])


def saved_har_model(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The six-activity model at ``path``, or the current one of a data folder, trained first if there is none."""
    return ML.saved_model(spark, har_model_name(data_dir), path, lambda: fit_har_model(spark, data_dir))


def _scored_test(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    test = _usable(har_test(spark, data_dir), feature_columns(spark, data_dir))
    return ML.score(model, test)


def train_har_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Train on usable training rows, save, reload, report accuracy on the test table.

    An existing model at ``model_path`` is replaced only with ``overwrite``. Without a path
    the model is saved to a new one and becomes the data folder's current model.
    """
    if model_path and path_exists(spark, model_path) and not overwrite:
        raise FileExistsError(f"a model already exists at {model_path}; pass overwrite=True to replace it")
    fitted = fit_har_model(spark, data_dir)
    saved = ML.load_model(ML.save_model(spark, fitted, model_path, overwrite=overwrite) if model_path
                          else ML.save_current(spark, har_model_name(data_dir), fitted))
    features = feature_columns(spark, data_dir)
    usable = Q.usable_sample(features)
    both = both_tables(spark, data_dir).select("part", usable.alias("usable"))
    counts = both.agg(F.count_if(F.col("usable") & (F.col("part") == TRAIN)).alias("train_rows"),
                      F.count_if(F.col("usable") & (F.col("part") == TEST)).alias("test_rows"),
                      F.count_if(~F.col("usable")).alias("rejected_rows"))
    acc = M.accuracy(_scored_test(spark, data_dir, saved), LABEL).select("accuracy")
    rf = ML.forest_stage(saved)
    return counts.select(
        "train_rows", "test_rows", "rejected_rows",
        F.lit(rf.numFeatures).cast("int").alias("num_features"),
        F.lit(rf.numClasses).cast("int").alias("num_classes"),
        F.lit(rf.getNumTrees).cast("int").alias("num_trees"), acc.scalar().alias("accuracy"))


def score_har_test(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Usable test rows with class probabilities (classes 0..6) and predicted class."""
    scored = _scored_test(spark, data_dir, saved_har_model(spark, data_dir, model_path))
    return scored.select("sample_id", LABEL, F.col("prob").alias("probability"), "prediction")


def evaluate_saved_har_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Reload the saved model and measure its accuracy on the test table."""
    scored = _scored_test(spark, data_dir, saved_har_model(spark, data_dir, model_path))
    return M.accuracy(scored, LABEL)


def har_confusion_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Usable test rows by true and predicted activity."""
    scored = _scored_test(spark, data_dir, saved_har_model(spark, data_dir, model_path))
    return M.confusion_counts(scored, LABEL, count_name="rows")


# -- wide topic --------------------------------------------------------------------------

def decode_har(df: DataFrame, names: list[str]) -> DataFrame:
    """Wide records with feature_values (561 doubles, manifest order), subject, Activity,
    ActivityName and status added."""
    return decode_payload(df, wide_message_schema(names), wide_feature_names(names))


def _har_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_export(spark, har_topic_path(data_dir))
    return decode_har(raw, manifest_names(spark, data_dir))


def har_decode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wide records per decode outcome."""
    rec = one_per_record(_har_records(spark, data_dir).select(*COORDINATES, "status"))
    return rec.groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def _rejected_har(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") != VALID).select(
        *COORDINATES, F.col("timestamp").alias("broker_time"), "status",
        F.octet_length("value").cast("int").alias("value_bytes"))


def quarantine_har_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Wide records that cannot be scored, with their reason, in their own table."""
    rejected = one_per_record(_rejected_har(_har_records(spark, data_dir)))
    path = quarantine_path or fresh_path(spark, "tables", "har_quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _har_stream(spark: SparkSession, data_dir: str, run: StreamRun) -> DataFrame:
    """The wide topic of a run, decoded, without payloads (copies are dropped when they land)."""
    raw = run.source if run.source is not None else stream_export(spark, har_topic_path(data_dir))
    return decode_har(raw, manifest_names(spark, data_dir)).select(
        *COORDINATES, F.col("timestamp").alias("broker_time"), "subject", "Activity", "ActivityName",
        "feature_values", "status", F.octet_length("value").cast("int").alias("value_bytes"))


_DECODED_HAR = ("topic string, partition int, offset bigint, broker_time timestamp, subject int, Activity int, "
                "ActivityName string, feature_values array<double>, status string")
_HAR_SCORES = "topic string, partition int, offset bigint, Activity int, probability array<double>, prediction double"


def decode_har_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Every wide record once, decoded: coordinates, broker time, subject, Activity,
    ActivityName, the 561 features in manifest order and the decode status."""
    run = run or new_run(spark, "har_landing")
    run.land(_har_stream(spark, data_dir, run).drop("value_bytes"), {"decoded": lambda rows: rows})
    return read_output(spark, run.table("decoded"), _DECODED_HAR)


def _har_forest(model: PipelineModel, decoded: DataFrame, features: list[str], kept: list[str]) -> DataFrame:
    """Decoded records scored by the pipeline's forest, with the ``kept`` columns; invalid ones without a score.

    The feature array becomes the forest's vector as it is, without a column per feature;
    ``features`` names its entries, which are put in the order the model was fitted on.
    """
    wanted = ML.feature_names(model)
    values = F.col("feature_values")
    if wanted != features:
        at = {name: i for i, name in enumerate(features)}
        values = F.transform(F.lit([at[name] for name in wanted]), lambda i: F.get(F.col("feature_values"), i))
    forest, valid = ML.forest_stage(model), F.col("status") == VALID
    # the forest takes no null, so invalid records pass it as zeros
    vector = array_to_vector(F.when(valid, values).otherwise(F.array_repeat(F.lit(0.0), len(wanted))))
    scored = forest.transform(decoded.select(*kept, "status", vector.alias(forest.getFeaturesCol())))
    return scored.select(*kept, "status", F.when(valid, vector_to_array("probability")).alias("probability"),
                         F.when(valid, F.col("prediction")).alias("prediction"))


_HAR_SCORE_COLUMNS = [*COORDINATES, "Activity", "probability", "prediction"]


def _score_har(model: PipelineModel, decoded: DataFrame, features: list[str]) -> DataFrame:
    """The valid ones of decoded records, scored."""
    return _har_forest(model, decoded.where(F.col("status") == VALID), features,
                       [*COORDINATES, "Activity"]).select(*_HAR_SCORE_COLUMNS)


def run_har_scoring(spark: SparkSession, data_dir: str, model: PipelineModel,
                    run: StreamRun | None = None) -> StreamRun:
    """Score the wide stream: valid records to ``scores``, the rest to ``rejected``.

    Records are scored as they are read, so dropping copies moves scores instead of 561 features.
    """
    run = run or new_run(spark, "har_scoring")
    scored = _har_forest(model, _har_stream(spark, data_dir, run), _manifest_ordered_features(spark, data_dir),
                         [*COORDINATES, "Activity", "broker_time", "value_bytes"])
    run.land(scored, {
        "scores": lambda rows: rows.where(F.col("status") == VALID).select(*_HAR_SCORE_COLUMNS),
        "rejected": lambda rows: rows.where(F.col("status") != VALID).select(
            *COORDINATES, "broker_time", "status", "value_bytes")})
    return run


def score_har_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     run: StreamRun | None = None) -> DataFrame:
    """Score each valid wide stream record with the saved six-activity model."""
    run = run_har_scoring(spark, data_dir, saved_har_model(spark, data_dir, model_path), run)
    return read_output(spark, run.table("scores"), _HAR_SCORES)


def har_stream_batch_parity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Wide stream scores against batch scores of the same records."""
    model = saved_har_model(spark, data_dir, model_path)
    stream = read_output(spark, run_har_scoring(spark, data_dir, model).table("scores"), _HAR_SCORES)
    records = one_per_record(_har_records(spark, data_dir).select(*COORDINATES, "Activity", "feature_values", "status"))
    return parity(stream, _score_har(model, records, _manifest_ordered_features(spark, data_dir)))


def har_stream_live_accuracy(spark: SparkSession, data_dir: str, model_path: str | None = None,
                             run: StreamRun | None = None) -> DataFrame:
    """How often live wide predictions match the Activity carried in the message.

    Given the ``run`` of a scoring job it only reads its scores; without one it makes a run first.
    """
    scores = (read_output(spark, run.table("scores"), _HAR_SCORES) if run
              else score_har_stream(spark, data_dir, model_path))
    live = scores.where(F.col("Activity").isNotNull())
    return live.agg(F.count(F.lit(1)).alias("labelled_rows"),
                    F.count_if(F.col("prediction") == F.col("Activity").cast("double")).alias("correct")).select(
        "labelled_rows", "correct",
        F.when(F.col("labelled_rows") > 0, F.col("correct") / F.col("labelled_rows")).alias("accuracy"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what
# the deterministic jobs above return; the tests compare each job with its statement.

MESSAGE_SCHEMA_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN column_name IN ('subject', 'Activity') THEN 'int'
            WHEN column_name = 'ActivityName' THEN 'string' ELSE 'double' END AS data_type
FROM feature_manifest
"""

ACTIVITY_NAMES_SQL = """
SELECT activity, upper(regexp_replace(activity_name, '^\\s+|\\s+$', '', 'g')) AS activity_name, count(*) AS rows
FROM (SELECT activity, activity_name FROM har_train UNION ALL SELECT activity, activity_name FROM har_test)
WHERE activity_name IS NOT NULL
GROUP BY 1, 2
"""

SUBJECT_OVERLAP_SQL = """
SELECT subject, count(*) FILTER (WHERE part = 'train') AS train_rows,
       count(*) FILTER (WHERE part = 'test') AS test_rows
FROM (SELECT subject, 'train' AS part FROM har_train UNION ALL SELECT subject, 'test' FROM har_test)
GROUP BY subject
"""

_WIDE_FEATURES = "*COLUMNS(* EXCLUDE (sample_id, subject, activity, activity_name))"
_WIDE_USABLE = "activity IS NOT NULL AND list_bool_and([x IS NOT NULL AND NOT isnan(x) FOR x IN features])"

SPLIT_SUMMARY_SQL = f"""
SELECT part, count(*) AS rows, count(*) FILTER (WHERE usable) AS usable_rows, 561 AS num_features,
       count(DISTINCT activity) FILTER (WHERE usable) AS classes, count(DISTINCT subject) AS subjects
FROM (SELECT part, subject, activity, coalesce({_WIDE_USABLE}, false) AS usable
      FROM (SELECT 'train' AS part, subject, activity, [{_WIDE_FEATURES}] AS features FROM har_train
            UNION ALL
            SELECT 'test', subject, activity, [{_WIDE_FEATURES}] FROM har_test))
GROUP BY part
"""

FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name
FROM (SELECT column_name FROM (DESCRIBE har_train)
      WHERE column_name NOT IN ('sample_id', 'subject', 'activity', 'activity_name'))
"""

ASSEMBLED_FEATURES_SQL = f"""
SELECT part, sample_id, features, activity
FROM (SELECT 'train' AS part, sample_id, [{_WIDE_FEATURES}] AS features, activity FROM har_train
      UNION ALL
      SELECT 'test', sample_id, [{_WIDE_FEATURES}], activity FROM har_test)
WHERE {_WIDE_USABLE}
"""

DUPLICATE_SAMPLES_SQL = f"""
SELECT min(sample_id) AS first_sample_id, count(*) AS copies,
       count(*) FILTER (WHERE part = 'train') AS in_train, count(*) FILTER (WHERE part = 'test') AS in_test
FROM (SELECT 'train' AS part, sample_id, [{_WIDE_FEATURES}] AS features, subject, activity, activity_name
      FROM har_train
      UNION ALL
      SELECT 'test', sample_id, [{_WIDE_FEATURES}], subject, activity, activity_name FROM har_test)
GROUP BY features, subject, activity, activity_name
HAVING count(*) >= 2
"""
