"""Streaming jobs on the narrow topic: land, decode, score, and reports on what landed.

Each job reads the topic as a stream (a Kafka subscription, or an export of the
topic replayed as files), decodes it with the fixed 14-field schema, drops copies
of a record and writes to checkpointed tables, so a stop and restart neither
loses nor repeats a record. ``run`` (a ``StreamRun``) names the folder to write to or
resume in, the source and the time between batches; without it, a job replays the
export in a new folder.

Reports over live traffic aggregate landed tables in batch, which counts late
records in their own hour however late they arrive. Given the ``run`` of a scoring or
landing job they only read its tables; without one they make a run first.
"""

from __future__ import annotations

import re

from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.json_decode import VALID
from strideflow.operators.decode import COORDINATES, NARROW_FEATURES, decode_accel, with_starting_offsets
from strideflow.operators import model as ML
from strideflow.plans import activity as A
from strideflow.plans.messages import decode_accel_messages, rejected_accel_records
from strideflow.sources.topic import accel_topic_path, stream_export
from strideflow.streaming.runner import StreamRun, new_run, read_output
from strideflow.workspace import path_exists

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "read_accel_topic",
    "land_accel_stream",
    "accel_stream_features",
    "score_activity_stream",
    "resume_scoring_run",
    "train_and_serve_activity_stream",
    "halt_stream_on_invalid",
    "stream_batch_parity",
    "stream_live_accuracy",
    "stream_confusion_counts",
    "stream_prediction_share_by_device",
    "stream_invalid_rate_by_device",
    "device_hourly_message_counts",
    "stream_hourly_prediction_share",
]

SCORE_COLUMNS = [*COORDINATES, "activity", "probability", "prediction"]

_FEATURES_DDL = ", ".join(f"{c} double" for c in NARROW_FEATURES)
_LANDED = ("topic string, partition int, offset bigint, broker_time timestamp, device_id string, "
           f"{_FEATURES_DDL}, activity int, event_time timestamp, status string")
_FEATURE_ROWS = "topic string, partition int, offset bigint, features array<double>, activity int"
_SCORED = ("topic string, partition int, offset bigint, activity int, probability array<double>, prediction double, "
           "device_id string, event_time timestamp, broker_time timestamp")
_REJECTED = ("topic string, partition int, offset bigint, broker_time timestamp, device_id string, status string, "
             "value_bytes int, value_text string")
_SESSIONS = "session int, scored long, rejected long"


def accel_stream(spark: SparkSession, data_dir: str, run: StreamRun, topic: str | None = None,
                 starts: dict[int, int] | None = None) -> DataFrame:
    """The raw narrow topic of a run as a stream, from the given offsets (copies included)."""
    stream = run.source if run.source is not None else stream_export(spark, accel_topic_path(data_dir), topic)
    return with_starting_offsets(stream, starts)


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Decoded narrow records; only those that cannot be scored keep their payload."""
    payload = F.when(F.col("status") != VALID, F.col("value")).alias("value")
    return decode_accel(stream).select(*COORDINATES, "timestamp", "device_id", *NARROW_FEATURES, "activity",
                                       "event_time", "status", payload)


# -- landing -----------------------------------------------------------------------------

def read_accel_topic(spark: SparkSession, data_dir: str, topic: str | None = None,
                     starts: dict[int, int] | None = None, run: StreamRun | None = None) -> DataFrame:
    """Every record of the narrow topic once, with the source's seven columns unchanged."""
    run = run or new_run(spark, "accel_topic")
    stream = accel_stream(spark, data_dir, run, topic, starts)
    run.land(stream, {"records": lambda rows: rows})
    return read_output(spark, run.table("records"), stream.schema)


def land_accel_stream(spark: SparkSession, data_dir: str, topic: str | None = None,
                      starts: dict[int, int] | None = None, run: StreamRun | None = None) -> DataFrame:
    """Every narrow record once as a typed row with its decode status (invalid ones kept)."""
    run = run or new_run(spark, "accel_landing")
    records = decoded_stream(accel_stream(spark, data_dir, run, topic, starts)).drop("value")
    run.land(records.withColumnRenamed("timestamp", "broker_time"), {"landed": lambda rows: rows})
    return landed_rows(spark, run)


def landed_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """What ``land_accel_stream`` has landed in a run so far."""
    return read_output(spark, run.table("landed"), _LANDED)


def accel_stream_features(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Valid narrow records with their assembled feature array, before scoring."""
    run = run or new_run(spark, "accel_features")
    valid = decode_accel(accel_stream(spark, data_dir, run)).where(F.col("status") == VALID)
    records = valid.select(*COORDINATES, F.col("feature_values").alias("features"), "activity")
    run.land(records, {"features": lambda rows: rows})
    return read_output(spark, run.table("features"), _FEATURE_ROWS)


# -- scoring -----------------------------------------------------------------------------

def score_decoded(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Valid decoded records scored: probability as an array, with pass-through columns."""
    valid = decoded.where(F.col("status") == VALID)
    return model.transform(valid).select(
        *COORDINATES, "activity", vector_to_array("probability").alias("probability"), "prediction",
        "device_id", "event_time", F.col("timestamp").alias("broker_time"))


def run_activity_scoring(spark: SparkSession, data_dir: str, model: PipelineModel,
                         topic: str | None = None, starts: dict[int, int] | None = None,
                         run: StreamRun | None = None) -> StreamRun:
    """Score the narrow stream: valid records to ``scores``, the rest to ``rejected``."""
    run = run or new_run(spark, "accel_scoring")
    run.land(decoded_stream(accel_stream(spark, data_dir, run, topic, starts)),
             {"scores": lambda rows: score_decoded(model, rows), "rejected": rejected_accel_records})
    return run


def scored_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """What a scoring run has scored so far."""
    return read_output(spark, run.table("scores"), _SCORED)


def rejected_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """What a scoring run could not score so far."""
    return read_output(spark, run.table("rejected"), _REJECTED)


def score_activity_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          topic: str | None = None, starts: dict[int, int] | None = None,
                          run: StreamRun | None = None) -> DataFrame:
    """Score every valid narrow message with the saved binary model (checkpointed)."""
    model = A.saved_activity_model(spark, data_dir, model_path)
    run = run_activity_scoring(spark, data_dir, model, topic, starts, run)
    return scored_rows(spark, run).select(*SCORE_COLUMNS)


def resume_scoring_run(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                       model_path: str | None = None, topic: str | None = None,
                       starts: dict[int, int] | None = None) -> DataFrame:
    """Start a scoring run in a folder, or go on where the last session in it stopped.

    The first session keeps the model in the run's folder, so later ones need only that folder
    and the topic. Returns one row per session so far: session (1, 2, ...), and the records
    that it added to the run's ``scores`` and ``rejected`` tables. What a session landed before
    it crashed counts for the next one.
    """
    run = run or new_run(spark, "accel_scoring")
    own = run.table("model")
    if not path_exists(spark, own):
        ML.save_model(spark, A.saved_activity_model(spark, data_dir, model_path), own)
    run_activity_scoring(spark, data_dir, ML.load_model(own), topic, starts, run)
    sessions = read_output(spark, run.table("sessions"), _SESSIONS)
    before = sessions.agg(F.count(F.lit(1)), F.coalesce(F.sum("scored"), F.lit(0)),
                          F.coalesce(F.sum("rejected"), F.lit(0))).first()
    added = (before[0] + 1, scored_rows(spark, run).count() - before[1], rejected_rows(spark, run).count() - before[2])
    spark.createDataFrame([added], _SESSIONS).coalesce(1).write.mode("append").parquet(run.table("sessions"))
    return read_output(spark, run.table("sessions"), _SESSIONS)


def train_and_serve_activity_stream(spark: SparkSession, data_dir: str,
                                    run: StreamRun | None = None) -> DataFrame:
    """Train the binary forest on the train part, then score the stream with it in the same job.

    The feature step is fitted as its own pipeline and shared: it assembles the
    training windows for the forest, and the same fitted step then assembles each
    streamed batch before the in-memory forest scores it.
    """
    train, _ = A.split_windows(spark, data_dir)
    prep = ML.feature_pipeline(NARROW_FEATURES).fit(train)
    rf = ML.fit(ML.forest(A.LABEL, ML.BINARY_FOREST), prep.transform(train), [A.LABEL, NARROW_FEATURES[0]])
    model = PipelineModel(stages=[*prep.stages, rf])
    run = run_activity_scoring(spark, data_dir, model, run=run)
    return scored_rows(spark, run).select(*SCORE_COLUMNS)


def halt_stream_on_invalid(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           run: StreamRun | None = None) -> DataFrame:
    """Score under the strict policy: the stream stops at the first record whose features
    are missing or not finite.

    In the batch that stops the run, each topic partition is scored up to its first invalid
    record. One row: halted, scored_rows, and the error that names one of those records.
    """
    model = A.saved_activity_model(spark, data_dir, model_path)
    run = run or new_run(spark, "accel_strict")

    def first_invalid(rows: DataFrame) -> DataFrame:  # one row per topic partition at most
        return rows.where(F.col("status") != VALID).groupBy("topic", "partition").agg(
            F.min("offset").alias("stop"), F.min_by("status", "offset").alias("reason"))

    def before_invalid(rows: DataFrame) -> DataFrame:
        stops = F.broadcast(first_invalid(rows).drop("reason"))
        open_rows = rows.join(stops, ["topic", "partition"], "left").where("stop IS NULL OR offset < stop")
        return score_decoded(model, open_rows)

    def stop_if_invalid(rows: DataFrame) -> None:
        bad = first_invalid(rows).orderBy("topic", "partition").first()
        if bad:
            raise ValueError(f"invalid record {bad['topic']}/{bad['partition']}/{bad['stop']}: {bad['reason']}")

    error = None
    try:
        run.land(decoded_stream(accel_stream(spark, data_dir, run)).drop("value"), {"scores": before_invalid},
                 then=stop_if_invalid)
    except StreamingQueryException as exc:
        found = re.search(r"invalid record [^:\s]+: [a-z_]+", str(exc))
        if not found:
            raise
        error = found.group(0)
    return scored_rows(spark, run).agg(F.count(F.lit(1)).alias("scored_rows")).select(
        F.lit(error is not None).alias("halted"), "scored_rows", F.lit(error).cast("string").alias("error"))


# -- reports on live traffic -------------------------------------------------------------

def stream_batch_parity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Stream scores against batch scores of the same records with the same model."""
    model = A.saved_activity_model(spark, data_dir, model_path)
    stream = scored_rows(spark, run_activity_scoring(spark, data_dir, model))
    batch = model.transform(decode_accel_messages(spark, data_dir)).select(
        *COORDINATES, vector_to_array("probability").alias("probability"), "prediction")
    return parity(stream.select(*COORDINATES, "probability", "prediction"), batch)


def parity(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: stream_rows, batch_rows, missing_rows, mismatched_predictions."""
    s = stream.select(*COORDINATES, F.col("probability").alias("s_prob"),
                      F.col("prediction").alias("s_pred"), F.lit(1).alias("in_s"))
    b = batch.select(*COORDINATES, F.col("probability").alias("b_prob"),
                     F.col("prediction").alias("b_pred"), F.lit(1).alias("in_b"))
    both = s.join(b, COORDINATES, "full_outer")
    mismatch = (F.col("in_s").isNotNull() & F.col("in_b").isNotNull()
                & ~(F.col("s_pred").eqNullSafe(F.col("b_pred")) & F.col("s_prob").eqNullSafe(F.col("b_prob"))))
    return both.agg(F.count("in_s").alias("stream_rows"), F.count("in_b").alias("batch_rows"),
                    F.count_if(F.col("in_s").isNull() | F.col("in_b").isNull()).alias("missing_rows"),
                    F.count_if(mismatch).alias("mismatched_predictions"))


def _live_scores(spark: SparkSession, data_dir: str, model_path: str | None, run: StreamRun | None) -> DataFrame:
    """The scores of an existing run, or else of a new one."""
    if run is None:
        run = run_activity_scoring(spark, data_dir, A.saved_activity_model(spark, data_dir, model_path))
    return scored_rows(spark, run)


def stream_live_accuracy(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         run: StreamRun | None = None) -> DataFrame:
    """How often live predictions match the label carried in the message (labels 0/1 only)."""
    live = _live_scores(spark, data_dir, model_path, run).where(F.col("activity").isin(0, 1))
    return live.agg(F.count(F.lit(1)).alias("labelled_rows"),
                    F.count_if(F.col("prediction") == F.col("activity").cast("double")).alias("correct")).select(
        "labelled_rows", "correct",
        F.when(F.col("labelled_rows") > 0, F.col("correct") / F.col("labelled_rows")).alias("accuracy"))


def stream_confusion_counts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            run: StreamRun | None = None) -> DataFrame:
    """Live predictions by carried label (null its own group) and predicted class."""
    live = _live_scores(spark, data_dir, model_path, run)
    return live.groupBy("activity", F.col("prediction").cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("records"))


def stream_prediction_share_by_device(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                      run: StreamRun | None = None) -> DataFrame:
    """Per device: scored records and the share predicted moving."""
    live = _live_scores(spark, data_dir, model_path, run)
    return live.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_moving")).select(
        "device_id", "scored", "predicted_moving", (F.col("predicted_moving") / F.col("scored")).alias("moving_share"))


def _event_hour() -> Column:
    """Event time truncated to the hour in UTC, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros("event_time") / hour) * hour)


def stream_hourly_prediction_share(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                   run: StreamRun | None = None) -> DataFrame:
    """Per device and event-time hour: live scored records and the share predicted moving.

    Watches each device's predictions drift over time; late records count in their
    own hour, and records without an event time are left out.
    """
    live = _live_scores(spark, data_dir, model_path, run).where(F.col("event_time").isNotNull())
    return live.groupBy("device_id", _event_hour().alias("event_hour")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_moving")).select(
        "device_id", "event_hour", "scored", "predicted_moving",
        (F.col("predicted_moving") / F.col("scored")).alias("moving_share"))


def _landed(spark: SparkSession, data_dir: str, run: StreamRun | None) -> DataFrame:
    """The landed records of an existing run, or else of a new one."""
    return landed_rows(spark, run) if run else land_accel_stream(spark, data_dir)


def stream_invalid_rate_by_device(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Per device: records, those that cannot be scored, and their share."""
    landed = _landed(spark, data_dir, run)
    return landed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") != VALID).alias("invalid")).select(
        "device_id", "records", "invalid", (F.col("invalid") / F.col("records")).alias("invalid_share"))


def device_hourly_message_counts(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Records per device and event-time hour (UTC); late records count in their own hour."""
    landed = _landed(spark, data_dir, run).where(F.col("event_time").isNotNull())
    return landed.groupBy("device_id", _event_hour().alias("event_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == VALID).alias("valid"),
        F.count_if(F.col("activity") == 1).alias("labelled_moving"))
