"""Jobs that watch a model in use: drift, label noise, timelines and progress of scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.json_decode import VALID
from strideflow.operators import quality as Q
from strideflow.operators.decode import COORDINATES, one_per_record
from strideflow.operators.ordered import distribution_distances, episodes, shortfalls
from strideflow.plans import activity as A
from strideflow.plans.messages import accel_records
from strideflow.plans.streams import rejected_rows, scored_rows
from strideflow.sources.tables import NARROW_FEATURES, read_table, windows
from strideflow.streaming.runner import StreamRun

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "daily_feature_drift",
    "device_activity_timeline",
    "live_accuracy_drops",
    "scoring_run_report",
    "windows_label_agreement",
]


def daily_feature_drift(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """How far each day's live feature values lie from the training windows.

    Per UTC day of broker time and feature: training_rows, live_rows and distance (0 to 1),
    the largest difference between the two cumulative shares. A rising distance says that
    the model sees movements it was not trained on.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    valid = accel_records(spark, data_dir, source=source).where(F.col("status") == VALID)
    live = one_per_record(valid.select(*COORDINATES, day.alias("day"), *NARROW_FEATURES))
    training = windows(spark, data_dir).where(Q.usable_window())
    found = distribution_distances(training, live, NARROW_FEATURES, "day")
    return found.select("day", "feature", F.col("base_rows").alias("training_rows"),
                        F.col("sample_rows").alias("live_rows"), "distance")


def _timed_predictions(spark: SparkSession, data_dir: str, model_path: str | None, source: DataFrame | None) -> DataFrame:
    """Scored messages with a key and an event time; redelivered ones count once, at their first coordinates."""
    model = A.saved_activity_model(spark, data_dir, model_path)
    timed = accel_records(spark, data_dir, source=source).where(
        (F.col("status") == VALID) & F.col("key").isNotNull() & F.col("event_time").isNotNull())
    # equal payloads have equal labels, times and predictions
    once = model.transform(timed).groupBy("key", F.unhex(F.sha2("value", 256)).alias("payload")).agg(
        F.min(F.struct(*COORDINATES)).alias("at"), F.any_value("prediction").cast("int").alias("prediction"),
        *[F.any_value(c).alias(c) for c in ("device_id", "event_time", "activity")])
    return once.select("at.*", "device_id", "event_time", "activity", "prediction")


def device_activity_timeline(spark: SparkSession, data_dir: str, model_path: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Each device's scored messages as a timeline of still (0) and moving (1) episodes.

    Messages stand in the order of their event time, late ones included; redelivered ones
    count once. Those without a key or an event time have no place in a timeline.
    """
    once = _timed_predictions(spark, data_dir, model_path, source).drop("activity")
    found = episodes(once, "device_id", ["event_time", *COORDINATES], "prediction", "event_time")
    return found.select("device_id", "episode", "prediction", "start_time", "end_time", F.col("rows").alias("messages"))


def live_accuracy_drops(spark: SparkSession, data_dir: str, model_path: str | None = None, source: DataFrame | None = None,
                        tolerated: float = 0.25, alarm: float = 5.0) -> DataFrame:
    """When a device's live predictions began to fail, message by message.

    ``shortfall`` grows while more than the ``tolerated`` share of predictions is wrong, and never
    falls below 0. Once it reaches ``alarm``, ``drop_start`` tells when the bad stretch began. Late
    messages stand where their event time puts them; only those with a label of 0 or 1 count.
    """
    labelled = _timed_predictions(spark, data_dir, model_path, source).where(F.col("activity").isin(0, 1))
    judged = labelled.withColumn("_wrong", F.col("prediction") != F.col("activity"))
    found = shortfalls(judged, "device_id", ["event_time", *COORDINATES], "_wrong", "event_time", tolerated)
    return found.select(*COORDINATES, "device_id", "event_time", "activity", "prediction", "shortfall",
                        F.when(F.col("shortfall") >= alarm, F.col("since")).alias("drop_start"))


def scoring_run_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """Progress and accuracy of the scoring run in a folder, per topic partition.

    Reads only the tables that the run has landed, never its topic, so it can be called
    while the run goes on. ``labelled`` counts scored records that carry a label of 0 or 1.
    """
    run = StreamRun(run_dir)
    scored = scored_rows(spark, run).select(*COORDINATES, "activity", "prediction")
    rejected = rejected_rows(spark, run).select(*COORDINATES)
    labelled = F.col("activity").isin(0, 1)
    counts = scored.unionByName(rejected, allowMissingColumns=True).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction").isNull()).alias("rejected"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (F.col("prediction") == F.col("activity"))).alias("correct"),
        F.count_if(F.col("prediction") == 1).alias("predicted_moving"))
    return counts.select("topic", "partition", "records", "scored", "rejected", "first_offset", "last_offset",
                         "labelled", "correct",
                         F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")).alias("accuracy"),
                         "predicted_moving")


def windows_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: windows that were ingested repeatedly, and those whose copies carry different labels.

    The share of disagreeing windows is an estimate of label noise. Copies are equal in device,
    start and features, within or across the original and the reingested windows.
    """
    both = windows(spark, data_dir).unionByName(read_table(spark, data_dir, "accel_reingested"))
    repeated = Q.repeated_groups(both.where(F.col("activity").isNotNull()), ["window_id", "activity"],
                                 keep=["device_id"], extra={"low": F.min("activity"), "high": F.max("activity")})
    return repeated.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("repeated_windows"),
        F.count_if(F.col("low") != F.col("high")).alias("disagreeing_windows")).select(
        "device_id", "repeated_windows", "disagreeing_windows",
        (F.col("disagreeing_windows") / F.col("repeated_windows")).alias("disagreeing_share"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what a
# deterministic job above returns; the tests compare the job with it.

LABEL_AGREEMENT_SQL = f"""
SELECT device_id, count(*) AS repeated_windows, count(*) FILTER (WHERE labels > 1) AS disagreeing_windows,
       count(*) FILTER (WHERE labels > 1) / count(*) AS disagreeing_share
FROM (SELECT device_id, count(DISTINCT activity) AS labels
      FROM (SELECT * FROM accel_windows UNION ALL BY NAME SELECT * FROM accel_reingested)
      WHERE activity IS NOT NULL
      GROUP BY device_id, window_start, {", ".join(NARROW_FEATURES)}
      HAVING count(*) >= 2)
GROUP BY device_id
"""
