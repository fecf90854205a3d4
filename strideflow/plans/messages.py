"""Batch jobs over the narrow topic export: decode, outcomes, quarantine, delivery.

Every job decodes row by row first (no shuffle), keeps only the columns it needs,
and only then drops copies of a record, so the one shuffle per job moves a few
small columns rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.floats import via_single_precision
from strideflow.functions.json_decode import VALID
from strideflow.functions.names import quoted
from strideflow.functions.positional import positional_fields
from strideflow.operators.decode import (COORDINATES, NARROW_FEATURES, decode_accel,
                                         one_per_record, with_starting_offsets)
from strideflow.operators.sketches import sketched_quantiles
from strideflow.sources.topic import accel_topic_path, read_export
from strideflow.workspace import fresh_path

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "decode_accel_messages",
    "decode_accel_from_offsets",
    "accel_decode_outcomes",
    "quarantine_accel_messages",
    "extract_accel_fields_legacy",
    "redelivered_accel_messages",
    "late_message_report",
    "message_latency_quantiles",
    "distinct_devices_per_day",
]

DECODED_COLUMNS = [*COORDINATES, "device_id", *NARROW_FEATURES, "activity", "event_time"]


def accel_records(spark: SparkSession, data_dir: str, topic: str | None = None,
                  starts: dict[int, int] | None = None, source: DataFrame | None = None) -> DataFrame:
    """The narrow topic decoded (copies not yet dropped).

    ``source`` may be any batch DataFrame with the Kafka source's columns (for
    example ``sources.topic.read_kafka``); by default the export in ``data_dir``.
    """
    raw = source if source is not None else read_export(spark, accel_topic_path(data_dir), topic)
    return decode_accel(with_starting_offsets(raw, starts))


def decode_accel_messages(spark: SparkSession, data_dir: str, topic: str | None = None,
                          starts: dict[int, int] | None = None, source: DataFrame | None = None) -> DataFrame:
    """Valid narrow records as typed model rows, one per record."""
    rec = accel_records(spark, data_dir, topic, starts, source)
    return one_per_record(rec.where(F.col("status") == VALID).select(*DECODED_COLUMNS))


def decode_accel_from_offsets(spark: SparkSession, data_dir: str,
                              starts: dict[int, int] | None = None, topic: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Valid narrow records from given starting offsets per partition (a replay)."""
    return decode_accel_messages(spark, data_dir, topic, starts, source)


def accel_decode_outcomes(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Distinct records per decode outcome."""
    rec = accel_records(spark, data_dir, source=source).select(*COORDINATES, "status")
    return one_per_record(rec).groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def rejected_accel_records(df: DataFrame) -> DataFrame:
    """Decoded records that cannot be scored, in the quarantine layout."""
    return df.where(F.col("status") != VALID).select(
        *COORDINATES, F.col("timestamp").alias("broker_time"), "device_id", "status",
        F.octet_length("value").cast("int").alias("value_bytes"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"))


def quarantine_accel_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Every narrow record that cannot be scored, with its reason, in its own table."""
    rejected = one_per_record(rejected_accel_records(accel_records(spark, data_dir, source=source)))
    path = quarantine_path or fresh_path(spark, "tables", "accel_quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def extract_accel_fields_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid narrow records with features by the single-precision wire route."""
    valid = accel_records(spark, data_dir).where(F.col("status") == VALID)
    # Copies of a record carry the same values, so the rounding runs before the
    # shuffle that drops them, on all the tasks of the decode.
    legacy = valid.select(*COORDINATES, *[via_single_precision(F.col(c)).alias(c) for c in NARROW_FEATURES],
                          "activity")
    return one_per_record(legacy)


_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def restore_printed_messages(printed: DataFrame, text_column: str = "text") -> DataFrame:
    """Decoded narrow messages read back from their printed form, ``{v1, v2, ..., v14}``.

    For messages that a console run has printed and their topic no longer holds. Fields are known
    by position: twelve features, the label and the event time (UTC). What is missing or cannot be
    read is null. Other columns, such as the coordinates, stay; the text does not.
    """
    names = [*NARROW_FEATURES, "activity", "event_time"]
    parts = printed.select("*", *positional_fields(F.col(text_column), [(f"_{n}", i, "string") for i, n in enumerate(names)],
                                                   delimiter=",", strip="{} \t\r\n"))
    number = lambda name: F.when(F.regexp_like(f"_{name}", F.lit(_NUMBER)), F.col(f"_{name}").try_cast("double")).alias(name)
    time = F.concat(F.trim("_event_time"), F.lit("Z")).try_cast("timestamp").alias("event_time")
    rest = [quoted(c) for c in printed.columns if c != text_column]
    return parts.select(*rest, *[number(n) for n in NARROW_FEATURES], F.col("_activity").try_cast("int").alias("activity"), time)


def redelivered_accel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered at two or more offsets, grouped by exact key and value bytes.

    Groups are keyed by (key, md5 of value, length of value), so the shuffle moves
    digests rather than payloads, and a device with a third of all traffic still
    spreads over many reducers because its payloads differ.
    """
    raw = read_export(spark, accel_topic_path(data_dir))
    rec = one_per_record(raw.where(F.octet_length("value") > 0).select(
        *COORDINATES, "key", "timestamp",
        F.md5("value").alias("value_md5"), F.octet_length("value").alias("value_len")))
    groups = rec.groupBy("key", "value_md5", "value_len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_broker_time"),
        F.max("timestamp").alias("last_broker_time"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("key").cast("string").alias("device_id"), "value_md5", "copies",
        "first_broker_time", "last_broker_time")


def _lag_seconds() -> F.Column:
    return (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def _timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = accel_records(spark, data_dir).select(*COORDINATES, "timestamp", "event_time")
    return one_per_record(rec.where(F.col("event_time").isNotNull()))


def late_message_report(spark: SparkSession, data_dir: str, lateness_seconds: float = 600.0) -> DataFrame:
    """Per partition: timed records, those later than ``lateness_seconds``, the largest lag."""
    lag = _lag_seconds()
    return _timed_records(spark, data_dir).groupBy("partition").agg(
        F.count(F.lit(1)).alias("timed_records"),
        F.count_if(lag > F.lit(lateness_seconds)).alias("late_records"),
        F.max(lag).alias("max_lag_seconds"))


def message_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery lag per partition (mergeable sketches)."""
    lags = sketched_quantiles(_timed_records(spark, data_dir), {"q": _lag_seconds()}, [0.5, 0.9, 0.99], ["partition"])
    return lags.select("partition", F.col("rows").alias("records"), F.col("q")[0].alias("p50"),
                       F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_devices_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per UTC day of broker time (HyperLogLog++).

    Copies of a record carry the same key, so they cannot change a distinct count
    and no shuffle is spent dropping them.
    """
    raw = read_export(spark, accel_topic_path(data_dir))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return raw.select(day.alias("day"), F.hex("key").alias("k")).groupBy("day").agg(
        F.approx_count_distinct("k", rsd).alias("devices"))
