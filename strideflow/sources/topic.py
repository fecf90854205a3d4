"""Message topics: Kafka itself, or exports of a topic in the Kafka source's column layout.

Either way a job sees the seven source columns (key, value, topic, partition,
offset, timestamp, timestampType), so the same decode and scoring code serves a
live Kafka stream, a replay of an export as a stream, and a batch over the export.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.sources.tables import table_path
from strideflow.workspace import is_directory

SOURCE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _with_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.where(F.col("topic") == topic)


def read_export(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """A topic export as a batch DataFrame, optionally one topic of it."""
    return _with_topic(spark.read.parquet(path).select(*SOURCE_COLUMNS), topic)


def stream_export(spark: SparkSession, path: str, topic: str | None = None,
                  max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """A topic export replayed as a stream: each file is read once per checkpoint.

    ``path`` is a folder of Parquet files or one file; new files dropped into the
    folder are picked up by later micro-batches, each of about ``max_bytes_per_trigger``.
    """
    schema = spark.read.parquet(path).select(*SOURCE_COLUMNS).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_directory(spark, path):
        df = reader.parquet(path)
    else:
        folder, name = posixpath.split(path.rstrip("/"))
        df = reader.option("pathGlobFilter", name).parquet(folder)
    return _with_topic(df.select(*SOURCE_COLUMNS), topic)


# Kafka's markers for the first and the next record of a partition.
EARLIEST, LATEST = -2, -1


def kafka_offsets(topic: str, offsets: dict[int, int], partitions: int, others: int = EARLIEST) -> str:
    """Offsets as the Kafka source takes them: every partition of the topic is listed, those
    without an offset with ``others``."""
    unknown = [p for p in offsets if not 0 <= p < partitions]
    if unknown:
        raise ValueError(f"{topic} has {partitions} partitions, offsets name {unknown}")
    return json.dumps({topic: {str(p): int(offsets.get(p, others)) for p in range(partitions)}})


def kafka_options(bootstrap_servers: str, topic: str, starts: dict[int, int] | None = None,
                  partitions: int | None = None) -> dict[str, str]:
    """Kafka source options to read a topic from ``starts`` (with the topic's number of
    ``partitions``), by default from its first records."""
    if starts and partitions is None:
        raise ValueError("starting offsets need the topic's number of partitions")
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "failOnDataLoss": "true",
            "startingOffsets": kafka_offsets(topic, starts, partitions) if starts else "earliest"}


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starts: dict[int, int] | None = None, partitions: int | None = None,
                 max_records_per_trigger: int = 5_000_000, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    every = kafka_options(bootstrap_servers, topic, starts, partitions) | {
        "maxOffsetsPerTrigger": str(max_records_per_trigger)} | (options or {})
    return spark.readStream.format("kafka").options(**every).load().select(*SOURCE_COLUMNS)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starts: dict[int, int] | None = None, ends: dict[int, int] | None = None,
               partitions: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A bounded range of a Kafka topic as a batch DataFrame (needs the connector):
    from ``starts`` (earliest by default) to ``ends`` (latest by default, exclusive)."""
    if ends and partitions is None:
        raise ValueError("ending offsets need the topic's number of partitions")
    every = kafka_options(bootstrap_servers, topic, starts, partitions) | {
        "endingOffsets": kafka_offsets(topic, ends, partitions, LATEST) if ends else "latest"} | (options or {})
    return spark.read.format("kafka").options(**every).load().select(*SOURCE_COLUMNS)


def accel_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "accel_messages")


def har_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "har_messages")
