"""Run streaming plans into tables with checkpoints, each record once.

A job decodes a topic stream (Kafka, or an export of it replayed as files), keeps the
columns its tables need and hands the rows to ``StreamRun.land``. Copies of a record within
a batch are dropped there, and records that an earlier batch has landed are found by their
offsets (``streaming.landed``), however late they come again. The stream itself has no state.

Each micro-batch writes every table to its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt and a restart neither loses
nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strideflow.operators.decode import one_per_record
from strideflow.streaming.landed import BATCH_FOLDER, LandedOffsets
from strideflow.workspace import fresh_path, path_exists


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job: where it writes, what it reads and how often.

    ``root`` holds the tables and the checkpoint; a job given the same folder again resumes
    there. ``source`` is any stream with the Kafka source's columns (``stream_kafka``), by
    default a replay of the data folder's export. ``every`` is the time between batches of a
    run that goes on until it is stopped ("10 seconds"); without it, the run processes what
    is there and ends.
    """

    root: str
    source: DataFrame | None = None
    every: str | None = None

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, records: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]],
             then: Callable[[DataFrame], None] | None = None, first: Callable[[int], None] | None = None) -> None:
        """Write each distinct record of a stream to this run's tables; returns when the run ends."""
        self.start(records, tables, then, first).awaitTermination()

    def start(self, records: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]],
              then: Callable[[DataFrame], None] | None = None, first: Callable[[int], None] | None = None) -> StreamingQuery:
        """As ``land``, without waiting. ``tables`` makes each table's rows from those of a
        batch; ``first`` is told the batch's number before, and ``then`` sees the batch after they
        are written. Both may stop the run by raising."""
        landed = LandedOffsets(self.table("landed_offsets"))

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if first:
                first(batch_id)
            rows = one_per_record(batch).persist()
            try:
                new = landed.split_off_new(rows, batch_id)
                for name, make in tables.items():
                    make(new).write.mode("overwrite").parquet(f"{self.table(name)}/{BATCH_FOLDER}={batch_id}")
                if then:
                    then(new)
            finally:
                rows.unpersist()

        return self.watch(records, write_batch)

    def watch(self, stream: DataFrame, work: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Hand each batch of a stream, with its number, to ``work``; a failed batch comes again under its number."""
        writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(processingTime=self.every) if self.every else writer.trigger(availableNow=True)
        return writer.start()


def new_run(spark: SparkSession, name: str) -> StreamRun:
    """A run in a new folder."""
    return StreamRun(fresh_path(spark, "streams", name))


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table written by a run, without the batch folder column; empty before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.drop(BATCH_FOLDER)


def show_stream(stream: DataFrame, every: str | None = None) -> StreamingQuery:
    """Print each micro-batch to the driver's console (update mode, cells not cut).

    The console collects every row to the driver: for inspection and small tests
    only, never for production volumes.
    """
    writer = stream.writeStream.format("console").outputMode("update").option("truncate", False)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
