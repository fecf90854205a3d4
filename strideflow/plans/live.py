"""Jobs for a topic that goes on: new models without a restart, and devices that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideflow.operators import model as ML
from strideflow.operators.decode import COORDINATES, device_id
from strideflow.plans import activity as A
from strideflow.plans.streams import accel_stream, decoded_stream, score_decoded
from strideflow.streaming.runner import BATCH_FOLDER, StreamRun, new_run, read_output
from strideflow.workspace import current_path, path_exists

# The jobs of this module, each a function of (spark, data_dir).
__all__ = ["silent_devices", "switch_model_in_stream"]

_MODELS = "model int, path string"
_SCORED = "topic string, partition int, offset bigint, model int, activity int, probability array<double>, prediction double"
_SPANS = "device_id string, first_seen timestamp, last_seen timestamp, batch bigint"
_REPORTS = "device_id string, last_seen timestamp, noticed_at timestamp"


class _ModelOfBatch:
    """The model that each batch of a run scores with: the current one when the batch first ran.

    The choice is noted in the run's folder before anything is scored, so a repeated batch
    makes the same one. Models are numbered in the order in which the run took them up.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, name: str):
        self._spark, self._notes, self._name = spark, run.table("models"), name
        self._loaded = None
        self.number = self.model = None

    def choose(self, batch_id: int) -> None:
        noted = self._note(batch_id)
        if not noted:
            before, path = self._note(batch_id - 1), current_path(self._spark, self._name)
            if not path:
                raise FileNotFoundError(f"no model is current under the name {self._name}")
            noted = (before[0] + (before[1] != path) if before else 1, path)
            self._spark.createDataFrame([noted], _MODELS).coalesce(1).write.mode("overwrite").parquet(
                self._folder(batch_id))
        self.number, path = noted
        if self._loaded != path:
            self.model, self._loaded = ML.load_model(path), path

    def _folder(self, batch_id: int) -> str:
        return f"{self._notes}/{BATCH_FOLDER}={batch_id}"

    def _note(self, batch_id: int) -> tuple | None:
        folder = self._folder(batch_id)
        found = self._spark.read.schema(_MODELS).parquet(folder).first() if path_exists(self._spark, f"{folder}/_SUCCESS") else None
        return found and tuple(found)


def start_switching_run(spark: SparkSession, data_dir: str, run: StreamRun, name: str | None = None):
    """Start scoring the narrow stream, each batch with the model that is current under ``name`` by then.

    A model is promoted by ``workspace.record_current``. Returns the running query.
    """
    chosen = _ModelOfBatch(spark, run, name or A.activity_model_name(data_dir))

    def scores(rows: DataFrame) -> DataFrame:
        return score_decoded(chosen.model, rows).select(
            *COORDINATES, F.lit(chosen.number).alias("model"), "activity", "probability", "prediction")

    return run.start(decoded_stream(accel_stream(spark, data_dir, run)).drop("value"), {"scores": scores}, first=chosen.choose)


def switch_model_in_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None, name: str | None = None) -> DataFrame:
    """Score the narrow stream; a newly promoted model takes over from the next batch on.

    ``model`` tells which one scored a message: 1 for the first that the run used, 2 for the next.
    """
    if not name:
        A.saved_activity_model(spark, data_dir)  # makes one current if there is none
    run = run or new_run(spark, "accel_switching")
    start_switching_run(spark, data_dir, run, name).awaitTermination()
    return switched_scores(spark, run)


def switched_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """What a run with changing models has scored so far."""
    return read_output(spark, run.table("scores"), _SCORED)


def _merged(spans: DataFrame, limit: int) -> DataFrame:
    """Spans of life joined where at most ``limit`` microseconds lie between them."""
    order = Window.partitionBy("device_id").orderBy("first_seen", "last_seen")
    so_far = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_seen") - F.unix_micros(so_far) > limit
    return (spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("_span", F.sum("_new").over(order)).groupBy("device_id", "_span")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_span"))


def _silences(spans: DataFrame, limit: int) -> DataFrame:
    """The gaps after each span: ``device_id``, ``last_seen`` and ``back_at`` (null while a silence lasts)."""
    newest = spans.agg(F.max("last_seen")).scalar()
    back = F.lead("first_seen").over(Window.partitionBy("device_id").orderBy("first_seen"))
    lasting = F.unix_micros(newest) - F.unix_micros("last_seen") > limit
    return spans.select("device_id", "last_seen", back.alias("back_at")).where(
        F.col("device_id").isNotNull() & (F.col("back_at").isNotNull() | lasting))


def silent_devices(spark: SparkSession, data_dir: str, hours: float = 24, run: StreamRun | None = None) -> DataFrame:
    """Devices that sent nothing for more than ``hours``: when they were last seen, and when again.

    The stream keeps each device's spans of life, a few rows however much it sends, so records
    may come late, repeatedly and in any order. Every silence is written to the run's
    ``reports`` once, in the batch that shows it, while it lasts. Returns all silences as known now: a
    late record may have shortened or closed some that were reported.
    """
    run = run or new_run(spark, "silent_devices")
    limit = int(hours * 3_600_000_000)

    def version(batch_id: int) -> str:  # the last two are kept, so a repeated batch finds the one before it
        return f"{run.table('spans')}/version={batch_id % 2}"

    def work(batch: DataFrame, batch_id: int) -> None:
        # within a period no longer than the limit, first and last sign of life say all
        period = F.floor(F.unix_micros("timestamp") / limit)
        seen = batch.where("timestamp IS NOT NULL").groupBy(device_id().alias("device_id"), period.alias("period")).agg(
            F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).drop("period")
        before = read_output(spark, version(batch_id - 1), _SPANS).drop("batch")
        _merged(before.unionByName(seen), limit).withColumn("batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite").parquet(version(batch_id))
        spans = spark.read.schema(_SPANS).parquet(version(batch_id))
        reports = run.table("reports")
        known = (spark.read.schema(f"{_REPORTS}, {BATCH_FOLDER} bigint").parquet(reports).where(F.col(BATCH_FOLDER) < batch_id)
                 if path_exists(spark, reports) else spark.createDataFrame([], _REPORTS))
        new = _silences(spans, limit).join(known, ["device_id", "last_seen"], "left_anti")
        noticed = spans.agg(F.max("last_seen")).scalar().alias("noticed_at")
        new.select("device_id", "last_seen", noticed).write.mode("overwrite").parquet(f"{reports}/{BATCH_FOLDER}={batch_id}")

    run.watch(accel_stream(spark, data_dir, run).select("key", "timestamp"), work).awaitTermination()
    spans = read_output(spark, run.table("spans"), _SPANS)
    last = spans.where(F.col("batch") == spans.agg(F.max("batch")).scalar())
    return _silences(last.select("device_id", "first_seen", "last_seen"), limit)
