"""Remembering which records a run has landed, at about one bit a record.

A record is known by topic, partition and offset. Offsets grow, so a record beyond the
highest one landed in its partition is new, and that is all a batch checks as a rule. Only
records that come late or again are looked up: each batch notes its offsets as bitmaps of
``BLOCK`` offsets, and just the blocks that such records fall in are read.

The notes of a batch are written under its number and read by later batches only, so a
batch repeated after a failure sees what it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.workspace import path_exists

BATCH_FOLDER = "batch_id"
#: Offsets per bitmap (fixed by Spark's bitmap functions).
BLOCK = 32_768

_HIGHEST = "topic string, partition int, highest bigint"
_OFFSETS = "topic string, partition int, block bigint, bits binary"


def _block() -> Column:
    return F.floor(F.col("offset") / BLOCK).alias("block")


def _bit_is_set() -> Column:
    """Whether the record's offset is marked in ``bits``."""
    bit = F.col("offset") % BLOCK
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(1) == 1


class LandedOffsets:
    """The offsets that the batches of a run have landed, kept in a folder."""

    def __init__(self, folder: str):
        self._highest = f"{folder}/highest"
        self._offsets = f"{folder}/offsets"

    def split_off_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch that no earlier batch has landed; notes them all as landed.

        ``rows`` holds each record once and is best kept in memory, as it is read several times.
        """
        spark = rows.sparkSession
        before = f"{self._highest}/{BATCH_FOLDER}={batch_id - 1}"
        known = ({(t, p): h for t, p, h in spark.read.schema(_HIGHEST).parquet(before).collect()}
                 if path_exists(spark, before) else {})
        # one row per partition of the topic
        ranges = rows.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset")).collect()
        highest = known | {(t, p): max(top, known.get((t, p), top)) for t, p, _, top in ranges}
        rows.groupBy("topic", "partition", _block()).agg(
            F.bitmap_construct_agg(F.col("offset") % BLOCK).alias("bits")).write.mode("overwrite").parquet(
                f"{self._offsets}/{BATCH_FOLDER}={batch_id}")
        spark.createDataFrame([(*k, h) for k, h in highest.items()], _HIGHEST).coalesce(1).write.mode(
            "overwrite").parquet(f"{self._highest}/{BATCH_FOLDER}={batch_id}")
        late = [(t, p, low) for t, p, low, _ in ranges if low <= known.get((t, p), low - 1)]
        return self._without_landed(rows, late, batch_id) if late else rows

    def _without_landed(self, rows: DataFrame, late: list[tuple[str, int, int]], batch_id: int) -> DataFrame:
        """``rows`` less those that earlier batches landed; ``late`` has the partitions to look at, and from which offset."""
        wanted = F.lit(False)
        for topic, partition, low in late:
            wanted |= (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("block") >= low // BLOCK)
        spark = rows.sparkSession
        earlier = spark.read.schema(f"{_OFFSETS}, {BATCH_FOLDER} bigint").parquet(self._offsets).where(
            (F.col(BATCH_FOLDER) < batch_id) & wanted)
        landed = earlier.groupBy("topic", "partition", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
        return (rows.withColumn("block", _block()).join(landed, ["topic", "partition", "block"], "left")
                .where(F.col("bits").isNull() | ~_bit_is_set()).select(*rows.columns))
