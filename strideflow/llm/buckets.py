"""Comparing the rows that share a bucket, however full a bucket is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bucket with more rows is cut into parts of about this size; each pair of parts is a block.
BLOCK_ROWS = 4096


def pair_blocks(rows: DataFrame, keys: list[str], member: str, full: DataFrame | None = None,
                block_rows: int | None = None) -> DataFrame:
    """Lay out rows so that every two rows of a bucket meet in exactly one block.

    Buckets are the distinct values of ``keys``. Adds ``own`` (the row's part of its
    bucket), ``part_a`` and ``part_b`` (the two parts that the block compares) and
    ``block``. A full bucket spreads over many blocks of bounded size, and no pair is left
    out. ``full`` may name the buckets that need more than one part, with their
    ``bucket_rows``; otherwise buckets are counted, and those with one row dropped.
    """
    if full is None:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1")
        sized = rows.join(sizes, keys)
    else:
        sized = rows.join(full, keys, "left")
    parts = F.ceil(F.coalesce("bucket_rows", F.lit(1)) / (block_rows or BLOCK_ROWS)).cast("int")
    return (sized.withColumn("own", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("part_a", F.least("own", "other"))
            .withColumn("part_b", F.greatest("own", "other"))
            .withColumn("block", F.xxhash64(*keys, "part_a", "part_b"))
            .drop("bucket_rows", "other"))


def gathered(rows: DataFrame) -> DataFrame:
    """Bring the rows of each block together, in order, as ``whole_blocks`` expects them."""
    return rows.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no block is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1]))
        if last > 0 or (held and held[-1].column("block")[-1].as_py() != block[0]):
            yield from _table([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    yield from _table(held)


def _table(batches: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if rows := [b for b in batches if b.num_rows]:
        yield pa.Table.from_batches(rows).combine_chunks()


def pairs(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of all pairs within a block, in pieces no longer than the rows."""
    i = np.arange(len(block))
    for step in range(1, len(block)):
        i = i[:np.searchsorted(i, len(block) - step)]
        i = i[block[i] == block[i + step]]
        if not len(i):
            return
        yield i, i + step


def merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of i and j; ``label`` holds each position's smallest known group member."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
