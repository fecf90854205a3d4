"""Train/test splits: by key hash (repeatable anywhere) or at random (seeded)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.hashing import key_bucket

TRAIN = "train"
TEST = "test"


def with_keyed_part(df: DataFrame, key: str, seed: int = 100, test_from: int = 85) -> DataFrame:
    """Add ``bucket`` (0..99, from the key hash) and ``part``: test when bucket >= test_from.

    Row-local: no shuffle, no sort, and the same key lands in the same part on any
    cluster, partitioning or rerun.
    """
    bucket = key_bucket(F.col(key), seed)
    return (df.withColumn("bucket", bucket)
            .withColumn("part", F.when(F.col("bucket") >= test_from, F.lit(TEST)).otherwise(F.lit(TRAIN))))


def with_random_part(df: DataFrame, test_weight: float = 0.15, seed: int = 100) -> DataFrame:
    """Add ``part`` drawn at random: test with probability ``test_weight``.

    One pass with a per-row uniform draw; every row lands in exactly one part, as in
    a seeded two-way random split. Which rows go where depends on partitioning.
    """
    return df.withColumn("part", F.when(F.rand(seed) < F.lit(1.0 - test_weight), F.lit(TRAIN))
                         .otherwise(F.lit(TEST)))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.85, 0.15),
                 seed: int = 100) -> tuple[DataFrame, DataFrame]:
    """Two DataFrames, as ``DataFrame.randomSplit(weights, seed)`` gives them."""
    first, second = df.randomSplit(list(weights), seed)
    return first, second
