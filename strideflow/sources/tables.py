"""Parquet tables of a data folder, and the declared schemas of the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NARROW_FEATURES = [f"ax{i}" for i in range(1, 13)]

# The narrow training table as it is declared (no type inference).
WINDOWS_SCHEMA = T.StructType(
    [T.StructField("window_id", T.LongType()),
     T.StructField("device_id", T.StringType()),
     T.StructField("window_start", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in NARROW_FEATURES]
    + [T.StructField("activity", T.IntegerType())])

# Id and label columns of the wide tables; every other column is a feature.
WIDE_NON_FEATURES = ("sample_id", "subject", "activity", "activity_name")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accel_windows")


def har_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "har_train")


def har_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "har_test")


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_manifest")


def wide_feature_columns(columns: list[str]) -> list[str]:
    """Feature columns of a wide table: its header minus id and label columns, in order."""
    skip = set(WIDE_NON_FEATURES)
    return [c for c in columns if c not in skip]
