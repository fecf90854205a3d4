"""Jobs over the narrow labelled table: counts, previews, quality, splits, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import quality as Q
from strideflow.operators.split import with_keyed_part, with_random_part
from strideflow.sources.large_csv import read_large_csv
from strideflow.sources.tables import NARROW_FEATURES, WINDOWS_SCHEMA, windows
from strideflow.workspace import fresh_path

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "count_windows",
    "preview_windows",
    "read_windows_csv",
    "windows_quality_report",
    "validate_training_windows",
    "duplicate_windows",
    "windows_per_device",
    "keyed_split_windows",
    "random_split_windows",
    "assemble_window_features",
    "window_feature_quantiles",
]


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the narrow table, invalid and repeated windows included."""
    return windows(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def preview_windows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` windows with the smallest ids, unchanged (a reproducible quick look).

    A top-n by key: each task keeps its n smallest, so only n rows per task move.
    """
    return windows(spark, data_dir).orderBy("window_id").limit(n)


def windows_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows, label balance and each kind of defect, in one row."""
    return Q.windows_quality(windows(spark, data_dir))


def validate_training_windows(spark: SparkSession, data_dir: str,
                              rejected_path: str | None = None) -> DataFrame:
    """Windows the model cannot use, with the first reason, written to their own table."""
    rejected = Q.rejected_windows(windows(spark, data_dir))
    path = rejected_path or fresh_path(spark, "tables", "rejected_windows")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows ingested more than once under different ids."""
    groups = Q.repeated_groups(windows(spark, data_dir), "window_id", keep=["device_id", "window_start"])
    return groups.select(F.col("first_id").alias("first_window_id"), "copies",
                         "device_id", "window_start")


def windows_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: windows, usable, moving, first and last start (skew made visible)."""
    return Q.per_device(windows(spark, data_dir))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows(spark, data_dir).where(Q.usable_window())


def keyed_split_windows(spark: SparkSession, data_dir: str, seed: int = 100,
                        test_from: int = 85) -> DataFrame:
    """Usable windows with their key-hash bucket and part."""
    return with_keyed_part(_usable(spark, data_dir).select("window_id"), "window_id",
                           seed, test_from).select("window_id", "bucket", "part")


def random_split_windows(spark: SparkSession, data_dir: str, test_weight: float = 0.15,
                         seed: int = 100) -> DataFrame:
    """Usable windows assigned at random, about 85% train and 15% test."""
    return with_random_part(_usable(spark, data_dir).select("window_id"),
                            test_weight, seed).select("window_id", "part")


def assemble_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable windows with ax1..ax12 packed in order into one array."""
    return _usable(spark, data_dir).select(
        "window_id", F.array(*[F.col(c) for c in NARROW_FEATURES]).alias("features"), "activity")


def window_feature_quantiles(spark: SparkSession, data_dir: str,
                             probs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of each narrow feature over the usable windows."""
    q = Q.feature_quantiles(_usable(spark, data_dir), NARROW_FEATURES, list(probs))
    names = ["q01", "q25", "q50", "q75", "q99"] if len(probs) == 5 else [f"q{i}" for i in range(len(probs))]
    return q.select("feature", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def read_windows_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The narrow table from header CSV files, read with the declared schema (no
    inference pass): UTF-8, header row, empty fields for null, NaN as text and ISO
    timestamps with microseconds and zone, as ``sources.csv.write_csv`` writes them. Large
    files are cut and read by many tasks."""
    return read_large_csv(spark, csv_path, WINDOWS_SCHEMA)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what
# the deterministic jobs above return; the tests compare each job with its statement.

WINDOW_COUNT_SQL = "SELECT count(*) AS rows FROM accel_windows"

FIRST_WINDOWS_SQL = "SELECT * FROM accel_windows ORDER BY window_id LIMIT 3"

_USABLE = ("(" + " AND ".join(f"ax{i} IS NOT NULL AND NOT isnan(ax{i})" for i in range(1, 13))
           + " AND activity IN (0, 1))")
_ANY_NULL = "(" + " OR ".join(f"ax{i} IS NULL" for i in range(1, 13)) + ")"
_ANY_NAN = "(" + " OR ".join(f"coalesce(isnan(ax{i}), false)" for i in range(1, 13)) + ")"
_ALL_BUT_ID = "device_id, window_start, " + ", ".join(f"ax{i}" for i in range(1, 13)) + ", activity"

WINDOWS_QUALITY_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {_USABLE}) AS usable_rows,
       count(*) FILTER (WHERE {_USABLE} AND activity = 1) AS moving_rows,
       count(*) FILTER (WHERE {_USABLE} AND activity = 0) AS still_rows,
       count(*) FILTER (WHERE {_ANY_NULL}) AS null_feature_rows,
       count(*) FILTER (WHERE {_ANY_NAN}) AS nan_feature_rows,
       count(*) FILTER (WHERE activity IS NULL) AS unlabelled_rows,
       count(*) FILTER (WHERE activity IS NOT NULL AND activity NOT IN (0, 1)) AS bad_label_rows,
       count(*) FILTER (WHERE device_id IS NULL) AS no_device_rows,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM accel_windows
                                              GROUP BY {_ALL_BUT_ID})) AS repeated_rows
FROM accel_windows
"""

REJECTED_WINDOWS_SQL = f"""
SELECT window_id, CASE WHEN activity IS NULL THEN 'missing_label'
                       WHEN activity NOT IN (0, 1) THEN 'bad_label'
                       WHEN {_ANY_NULL} THEN 'null_feature'
                       ELSE 'nan_feature' END AS reason
FROM accel_windows WHERE NOT coalesce({_USABLE}, false)
"""

DUPLICATE_WINDOWS_SQL = f"""
SELECT min(window_id) AS first_window_id, count(*) AS copies, device_id, window_start
FROM accel_windows GROUP BY {_ALL_BUT_ID} HAVING count(*) >= 2
"""

WINDOWS_PER_DEVICE_SQL = f"""
SELECT device_id, count(*) AS windows,
       count(*) FILTER (WHERE {_USABLE}) AS usable_windows,
       count(*) FILTER (WHERE {_USABLE} AND activity = 1) AS moving_windows,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM accel_windows GROUP BY device_id
"""

KEYED_SPLIT_SQL = f"""
SELECT window_id, bucket, CASE WHEN bucket >= 85 THEN 'test' ELSE 'train' END AS part
FROM (SELECT window_id,
             CAST(CAST('0x' || substr(md5('100:' || CAST(window_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)
               AS bucket
      FROM accel_windows WHERE {_USABLE})
"""

WINDOW_FEATURES_SQL = f"""
SELECT window_id, [{", ".join(f"ax{i}" for i in range(1, 13))}] AS features, activity
FROM accel_windows WHERE {_USABLE}
"""
