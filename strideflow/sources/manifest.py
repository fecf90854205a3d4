"""The wide column manifest: field names of wide messages, in order, and their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.sources.tables import feature_manifest

# Manifest names that are not features, and their types; every other name is a double.
WIDE_FIELD_TYPES = {"subject": "int", "Activity": "int", "ActivityName": "string"}
_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType()}


def field_type(name: Column) -> Column:
    """'int' for subject and Activity, 'string' for ActivityName, else 'double' (exact names)."""
    out = F.lit("double")
    for n, t in reversed(list(WIDE_FIELD_TYPES.items())):
        out = F.when(name == F.lit(n), F.lit(t)).otherwise(out)
    return out


def manifest_types(manifest: DataFrame) -> DataFrame:
    """position, column_name (unchanged) and data_type for each manifest row."""
    return manifest.select(F.col("position").cast("int").alias("position"), "column_name",
                           field_type(F.col("column_name")).alias("data_type"))


_NAMES: dict[tuple[str, str], list[str]] = {}


def manifest_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The manifest's names in position order.

    The manifest is a fixed-size column list (one row per field of a wide message),
    not data that grows, so it is read to the driver to build a schema, once per
    application and data folder.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _NAMES:
        rows = feature_manifest(spark, data_dir).orderBy("position").select("column_name").collect()
        _NAMES[key] = [r[0] for r in rows]
    return list(_NAMES[key])


def wide_message_schema(names: list[str]) -> T.StructType:
    """One typed field per manifest name, in order."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[WIDE_FIELD_TYPES.get(n, "double")]) for n in names])


def wide_feature_names(names: list[str]) -> list[str]:
    """The manifest names that are features (all but the id and label fields)."""
    return [n for n in names if n not in WIDE_FIELD_TYPES]
