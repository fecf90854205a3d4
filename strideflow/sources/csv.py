"""Header CSV files: write a table out and read it back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# What the reader makes of a field with nothing in it, to tell it from a quoted empty text.
NO_VALUE = "\x00null"
# Timestamps keep microseconds and their zone across a CSV round trip.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# How texts and values are written in a record.
CSV_TEXT = {"sep": ",", "escape": "\"", "nullValue": NO_VALUE, "nanValue": "NaN", "timestampFormat": CSV_TIMESTAMP_FORMAT}


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """UTF-8, header row, comma separator, empty fields for null, NaN as the text NaN."""
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .option("header", True).option("sep", ",").option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "\"\"").option("escape", "\"")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV files.

    With a schema no inference pass runs: the files are scanned once, by the query.
    Without one, types are inferred as a plain ``read.csv(header, inferSchema)`` does.
    Texts may hold line breaks, so each file is read by one task; ``read_large_csv`` cuts large
    files. A header that does not match the schema's names and order is an error.
    """
    reader = (spark.read.options(**CSV_TEXT).option("header", True).option("multiLine", True)
              .option("enforceSchema", False).option("mode", "FAILFAST"))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_presplit(spark: SparkSession, base_path: str,
                  files: tuple[str, str, str, str] = ("train_X.csv", "train.csv", "test_X.csv", "test.csv"),
                  schema: T.StructType | None = None) -> dict[str, DataFrame]:
    """A dataset kept as labelled and feature-only train/test CSV files under one folder.

    Returns the four tables as ``trainx``, ``train``, ``testx`` and ``test``. Types are
    inferred once, from the labelled training file, and go with the column names: each
    file may have its columns in an order of its own. Only headers are read before a
    table is used.
    """
    paths = dict(zip(("trainx", "train", "testx", "test"), (f"{base_path.rstrip('/')}/{f}" for f in files)))
    labelled = schema or read_csv(spark, paths["train"]).schema
    fields = {f.name: f for f in labelled.fields}

    def read(path: str) -> DataFrame:
        header = spark.read.option("header", True).csv(path).columns
        return read_csv(spark, path, T.StructType([fields[c] for c in header]))

    return {name: read(path) for name, path in paths.items()}
