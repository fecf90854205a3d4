"""Reading large CSV files by many tasks, although their texts may hold line breaks.

A line break within quotes does not end a record, and whether a line lies within quotes
depends on all lines before it. Lines with an odd number of quotes open or close a quoted
text. They are counted per part of a file (as Spark splits it), and a running sum over the
parts tells where each one stands. Only parts that hold such lines are ordered, and only
the records they cut are put together again; all other lines are parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.functions.names import quoted
from strideflow.sources.csv import CSV_TEXT
from strideflow.workspace import fresh_path


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV files with a declared schema, each read by as many tasks as its size asks for.

    Gives the rows that ``read_csv`` gives with the same schema: UTF-8, quotes only around
    whole fields, doubled within them. All files are read once beforehand to count quotes. A header that
    differs from the schema's names, or a quote that is never closed, is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value")
    odd = (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd")
    parts = lines.groupBy("file", "start").agg(
        F.count_if(odd).alias("odd_lines"), F.min("line").alias("first"), F.min_by("value", "line").alias("header"))
    earlier = F.sum("odd_lines").over(Window.partitionBy("file").orderBy("start")) - F.col("odd_lines")
    # written, so that its size is known: one row per part of a file usually goes to all tasks
    known = fresh_path(spark, "tables", "csv-parts")
    parts.select("file", "start", "odd_lines", earlier.alias("before"), F.when(F.col("start") == 0, F.col("first")).alias("first"),
                 F.when(F.col("start") == 0, F.col("header")).alias("header")).write.parquet(known)
    parts = spark.read.parquet(known)
    _check(parts, schema)

    # in files whose lines end with a carriage return too, it belongs to the line break
    crlf = parts.where("start = 0").select("file", F.endswith("header", F.lit("\r")).alias("crlf"))
    placed = lines.join(parts.drop("header").join(crlf, "file"), ["file", "start"]).where("first IS NULL OR line > first")
    calm = placed.where("odd_lines = 0").select("*", F.col("before").alias("opened"), F.lit(False).alias("odd"))
    upto = Window.partitionBy("file", "start").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    mixed = placed.where("odd_lines > 0").select("*", odd)
    mixed = mixed.withColumn("opened", F.col("before") + F.sum(F.col("odd").cast("long")).over(upto) - F.col("odd").cast("long"))
    every = calm.unionByName(mixed)
    inside = F.col("opened") % 2 == 1
    whole = every.where(~inside & ~F.col("odd")).select("value", "crlf")
    cut = every.where(inside | F.col("odd")).groupBy("file", (F.col("opened") - F.col("opened") % 2).alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines"), F.any_value("crlf").alias("crlf"))
    joined = cut.select(F.array_join("lines.value", "\n").alias("value"), "crlf")
    text = F.when(F.col("crlf"), F.regexp_replace(F.regexp_replace("value", "\r$", ""), "\r\n", "\n")).otherwise(F.col("value"))
    fields = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    records = whole.unionByName(joined).select(text.alias("text")).where("text != ''")
    return records.select(F.from_csv("text", fields, CSV_TEXT | {"mode": "FAILFAST"}).alias("row")).select("row.*")


def _check(parts: DataFrame, schema: T.StructType) -> None:
    """Fail if a file's header is not the schema's or a quote in it is never closed."""
    cells = [f"c{i}" for i in range(len(schema) + 1)]
    header = F.from_csv(F.regexp_replace("header", "\r$", ""), ", ".join(f"{c} string" for c in cells), CSV_TEXT)
    found = F.transform(F.array(*[header[c] for c in cells]), F.lower)
    wanted = F.array(*[F.lit(f.name.lower()) for f in schema.fields], F.lit(None).cast("string"))
    other = parts.where("start = 0").where(~found.eqNullSafe(wanted)).select("file", "header").first()
    if other:
        raise ValueError(f"the header of {other['file']} does not match the schema: {other['header']}")
    open_end = parts.groupBy("file").agg(F.sum("odd_lines").alias("odd")).where("odd % 2 = 1").first()
    if open_end:
        raise ValueError(f"a quote in {open_end['file']} is never closed")
