"""Decoding topic records: narrow accelerometer messages and wide activity messages.

Each record keeps its coordinates (topic, partition, offset); copies of a record
(rows equal in those three) are one record. Decoding is row-local, so it runs
before any shuffle and the shuffle that drops copies carries decoded columns
only, never the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.functions import json_decode as J
from strideflow.functions.names import quoted
from strideflow.sources.tables import NARROW_FEATURES

COORDINATES = ["topic", "partition", "offset"]
ACCEL_WIRE_FEATURES = [f"acceleration_x{i}" for i in range(1, 13)]

# The fixed 14-field narrow message: twelve x-axis samples, the label and the event time.
ACCEL_MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ACCEL_WIRE_FEATURES]
    + [T.StructField("activity", T.IntegerType()),
       T.StructField("timestamp", T.TimestampType())])

# Wire names to model names.
ACCEL_OUTPUT_NAMES = {**dict(zip(ACCEL_WIRE_FEATURES, NARROW_FEATURES)),
                      "timestamp": "event_time"}


def device_id(key: Column | None = None) -> Column:
    """The record key as UTF-8 text; null when the key is null."""
    return (key if key is not None else F.col("key")).cast("string")


def computed_once(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns, given as SQL expressions, that are evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter or projection
    that references it; for a JSON parse referenced by a dozen checks that means a
    dozen parses per row. Columns produced by a generator are opaque to it, so they
    are emitted through ``inline_outer`` over a one-element array: one output row per
    input row, computed once.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return df.select("*", F.expr(f"inline_outer(array(named_struct({fields})))"))


def decode_payload(df: DataFrame, schema: T.StructType, feature_fields: list[str],
                   output_names: dict[str, str] | None = None,
                   value_col: str = "value") -> DataFrame:
    """Add the decoded fields of ``value`` and the record's ``status``.

    Adds ``feature_values`` (array of doubles over ``feature_fields``, in order; null
    where a value is missing or of the wrong type), one column per other declared
    field (typed as declared, named by ``output_names``) and ``status``.
    """
    output_names = output_names or {}
    feature_set = set(feature_fields)
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in feature_fields if n not in declared]
    if missing:
        raise ValueError(f"feature fields not in the schema: {missing}")
    names = list(declared)
    vcol = [f"_v{i}" for i in range(len(feature_fields))]
    text = df.withColumn("_text", J.payload_text(F.col(value_col)))
    # Both parses and the decoded values are computed once per row.
    parsed = text.select("*", F.inline_outer(F.array(F.struct(
        J.parse_typed(F.col("_text"), schema).alias("_tya"),
        J.parse_text(F.col("_text"), names).alias("_txa")))))
    parsed = parsed.select("*", J.one_object(F.col("_txa"), F.col("_text")).alias("_ok"))
    # a payload that is not one object has no fields at all
    parsed = parsed.select("*", *[F.when(F.col("_ok"), F.get(F.col(a), F.lit(0))).alias(b)
                                  for a, b in (("_tya", "_ty"), ("_txa", "_tx"))])

    def ty(n: str) -> str:
        return J.field_sql("_ty", n)

    def tx(n: str) -> str:
        return J.field_sql("_tx", n)

    values = {v: J.number_sql(ty(n), tx(n)) for v, n in zip(vcol, feature_fields)}
    values.update({output_names.get(n, n): J.typed_sql(ty(n), tx(n), dtype)
                   for n, dtype in declared.items() if n not in feature_set})
    valued = computed_once(parsed, values)
    status = J.status_sql(quoted(value_col), "_text", "_ok", [tx(n) for n in feature_fields], vcol)
    decoded = valued.select("*", F.expr(f"array({', '.join(vcol)})").alias("feature_values"),
                            F.expr(status).alias("status"))
    return decoded.drop("_text", "_tya", "_txa", "_ok", "_ty", "_tx", *vcol)


def decode_accel(df: DataFrame) -> DataFrame:
    """Narrow records with device_id, ax1..ax12, activity, event_time and status added."""
    decoded = decode_payload(df, ACCEL_MESSAGE_SCHEMA, ACCEL_WIRE_FEATURES, ACCEL_OUTPUT_NAMES)
    return decoded.select(
        "*", device_id(F.col("key")).alias("device_id"),
        *[F.get(F.col("feature_values"), i).alias(n) for i, n in enumerate(NARROW_FEATURES)])


def one_per_record(df: DataFrame) -> DataFrame:
    """Drop copies of a record (rows equal in topic, partition and offset).

    Project the columns a job needs before calling this: copies are identical in
    every column, so the shuffle then moves only those columns.
    """
    return df.dropDuplicates(COORDINATES)


def with_starting_offsets(df: DataFrame, starts: dict[int, int] | None) -> DataFrame:
    """Keep records at or after their partition's starting offset.

    A partition not listed starts at its first record. The condition compares plain
    columns with literals, so Parquet skips row groups by it.
    """
    if not starts:
        return df
    wanted = ~F.col("partition").isin(*[int(p) for p in starts])
    for p, o in sorted(starts.items()):
        wanted |= (F.col("partition") == int(p)) & (F.col("offset") >= int(o))
    return df.where(wanted)
