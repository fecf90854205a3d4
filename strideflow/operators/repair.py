"""Repairing narrow messages that were rejected for a fault of their producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.functions import json_decode as J
from strideflow.operators.decode import (ACCEL_MESSAGE_SCHEMA, ACCEL_OUTPUT_NAMES, ACCEL_WIRE_FEATURES, COORDINATES,
                                         NARROW_FEATURES, decode_payload)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_JSON_NUMBER = r"^[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\r]*\z"


def _feature(name: str) -> Column:
    """The number in a field, or in the only field whose name differs in letter case alone."""
    exact = F.filter("_fields", lambda f: f["key"] == name)
    alike = F.filter("_fields", lambda f: F.lower(f["key"]) == name)
    # of a repeated name the last field counts, as in regular decoding
    text = (F.when(F.size(exact) > 0, F.get(exact, F.size(exact) - 1)["value"])
            .when(F.size(alike) == 1, F.get(alike, F.lit(0))["value"]))
    number = F.regexp_extract(text, _JSON_NUMBER, 1).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def repaired(rejected: DataFrame) -> DataFrame:
    """Rejected records whose twelve features are finite numbers after repair.

    ``rejected`` has the coordinates, ``value`` and ``status``. A leading byte-order mark is
    dropped, a feature under a name in the wrong letter case is taken if it is the only one,
    and a number sent as text counts as that number. Returns the coordinates, ``status``,
    the features and ``activity``; records with any other fault are left out.
    """
    marked = F.substring("value", 1, 3) == F.lit(_BYTE_ORDER_MARK)
    value = F.when(marked, F.expr("substring(value, 4)")).otherwise(F.col("value"))
    plain = rejected.select(*COORDINATES, F.col("status").alias("reason"), value.alias("value"))
    decoded = decode_payload(plain, ACCEL_MESSAGE_SCHEMA, ACCEL_WIRE_FEATURES, ACCEL_OUTPUT_NAMES)
    text = J.payload_text(F.col("value"))
    # a generator, so that the payload is parsed once for all features
    fields = decoded.select(*COORDINATES, "reason", "activity", text.alias("_text"), F.inline_outer(F.array(F.struct(
        J.parse_fields(text).alias("_parsed")))))
    whole = fields.where(J.one_object(F.col("_parsed"), F.col("_text"))).select(
        *COORDINATES, "reason", "activity", F.inline_outer(F.array(F.struct(
            F.map_entries(F.get("_parsed", F.lit(0))).alias("_fields")))))
    values = whole.select(*COORDINATES, F.col("reason").alias("status"), "activity", F.inline_outer(F.array(F.struct(
        *[_feature(wire).alias(name) for wire, name in zip(ACCEL_WIRE_FEATURES, NARROW_FEATURES)]))))
    return values.dropna(subset=NARROW_FEATURES).select(*COORDINATES, "status", *NARROW_FEATURES, "activity")
