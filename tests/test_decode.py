"""Strict decoding of narrow messages: every status and every field rule."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from strideflow.functions import json_decode as J
from strideflow.operators.decode import decode_accel, one_per_record, with_starting_offsets

FEATURES = ",".join(f'"acceleration_x{i}":{i}.5' for i in range(1, 13))


def message(extra: str = "", features: str = FEATURES) -> bytes:
    return ("{" + features + (("," + extra) if extra else "") + "}").encode()


def replace_x3(text: str) -> bytes:
    return message(features=FEATURES.replace('"acceleration_x3":3.5', text))


# Made-up payloads for the test, one per rule; (offset, value bytes, expected status).
CASES = [
    (1, message('"activity":1,"timestamp":"2026-03-02T10:00:00.123456Z"'), "valid"),
    (2, b"  \n" + message('"activity":0') + b"\t ", "valid"),
    (3, None, "null_value"),
    (4, b"", "null_value"),
    (5, b"\xef\xbb\xbf" + message(), "malformed"),
    (6, b"[1.0, 2.0]", "malformed"),
    (7, message()[:40], "malformed"),
    (8, message() + b" trailing", "malformed"),
    (9, message() + message(), "malformed"),
    (10, message().replace(b"1.5", b"1.\xff5"), "malformed"),
    (11, replace_x3('"acceleration_x3":"3.5"'), "bad_type"),
    (12, replace_x3('"acceleration_x3":true'), "bad_type"),
    (13, replace_x3('"acceleration_x3":{"v":1}'), "bad_type"),
    (14, replace_x3('"acceleration_x3":[3.5]'), "bad_type"),
    (15, replace_x3('"acceleration_x3":null'), "missing_feature"),
    (16, replace_x3('"Acceleration_x3":3.5'), "missing_feature"),
    (17, replace_x3('"acceleration_x99":3.5'), "missing_feature"),
    (18, replace_x3('"acceleration_x3":NaN'), "non_finite"),
    (19, replace_x3('"acceleration_x3":Infinity'), "non_finite"),
    (20, replace_x3('"acceleration_x3":"NaN"'), "bad_type"),
    (21, replace_x3('"acceleration_x3":3'), "valid"),
    (22, message('"activity":"1","battery":0.4,"note":"' + "x" * 5000 + '"'), "valid"),
    (23, b"   ", "malformed"),
    (24, replace_x3('"acceleration_x3":"walk"').replace(b'"acceleration_x5":5.5', b'"acceleration_x5":null'),
     "bad_type"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(b"dv-1", v, "motion-accel", 0, off, datetime.datetime(2026, 3, 2, 10, 0, 1), 0)
            for off, v, _ in CASES]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    return {r["offset"]: r for r in decode_accel(df).collect()}


@pytest.mark.parametrize("offset,expected", [(o, s) for o, _, s in CASES])
def test_status(decoded, offset, expected):
    assert decoded[offset]["status"] == expected


def test_values_are_read_straight_to_double(decoded):
    row = decoded[1]
    assert [row[f"ax{i}"] for i in range(1, 13)] == [i + 0.5 for i in range(1, 13)]
    assert row["activity"] == 1 and row["device_id"] == "dv-1"
    assert row["event_time"] == datetime.datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert decoded[21]["ax3"] == 3.0
    assert math.isnan(decoded[18]["ax3"]) and decoded[19]["ax3"] == float("inf")


def test_activity_must_be_a_json_integer(decoded):
    assert decoded[22]["activity"] is None
    assert decoded[2]["activity"] == 0


def test_timestamps(spark):
    # Made-up timestamp texts in every accepted and rejected form.
    forms = {
        '"2026-03-02T10:00:00.123456Z"': datetime.datetime(2026, 3, 2, 10, 0, 0, 123456),
        '"2026-03-02T10:00:00.123Z"': datetime.datetime(2026, 3, 2, 10, 0, 0, 123000),
        '"2026-03-02T12:00:00+02:00"': datetime.datetime(2026, 3, 2, 10, 0, 0),
        '"2026-03-02 10:00:00.5"': datetime.datetime(2026, 3, 2, 10, 0, 0, 500000),
        "1772445600": datetime.datetime(2026, 3, 2, 10, 0, 0),
        "1772445600.5": None,
        '"2026-03-02"': None,
        '"yesterday"': None,
        "null": None,
    }
    rows = [(message(f'"timestamp":{t}'), i) for i, t in enumerate(forms)]
    df = spark.createDataFrame(rows, "value binary, offset int").withColumns(
        {"key": F.lit(None).cast("binary"), "topic": F.lit("t"), "partition": F.lit(0)})
    got = {r["offset"]: r["event_time"] for r in decode_accel(df).collect()}
    assert [got[i] for i in range(len(forms))] == list(forms.values())


def test_one_per_record_and_offsets(spark):
    rows = [("t", 0, 1), ("t", 0, 1), ("t", 0, 2), ("t", 1, 5), ("t", 1, 9)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    assert one_per_record(df).count() == 4
    kept = with_starting_offsets(one_per_record(df), {1: 6}).orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset) for r in kept] == [(0, 1), (0, 2), (1, 9)]


def test_status_order_is_declared():
    assert J.STATUSES == ("null_value", "malformed", "bad_type", "missing_feature", "non_finite", "valid")


def test_payloads_that_only_resemble_one_object_have_no_fields(spark):
    # made-up payloads, each a valid message with something wrong around or inside it
    good = "{" + ", ".join(f'"acceleration_x{i}": {i}.5' for i in range(1, 13)) + ', "activity": 1, "timestamp": 5}'
    broken = [good + "]", good + "] trailing", good.replace('"', "'"), good + "," + good, "[" + good + "]",
              good + ',{"#end of payload":"1"}']
    rows = [(bytearray(b"dv-1"), bytearray(t.encode())) for t in [good, f" {good}\n", *broken]]
    rows.append((None, bytearray(good.replace("1.5,", '1.5, "note": "').encode()[:60] + b'\xff"}')))
    got = decode_accel(spark.createDataFrame(rows, "key binary, value binary")).collect()
    assert [r["status"] for r in got] == ["valid"] * 2 + ["malformed"] * 7
    assert all(r["ax1"] is None and r["activity"] is None and r["event_time"] is None for r in got[2:])


def test_event_times_far_in_the_future_are_kept(spark):
    rows = [(None, bytearray(f'{{"timestamp": {t}}}'.encode())) for t in ("253402300800", '"2026-03-02T00:00:00Z\\n"')]
    got = decode_accel(spark.createDataFrame(rows, "key binary, value binary")).selectExpr("unix_micros(event_time) t").collect()
    assert [r["t"] for r in got] == [253402300800 * 10**6, None]
