"""Topic batch jobs against brute force: a plain-Python decoder over every record."""

import datetime
import hashlib
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from strideflow.plans import messages as Mg

FEATURES = [f"acceleration_x{i}" for i in range(1, 13)]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
UTC = datetime.timezone.utc


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_time(v):
    if isinstance(v, str) and ISO.match(v):
        text = v.replace(" ", "T").replace("Z", "+00:00")
        t = datetime.datetime.fromisoformat(text)
        return (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool) and -62135596800 <= v <= 253402300799:
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=v)
    return None


def decode(value: bytes | None):
    """(status, features, activity, event_time) of one payload, by the decode rules."""
    if value is None or len(value) == 0:
        return "null_value", None, None, None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text.strip(" \t\n\r")) if text.strip(" \t\n\r").startswith("{") else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return "malformed", None, None, None
    fields = [obj.get(n) for n in FEATURES]
    values = [float(v) if is_number(v) else None for v in fields]
    activity = obj.get("activity")
    activity = activity if is_number(activity) and isinstance(activity, int) and -2**31 <= activity < 2**31 else None
    event_time = parse_time(obj.get("timestamp"))
    if any(v is not None and not is_number(v) for v in fields):
        status = "bad_type"
    elif any(v is None for v in fields):
        status = "missing_feature"
    elif any(math.isnan(v) or math.isinf(v) for v in values):
        status = "non_finite"
    else:
        status = "valid"
    return status, values, activity, event_time


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    table = pq.read_table(f"{data_dir}/accel_messages.parquet").to_pylist()
    records = {}
    for r in table:
        records.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return data_dir, records


def test_statuses_and_values_match_python(spark, case):
    data_dir, records = case
    got = {(r.topic, r.partition, r.offset): r
           for r in Mg.accel_records(spark, data_dir).dropDuplicates(["topic", "partition", "offset"]).collect()}
    assert set(got) == set(records)
    for key, rec in records.items():
        status, values, activity, event_time = decode(rec["value"])
        row = got[key]
        assert row["status"] == status, (key, rec["value"][:200])
        if status == "valid":
            assert [row[f"ax{i}"] for i in range(1, 13)] == values
            assert row["activity"] == activity
            assert row["event_time"] == event_time, (key, rec["value"][-80:])


def test_outcome_counts(spark, case):
    data_dir, records = case
    want = {}
    for rec in records.values():
        s = decode(rec["value"])[0]
        want[s] = want.get(s, 0) + 1
    got = {r["status"]: r["records"] for r in Mg.accel_decode_outcomes(spark, data_dir).collect()}
    assert got == want


def test_redeliveries(spark, case):
    data_dir, records = case
    groups = {}
    for rec in records.values():
        if rec["value"]:
            groups.setdefault((rec["key"], rec["value"]), []).append(rec["timestamp"])
    want = sorted((k.decode() if k is not None else None, hashlib.md5(v).hexdigest(), len(ts))
                  for (k, v), ts in groups.items() if len(ts) >= 2)
    got = sorted((r["device_id"], r["value_md5"], r["copies"])
                 for r in Mg.redelivered_accel_messages(spark, data_dir).collect())
    assert got == want


def test_lateness_and_latency(spark, case):
    data_dir, records = case
    lags = {}
    for rec in records.values():
        event_time = decode(rec["value"])[3]
        if event_time is not None:
            broker = rec["timestamp"].astimezone(UTC).replace(tzinfo=None)
            lags.setdefault(rec["partition"], []).append((broker - event_time).total_seconds())
    late = {r["partition"]: r for r in Mg.late_message_report(spark, data_dir).collect()}
    for p, values in lags.items():
        assert late[p]["timed_records"] == len(values)
        assert late[p]["late_records"] == sum(v > 600 for v in values)
        assert abs(late[p]["max_lag_seconds"] - max(values)) < 1e-6
    quantiles = {r["partition"]: r for r in Mg.message_latency_quantiles(spark, data_dir).collect()}
    for p, values in lags.items():
        ordered, n = sorted(values), len(values)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - quantiles[p][name]) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_devices_per_day(spark, case):
    data_dir, records = case
    days = {}
    for rec in records.values():
        day = rec["timestamp"].astimezone(UTC).date()
        days.setdefault(day, set())
        if rec["key"] is not None:
            days[day].add(rec["key"])
    got = {r["day"]: r["devices"] for r in Mg.distinct_devices_per_day(spark, data_dir).collect()}
    assert set(got) == set(days)
    for day, keys in days.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys)


def test_any_kafka_shaped_source(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    first = raw.where("partition = 0")
    got = Mg.decode_accel_messages(spark, "/unused", source=first)
    assert got.select("partition").distinct().collect() == [] or \
        {r[0] for r in got.select("partition").distinct().collect()} == {0}
    assert got.count() == Mg.decode_accel_messages(spark, sf001).where("partition = 0").count()


def test_quarantine_and_single_precision_route(spark, sf001):
    decoded = Mg.accel_records(spark, sf001)
    bad = {tuple(r) for r in decoded.where("status <> 'valid'").select("topic", "partition", "offset", "status").collect()}
    rejected = Mg.quarantine_accel_messages(spark, sf001).collect()
    assert {(r["topic"], r["partition"], r["offset"], r["status"]) for r in rejected} == bad != set()
    assert len(rejected) == len(bad)
    valid = Mg.decode_accel_messages(spark, sf001)
    legacy = Mg.extract_accel_fields_legacy(spark, sf001).select("topic", "partition", "offset", "ax1")
    near = valid.selectExpr("topic", "partition", "offset", "ax1 AS exact").join(legacy, ["topic", "partition", "offset"])
    assert near.where("abs(ax1 - exact) <= 1e-6 * greatest(1, abs(exact))").count() == valid.count() == legacy.count()
