"""Refitting, tuning, testing on unseen people, and repair of rejected messages."""

import json

import pytest

from strideflow.operators import model as ML
from strideflow.operators.decode import decode_accel
from strideflow.operators.repair import repaired
from strideflow.plans import activity as A

NAMES = [f"acceleration_x{i}" for i in range(1, 13)]


def message(changes=None, drop=()):
    """A made-up message with features 1.5 to 12.5."""
    fields = {n: i + 1.5 for i, n in enumerate(NAMES)} | {"activity": 1} | (changes or {})
    return json.dumps({k: v for k, v in fields.items() if k not in drop})


X2 = ("acceleration_x2",)
# Payloads with deliberate faults, and the value of the second feature after repair (None: beyond repair).
FAULTS = {
    "\ufeff" + message(): 2.5,
    "\ufeff\ufeff" + message(): None,
    "\ufeff " + message({"acceleration_x2": " -25e-1\n"}) + "\n": -2.5,
    message({"Acceleration_X2": 7}, X2): 7.0,
    message({"Acceleration_X2": "7"}, X2): 7.0,
    message({"Acceleration_X2": 7, "ACCELERATION_x2": 7}, X2): None,
    message({"acceleration_x2": None, "Acceleration_x2": 7}): None,
    message({"acceleration_x2": "fast", "Acceleration_x2": 7}): None,
    message({"acceleration_x2": "NaN"}): None,
    message({"acceleration_x2": float("nan")}): None,
    message({"acceleration_x2": "1e999"}): None,
    message({"acceleration_x2": "07"}): None,
    message({"acceleration_x2": "+7"}): None,
    message({"acceleration_x2": ""}): None,
    message({"acceleration_x2": [7]}): None,
    message({"acceleration_x2": True}): None,
    message({}, X2): None,
    message({"acceleration_x2": "7"})[:-1]: None,
    message({"acceleration_x2": "7"}) + "]": None,
    "[" + message() + "]": None,
    "": None,
}


def test_repairs(spark):
    rows = [(None, bytearray(text.encode()), "t", 0, i) for i, text in enumerate(FAULTS)]
    raw = spark.createDataFrame([*rows, (None, None, "t", 0, 99)],
                                "key binary, value binary, topic string, partition int, offset long")
    rejected = decode_accel(raw).where("status <> 'valid'")
    assert rejected.count() == len(FAULTS) + 1
    got = {r["offset"]: r for r in repaired(rejected.select("topic", "partition", "offset", "value", "status")).collect()}
    assert {i: r["ax2"] for i, r in got.items()} == {i: x for i, x in enumerate(FAULTS.values()) if x is not None}
    assert all(r["ax1"] == 1.5 and r["ax12"] == 12.5 and r["activity"] == 1 for r in got.values())
