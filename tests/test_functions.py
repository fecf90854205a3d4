"""Column functions checked against brute force: float route, key hash, names, logic."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strideflow.functions.floats import via_single_precision
from strideflow.functions.hashing import key_bucket
from strideflow.functions.logic import all_of, any_of
from strideflow.functions.names import plain_name


def shortest_float32(x: float) -> float:
    return float(str(np.float32(x)))


def test_single_precision_examples(spark):
    df = spark.createDataFrame([(0.1,), (9.8625,), (0.123456789,), (None,), (-3.0,), (1e-7,)], "x double")
    got = [r[0] for r in df.select(via_single_precision(F.col("x"))).collect()]
    assert got == [0.1, 9.8625, 0.12345679, None, -3.0, 1e-7]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_single_precision_matches_shortest_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(via_single_precision(F.col("x"))).collect()]
    assert got == [shortest_float32(v) for v in values]


def test_key_bucket_matches_md5(spark):
    keys = [0, 1, 4100000000002, 9_000_000_000_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(key_bucket("k")).collect()]
    want = [int(hashlib.md5(f"100:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want


def test_plain_names():
    assert plain_name("tBodyAcc-mean()-X") == "tbodyacc_mean_x"
    assert plain_name("fBodyAcc-bandsEnergy()-1,8.1") == "fbodyacc_bandsenergy_1_8_1"
    assert plain_name("angle(tBodyAccJerkMean),gravityMean)") == "angle_tbodyaccjerkmean_gravitymean"


def test_wide_logic_matches_python(spark):
    n = 100
    rows = [tuple(bool((i >> (j % 7)) & 1) if j else None for j in range(n)) for i in range(20)]
    schema = ", ".join(f"c{j} boolean" for j in range(n))
    df = spark.createDataFrame(rows, schema)
    cols = [F.col(f"c{j}") for j in range(n)]
    got = df.select(all_of(cols).alias("a"), any_of(cols).alias("o")).collect()
    for r, g in zip(rows, got):
        assert bool(g["o"]) == any(v for v in r if v is not None)
        assert bool(g["a"]) is False  # the null first column never makes all true


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-999999, max_value=999999), min_size=200, max_size=200),
       st.lists(st.integers(min_value=-8, max_value=8), min_size=200, max_size=200))
def test_single_precision_short_decimals(spark, mantissas, exponents):
    values = [float(f"{m}e{e}") for m, e in zip(mantissas, exponents)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(via_single_precision(F.col("x"))).collect()]
    assert got == [shortest_float32(v) for v in values]
