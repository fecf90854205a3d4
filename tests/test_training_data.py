"""Merged windows, doubtful labels and splits without leakage, against plain Python and SQL."""

import hashlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from strideflow.operators import groups, overlap
from strideflow.plans import training_data as T
from strideflow.sources.tables import NARROW_FEATURES
from strideflow.workspace import fresh_path
from tests.conftest import duck, rows_of


def bucket(key):
    return int(hashlib.md5(f"100:{key}".encode()).hexdigest()[:8], 16) % 100


def test_merged_windows_match_the_reference(spark, odd):
    disputed = fresh_path(spark, "tables", "disputed-test")
    got = T.consolidate_training_windows(spark, odd, disputed)
    want = duck(odd, ["accel_windows", "accel_reingested"]).execute(T.CONSOLIDATED_WINDOWS_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert rows_of(got.collect()) == rows_of(want.fetchall())
    votes = got.agg(F.sum("votes")).first()[0] + (spark.read.parquet(disputed).agg(F.sum("votes")).first()[0] or 0)
    assert votes == T._both_ingestions(spark, odd).count()


def overlapping(a, b, shortest):
    return a[1] == b[1] and any(x[2][-n:] == y[2][:n] for x, y in ((a, b), (b, a)) for n in range(shortest, len(a[2]) + 1))


def test_overlaps_match_all_pairs(spark):
    # made-up windows cut from short repeating signals, so that they overlap in chains; some are constant
    draw = np.random.default_rng(1)
    rows = []
    for k in range(150):
        signal = draw.integers(0, 3, 40).astype(float)
        at = draw.integers(0, 30)
        rows.append((k, "ab"[k % 2] if k % 5 else None, (signal if k % 4 else np.zeros(40))[at:at + 6].tolist()))
    names = [f"s{i}" for i in range(6)]
    windows = spark.createDataFrame([(k, d, k % 3 == 0, *[-0.0 if k % 2 and not v else v for v in x]) for k, d, x in rows],
                                    "id long, device string, test boolean, " + ", ".join(f"{n} double" for n in names))
    pairs = [(a[0], b[0]) for a, b in combinations(rows, 2) if overlapping(a, b, 4)]
    group = list(range(150))
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.node: r.component for r in overlap.overlap_groups(windows, "id", "device", names, 4).collect()}
    assert [found.get(k, k) for k in range(150)] == group and len(set(group)) > 5
    leaking = {t for a, b in pairs for t, o in ((a, b), (b, a)) if t % 3 == 0 and o % 3}
    assert overlap.leaking_rows(windows, "test", "id", "device", names, 4) == len(leaking) > 10


def test_leaking_rows_of_several_splits_come_from_one_exchange(spark, monkeypatch):
    # made-up windows: 1 to 4 overlap in a chain, 5 stands alone
    rows = [(k, "a", k in (1, 5), k in (1, 2, 3, 4), k == 5, *[float(10 * (k == 5) + k + i) for i in range(4)]) for k in range(1, 6)]
    names = [f"s{i}" for i in range(4)]
    windows = spark.createDataFrame(rows, "id long, device string, one boolean, chain boolean, last boolean, " + ", ".join(f"{n} double" for n in names))
    made, ends = [], overlap._ends
    monkeypatch.setattr(overlap, "_ends", lambda *args: (made.append(1), ends(*args))[1])
    assert overlap.leaking_rows_by_split(windows, ["one", "chain", "last"], "id", "device", names, 3) == {"one": 1, "chain": 0, "last": 0}
    assert len(made) == 1


def test_split_without_leakage(spark, sf001):
    from strideflow.operators.model import load_model
    path = fresh_path(spark, "models", "leakage-test")
    plain, grouped = sorted(T.train_without_leakage(spark, sf001, path).collect(), reverse=True)
    rows = [r.window_id for r in T._both_ingestions(spark, sf001).collect()]
    assert plain.test_rows == sum(bucket(i) >= 85 for i in rows) and grouped.leaking_rows == 0 < plain.leaking_rows
    assert plain.train_rows + plain.test_rows == grouped.train_rows + grouped.test_rows == len(rows)
    assert load_model(path) and 0.5 < grouped.auc <= 1


def test_mislabelled_windows_come_first(spark, sf01, tmp_path):
    # every fiftieth window gets the wrong label on purpose; copies of a window share a fold
    table = spark.read.parquet(f"{sf01}/accel_windows.parquet")
    flipped = F.when(F.col("window_id") % 50 == 0, 1 - F.col("activity")).otherwise(F.col("activity"))
    table.withColumn("activity", flipped).write.parquet(str(tmp_path / "accel_windows.parquet"))
    got = T.find_mislabelled_windows(spark, str(tmp_path)).collect()
    suspect = [r for r in got if r.suspect]
    planted = [r for r in suspect if r.window_id % 50 == 0]
    assert len(planted) > 0.5 * sum(r.window_id % 50 == 0 for r in got) and len(suspect) < 0.25 * len(got)
    values = {r.window_id: tuple(r[c] for c in NARROW_FEATURES) for r in table.collect()}
    first = {}
    for r in got:
        first[values[r.window_id]] = min(first.get(values[r.window_id], r.window_id), r.window_id)
    assert all(r.fold == bucket(first[values[r.window_id]]) % 3 for r in got)
    usual = {label: np.mean([r.probability_1 if label else 1 - r.probability_1 for r in got if r.activity == label]) for label in (0, 1)}
    for r in got:
        other = 1 - r.probability_1 if r.activity else r.probability_1
        assert r.suspect == (other >= usual[1 - r.activity] - 1e-12 and other > 0.5) or abs(other - usual[1 - r.activity]) < 1e-9


def test_components_of_chains_and_crowds(spark, monkeypatch):
    monkeypatch.setattr(groups, "CROWD", 5)
    chain = [(k, k + 1) for k in range(100, 180)]
    crowd = [(k, 7) for k in range(1000, 1300)] + [(1299, 2), (5, 5)]
    found = groups.components(spark.createDataFrame(chain + crowd, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 100 for k in range(101, 181)} | {k: 2 for k in [7, *range(1000, 1300)]}
    assert groups.components(spark.createDataFrame([], "a string, b string")).count() == 0
