"""Narrow-table jobs against their reference SQL, on the regular and the odd tables."""

import math

import pytest

from strideflow.plans import windows as W
from tests.conftest import duck, rows_of

CASES = [
    (W.count_windows, W.WINDOW_COUNT_SQL),
    (W.preview_windows, W.FIRST_WINDOWS_SQL),
    (W.windows_quality_report, W.WINDOWS_QUALITY_SQL),
    (W.validate_training_windows, W.REJECTED_WINDOWS_SQL),
    (W.duplicate_windows, W.DUPLICATE_WINDOWS_SQL),
    (W.windows_per_device, W.WINDOWS_PER_DEVICE_SQL),
    (W.keyed_split_windows, W.KEYED_SPLIT_SQL),
    (W.assemble_window_features, W.WINDOW_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(job(spark, data_dir).collect())
    want = rows_of(duck(data_dir, ["accel_windows"]).execute(sql).fetchall())
    assert got == want


def test_random_split_sizes(spark, sf01):
    parts = W.random_split_windows(spark, sf01)
    n = parts.count()
    test_rows = parts.where("part = 'test'").count()
    assert parts.select("window_id").distinct().count() == n
    assert abs(test_rows - 0.15 * n) <= 4 * math.sqrt(0.1275 * n) + 1


def test_quantiles_within_rank_error(spark, sf01):
    q = {r["feature"]: r for r in W.window_feature_quantiles(spark, sf01).collect()}
    usable = W.assemble_window_features(spark, sf01).collect()
    n = len(usable)
    for i in range(12):
        values = sorted(r["features"][i] for r in usable)
        for name, p in [("q01", 0.01), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)]:
            got = q[f"ax{i + 1}"][name]
            ranks = [k + 1 for k, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_csv_round_trip(spark, odd, tmp_path):
    from strideflow.sources.csv import write_csv
    from strideflow.sources.tables import windows
    path = str(tmp_path / "windows_csv")
    write_csv(windows(spark, odd), path)
    back = W.read_windows_csv(spark, path)
    assert back.schema == windows(spark, odd).schema or back.dtypes == windows(spark, odd).dtypes
    assert rows_of(back.collect()) == rows_of(windows(spark, odd).collect())
