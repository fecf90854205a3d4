"""Silences, changing models, accuracy drops and printed messages on made-up input."""

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from strideflow.operators.ordered import shortfalls
from strideflow.plans import activity as A
from strideflow.plans import live
from strideflow.plans.messages import restore_printed_messages
from strideflow.sources.topic import SOURCE_COLUMNS, stream_export
from strideflow.streaming.runner import StreamRun
from strideflow.workspace import current_path, fresh_path, record_current

KIND = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
START = dt.datetime(2026, 1, 1)


def deliver(spark, tmp_path, name, rows):
    spark.createDataFrame(rows, KIND).select(*SOURCE_COLUMNS).coalesce(1).write.parquet(str(tmp_path / name))
    (tmp_path / "topic").mkdir(exist_ok=True)
    shutil.copy(next((tmp_path / name).glob("*.parquet")), tmp_path / "topic" / f"{name}.parquet")


def test_each_silence_is_reported_once_in_any_order(spark, tmp_path):
    draw = np.random.default_rng(2)
    signs = [(f"d{draw.integers(0, 9)}", int(h)) for h in draw.integers(0, 400, 120)] + [("exact", 0), ("exact", 24), ("exact", 48), (None, 420)]
    rows = [(k and k.encode(), None, "t", 0, i, START + dt.timedelta(hours=h), 0) for i, (k, h) in enumerate(signs)]
    folder = fresh_path(spark, "streams", "silence-test")
    for k in range(3):  # late and repeated records, and a new session each time
        deliver(spark, tmp_path, f"part{k}", rows[k::3] + rows[:5])
        got = live.silent_devices(spark, "", run=StreamRun(folder, stream_export(spark, str(tmp_path / "topic")))).collect()
    want = []
    for device in {k for k, _ in signs if k}:
        hours = sorted({h for k, h in signs if k == device})
        want += [(device, a, b) for a, b in zip(hours, [*hours[1:], None]) if (420 if b is None else b) - a > 24]
    hour = lambda t: t and (t - START).total_seconds() / 3600
    assert sorted(map(repr, want)) == sorted(repr((r.device_id, int(hour(r.last_seen)), r.back_at and int(hour(r.back_at)))) for r in got)
    reports = spark.read.parquet(f"{folder}/reports").select("device_id", "last_seen").collect()
    assert len(set(reports)) == len(reports) and {(r.device_id, r.last_seen) for r in got} <= set(map(tuple, reports))


def test_promoted_model_takes_over_and_repeats_keep_theirs(spark, sf001, tmp_path, monkeypatch):
    A.saved_activity_model(spark, sf001)
    first, name = current_path(spark, A.activity_model_name(sf001)), f"switch-test-{tmp_path.name}"
    second = live.ML.save_model(spark, A.fit_activity_model(A.split_windows(spark, sf001)[1]), fresh_path(spark, "models", "second"))
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet").select(*SOURCE_COLUMNS)
    record_current(spark, name, first)
    folder = fresh_path(spark, "streams", "switch-test")

    def run():
        return live.switch_model_in_stream(spark, sf001, StreamRun(folder, stream_export(spark, str(tmp_path / "topic"))), name)

    (tmp_path / "topic").mkdir()
    for k, part in enumerate([raw.where("offset % 2 = 0"), raw.where("offset % 2 = 1")]):
        part.coalesce(1).write.parquet(str(tmp_path / f"p{k}"))
        shutil.copy(next((tmp_path / f"p{k}").glob("*.parquet")), tmp_path / "topic" / f"p{k}.parquet")
        if k == 0:  # made-up failure after the model is chosen; meanwhile another one is promoted
            with monkeypatch.context() as broken, pytest.raises(StreamingQueryException, match="made up"):
                broken.setattr(live, "score_decoded", lambda *_: (_ for _ in ()).throw(OSError("made up")))
                run()
            record_current(spark, name, second)
        got = run()
    from strideflow.plans.messages import decode_accel_messages
    rows = got.collect()
    assert len(rows) == decode_accel_messages(spark, sf001).count()
    assert all(r.model == 1 + r.offset % 2 for r in rows)
    for number, path in ((1, first), (2, second)):
        scored = live.ML.score(live.ML.load_model(path), decode_accel_messages(spark, sf001)).collect()
        want = {(r.partition, r.offset): r.prob for r in scored}
        assert all(r.probability == want[r.partition, r.offset] for r in rows if r.model == number)


def test_shortfalls_match_a_plain_loop(spark):
    draw = np.random.default_rng(3)
    rows = [("hot" if k % 3 else f"d{k % 5}", START + dt.timedelta(minutes=int(draw.integers(0, 900))), k,
             bool(draw.random() < (0.6 if 300 < k < 700 else 0.1))) for k in range(1200)]
    table = spark.createDataFrame(rows, "device string, at timestamp, id long, wrong boolean").repartition(7)
    got = {r.id: r for r in shortfalls(table, "device", ["at", "id"], "wrong", "at", 0.25).collect()}
    assert len(got) == 1200
    level, since = {}, {}
    for device, at, k, wrong in sorted(rows):
        before = level.get(device, 0.0)
        level[device] = before + 0.75 if wrong else max(0.0, before - 0.25)
        if before == 0:
            since[device] = at
        assert got[k].shortfall == level[device] and got[k].since == (since[device] if level[device] else None)


def test_printed_messages_are_read_by_position(spark):
    full = ", ".join(f"{k}.5" for k in range(12))
    texts = [f"{{{full}, 1, 2026-03-02 01:02:03.5}}", f" {{ {full} ,0,2026-03-02 01:02:03, extra}} ", "{NaN, null, -1E-3, 1.5d, x}",
             "{}", "", None, f"{{{full}, 1.0, soon}}"]
    rows = restore_printed_messages(spark.createDataFrame(list(enumerate(texts)), "offset long, text string")).orderBy("offset").collect()
    assert rows[0][1:13] == tuple(k + 0.5 for k in range(12)) == rows[1][1:13] == rows[6][1:13]
    assert [r.activity for r in rows] == [1, 0, None, None, None, None, None]
    assert [r.event_time for r in rows[:2]] == [dt.datetime(2026, 3, 2, 1, 2, 3, 500_000), dt.datetime(2026, 3, 2, 1, 2, 3)]
    assert np.isnan(rows[2].ax1) and rows[2][2:6] == (None, -0.001, None, None) and set(rows[3][1:] + rows[4][1:] + rows[5][1:]) == {None}
    assert rows[6].event_time is None
