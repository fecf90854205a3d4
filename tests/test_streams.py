"""Streaming laws: stream equals batch, restarts neither lose nor repeat records."""

import shutil

import pyspark.sql.functions as F
import pytest
from pyspark.errors import StreamingQueryException

from strideflow.plans import messages as Mg
from strideflow.plans import streams as S
from strideflow.streaming.runner import StreamRun
from strideflow.workspace import fresh_path

COORDS = ["topic", "partition", "offset"]
WHOLE = {"records": lambda rows: rows}


def keys(df):
    return sorted(tuple(r) for r in df.select(*COORDS).collect())


def test_topic_read_once_per_record(spark, odd):
    records = S.read_accel_topic(spark, odd)
    raw = spark.read.parquet(f"{odd}/accel_messages.parquet")
    assert records.count() == raw.select(*COORDS).distinct().count()
    assert records.columns == raw.columns


def test_landing_equals_batch_decode(spark, odd):
    landed = S.land_accel_stream(spark, odd)
    valid = landed.where("status = 'valid'").drop("broker_time", "status")
    batch = Mg.decode_accel_messages(spark, odd)
    assert sorted(map(tuple, valid.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    outcomes = {r["status"]: r["records"] for r in Mg.accel_decode_outcomes(spark, odd).collect()}
    got = {r["status"]: r["count"] for r in landed.groupBy("status").count().collect()}
    assert got == outcomes


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    # Replay the export as two files dropped into a folder one after the other.
    src = tmp_path / "topic"
    src.mkdir()
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    first, second = raw.where("partition < 4"), raw.where("partition >= 4")
    first.coalesce(1).write.parquet(str(tmp_path / "a"))
    second.coalesce(1).write.parquet(str(tmp_path / "b"))
    part_a = next((tmp_path / "a").glob("*.parquet"))
    part_b = next((tmp_path / "b").glob("*.parquet"))
    shutil.copy(part_a, src / "a.parquet")
    run = StreamRun(fresh_path(spark, "streams", "restart-test"))
    from strideflow.sources.topic import stream_export
    from strideflow.streaming.runner import read_output

    def once():
        stream = stream_export(spark, str(src))
        run.land(stream, WHOLE)
        return read_output(spark, run.table("records"), stream.schema)

    assert once().count() == first.select(*COORDS).distinct().count()
    assert once().count() == first.select(*COORDS).distinct().count()  # restart, nothing new
    shutil.copy(part_b, src / "b.parquet")
    out = once()
    assert out.count() == raw.select(*COORDS).distinct().count()
    assert out.select(*COORDS).distinct().count() == out.count()


def test_scoring_stream_equals_batch(spark, sf001):
    r = S.stream_batch_parity(spark, sf001).collect()[0]
    assert r["stream_rows"] == r["batch_rows"] > 0
    assert r["missing_rows"] == 0 and r["mismatched_predictions"] == 0


def test_rejected_output_complements_scores(spark, sf001):
    from strideflow.plans import activity as A
    model = A.saved_activity_model(spark, sf001)
    run = S.run_activity_scoring(spark, sf001, model)
    scored, rejected = S.scored_rows(spark, run), S.rejected_rows(spark, run)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet").select(*COORDS).distinct()
    assert scored.count() + rejected.count() == raw.count()
    assert rejected.where("status = 'valid'").count() == 0


def test_offsets_split_is_a_union(spark, sf001):
    whole = Mg.decode_accel_from_offsets(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    mids = {r["partition"]: r["m"] for r in raw.groupBy("partition").agg(
        F.percentile_approx("offset", 0.5).alias("m")).collect()}
    later = Mg.decode_accel_from_offsets(spark, sf001, starts=mids)
    earlier = whole.join(later.select(*COORDS), COORDS, "left_anti")
    assert keys(earlier) + keys(later) == keys(whole) or sorted(keys(earlier) + keys(later)) == keys(whole)
    assert keys(Mg.decode_accel_from_offsets(spark, sf001, starts={})) == keys(whole)


def test_strict_policy_halts(spark, sf001):
    r = S.halt_stream_on_invalid(spark, sf001).collect()[0]
    assert r["halted"] is True and "invalid record" in r["error"]
    landed = S.land_accel_stream(spark, sf001)
    stops = landed.where("status <> 'valid'").groupBy("topic", "partition").agg(F.min("offset").alias("stop"))
    before = landed.join(stops, ["topic", "partition"], "left").where("stop IS NULL OR offset < stop")
    assert r["scored_rows"] == before.count()


def test_failed_batch_is_replayed_once(spark, sf001):
    stream = S.stream_export(spark, f"{sf001}/accel_messages.parquet")
    run = StreamRun(fresh_path(spark, "streams", "failure-test"))

    def fail(rows):
        raise OSError("disk full (made up for this test)")

    with pytest.raises(StreamingQueryException, match="disk full"):
        run.land(stream, WHOLE, then=fail)
    run.land(stream, WHOLE)
    out = S.read_output(spark, run.table("records"), stream.schema)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    assert keys(out) == keys(raw.select(*COORDS).distinct())


def test_reports_read_an_existing_run(spark, sf001, tmp_path):
    from strideflow.plans import activity as A
    scoring = S.run_activity_scoring(spark, sf001, A.saved_activity_model(spark, sf001))
    landing = StreamRun(fresh_path(spark, "streams", "landing-test"))
    landed = S.land_accel_stream(spark, sf001, run=landing).count()
    nowhere = str(tmp_path)  # holds no topic, so a report that read one would fail
    counts = S.stream_confusion_counts(spark, nowhere, run=scoring).collect()
    assert sum(r["records"] for r in counts) == S.scored_rows(spark, scoring).count() > 0
    rates = S.stream_invalid_rate_by_device(spark, nowhere, run=landing).collect()
    assert sum(r["records"] for r in rates) == landed
    assert all(abs(r["invalid_share"] - r["invalid"] / r["records"]) < 1e-12 for r in rates)


def test_features_and_served_scores_cover_valid_records(spark, sf001):
    valid = Mg.decode_accel_messages(spark, sf001)
    features = S.accel_stream_features(spark, sf001)
    assert keys(features) == keys(valid)
    joined = features.join(valid, COORDS).where("features[0] <> ax1 OR features[11] <> ax12")
    assert joined.count() == 0
    served = S.train_and_serve_activity_stream(spark, sf001)
    assert keys(served) == keys(valid)
    assert served.where("prediction NOT IN (0, 1) OR abs(probability[0] + probability[1] - 1) > 1e-9").count() == 0


@pytest.mark.parametrize("job", [S.stream_live_accuracy, S.stream_confusion_counts,
                                 S.stream_prediction_share_by_device])
def test_live_reports_add_up(spark, sf001, job):
    valid = Mg.decode_accel_messages(spark, sf001).count()
    out = job(spark, sf001).collect()
    if job is S.stream_confusion_counts:
        assert sum(r["records"] for r in out) == valid
    elif job is S.stream_prediction_share_by_device:
        assert sum(r["scored"] for r in out) == valid
    else:
        assert out[0]["labelled_rows"] <= valid


def test_hourly_counts_keep_late_records(spark, sf001):
    out = S.device_hourly_message_counts(spark, sf001)
    landed = S.land_accel_stream(spark, sf001).where("event_time IS NOT NULL")
    assert out.agg(F.sum("records")).collect()[0][0] == landed.count()


def test_copies_in_later_batches_land_once(spark, sf001, tmp_path):
    # A second export file repeats part of the first one (a re-export) and adds new records.
    src = tmp_path / "topic"
    src.mkdir()
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    first = raw.where("partition < 5")
    second = raw.where("partition >= 3")
    first.coalesce(1).write.parquet(str(tmp_path / "a"))
    second.coalesce(1).write.parquet(str(tmp_path / "b"))
    shutil.copy(next((tmp_path / "a").glob("*.parquet")), src / "a.parquet")
    from strideflow.sources.topic import stream_export
    from strideflow.streaming.runner import read_output
    run = StreamRun(fresh_path(spark, "streams", "copies-test"))

    stream = stream_export(spark, str(src))
    run.land(stream, WHOLE)
    shutil.copy(next((tmp_path / "b").glob("*.parquet")), src / "b.parquet")
    run.land(stream_export(spark, str(src)), WHOLE)
    out = read_output(spark, run.table("records"), stream.schema)
    assert out.count() == raw.select(*COORDS).distinct().count()
    assert out.select(*COORDS).distinct().count() == out.count()


def test_continuous_trigger_runs_until_stopped(spark, sf001):
    from strideflow.sources.topic import stream_export
    from strideflow.streaming.runner import read_output
    run = StreamRun(fresh_path(spark, "streams", "continuous-test"), every="1 second")
    stream = stream_export(spark, f"{sf001}/accel_messages.parquet")
    query = run.start(stream, WHOLE)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    out = read_output(spark, run.table("records"), stream.schema)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    assert out.count() == raw.select(*COORDS).distinct().count()


def test_hourly_prediction_share_adds_up(spark, sf001):
    out = S.stream_hourly_prediction_share(spark, sf001).collect()
    timed_valid = Mg.decode_accel_messages(spark, sf001).where("event_time IS NOT NULL").count()
    assert sum(r["scored"] for r in out) == timed_valid
    for r in out:
        assert r["event_hour"].minute == 0 and r["event_hour"].second == 0
        assert abs(r["moving_share"] - r["predicted_moving"] / r["scored"]) < 1e-12


def test_late_and_repeated_records_land_once_in_any_order(spark, tmp_path):
    # made-up records: sparse offsets over several bitmap blocks, delivered out of order and repeatedly
    from strideflow.sources.topic import SOURCE_COLUMNS, stream_export
    from strideflow.streaming.runner import read_output

    def deliver(name, offsets, topic="t"):
        rows = [(b"k", b"v", topic, o % 3, o, None, 0) for o in offsets]
        kind = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, kind).select(*SOURCE_COLUMNS).coalesce(1).write.parquet(str(tmp_path / name))
        (tmp_path / "topic").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / name).glob("*.parquet")), tmp_path / "topic" / f"{name}.parquet")

    run = StreamRun(fresh_path(spark, "streams", "late-test"))
    deliveries = [range(60_000, 140_000, 7), range(0, 100_000, 5), [3, 3, 99_999, 200_000], range(0, 140_001, 7), [32_767, 32_768]]
    want = set()
    for k, offsets in enumerate(deliveries):
        deliver(f"d{k}", offsets)
        want |= set(offsets)
        stream = stream_export(spark, str(tmp_path / "topic"))
        if k == 2:  # made-up failure: the batch is written, but not done
            with pytest.raises(StreamingQueryException, match="made up"):
                run.land(stream, WHOLE, then=lambda rows: (_ for _ in ()).throw(OSError("made up")))
        run.land(stream, WHOLE)
    deliver("other", [3], topic="u")
    run.land(stream_export(spark, str(tmp_path / "topic")), WHOLE)
    got = [(r.topic, r.offset) for r in read_output(spark, run.table("records"), stream.schema).collect()]
    assert sorted(got) == sorted([("t", o) for o in want] + [("u", 3)])
