"""Monitoring jobs against plain-Python versions of what they state."""

import random
from itertools import groupby

import numpy as np
import pyspark.sql.functions as F
import pytest

from strideflow.operators.ordered import distribution_distances, episodes
from strideflow.plans import activity as A
from strideflow.plans import messages as Mg
from strideflow.plans import monitoring as W
from strideflow.plans import streams as S
from strideflow.sources.tables import NARROW_FEATURES
from tests.conftest import duck, rows_of


def brute_distance(a, b):
    a, b = np.sort(a), np.sort(b)
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_label_agreement_equals_its_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = duck(data_dir, ["accel_windows", "accel_reingested"]).execute(W.LABEL_AGREEMENT_SQL).fetchall()
    assert rows_of(W.windows_label_agreement(spark, data_dir).collect()) == rows_of(want)


def test_feature_drift_equals_brute_force(spark, sf001):
    got = {(r["day"], r["feature"]): r for r in W.daily_feature_drift(spark, sf001).collect()}
    days = {(r["topic"], r["partition"], r["offset"]): r["day"] for r in spark.read.parquet(
        f"{sf001}/accel_messages.parquet").selectExpr("topic", "partition", "offset", "to_date(timestamp) AS day").collect()}
    live = Mg.decode_accel_messages(spark, sf001).toPandas()
    live["day"] = [days[k] for k in zip(live.topic, live.partition, live.offset)]
    training = A.labelled_windows(spark, sf001).where("usable").toPandas()
    assert len(got) == 12 * live.day.nunique()
    for (day, feature), r in got.items():
        values = live[live.day == day][feature].to_numpy()
        assert (r["training_rows"], r["live_rows"]) == (len(training), len(values))
        assert r["distance"] == pytest.approx(brute_distance(training[feature].to_numpy(), values), abs=1e-12)


def test_distances_with_ties_and_without_a_base(spark):
    base = spark.createDataFrame([(float(x % 5),) for x in range(50)], "v double")
    same = spark.createDataFrame([("a", float(x % 5)) for x in range(10)] + [("b", 9.0)], "k string, v double")
    got = {r["k"]: r["distance"] for r in distribution_distances(base, same, ["v"], "k").collect()}
    assert got == {"a": 0.0, "b": 1.0}
    none = distribution_distances(base.limit(0), same, ["v"], "k").collect()
    assert [(r["base_rows"], r["distance"]) for r in none] == [(0, None)] * 2


def test_episodes_join_over_ranges(spark):
    draw = random.Random(3)
    rows = [(g, t, int(draw.random() < p)) for g, p, n in (("long", 0.01, 900), ("mixed", 0.5, 300), ("one", 0, 1))
            for t in range(n)]
    got = episodes(spark.createDataFrame(rows, "g string, t long, v int").repartition(7), "g", ["t"], "v", "t")
    want = []
    for g, own in groupby(rows, key=lambda r: r[0]):
        for k, (v, run) in enumerate(groupby(own, key=lambda r: r[2])):
            run = list(run)
            want.append((g, k + 1, v, run[0][1], run[-1][1], len(run)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_timeline_equals_plain_python(spark, sf001):
    scored = A.saved_activity_model(spark, sf001).transform(
        Mg.accel_records(spark, sf001).where("status = 'valid' AND key IS NOT NULL AND event_time IS NOT NULL"))
    once = {}
    for r in scored.select("key", "value", "topic", "partition", "offset", "event_time", "prediction").collect():
        found = (r["topic"], r["partition"], r["offset"]), r["event_time"], r["prediction"]
        key = bytes(r["key"]), bytes(r["value"])
        once[key] = min(once.get(key, found), found)
    order = sorted((k[0].decode(), time, place, int(p)) for k, (place, time, p) in once.items())
    want = []
    for device, own in groupby(order, key=lambda r: r[0]):
        for n, (p, run) in enumerate(groupby(own, key=lambda r: r[3])):
            run = list(run)
            want.append((device, n + 1, p, run[0][1], run[-1][1], len(run)))
    assert sorted(map(tuple, W.device_activity_timeline(spark, sf001).collect())) == sorted(want)


def test_run_report_adds_up(spark, sf001):
    run = S.run_activity_scoring(spark, sf001, A.saved_activity_model(spark, sf001))
    report = W.scoring_run_report(spark, run.root)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet").groupBy("topic", "partition").agg(
        F.count_distinct("offset"), F.min("offset"), F.max("offset"))
    assert rows_of(report.select("topic", "partition", "records", "first_offset", "last_offset").collect()) == rows_of(raw.collect())
    sums = report.agg(F.sum("scored"), F.sum("labelled"), F.sum("correct")).first()
    live = S.stream_live_accuracy(spark, sf001, run=run).first()
    assert tuple(sums) == (S.scored_rows(spark, run).count(), live["labelled_rows"], live["correct"])
    assert report.where("records <> scored + rejected").count() == 0


def test_scoring_run_resumes_with_its_own_model(spark, sf001):
    from strideflow.sources.topic import stream_export
    from strideflow.streaming.runner import StreamRun
    from strideflow.workspace import fresh_path
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    topic, folder = fresh_path(spark, "tables", "deliveries"), fresh_path(spark, "streams", "sessions")
    nowhere = fresh_path(spark, "tables", "nothing")
    raw.where("offset % 2 = 0").write.parquet(topic)
    S.resume_scoring_run(spark, sf001, StreamRun(folder, stream_export(spark, topic)))
    raw.write.mode("append").parquet(topic)
    # later sessions find the model in the run's folder, not in the data folder
    sessions = S.resume_scoring_run(spark, nowhere, StreamRun(folder, stream_export(spark, topic)))
    last = S.resume_scoring_run(spark, nowhere, StreamRun(folder, stream_export(spark, topic))).orderBy("session").collect()
    outcomes = Mg.accel_records(spark, sf001).select("topic", "partition", "offset", "status").distinct().groupBy(
        F.col("offset") % 2).agg(F.count_if(F.col("status") == "valid"), F.count_if(F.col("status") != "valid")).collect()
    want = [(k + 1, good, bad) for k, good, bad in sorted(map(tuple, outcomes))]
    assert sorted(map(tuple, sessions.collect()))[:2] == want
    assert tuple(last[2]) == (3, 0, 0)
