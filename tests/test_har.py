"""The wide track: tables against reference SQL, feature order, model and stream laws."""

import pytest

from strideflow.functions.names import plain_name
from strideflow.plans import har as H
from tests.conftest import duck, rows_of


@pytest.mark.parametrize("job,sql", [(H.har_message_schema, H.MESSAGE_SCHEMA_SQL),
                                     (H.har_activity_names, H.ACTIVITY_NAMES_SQL),
                                     (H.har_subject_overlap, H.SUBJECT_OVERLAP_SQL),
                                     (H.har_split_summary, H.SPLIT_SUMMARY_SQL),
                                     (H.har_feature_columns, H.FEATURE_COLUMNS_SQL),
                                     (H.assemble_har_features, H.ASSEMBLED_FEATURES_SQL),
                                     (H.har_duplicate_samples, H.DUPLICATE_SAMPLES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir, ["har_train", "har_test", "feature_manifest"])
    assert rows_of(job(spark, data_dir).collect()) == rows_of(con.execute(sql).fetchall())


def test_feature_columns_follow_the_manifest(spark, sf01):
    cols = [r["column_name"] for r in H.har_feature_columns(spark, sf01).orderBy("position").collect()]
    manifest = [r["column_name"] for r in H.har_message_schema(spark, sf01).orderBy("position").collect()]
    assert len(cols) == 561 and cols == [plain_name(n) for n in manifest[:561]]


def test_assembled_features_are_unchanged(spark, sf01):
    arrays = {r["sample_id"]: r["features"] for r in H.assemble_har_features(spark, sf01).collect()}
    train = spark.read.parquet(f"{sf01}/har_train.parquet").limit(5).collect()
    cols = H.feature_columns(spark, sf01)
    for row in train:
        if row["sample_id"] in arrays:
            assert arrays[row["sample_id"]] == [row[c] for c in cols]


def test_profile_against_python(spark, sf01):
    prof = {r["position"]: r for r in H.har_feature_profile(spark, sf01).collect()}
    cols = H.feature_columns(spark, sf01)
    rows = spark.read.parquet(f"{sf01}/har_train.parquet").select(cols[0], cols[300]).collect()
    for pos, idx in [(1, 0), (301, 1)]:
        values = [r[idx] for r in rows if r[idx] is not None and r[idx] == r[idx]]
        assert prof[pos]["present"] == len(values)
        assert abs(prof[pos]["mean"] - sum(values) / len(values)) < 1e-12
        assert prof[pos]["min"] == min(values) and prof[pos]["max"] == max(values)


def test_split_summary(spark, sf01):
    got = {r["part"]: r for r in H.har_split_summary(spark, sf01).collect()}
    assert got["train"]["rows"] == 37 and got["train"]["num_features"] == 561


def test_duplicates_cover_both_tables(spark, odd):
    for r in H.har_duplicate_samples(spark, odd).collect():
        assert r["copies"] == r["in_train"] + r["in_test"] >= 2


@pytest.mark.slow
def test_model_quality_and_stream_parity(spark, sf1):
    report = H.train_har_model(spark, sf1).collect()[0]
    assert report["num_features"] == 561 and report["num_classes"] == 7 and report["num_trees"] == 90
    assert report["train_rows"] >= 300 and report["accuracy"] >= 0.75
    again = H.evaluate_saved_har_model(spark, sf1).collect()[0]
    assert abs(again["accuracy"] - report["accuracy"]) < 1e-12
    for p in H.score_har_test(spark, sf1).collect():
        assert abs(sum(p["probability"]) - 1) < 1e-9 and p["probability"][0] == 0
    parity = H.har_stream_batch_parity(spark, sf1).collect()[0]
    assert parity["stream_rows"] == parity["batch_rows"] > 0
    assert parity["missing_rows"] == 0 and parity["mismatched_predictions"] == 0


def test_no_usable_rows_is_a_clear_error(spark, odd):
    from strideflow.operators.model import NoTrainingRows
    with pytest.raises(NoTrainingRows):
        H.fit_har_model(spark, odd)


def _wide_status(value, features):
    import json
    import math
    if value is None or len(value) == 0:
        return "null_value"
    try:
        text = value.decode("utf-8").strip(" \t\n\r")
        obj = json.loads(text) if text.startswith("{") else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return "malformed"
    fields = [obj.get(n) for n in features]

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    if any(v is not None and not number(v) for v in fields):
        return "bad_type"
    if any(v is None for v in fields):
        return "missing_feature"
    if any(math.isnan(float(v)) or math.isinf(float(v)) for v in fields):
        return "non_finite"
    return "valid"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_wide_outcomes_match_python(spark, data_root, folder):
    import pyarrow.parquet as pq
    data_dir = f"{data_root}/{folder}"
    names = [r["column_name"] for r in sorted(pq.read_table(f"{data_dir}/feature_manifest.parquet").to_pylist(),
                                              key=lambda r: r["position"])]
    features = [n for n in names if n not in ("subject", "Activity", "ActivityName")]
    records = {}
    for r in pq.read_table(f"{data_dir}/har_messages.parquet").to_pylist():
        records.setdefault((r["topic"], r["partition"], r["offset"]), r)
    want = {}
    for rec in records.values():
        s = _wide_status(rec["value"], features)
        want[s] = want.get(s, 0) + 1
    got = {r["status"]: r["records"] for r in H.har_decode_outcomes(spark, data_dir).collect()}
    assert got == want


def test_wide_stream_scores_equal_the_pipeline(spark, sf01):
    # Few small trees: the scores' route matters here, not their quality.
    from strideflow.operators import model as ML
    from strideflow.workspace import fresh_path
    model = H.fit_har_model(spark, sf01, ML.ForestSettings(num_trees=3, max_depth=3))
    path = ML.save_model(spark, model, fresh_path(spark, "models", "small-wide"))
    parity = H.har_stream_batch_parity(spark, sf01, model_path=path).collect()[0]
    assert parity["stream_rows"] == parity["batch_rows"] > 0
    assert parity["missing_rows"] == 0 and parity["mismatched_predictions"] == 0
    # rows scored from one vector get what the whole pipeline gives their columns
    features = H.feature_columns(spark, sf01)
    rows = H._usable(H.har_test(spark, sf01), features)
    packed = rows.selectExpr("'t' topic", "0 partition", "sample_id offset", "activity Activity", "'valid' status",
                             f"array({', '.join(reversed(features))}) feature_values")
    got = H._score_har(model, packed, features[::-1]).select("offset", "prediction").collect()
    want = model.transform(rows).select("sample_id", "prediction").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) != []


def test_wide_records_land_without_their_features(spark, sf1, monkeypatch):
    from strideflow.operators import model as ML
    from strideflow.streaming.runner import StreamRun, new_run
    landed, land = [], StreamRun.land
    monkeypatch.setattr(StreamRun, "land", lambda run, records, *rest: (landed.append(records.columns), land(run, records, *rest))[1])
    run = H.run_har_scoring(spark, sf1, H.fit_har_model(spark, sf1, ML.ForestSettings(num_trees=2, max_depth=2)), new_run(spark, "wide"))
    # copies are dropped after landing begins, so features would be exchanged and kept
    assert "feature_values" not in landed[0] and "features" not in landed[0]
    scores, rejected = (spark.read.parquet(run.table(name)) for name in ("scores", "rejected"))
    assert scores.where("probability IS NULL OR prediction IS NULL").isEmpty()
    got = [(r["topic"], r["partition"], r["offset"], r["status"], r["value_bytes"]) for r in rejected.collect()]
    want = H.quarantine_har_messages(spark, sf1).select("topic", "partition", "offset", "status", "value_bytes")
    assert sorted(got) == sorted(map(tuple, want.collect())) != []


def test_wide_records_and_their_scores_match_python(spark, sf1):
    import json
    from collections import Counter

    from strideflow.operators import model as ML
    from strideflow.workspace import fresh_path
    names = [r["column_name"] for r in H.har_message_schema(spark, sf1).orderBy("position").collect()]
    features = names[:561]
    records = {(r["topic"], r["partition"], r["offset"]): r["value"]
               for r in spark.read.parquet(f"{sf1}/har_messages.parquet").collect()}
    want = {k: _wide_status(v, features) for k, v in records.items()}

    decoded = {(r["topic"], r["partition"], r["offset"]): r for r in H.decode_har_stream(spark, sf1).collect()}
    assert {k: r["status"] for k, r in decoded.items()} == want
    for key in [k for k, status in want.items() if status == "valid"]:
        sent, got = json.loads(records[key]), decoded[key]
        assert got["feature_values"] == [float(sent[n]) for n in features]
        assert got["Activity"] == sent["Activity"] and got["ActivityName"] == sent["ActivityName"]

    rejected = {(r["topic"], r["partition"], r["offset"]): (r["status"], r["value_bytes"])
                for r in H.quarantine_har_messages(spark, sf1).collect()}
    assert rejected == {k: (s, None if records[k] is None else len(records[k])) for k, s in want.items() if s != "valid"}

    # Few small trees: the figures' arithmetic matters here, not the model's quality.
    path = ML.save_model(spark, H.fit_har_model(spark, sf1, ML.ForestSettings(num_trees=3, max_depth=3)),
                         fresh_path(spark, "models", "small-wide"))
    pairs = Counter((r["activity"], int(r["prediction"])) for r in H.score_har_test(spark, sf1, path).collect())
    assert {(r["activity"], r["prediction"]): r["rows"] for r in H.har_confusion_counts(spark, sf1, path).collect()} == pairs
    live = [r for r in H.score_har_stream(spark, sf1, path).collect() if r["Activity"] is not None]
    correct = sum(r["prediction"] == r["Activity"] for r in live)
    assert tuple(H.har_stream_live_accuracy(spark, sf1, path).first()) == (len(live), correct, correct / len(live))
