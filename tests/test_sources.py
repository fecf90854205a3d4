"""CSV sources, positional extraction and the console sink."""

import pytest
from pyspark.sql import functions as F

from strideflow.functions.positional import positional_fields, single_precision_fields, struct_text
from strideflow.sources.csv import read_csv, read_presplit, write_csv
from strideflow.streaming.runner import show_stream


def test_presplit_reuses_the_training_schema(spark, sf001, tmp_path):
    train = spark.read.parquet(f"{sf001}/har_train.parquet").select("sample_id", "tbodyacc_mean_x", "activity")
    test = spark.read.parquet(f"{sf001}/har_test.parquet").select("sample_id", "tbodyacc_mean_x", "activity")
    base = tmp_path / "wide"
    for name, df in [("train.csv", train), ("test.csv", test),
                     ("train_X.csv", train.select("tbodyacc_mean_x")), ("test_X.csv", test.select("tbodyacc_mean_x"))]:
        write_csv(df.coalesce(1), str(base / name))
    tables = read_presplit(spark, str(base))
    assert tables["train"].count() == train.count() and tables["test"].count() == test.count()
    assert tables["test"].schema == tables["train"].schema
    assert tables["trainx"].columns == ["tbodyacc_mean_x"]


def test_positional_fields(spark):
    df = spark.createDataFrame([("{1.5, 2, x}",), ("{7}",)], "t string")
    cols = positional_fields(F.col("t"), [("a", 0, "double"), ("b", 1, "int"), ("c", 2, "double")])
    rows = df.select(*cols).collect()
    assert [tuple(r) for r in rows] == [(1.5, 2, None), (7.0, None, None)]


def test_struct_text_route(spark):
    # Made-up payload for the test.
    df = spark.createDataFrame([('{"a": 0.1, "b": 0.123456789}',)], "p string")
    row = df.select(*single_precision_fields(F.col("p"), ["a", "b"], ["x", "y"])).collect()[0]
    assert row["x"] == 0.1 and abs(row["y"] - 0.12345679) < 1e-12
    assert df.select(struct_text(F.struct(F.lit(1), F.lit("z")))).collect()[0][0] == "{1, z}"


def test_console_sink_takes_every_record(spark, sf001):
    from strideflow.sources.topic import stream_export
    query = show_stream(stream_export(spark, f"{sf001}/accel_messages.parquet").select("topic", "offset"))
    assert query.awaitTermination(60)
    raw = spark.read.parquet(f"{sf001}/accel_messages.parquet")
    assert sum(p["numInputRows"] for p in query.recentProgress) == raw.count() > 0


def test_kafka_options_list_every_partition():
    import json

    from strideflow.sources.topic import LATEST, kafka_offsets, kafka_options
    options = kafka_options("broker:9092", "motion-accel", {1: 40}, partitions=3)
    assert json.loads(options["startingOffsets"]) == {"motion-accel": {"0": -2, "1": 40, "2": -2}}
    assert json.loads(kafka_offsets("t", {0: 9}, 2, LATEST)) == {"t": {"0": 9, "1": -1}}
    assert kafka_options("broker:9092", "motion-accel")["startingOffsets"] == "earliest"
    for starts, partitions in (({1: 40}, None), ({3: 40}, 3)):
        with pytest.raises(ValueError):
            kafka_options("broker:9092", "motion-accel", starts, partitions)


def test_command_line_options_fit_the_job():
    from strideflow.__main__ import arguments
    live = arguments(["score_activity_stream", "/data", "--run", "/runs/a", "--every", "10 seconds",
                      "--kafka", "broker:9092", "--topic", "motion-accel"])
    assert (live.run, live.every, live.topic) == ("/runs/a", "10 seconds", "motion-accel")
    for wrong in (["count_windows", "/data", "--show", "1", "--run", "/runs/a"],
                  ["score_activity_stream", "/data", "--every", "10 seconds"],
                  ["score_activity_stream", "/data"]):
        with pytest.raises(SystemExit):
            arguments(wrong)

def test_command_line_runner(spark, sf001, tmp_path):
    from strideflow.__main__ import jobs, main
    assert "train_activity_model" in jobs() and "score_har_stream" in jobs()
    out = str(tmp_path / "count")
    main(["count_windows", sf001, "--output", out])
    assert spark.read.parquet(out).collect()[0]["rows"] == spark.read.parquet(f"{sf001}/accel_windows.parquet").count()


def test_csv_keeps_empty_text_spaces_and_line_breaks(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, " lead"), (4, "trail "), (5, 'a "quoted", text\nwith a break'), (6, "back\\")]
    table = spark.createDataFrame(rows, "id long, text string")
    write_csv(table, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), table.schema).collect())) == rows


def test_presplit_files_may_order_columns_differently(spark, tmp_path):
    for name, columns in [("train_X.csv", ["b", "a"]), ("train.csv", ["a", "b", "y"]), ("test_X.csv", ["a", "b"]), ("test.csv", ["y", "b", "a"])]:
        write_csv(spark.createDataFrame([(1.5, 2, "z")], "a double, b int, y string").select(columns), str(tmp_path / name))
    for table in read_presplit(spark, str(tmp_path)).values():
        assert tuple(table.select("a", "b").first()) == (1.5, 2)
