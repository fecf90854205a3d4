"""Training forests on many rows: how rows are dealt out, and that remembered nodes change no tree."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strideflow.operators import model as ML


def test_many_rows_are_dealt_out_evenly_and_like_ones_together(spark):
    # made up: one part, two labels, one feature that is nearly always 0
    rows = spark.range(0, 4 * ML.SMALL, 1, 1).select(
        "id", (F.col("id") % 2).cast("int").alias("label"), F.when(F.col("id") % 100 == 0, 1.0).otherwise(0.0).alias("a.b"))
    dealt = ML.dealt_by_likeness(rows, ["label", "a.b"])
    assert dealt.columns == rows.columns
    parts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("id").alias("ids"), F.count_distinct("label").alias("labels")).collect()
    cores = spark.sparkContext.defaultParallelism
    assert len(parts) == cores and max(p["rows"] for p in parts) < 1.5 * 4 * ML.SMALL / cores
    assert sum(p["rows"] for p in parts) == 4 * ML.SMALL and sum(p["ids"] for p in parts) == sum(range(4 * ML.SMALL))
    assert sum(p["labels"] for p in parts) <= cores + 1


def test_few_rows_stay_where_they_are(spark):
    rows = spark.range(0, ML.SMALL, 1, 3)
    assert ML.dealt_by_likeness(rows, ["id"]) is rows


def test_remembered_nodes_change_no_tree(spark):
    # made up: the label follows from two features, with some noise
    rows = spark.range(0, 2000, 1, 2).select(
        *[(F.xxhash64("id", F.lit(i)) % 1000 / 1000.0).alias(f"x{i}") for i in range(4)], "id").withColumn(
        "label", ((F.col("x0") * F.col("x1") > 0) != (F.col("id") % 10 == 0)).cast("int")).checkpoint()
    settings = ML.ForestSettings(num_trees=5, max_depth=8)
    assert settings.cache_node_ids
    trees = [ML.forest_stage(ML.fit(ML.forest_pipeline([f"x{i}" for i in range(4)], "label", s), rows, ["label", "x0"])).toDebugString.split("\n", 1)[1]
             for s in (settings, replace(settings, cache_node_ids=False))]
    assert trees[0] == trees[1]


def test_large_forests_grow_in_groups_and_are_one_model(spark, tmp_path):
    # made up: the label follows from two features, with some noise
    rows = spark.range(0, ML.SMALL + 2000, 1, 3).select(
        *[(F.xxhash64("id", F.lit(i)) % 1000 / 1000.0).alias(f"x{i}") for i in range(4)], "id").withColumn(
        "label", ((F.col("x0") * F.col("x1") > 0) != (F.col("id") % 10 == 0)).cast("int")).checkpoint()
    settings = ML.ForestSettings(num_trees=2 * ML.GROUP_TREES + 3, max_depth=4)
    model = ML.fit(ML.forest_pipeline([f"x{i}" for i in range(4)], "label", settings), rows, ["label", "x0"])
    forest = ML.forest_stage(model)
    trees = [tree.toDebugString.split("\n", 1)[1] for tree in forest.trees]
    assert len(set(trees)) == len(trees) == settings.num_trees
    assert (forest.getOrDefault("numTrees"), forest.getOrDefault("seed"), forest.getMaxDepth()) == (settings.num_trees, settings.seed, 4)
    saved = ML.load_model(ML.save_model(spark, model, str(tmp_path / "forest")))
    assert ML.forest_params(saved) == ML.forest_params(model)
    one, again = (ML.score(m, rows.where("id < 50")).select("id", "prob").orderBy("id").collect() for m in (model, saved))
    assert one == again
    # every tree has an equal say
    vectors = ML.assembler([f"x{i}" for i in range(4)]).transform(rows.where("id < 3")).orderBy("id").collect()
    for row, expected in zip(vectors, one):
        votes = [tree.predictProbability(row["features"])[1] for tree in forest.trees]
        assert abs(sum(votes) / len(votes) - expected["prob"][1]) < 1e-9


def test_groups_of_trees_take_fewer_copies_of_the_statistics(spark, monkeypatch):
    used = []
    monkeypatch.setattr(ML, "grown_in_groups", lambda estimator, rows, groups, at_once: used.append(
        (rows.rdd.getNumPartitions(), groups, at_once)))
    monkeypatch.setattr(ML, "PipelineModel", lambda stages: stages)
    rows = spark.range(0, ML.SMALL + 1, 1, 3).select((F.col("id") % 2).cast("int").alias("label"), F.rand(1).alias("x"))
    ML.fit(ML.forest_pipeline(["x"], "label", ML.MULTICLASS_FOREST), rows, ["label", "x"])
    cores = spark.sparkContext.defaultParallelism
    parts = max(2, cores // 5)
    assert used == [(parts, 5, cores // parts + 1)]


@pytest.mark.parametrize("count", [200, ML.SMALL + 200])
def test_training_rows_are_read_once(spark, count):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # made up: one feature that tells the label
    rows = spark.range(0, count, 1, 3).select((F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 2 + 0.5).alias("x"))
    ML.fit(ML.forest_pipeline(["x"], "label", ML.ForestSettings(num_trees=2, max_depth=2)),
           rows.mapInPandas(counted, rows.schema), ["label", "x"])
    assert read.value == count


def test_groups_of_trees_leave_no_core_idle(spark, monkeypatch):
    used = []
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(ML, "grown_in_groups", lambda estimator, rows, groups, at_once: used.append(
        (rows.rdd.getNumPartitions(), groups, at_once)))
    monkeypatch.setattr(ML, "PipelineModel", lambda stages: stages)
    rows = spark.range(0, ML.SMALL + 1, 1, 3).select((F.col("id") % 2).cast("int").alias("label"), F.rand(1).alias("x"))
    ML.fit(ML.forest_pipeline(["x"], "label", ML.MULTICLASS_FOREST), rows, ["label", "x"])
    assert used == [(2, 6, 7)]
