"""Jobs on the labelled windows themselves: merging copies, doubtful labels, honest splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.functions.hashing import key_bucket
from strideflow.operators import model as ML
from strideflow.operators import quality as Q
from strideflow.operators.overlap import leaking_rows_by_split, overlap_groups
from strideflow.plans import activity as A
from strideflow.sources.tables import NARROW_FEATURES, read_table, windows
from strideflow.workspace import checkpoint_root, fresh_path, refuse_existing

# The jobs of this module, each a function of (spark, data_dir).
__all__ = [
    "consolidate_training_windows",
    "find_mislabelled_windows",
    "train_without_leakage",
]

FOLDS = 3
SHORTEST_OVERLAP = 6
_FIRST_TEST_BUCKET = 85


def _both_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable windows of both ingestions, with the name of their table as ``source``."""
    tables = [read_table(spark, data_dir, name).where(Q.usable_window()).withColumn("source", F.lit(name))
              for name in ("accel_windows", "accel_reingested")]
    return tables[0].unionByName(tables[1])


def consolidate_training_windows(spark: SparkSession, data_dir: str, disputed_path: str | None = None) -> DataFrame:
    """Both ingestions merged: each window once, with the label most of its copies carry.

    Copies are equal in device, start and all samples. Windows whose labels tie are written to
    ``disputed_path`` (a new path by default) instead, with their votes.
    """
    refuse_existing(spark, disputed_path)
    same = ["device_id", "window_start", *NARROW_FEATURES]
    rows = _both_ingestions(spark, data_dir)
    plain = {c: F.any_value(F.col(c) + F.lit(0.0) if c in NARROW_FEATURES else F.col(c)) for c in same}
    merged_path = fresh_path(spark, "tables", "merged-windows")
    # the first ingestion sorts before the second, so the smallest id of the right table is the smallest pair
    rows.groupBy(Q.row_digest(rows, same).alias("_row")).agg(
        F.min(F.struct((F.col("source") != "accel_windows").alias("second"), "window_id", "source")).alias("at"),
        *[v.alias(c) for c, v in plain.items()], F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("activity") == 1).alias("moving")).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    merged.where("2 * moving = votes").select("at.source", "at.window_id", *same, "votes").write.parquet(
        disputed_path or fresh_path(spark, "tables", "disputed-windows"))
    return merged.where("2 * moving != votes").select(
        "at.source", "at.window_id", *same, (2 * F.col("moving") > F.col("votes")).cast("int").alias("activity"), "votes",
        F.greatest("moving", F.col("votes") - F.col("moving")).alias("agreeing_votes"))


def find_mislabelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows whose label is probably wrong, judged by models that never saw them.

    Windows are dealt into three folds, all copies of one into the same, and each fold is
    scored by a forest fitted on the other two. A label is suspect if the other one is likelier
    and at least as likely as it usually is where it is right.
    """
    checkpoint_root(spark)
    usable = windows(spark, data_dir).where(Q.usable_window()).select("window_id", *NARROW_FEATURES, A.LABEL)
    usable = usable.withColumn("_row", Q.row_digest(usable, NARROW_FEATURES))
    first = usable.groupBy("_row").agg(F.min("window_id").alias("first"))
    rows = (usable.join(first, "_row").withColumn("fold", key_bucket("first") % FOLDS)
            .drop("_row", "first").checkpoint())
    scored = None
    for fold in range(FOLDS):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if others.isEmpty():  # all windows are copies of each other
            found = own.withColumn("probability_1", F.lit(None).cast("double"))
        else:
            found = ML.score(A.fit_activity_model(others), own).withColumn("probability_1", F.get("prob", F.lit(1)))
        found = found.select("window_id", A.LABEL, "fold", "probability_1")
        scored = found if scored is None else scored.unionByName(found)
    scored = scored.checkpoint()
    moving, still = F.col("probability_1"), 1 - F.col("probability_1")
    usual = scored.agg(F.avg(F.when(F.col(A.LABEL) == 1, moving)).alias("moving"), F.avg(F.when(F.col(A.LABEL) == 0, still)).alias("still"))
    suspect = (F.when(F.col(A.LABEL) == 1, (still >= usual.select("still").scalar()) & (still > moving))
               .otherwise((moving >= usual.select("moving").scalar()) & (moving > still)))
    return scored.withColumn("suspect", F.coalesce(suspect, F.lit(False)))


def train_without_leakage(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The binary forest trained and tested on a split that keeps overlapping windows together.

    One row per split: ``window`` places each window by its own id, as elsewhere, and ``group``
    places all windows that overlap, directly or through others, by their smallest id.
    ``leaking_rows`` are test windows that overlap a training one, which flatter the AUC. The
    model of the ``group`` split is saved to ``model_path`` (a new path by default).
    """
    refuse_existing(spark, model_path)
    checkpoint_root(spark)
    rows = _both_ingestions(spark, data_dir).select("window_id", "device_id", *NARROW_FEATURES, A.LABEL)
    overlap = ("window_id", "device_id", NARROW_FEATURES, SHORTEST_OVERLAP)
    groups = overlap_groups(rows, *overlap)
    placed = rows.join(groups.withColumnRenamed("node", "window_id"), "window_id", "left").withColumns({
        "window": key_bucket("window_id") >= _FIRST_TEST_BUCKET,
        "group": key_bucket(F.coalesce("component", "window_id")) >= _FIRST_TEST_BUCKET}).drop("component").checkpoint()
    leaking, out = leaking_rows_by_split(placed, ["window", "group"], *overlap), []
    for split in leaking:
        test, train = placed.where(F.col(split)), placed.where(~F.col(split))
        model = A.fit_activity_model(train)
        if split == "group":
            ML.save_model(spark, model, model_path or fresh_path(spark, "models", "activity-without-leakage"))
        out.append((split, train.count(), test.count(), leaking[split], A.auc(model, test)))
    return spark.createDataFrame(out, "split string, train_rows long, test_rows long, leaking_rows long, auc double")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what a
# deterministic job above returns; the tests compare the job with it.

_USABLE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in NARROW_FEATURES) + " AND activity IN (0, 1)"

CONSOLIDATED_WINDOWS_SQL = f"""
SELECT CASE WHEN original IS NOT NULL THEN 'accel_windows' ELSE 'accel_reingested' END AS source,
       coalesce(original, again) AS window_id, device_id, window_start, {", ".join(NARROW_FEATURES)},
       CAST(2 * moving > votes AS INTEGER) AS activity, votes, greatest(moving, votes - moving) AS agreeing_votes
FROM (SELECT device_id, window_start, {", ".join(NARROW_FEATURES)}, count(*) AS votes,
             count(*) FILTER (WHERE activity = 1) AS moving,
             min(window_id) FILTER (WHERE first) AS original, min(window_id) FILTER (WHERE NOT first) AS again
      FROM (SELECT *, true AS first FROM accel_windows UNION ALL BY NAME SELECT *, false AS first FROM accel_reingested)
      WHERE {_USABLE_SQL}
      GROUP BY device_id, window_start, {", ".join(NARROW_FEATURES)})
WHERE 2 * moving != votes
"""
