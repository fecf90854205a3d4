"""Results that depend on the order of many rows, without one task per group.

A window over a whole group sends that group to one task, however large it is. Here rows
are sorted into ranges over the cluster; each range is worked on by itself, and a small
table with one row per group and range carries over what the ranges before it hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.workspace import checkpoint_root


def in_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_range``: rows with larger values of ``columns`` lie in the same range or a later one.

    Rows equal in these columns share a range. The result is checkpointed, as ranges are
    sampled and could differ if they were computed again.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*columns).withColumn("_range", F.spark_partition_id()).checkpoint()


def episodes(df: DataFrame, group: str, order: list[str], value: str, time: str) -> DataFrame:
    """Longest runs of rows with the same ``value`` in each group, in the given order.

    Returns the group column, ``episode`` (1, 2, ... in order), the value column,
    ``start_time`` and ``end_time`` (``time`` of the first and last row) and ``rows``.
    ``order`` must begin with ``time`` and tell all rows of a group apart.
    """
    placed = in_ranges(df, [group, *order])
    here = Window.partitionBy(group, "_range").orderBy(*order)
    changed = F.coalesce((F.col(value) != F.lag(value).over(here)).cast("long"), F.lit(1))
    local = (placed.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(here))
             .groupBy(group, "_range", "_run").agg(
                 F.any_value(value).alias(value), F.min(time).alias("start_time"), F.max(time).alias("end_time"),
                 F.count(F.lit(1)).alias("rows")))
    ranges = local.groupBy(group, "_range").agg(
        F.max("_run").alias("runs"), F.min_by(value, "_run").alias("first"), F.max_by(value, "_run").alias("last"))
    by_range = Window.partitionBy(group).orderBy("_range")
    joined = F.coalesce((F.col("first") == F.lag("last").over(by_range)).cast("long"), F.lit(0))
    # runs of earlier ranges, less those that only go on with the one before them
    before = ranges.withColumn("joined", joined).select(
        group, "_range", (F.sum(F.col("runs") - F.col("joined")).over(by_range) - F.col("runs")).alias("before"))
    return (local.join(before, [group, "_range"])
            .groupBy(group, (F.col("before") + F.col("_run")).alias("episode")).agg(
                F.any_value(value).alias(value), F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"), F.sum("rows").alias("rows")))


def shortfalls(df: DataFrame, group: str, order: list[str], wrong: str, time: str, tolerated: float) -> DataFrame:
    """How far the right rows of each group fall short of what is expected, in the given order.

    ``wrong`` is a boolean column. A wrong row adds 1 - ``tolerated`` to the shortfall, a right
    one takes away ``tolerated``, and it never falls below 0; so it grows only while more than
    that share is wrong. Adds ``shortfall`` (after the row) and ``since`` (``time`` of the first row
    after it was last 0; null while it is). ``order`` must begin with ``time`` and tell all rows apart.
    """
    # a sum that may not fall below 0 is the plain sum less its lowest value so far, if that is negative
    step = F.when(F.col(wrong), F.lit(1 - tolerated)).otherwise(F.lit(-tolerated)).cast("decimal(20,6)")
    placed = in_ranges(df.withColumn("_step", step), [group, *order])
    here = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_sum", F.sum("_step").over(here)).withColumn("_low", F.min("_sum").over(here))
    ranges = summed.groupBy(group, "_range").agg(F.sum("_step").alias("total"), F.min("_sum").alias("low"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("_base", F.coalesce(F.sum("total").over(earlier), F.lit(0))).withColumn(
        "_floor", F.least(F.min(F.col("_base") + F.col("low")).over(earlier), F.lit(0)))
    level = F.col("_base") + F.col("_sum")
    rows = summed.join(before.select(group, "_range", "_base", "_floor"), [group, "_range"]).withColumn(
        "shortfall", level - F.least(F.col("_floor"), F.col("_base") + F.col("_low")))
    # after a 0, the first wrong row makes the shortfall exactly one step
    begun = F.max(F.when(F.col(wrong) & (F.col("shortfall") == F.col("_step")), F.col(time)))
    rows = rows.withColumn("_begun", begun.over(here))
    last = rows.groupBy(group, "_range").agg(F.max("_begun").alias("begun"))
    carried = last.select(group, "_range", F.max("begun").over(earlier).alias("_carried"))
    since = F.when(F.col("shortfall") > 0, F.coalesce("_begun", "_carried"))
    return rows.join(carried, [group, "_range"]).select(*df.columns, F.col("shortfall").cast("double").alias("shortfall"), since.alias("since"))


def distribution_distances(base: DataFrame, samples: DataFrame, columns: list[str], by: str) -> DataFrame:
    """How far each sample's values lie from those of ``base``, per column.

    Samples are the distinct values of ``by`` in ``samples``. Returns ``by``, ``feature``
    (the column's name), ``base_rows``, ``sample_rows`` and ``distance``: the largest
    difference, over all numbers x, between the shares of values up to x (the two-sample
    Kolmogorov-Smirnov statistic, exactly); null if ``base`` is empty. ``by`` and the
    columns hold no nulls.
    """
    kind = samples.schema[by].dataType
    rows = base.select(F.lit(None).cast(kind).alias(by), *columns).unionByName(samples.select(by, *columns))
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in columns]))
    counted = rows.select(by, value.alias("v")).groupBy("v.feature", "v.x", by).agg(F.count(F.lit(1)).alias("n"))
    placed = in_ranges(counted, ["feature", "x"]).withColumn(
        "b", F.when(F.col(by).isNull(), F.col("n")).otherwise(0))

    def earlier(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Per range: the rows in the ranges before it, and in all of them."""
        whole = Window.partitionBy(*keys)
        return counts.select(*keys, "_range",
                             (F.sum("m").over(whole.orderBy("_range")) - F.col("m")).alias(f"{name}_before"),
                             F.sum("m").over(whole).alias(f"{name}_rows"))

    base_ranges = earlier(placed.groupBy("feature", "_range").agg(F.sum("b").alias("m")), ["feature"], "base")
    sample_ranges = earlier(placed.where(F.col(by).isNotNull()).groupBy("feature", by, "_range")
                            .agg(F.sum("n").alias("m")), ["feature", by], "sample")
    here = Window.partitionBy("feature", "_range")
    # the largest difference lies at one of the sample's values or just before it
    points = (placed.withColumn("b_upto", F.sum("b").over(here.orderBy("x")))
              .withColumn("b_here", F.sum("b").over(Window.partitionBy("feature", "_range", "x")))
              .where(F.col(by).isNotNull())
              .withColumn("n_upto", F.sum("n").over(Window.partitionBy("feature", "_range", by).orderBy("x")))
              .join(base_ranges, ["feature", "_range"]).join(sample_ranges, ["feature", by, "_range"]))
    b, n = F.col("base_before") + F.col("b_upto"), F.col("sample_before") + F.col("n_upto")
    gap = lambda b, n: F.abs(b / F.col("base_rows") - n / F.col("sample_rows"))
    distance = F.when(F.col("base_rows") > 0, F.greatest(gap(b, n), gap(b - F.col("b_here"), n - F.col("n"))))
    return points.groupBy(by, "feature").agg(
        F.max("base_rows").alias("base_rows"), F.max("sample_rows").alias("sample_rows"),
        F.max(distance).alias("distance"))
