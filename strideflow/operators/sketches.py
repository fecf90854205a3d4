"""Approximate quantiles from mergeable sketches, combined in two steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values a sketch holds per level: ranks are within about 0.2 % of the asked ones.
SKETCH_SIZE = 2048

#: Groups of tasks whose sketches are merged side by side before the last merge.
MERGES = 256


def sketched_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float],
                       by: list[str] | None = None) -> DataFrame:
    """Per group of ``by``: rows, and for each named column an array of its quantiles at
    ``probs``, each of them a value of the column; null without values.

    The sketches of all tasks would otherwise meet in one task per group. Here they are
    merged in up to 256 tasks first, so the last merge has a fixed size. Nulls and NaN are
    left out of the quantiles.
    """
    by = by or []
    names = list(columns)
    values = [F.nanvl(columns[c].cast("double"), F.lit(None).cast("double")).alias(f"v{i}") for i, c in enumerate(names)]
    parts = (df.select(*by, *values, F.pmod(F.spark_partition_id(), F.lit(MERGES)).alias("_part"))
             .groupBy(*by, "_part").agg(
                 F.count(F.lit(1)).alias("rows"),
                 *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(names))],
                 *[F.kll_sketch_agg_double(f"v{i}", SKETCH_SIZE).alias(f"s{i}") for i in range(len(names))]))
    merged = parts.groupBy(*by).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))],
        *[F.kll_merge_agg_double(f"s{i}").alias(f"s{i}") for i in range(len(names))])
    asked = F.array(*[F.lit(float(p)) for p in probs])
    return merged.select(*by, "rows", *[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", asked)).alias(c)
        for i, c in enumerate(names)])
