"""Mixing document sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight; the smallest keys of
a source are taken until its token budget is reached. A budget beyond the source's size
takes whole epochs first. Keys are first counted in bins, so only the one bin in which a
source's budget ends is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.functions.names import quoted
from strideflow.workspace import checkpoint_root, fresh_path

#: Bins per unit of a key's logarithm: none holds more than about 1 in 2,500 of the texts of one weight.
BINS = 1_000
SEED = 7


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """The share of a text that is not symbol noise, squared, and at least 0.01."""
    plain = F.try_divide(F.length(F.translate(text, "#$%&*|!", "")), F.length(text))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.0)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """The target of each source, from ``source`` and its ``source_size``.

    Sources in order of their name, null last, take ``weights`` in turn and divide
    ``share`` times the total size; none exceeds ``most`` times its own size, and what is
    cut off goes to the others by weight. That is one common level times each weight,
    found by going through the sources in the order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    upto = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(upto.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / onward
    return (sizes.withColumn("weight", turn).withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """How much of each document the mix takes, as ``row`` (the kept columns) beside the figures.

    Returns ``row``, ``size`` (words), ``source_size``, ``target`` (words wanted of its
    source) and ``copies`` (how often the mix holds the document). Keys depend on the id
    and text only, so reruns agree; identical rows are interchangeable. Null and empty
    texts have size 0; a null source is a source of its own. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(quoted(text_column)).cast("string")
    row = F.struct(*[F.col(quoted(c)) for c in keep])
    uniform = (F.pmod(F.xxhash64(F.col(quoted(id_column)), text, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(row.alias("row"), F.col(quoted(source_column)).alias("source"), word_count(text).alias("size"),
                       (-F.log(uniform) / quality_weight(text)).alias("key"))
    rows = rows.withColumn("bin", F.floor(F.log("key") * BINS))
    if text_column not in keep:
        rows = rows.checkpoint()  # small, and read three times
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")).checkpoint()
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (source_targets(sizes, weights, share, most).withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    # the bin in which each source's remaining budget ends, and what the bins before it hold
    upto = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    ends = (bins.withColumn("upto", upto).withColumnRenamed("source", "of")
            .join(targets, F.col("of").eqNullSafe(F.col("source"))).where("upto >= rest")
            .groupBy("of").agg(F.min(F.struct("bin", (F.col("upto") - F.col("bin_size")).alias("before"))).alias("end")))
    # a written table has a known size, so the join below sends a small plan to all tasks by itself
    plan_path = fresh_path(docs.sparkSession, "tables", "source-mix")
    (targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
     .select(F.col("source").alias("of"), "source_size", "target", "epochs", "rest", "end").write.parquet(plan_path))
    plan = docs.sparkSession.read.parquet(plan_path)
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    inside = placed.where(F.col("bin") == F.col("end.bin"))
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("key", "size")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    taken = F.col("end.before") + F.coalesce(earlier, F.lit(0)) + F.col("size") / 2 <= F.col("rest")
    inside = inside.withColumn("copies", F.col("epochs") + taken.cast("int"))
    outside = placed.where(~F.coalesce(F.col("bin") == F.col("end.bin"), F.lit(False))).withColumn(
        "copies", F.col("epochs") + F.coalesce(F.col("bin") < F.col("end.bin"), F.lit(False)).cast("int"))
    return inside.unionByName(outside).select("row", "size", "source_size", "target", "copies")
