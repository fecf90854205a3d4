"""Cleans the documents of a data folder and mixes them to target weights.

Each stage takes (spark, docs, data_dir) and returns documents; ``run`` writes each stage's
result to the session's shared folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm import decontaminate, mixing, pii, simhash_dedup, toxicity
from strideflow.sources.tables import read_table
from strideflow.workspace import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs, model, keep=docs.columns)
    return scored.where("found.score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints connected by at most 4 bits."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return _counted(decontaminate.remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return _counted(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered by ``copy``.

    A column of that name in the documents gives way to the number.
    """
    kept = [c for c in docs.columns if c.lower() != "copy"]
    mixed = mixing.mix(docs, keep=kept).where("copies > 0")
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
