"""The operators applied to the tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm import (decontaminate, embedding_dedup, host_reputation, html_text, language_model, mixing, pii,
                            quality, simhash_dedup, toxicity, whitening)
from strideflow.llm.host_reputation import Rule
from strideflow.sources.tables import read_table
from strideflow.workspace import checkpoint_root

#: Parts of the web that are allowed or blocked whatever their hosts' reputation.
PAGE_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def remainder(parts: int) -> Column:
    """Which of ``parts`` equal shares a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint in hex and smallest connected id."""
    groups = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings that carry the same label."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents that lie inside passages of benchmark items, and the items found."""
    found = decontaminate.scan_passages(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labelled ones is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), learn=remainder(5) != 0)
    scored = toxicity.score(docs, model, keep=["doc_id"]).select("row.doc_id", "found.score", "found.spans")
    return scored.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of well-formed cases, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.scan_personal_data(docs, pii.train(docs), keep=["doc_id"])
    spans = F.transform(F.arrays_zip("found.kinds", "found.starts", "found.ends"),
                        lambda s: F.concat_ws(":", s["kinds"], s["starts"].cast("string"), s["ends"].cast("string")))
    rows = found.select("row.doc_id", "found.kinds", "found.fixed", spans.alias("spans"))
    kept = lambda column: F.transform("fixed", lambda k: F.get(column, k.cast("int")))
    total = F.size(kept("kinds"))
    counts = [(total - F.size(F.array_remove(kept("kinds"), kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return rows.select("doc_id", *counts, F.sha2(F.concat_ws(",", kept("spans")), 256).alias("base_sha256"),
                       F.concat_ws(",", "spans").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return html_text.extract(read_table(spark, data_dir, "pages"), keep=["page_id", "url"]).select("row.*", "found.text")


def page_verdicts(spark: SparkSession, data_dir: str, rules: tuple[Rule, ...] = PAGE_RULES) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation.

    A page counts as bad if the label of its id says that it is toxic or of low quality.
    """
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("id"), F.expr("quality = 0 OR toxic = 1").alias("bad"))
    judged = host_reputation.judge(read_table(spark, data_dir, "pages"), labels, list(rules), keep=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "bad_share", "bad_bound")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the labelled ones is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    forest = quality.train(docs, read_table(spark, data_dir, "labels"), learn=remainder(3) != 1)
    scored = quality.score(docs, forest, keep=["doc_id"]).select("row.doc_id", "found.score")
    return scored.select("doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of all documents; a tenth is held out of the training corpus."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder(10) == 0, F.lit(False))
    corpus = docs.where(~held_out)
    counts = language_model.count_words(corpus, "text").checkpoint()
    model = language_model.train(corpus, counts)
    totals = language_model.totals(counts, corpus.count(), model)
    scored = language_model.score(docs, counts, model, totals)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """All embeddings along their leading principal components, scaled to unit variance."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"), keep=["vec_id"], components=components)
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
