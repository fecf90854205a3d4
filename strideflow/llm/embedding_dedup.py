"""Near-duplicate vectors by p-stable hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions and the projections are
cut into cells of equal width; vectors in the same cells of one table share a bucket. At
cosine 0.98 (distance 0.2) one projection agrees with probability 0.92, so one table of
``HASHES`` projections with 0.26 and at least one of ``TABLES`` with over 0.9999; vectors
that are further apart rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.names import quoted
from strideflow.llm import buckets
from strideflow.operators.groups import components
from strideflow.workspace import checkpoint_root

TABLES = 32
HASHES = 16
CELL_WIDTH = 2.0
SEED = 20


def bucket_codes(unit: np.ndarray, tables: int = TABLES, hashes: int = HASHES,
                 width: float = CELL_WIDTH, seed: int = SEED) -> np.ndarray:
    """One 64-bit bucket code per vector and table, from its cells along random directions."""
    draw = np.random.default_rng([seed, unit.shape[1]])
    directions = draw.standard_normal((unit.shape[1], tables * hashes))
    shift = draw.uniform(0, width, tables * hashes)
    cells = np.floor((unit @ directions + shift) / width).astype(np.int64).reshape(-1, tables, hashes)
    odd = draw.integers(1, 2**62, hashes, dtype=np.int64) * 2 + 1
    mixed = (cells * odd).sum(-1)
    return mixed ^ (mixed >> 29)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one common length as rows of a matrix, scaled so that squares cannot overflow."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return rows / np.abs(rows).max(1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket codes of each vector; a batch may mix vector lengths."""
    for batch in batches:
        lengths = np.asarray(batch["vector"].value_lengths(), np.int64)
        for n in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == n)))
            values = _matrix(rows["vector"])
            codes = bucket_codes(values / np.linalg.norm(values, axis=1, keepdims=True))
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, TABLES, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([rows["class"], lists], names=["class", "codes"])


def _links(threshold: float):
    """Counts each class's links, every linked pair once, and returns each group as a star."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buckets.whole_blocks(batches):
            lengths = np.asarray(rows["vector"].combine_chunks().value_lengths(), np.int64)
            for n in np.unique(lengths):
                part = rows.take(pa.array(np.flatnonzero(lengths == n))).combine_chunks()
                values = _matrix(part["vector"].combine_chunks())
                norms = np.sqrt((values * values).sum(1))
                codes = np.asarray(part["codes"].combine_chunks().flatten()).reshape(len(values), -1)
                ids, copies, own = (part[c].to_numpy() for c in ("class", "copies", "own"))
                table, apart = part["table"].to_numpy(), (part["part_a"].to_numpy() != part["part_b"].to_numpy())
                label, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                for i, j in buckets.pairs(part["block"].to_numpy()):
                    cosine = np.einsum("ij,ij->i", values[i], values[j]) / (norms[i] * norms[j])
                    # a pair split over two parts meets in their common block only
                    near = (cosine >= threshold) & (~apart[i] | (own[i] != own[j])) & (table[i] == table[j])
                    i, j = i[near], j[near]
                    new = (codes[i] == codes[j]).argmax(1) == table[i]  # counted where they first meet
                    i, j = i[new], j[new]
                    np.add.at(linked, i, copies[j])
                    np.add.at(linked, j, copies[i])
                    label = buckets.merge(label, i, j)
                some = np.flatnonzero(linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(linked[some])],
                    names=["class", "root", "links"])
    return run


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, itself included) and
    ``kept`` (whether it is that smallest one). A row links with nothing if its label is
    null or its vector is null, empty, all zero, or holds null, NaN or infinite values;
    vectors of different lengths do not link. Exact copies are compared once, with their
    number. Repeated ids each keep their row. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col(quoted(vector_column)).cast("array<double>")
    rows = vectors.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(label_column)).alias("label"),
                          vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = rows.withColumn("usable", usable)
    classes = (rows.where("usable").groupBy("label", "vector")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
               .withColumn("class", F.monotonically_increasing_id()).checkpoint())
    hashed = classes.select("class", "vector").mapInArrow(_hash, "class long, codes array<long>").checkpoint()
    met = (hashed.select("class", F.posexplode("codes").alias("table", "code"))
           .join(classes.select("class", "label"), "class"))
    blocks = (buckets.pair_blocks(met, ["label", "table", "code"], "class")
              .join(classes.select("class", "vector", "copies"), "class").join(hashed, "class")
              .select("block", "class", "vector", "codes", "copies", "own", "part_a", "part_b", "table"))
    found = buckets.gathered(blocks).mapInArrow(_links(threshold), "class long, root long, links long").checkpoint()
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = components(found.select("class", "root"))
    rooted = (classes.select("class", "label", "vector", "copies", "first").join(counts, "class", "left")
              .join(groups, F.col("class") == groups["node"], "left")
              .withColumn("root", F.coalesce("component", "class")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(smallest, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("usable").join(member, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
