"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Every anchor is held against every vector, so most pairs have to be settled cheaply. Vectors
are turned by a random rotation and written down as a few one-bit codes: the signs of the
turned vector, how well it aligns with them, and the same again for what is left over.
Counting equal bits estimates an inner product, and the lengths of the leftovers bound the
error of the estimate (Cauchy-Schwarz). Only pairs whose interval reaches a score that is
still wanted are multiplied out, in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.functions.names import quoted
from strideflow.llm.vectors import common_length, matrix, scaled
from strideflow.workspace import fresh_path

SCALE = 256.0
#: One-bit codes per vector, and per anchor: each leaves about 0.6 of the length before it.
CODES = 4
ANCHOR_CODES = 7
#: Anchors that one pass over all vectors serves; a pass keeps about 1 KB of each in every task.
PASS_ANCHORS = 8192
SEED = 13


class Codes(NamedTuple):
    """One-bit codes of some vectors."""

    bits: np.ndarray    # signs: vector, code, 64-bit word
    along: np.ndarray   # length of the vector along each code: vector, code
    length: np.ndarray  # length of what the codes describe
    rest: np.ndarray    # length of what they leave over


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([SEED, size]).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int) -> Codes:
    """Write each row down as ``codes`` codes, each for what the ones before it leave over."""
    count, size = vectors.shape
    rest = vectors @ turn
    whole, bits, along = np.zeros_like(rest), [], []
    for _ in range(codes):
        signs = rest >= 0
        bits.append(np.packbits(np.pad(signs, ((0, 0), (0, -size % 64))), axis=1).view(np.uint64))
        unit = np.where(signs, 1.0, -1.0) / np.sqrt(size)
        along.append(np.einsum("ij,ij->i", rest, unit))
        part = along[-1][:, None] * unit
        whole, rest = whole + part, rest - part
    length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    return Codes(np.stack(bits, 1).reshape(count, codes, -1), np.stack(along, 1), length(whole), length(rest))


def intervals(anchors: Codes, lengths: np.ndarray, rows: Codes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of every anchor with every row, and how far off it can be.

    With a = A + a' and b = B + b' (described and left over), a b - A B = A b' + a' b.
    ``lengths`` are those of the rows.
    """
    estimate = np.zeros((len(anchors.along), len(rows.along)))
    for i in range(anchors.along.shape[1]):
        for j in range(rows.along.shape[1]):
            differ = sum(np.bitwise_count(anchors.bits[:, i, w, None] ^ rows.bits[None, :, j, w]).astype(np.float32)
                         for w in range(rows.bits.shape[2]))
            estimate += anchors.along[:, i, None] * (1 - differ * np.float32(2 / size)) * rows.along[None, :, j]
    return estimate, anchors.length[:, None] * rows.rest + anchors.rest[:, None] * lengths


def best(window: np.ndarray, score: np.ndarray, ident: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of each window, ties by smaller id, in order."""
    order = np.lexsort((ident, -score, window))
    place = np.arange(len(order)) - np.searchsorted(window[order], window[order])
    return order[place < most]


class Anchors(NamedTuple):
    """The anchors of one pass and the scores that they look for."""

    ident: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    low: np.ndarray   # lowest and highest score wanted: anchor, window
    high: np.ndarray
    same: bool        # of the anchor's own label, or of any other
    most: int         # how many are wanted for each window


def search(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for each window of each anchor."""
    size, windows = anchors.vectors.shape[1], anchors.low.shape[1]
    coded = encode(anchors.vectors.astype(np.float64), rotation(size), ANCHOR_CODES)
    found = [np.zeros(0, np.int64)] * 3  # window (counted over all anchors), score, id
    bar = anchors.low.astype(np.float64)  # what a score must reach to matter
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            ident, label, x = part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("x"))
            rows = Codes(np.stack(part.column("bits").to_numpy(zero_copy_only=False)).view(np.uint64).reshape(len(x), CODES, -1),
                         np.stack(part.column("along").to_numpy(zero_copy_only=False)),
                         part.column("length").to_numpy(), part.column("rest").to_numpy())
            lengths = np.sqrt((x.astype(np.float64) ** 2).sum(1))
            new = [found]
            for a in range(0, len(anchors.ident), 256):
                some = slice(a, a + 256)
                estimate, error = intervals(Codes(*(c[some] for c in coded)), lengths, rows, size)
                error = error * (1 + 1e-5) + 1e-5 * np.abs(estimate) + 1  # single precision rounds
                fits = ((label == anchors.label[some, None]) == anchors.same) & (ident != anchors.ident[some, None])
                near = np.zeros_like(fits)
                for w in range(windows):
                    near |= (estimate + error >= bar[some, w, None]) & (estimate - error <= anchors.high[some, w, None])
                left, right = np.nonzero(fits & near)
                for p in range(0, len(left), 1 << 16):
                    i, j = left[p:p + (1 << 16)] + a, right[p:p + (1 << 16)]
                    score = np.einsum("ij,ij->i", anchors.vectors[i], x[j])
                    pair, w = np.nonzero((score[:, None] >= bar[i]) & (score[:, None] <= anchors.high[i]))
                    new.append([i[pair] * windows + w, score[pair], ident[j[pair]]])
            found = [np.concatenate(c) for c in zip(*new)]
            kept = best(*found, anchors.most)
            found = [c[kept] for c in found]
            full = np.flatnonzero(np.bincount(found[0], minlength=bar.size) == anchors.most)
            last = np.searchsorted(found[0], full, "right") - 1
            bar.ravel()[full] = found[1][last]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["window", "score", "id"])


def _top(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """The best rows of all tasks: ``window``, ``score``, ``id`` and ``rank`` (from 1)."""
    parts = rows.mapInArrow(lambda batches: search(batches, anchors), "window long, score long, id long")
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.most)


def mine(embeddings: DataFrame, anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: float = SCALE) -> DataFrame:
    """The hardest negatives of each anchor and positive that are not suspiciously close.

    Components c become floor(scale * c), and a pair's score is the inner product of these
    whole numbers. The positives of an anchor (a row for which ``anchor`` holds) are the
    ``positives`` rows of its label that score highest with it; the negatives of each are the
    ``negatives`` highest rows of other labels with ``low`` to ``high`` percent of the positive's
    score. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id or label is null, if the vector is null or empty, has a
    component that is null, not finite or, scaled, beyond 24 bits, or another length than most. Of
    anchors with one id the smallest counts; other rows that share an id are rows of their own,
    except that none pairs with an anchor of its id. An anchor without positives, or positives
    without negatives, give no rows, nor does an empty table.

    All vectors are read twice for every ``PASS_ANCHORS`` anchors; only these reach the driver.
    """
    spark = embeddings.sparkSession
    plain = embeddings.select(
        F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(label_column)).cast("long").alias("label"),
        scaled(F.col(quoted(vector_column)), scale, 2.0**24).alias("x"),
        F.coalesce(anchor, F.lit(False)).alias("anchor")).dropna()
    size = common_length(plain, "x")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                done = encode(matrix(part.column("x")).astype(np.float64), turn, CODES)
                bits = done.bits.reshape(part.num_rows, -1).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(bits)), pa.array(list(done.along)),
                                                  pa.array(done.length), pa.array(done.rest)], schema=kind)

    path = fresh_path(spark, "tables", "vector-codes")
    types = "id long, label long, x array<int>, anchor boolean, bits array<long>, along array<double>, length double, rest double"
    kind = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("x", pa.list_(pa.int32())), ("anchor", pa.bool_()),
                      ("bits", pa.list_(pa.int64())), ("along", pa.list_(pa.float64())), ("length", pa.float64()),
                      ("rest", pa.float64())])
    plain.where(F.size("x") == size).mapInArrow(code, types).write.parquet(path)
    rows = spark.read.parquet(path)
    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("own"))
    passes = -(-asked.count() // PASS_ANCHORS)
    out = fresh_path(spark, "tables", "hard-negatives")
    for turn in range(passes):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).select("id", "own.*").toArrow()
        if own.num_rows == 0:
            continue
        ident, label, vectors = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["x"].combine_chunks())
        most = np.full((len(ident), 1), 2**62)
        near = _top(rows, Anchors(ident, label, vectors, -most, most, True, positives)).toArrow()
        at, place, score = near["window"].to_numpy(), near["rank"].to_numpy() - 1, near["score"].to_numpy()
        lowest, highest = np.ones((2, len(ident), positives), np.int64) * np.array([[[1]], [[0]]])  # nothing fits
        above = score >= 0
        lowest[at[above], place[above]] = -(-low * score[above] // 100)
        highest[at[above], place[above]] = high * score[above] // 100
        hard = _top(rows, Anchors(ident, label, vectors, lowest, highest, False, negatives))
        pairs = spark.createDataFrame(pa.table({
            "window": at * positives + place, "anchor_id": ident[at], "positive_id": near["id"], "positive_score": score}))
        hard.join(F.broadcast(pairs), "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(result).parquet(out) if passes else spark.createDataFrame([], result)
