"""Error bars for ROC AUC from resampled rows, all resamples in one pass.

Drawing rows with replacement gives each row a count, which for many rows is Poisson
distributed. The counts of a row follow from its id, so several models are measured on the
same draws. Each range of scores adds up its pairs for all resamples; the negatives below a
range come from a running sum over the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.operators.ordered import in_ranges

RESAMPLES = 1000
#: Chance that a row is drawn at most k times.
_DRAWN = np.cumsum([np.exp(-1), np.exp(-1), np.exp(-1) / 2, np.exp(-1) / 6, np.exp(-1) / 24, np.exp(-1) / 120, np.exp(-1) / 720])


def draws(ids: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample draws each row: a matrix of small counts, the same for the same ids."""
    with np.errstate(over="ignore"):
        mixed = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for shift, odd in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(odd)
    return np.searchsorted(_DRAWN, ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53).astype(np.float64)


class _Pairs:
    """Positives, negatives and correctly ordered pairs so far, per resample, for rows by rising score."""

    def __init__(self, resamples: int):
        self.score = None
        self.positive, self.negative, self.ordered, self.tied_positive, self.tied_negative = np.zeros((5, resamples))

    def add(self, score: np.ndarray, label: np.ndarray, counts: np.ndarray) -> None:
        first = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])
        p = np.add.reduceat(counts * label[:, None], first)
        n = np.add.reduceat(counts * (1 - label[:, None]), first)
        self.ordered += (p * (self.negative + np.cumsum(n, 0) - n / 2)).sum(0)
        self.positive, self.negative = self.positive + p.sum(0), self.negative + n.sum(0)
        if score[0] == self.score:  # rows of one score may come in several pieces: their pairs count half
            self.ordered += (self.tied_positive * n[0] - p[0] * self.tied_negative) / 2
            p[0] += self.tied_positive
            n[0] += self.tied_negative
        self.score, self.tied_positive, self.tied_negative = score[-1], p[-1], n[-1]


def resampled_auc(rows: DataFrame, id_column: str, score: str, label: str, resamples: int = RESAMPLES) -> DataFrame:
    """The ROC AUC of each resample: ``resample`` (from 0) and ``auc``, null if it lacks a label.

    ``label`` is 0 or 1. Rows with one id are drawn together. Scores may repeat in any number.
    """
    placed = in_ranges(rows.select(F.col(id_column).cast("long").alias("id"), F.col(score).cast("double").alias("score"),
                                   F.col(label).cast("double").alias("label")), ["score"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, place = _Pairs(resamples), None
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                ids, score, label, ranges = (c.to_numpy() for c in batch.slice(start, 1024).columns)
                pairs.add(score, label, draws(ids, resamples))
                place = int(ranges[0])
        if place is not None:
            yield pa.RecordBatch.from_pydict({"range": np.full(resamples, place), "resample": np.arange(resamples),
                                              "p": pairs.positive, "n": pairs.negative, "pairs": pairs.ordered})

    ranges = placed.sortWithinPartitions("score").mapInArrow(add, "range long, resample long, p double, n double, pairs double")
    below = F.coalesce(F.sum("n").over(Window.partitionBy("resample").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))
    total = ranges.withColumn("pairs", F.col("pairs") + F.col("p") * below).groupBy("resample").agg(
        F.sum("pairs").alias("pairs"), (F.sum("p") * F.sum("n")).alias("all"))
    return total.select("resample", F.when(F.col("all") > 0, F.col("pairs") / F.col("all")).alias("auc"))
