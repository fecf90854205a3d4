"""Text quality by gradient-boosted trees over document statistics.

The trees are grown by Spark on binned statistics of labelled documents, then flattened
into arrays that numpy walks for many documents at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm.texts import NOT_SPACE, scan, split_words, text_bytes
from strideflow.workspace import checkpoint_root

TREES = 12
DEPTH = 4
SEED = 5

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a statistic.
SHARES = {
    "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    "lower": (_BYTES >= 0x61) & (_BYTES <= 0x7A),
    "digit": (_BYTES >= 0x30) & (_BYTES <= 0x39),
    "beyond ASCII": _BYTES >= 0x80,
    "space": ~NOT_SPACE,
    "line feed": _BYTES == 0x0A,
    "sentence mark": np.isin(_BYTES, [ord(c) for c in ".,;:"]),
    "symbol": np.isin(_BYTES, [ord(c) for c in "#$%&*|<>=_~^\\{}[]@"]),
    "exclamation": np.isin(_BYTES, [ord(c) for c in "!?"]),
}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: sizes, shares of kinds of characters, word lengths and repeated words."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    columns = [np.log1p(sizes)]
    per_byte = np.maximum(sizes, 1)
    for kind in SHARES.values():
        places = np.flatnonzero(kind[data])
        columns.append(np.diff(np.searchsorted(places, bounds)) / per_byte)
    split = split_words(texts)
    n_words = np.diff(split.bounds)
    per_word = np.maximum(n_words, 1)
    owner = np.repeat(np.arange(len(texts)), n_words)
    lengths = np.asarray(pc.binary_length(split.words), np.float64)
    mean = np.bincount(owner, lengths, len(texts)) / per_word
    spread = np.bincount(owner, lengths ** 2, len(texts)) / per_word - mean ** 2
    codes = split.words.dictionary_encode().indices.to_numpy().astype(np.int64)
    different = np.unique(owner * (len(codes) + 1) + codes) // (len(codes) + 1)
    same_as_last = np.concatenate([[False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])])[:len(codes)]
    columns += [np.log1p(n_words), mean, np.sqrt(np.maximum(spread, 0)),
                np.bincount(different, minlength=len(texts)) / np.sqrt(per_word),
                np.bincount(owner, same_as_last, len(texts)) / per_word]
    return np.stack(columns, 1)


class Forest(NamedTuple):
    """All trees in one set of arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # of a leaf, times its tree's weight

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the better class for each row of statistics."""
        node = np.tile(self.roots, (len(rows), 1))
        every = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            low = rows[every, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(1)))


def flatten(model: GBTClassificationModel) -> Forest:
    """The nodes of a fitted model, numbered over all trees."""
    roots, feature, threshold, left, right, value = [], [], [], [], [], []

    def add(node, weight: float) -> int:
        at = len(feature)
        for column, start in zip((feature, threshold, left, right, value), (0, 0.0, at, at, weight * node.prediction())):
            column.append(start)
        if node.subtreeDepth() > 0:
            feature[at], threshold[at] = node.split().featureIndex(), node.split().threshold()
            left[at], right[at] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._java_obj.rootNode(), weight))
    return Forest(*map(np.array, (roots, feature, threshold, left, right, value)))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", learn: Column | None = None) -> Forest:
    """Fit on all labelled documents; only their statistics leave the scan.

    ``learn`` is a condition on the id column that keeps rows out of training. Rows with a
    null label or id are left out; an id with several labels counts as the worse. With one
    class or none to learn from, every text gets the same score.
    """
    checkpoint_root(docs.sparkSession)
    key = F.col(quoted(id_column))
    marks = (labels.where(key.isNotNull() & F.col(quoted(label_column)).isNotNull())
             .where(F.lit(True) if learn is None else learn)
             .groupBy(key.alias("id")).agg(F.min(F.col(quoted(label_column)).cast("double")).alias("label")))
    found = StructType([StructField("statistics", ArrayType(DoubleType()))])
    # statistics come before the join, which then moves no texts
    described = scan(docs, text_column, [id_column], found, lambda texts: [statistics(texts).tolist()])
    rows = (described.select(F.col("row")[id_column].alias("id"), "found.statistics").join(marks, "id")
            .select("label", array_to_vector("statistics").alias("features")).checkpoint())
    classes = {r["label"] for r in rows.select("label").distinct().collect()}
    if classes != {0.0, 1.0}:
        value = np.array([{1.0: 2.0, 0.0: -2.0}.get(next(iter(classes), None), 0.0)])
        nothing = np.zeros(1, np.int64)
        return Forest(nothing, nothing, np.zeros(1), nothing, nothing, value)
    grown = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.3, seed=SEED,
                          minInstancesPerNode=3).fit(rows)
    return flatten(grown)


def score(docs: DataFrame, forest: Forest, keep: list[str], text_column: str = "text") -> DataFrame:
    """Quality of each document, as ``row`` (the kept columns) and ``found`` with ``score`` (0 to 1).

    Null texts are scored like empty ones.
    """
    found = StructType([StructField("score", DoubleType())])
    return scan(docs, text_column, keep, found, lambda texts: [forest.score(statistics(texts))])
