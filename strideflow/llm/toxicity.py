"""Toxic spans and document scores by a linear-chain conditional random field.

Labels come per document, so tokens are labelled first: a word or word beginning counts as
evidence if it stands in many different contexts of toxic documents and hardly in any of
clean ones. (Contexts, not documents, are counted: words of a text that was copied often
keep their neighbours.) The field learns from these labels which features and neighbours
mark a toxic token; the squares of its marginals add up to the document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm import crf
from strideflow.llm.texts import ALPHANUMERIC, Words, scan, split_words, text_bytes

#: The field is fitted on at most so many documents of each label, chosen by a hash of the id.
SAMPLE_PER_LABEL = 2000
#: A word's features are the word and its beginnings of these lengths, in characters.
PREFIXES = (4, 5, 6, 7, 8)
#: How far a feature's share of toxic contexts must lie between the overall share (0) and all (1).
LEAST_PURITY = 0.6
#: Tokens around a token with evidence that training looks at.
CONTEXT = 4
#: Training also looks at one stretch of ordinary text in so many tokens.
SPACING = 300

FOUND = StructType([StructField("score", DoubleType()), StructField("spans", ArrayType(LongType()))])


class Model(NamedTuple):
    vocabulary: pa.Array   # features with a weight
    weights: np.ndarray    # one per feature, then 0 for any other
    bias: float
    change: np.ndarray
    document: np.ndarray   # weights of a document's measures, see _measures


def _features(words: pa.Array) -> list[pa.Array]:
    """The features of each distinct word: itself, and its beginnings marked with a tilde."""
    text = words.cast(pa.string())
    whole = pc.utf8_length(text)
    return [words] + [pc.if_else(pc.greater_equal(whole, n), pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(text, 0, n), "~", "").cast(pa.binary()), pa.scalar(b"", pa.binary()))
        for n in PREFIXES]


def _first(split: Words) -> np.ndarray:
    first = np.zeros(len(split.words), bool)
    first[split.bounds[:-1][split.bounds[:-1] < len(first)]] = True
    return first


def evidence(features: list[pa.Array], codes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> pa.Array:
    """Features that mark toxic text beyond chance, by the different contexts they stand in."""
    before = np.where(first, -1, np.roll(codes, 1))
    after = np.where(np.roll(first, -1), -1, np.roll(codes, -1))
    size = len(features[0]) + 1
    _, once = np.unique((((before + 1) * size + codes) * size + after + 1) * 2 + toxic, return_index=True)
    codes, toxic = codes[once], toxic[once]
    share = np.clip(toxic.mean(), 1e-9, 1 - 1e-9)
    words = np.stack([np.bincount(codes[toxic == k], minlength=len(features[0])) for k in (0, 1)])
    found = []
    for feature in features:
        coded = feature.dictionary_encode()
        clean, bad = (np.bincount(coded.indices.to_numpy(), w, len(coded.dictionary)) for w in words)
        total = np.maximum(clean + bad, 1)
        # how unlikely so many toxic contexts are by chance, against the number of features tried
        surprise = (bad * np.log(np.maximum(bad, 1) / total / share)
                    + clean * np.log(np.maximum(clean, 1) / total / (1 - share)))
        sure = (surprise > np.log(len(coded.dictionary)) + 5) & (bad >= (share + LEAST_PURITY * (1 - share)) * total)
        sure &= np.asarray(pc.binary_length(coded.dictionary)) > 0
        found.append(coded.dictionary.filter(pa.array(sure)))
    return pa.concat_arrays(found)


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Learn from texts with one label each (1 toxic, 0 clean); no toxic text gives a model that finds none."""
    split = split_words(texts, ALPHANUMERIC)
    coded = split.words.dictionary_encode()
    codes, first = coded.indices.to_numpy().astype(np.int64), _first(split)
    label = np.repeat(toxic, np.diff(split.bounds))
    none = Model(pa.array([], pa.binary()), np.zeros(1), -10.0, np.ones((2, 2)), np.array([1.0, 0.0, 0.0]))
    if not len(codes) or not toxic.any():
        return none
    features = _features(coded.dictionary)
    vocabulary = evidence(features, codes, first, label)
    if not len(vocabulary):
        return none
    numbers = np.stack([pc.fill_null(pc.index_in(f, vocabulary), len(vocabulary)).to_numpy() for f in features], 1)
    known = (numbers < len(vocabulary)).any(1)[codes]
    marked = (known & (label == 1)).astype(np.int64)
    # the tokens around all that carry evidence, in clean texts too, and evenly spread stretches of the rest
    centres = np.flatnonzero(known | (np.arange(len(codes)) % SPACING == 0))
    near = np.unique(np.clip(centres[:, None] + np.arange(-CONTEXT, CONTEXT + 1), 0, len(codes) - 1))
    begins = first[near] | np.concatenate([[True], np.diff(near) > 1])
    weights, bias, change = crf.fit(numbers[codes[near]], len(vocabulary), begins, marked[near])
    model = Model(vocabulary, weights, bias, change, none.document)
    return model._replace(document=_calibrate(_measures(_expected(model, split)[0], split), toxic))


def _measures(expected: np.ndarray, split: Words) -> np.ndarray:
    """What a document's score rests on: its toxic tokens, its length, and a constant."""
    return np.stack([np.log(expected + 0.01), np.log1p(np.diff(split.bounds)), np.ones(len(expected))], 1)


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the measures, by Newton steps with a weak prior."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * weights)
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _expected(model: Model, split: Words) -> tuple[np.ndarray, np.ndarray]:
    """Toxic tokens of each text, and every token's probability.

    A token counts with its squared probability: likely ones count almost in full, while
    the many faint ones of a long clean text don't add up to a toxic one.
    """
    coded = split.words.dictionary_encode()
    scores = np.full(len(coded.dictionary), model.bias)
    for feature in _features(coded.dictionary):
        scores += model.weights[pc.fill_null(pc.index_in(feature, model.vocabulary), len(model.vocabulary)).to_numpy()]
    p = crf.marginals(scores[coded.indices.to_numpy()], _first(split), model.change)
    total = np.concatenate([[0.0], np.cumsum(p * p)])
    return np.maximum(total[split.bounds[1:]] - total[split.bounds[:-1]], 0), p


def find_toxic(texts: pa.Array, model: Model) -> list:
    """The fields of FOUND for each text."""
    split = split_words(texts, ALPHANUMERIC)
    expected, p = _expected(model, split)
    score = _logistic(_measures(expected, split) @ model.document)
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    data, begins = text_bytes(texts)
    bad = np.flatnonzero(p >= 0.5)
    lengths = np.asarray(pc.binary_length(split.words.take(pa.array(bad))))
    owners = np.searchsorted(split.bounds, bad, "right") - 1
    for text in np.unique(owners).tolist():
        body = data[begins[text]:begins[text + 1]]
        points = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
        own = owners == text
        starts = split.starts[bad[own]] - begins[text]
        spans[text] = points[np.stack([starts, starts + lengths[own]], 1).ravel()].tolist()
    return [score, spans]


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", learn: Column | None = None,
          sample_per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on labelled documents: at most ``sample_per_label`` of each label, the same in each run.

    ``learn`` is a condition on the id column that keeps rows out of training. Rows with
    a null label or id are left out; an id with several labels counts as toxic.
    """
    key = F.col(quoted(id_column))
    marks = (labels.where(key.isNotNull() & F.col(quoted(label_column)).isNotNull())
             .where(F.lit(True) if learn is None else learn)
             .groupBy(key.alias("id")).agg(F.max(F.col(quoted(label_column)).cast("int")).alias("toxic")))
    chosen = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample_per_label) for k in (0, 1)]
    sample = (docs.select(key.alias("id"), F.col(quoted(text_column)).cast("string").alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "toxic").toArrow())
    texts = pc.fill_null(sample["text"].combine_chunks().cast(pa.string()), "")
    return fit(texts, sample["toxic"].to_numpy().astype(np.int64))


def score(docs: DataFrame, model: Model, keep: list[str], text_column: str = "text") -> DataFrame:
    """Toxicity of each document, as ``row`` (the kept columns) and ``found``.

    ``found`` has ``score`` (0 to 1) and ``spans``, the start and end (exclusive) of each
    toxic word in code points. Null, empty and wordless texts get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan(docs, text_column, keep, FOUND, lambda texts: find_toxic(texts, shared.value))
