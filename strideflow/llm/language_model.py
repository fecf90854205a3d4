"""A hidden Markov language model of whole documents.

Words come in classes: each word that occurs often enough to learn from is a class of its
own, however many there are; all others fall into classes by their shape. Hidden states emit
classes; within a class a word has its share of the corpus count. Baum-Welch training goes
over the whole corpus: every task returns the expected counts of the words it met, Spark adds
them up by word, and only these sums reach the driver. Counts of all words stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm.texts import Words, blocks, scan, split_words

#: Words that occur at least so often have a class of their own.
FREQUENT = 5
STATES = 6
ROUNDS = 3
SMOOTHING = 0.1
#: Occurrences that each class has beyond its own, spread over the states like all words.
LEAN = 0.5
SEED = 4
#: Shape classes of the other words: length up to 15 bytes, and whether the last byte is a letter.
SHAPES = 32
#: Words per column when a block of texts is swept in parallel columns.
COLUMN = 512
#: After so many tokens each, repeated sweeps look whether they have met the sweep before.
MEETING = 8
#: Expected counts leave a task in parts of so many classes.
PART_ROWS = 1 << 13
#: Texts whose words are looked up together, as each lookup begins with the whole vocabulary.
LOOKUP_BYTES = 16 << 20


#: Bytes of letters, digits and characters beyond ASCII.
LETTERS = pa.array([bytes([b]) for b in range(256) if b >= 0x80 or chr(b).isalnum()], pa.binary())


class Model(NamedTuple):
    frequent: pa.Array    # words with a class of their own; shapes and the end of a text follow
    counts: np.ndarray    # of the frequent words
    start: np.ndarray
    change: np.ndarray    # [from state, to state]
    emit: np.ndarray      # [class, state], in single precision


def shapes(words: pa.Array) -> np.ndarray:
    """The shape class of each word, from 0 to SHAPES - 1."""
    letter = pc.fill_null(pc.index_in(pc.binary_slice(words, -1), LETTERS), -1).to_numpy() >= 0
    return np.minimum(np.asarray(pc.binary_length(words)), SHAPES // 2) - 1 + SHAPES // 2 * letter


def classes(split: Words, frequent: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every token with an end after each text, where texts begin, and which words are rare."""
    coded = split.words.dictionary_encode()
    own = pc.fill_null(pc.index_in(coded.dictionary, frequent), -1).to_numpy()
    kind = np.where(own < 0, len(frequent) + shapes(coded.dictionary), own)
    codes = coded.indices.to_numpy()
    tokens = np.insert(kind[codes], split.bounds[1:], len(frequent) + SHAPES)
    starts = split.bounds[:-1] + np.arange(len(split.bounds) - 1)
    return tokens, starts, own[codes] < 0


def _columns(tokens: np.ndarray, starts: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and text beginnings as a matrix whose columns follow each other."""
    width = -(-len(tokens) // COLUMN)
    table = np.full(width * COLUMN, padding)
    table[:len(tokens)] = tokens
    first = np.zeros(width * COLUMN, bool)
    first[starts] = True
    first[len(tokens):] = True
    return table.reshape(width, COLUMN).T, first.reshape(width, COLUMN).T


def forward(model: Model, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward recursion: state probabilities after each token, and each token's own probability.

    Columns advance together; sweeps repeat until every column starts from the state in
    which the one before it ends, so the result is that of one long recursion. A repeated
    sweep ends where it meets the one before, as all that follows would be the same.
    """
    states = np.empty((*tokens.shape, len(model.start)))
    scale = np.empty(tokens.shape)
    before = np.tile(model.start, (tokens.shape[1], 1))
    ones = np.ones(len(model.start))  # a product with it adds up short rows faster than sum
    repeated = False
    while True:
        now = before
        for t in range(len(tokens)):
            now = now @ model.change
            now[first[t]] = model.start
            now *= model.emit.take(tokens[t], 0)
            scale[t] = now @ ones
            now /= scale[t][:, None]
            if repeated and t % MEETING == 0 and np.abs(now - states[t]).max() < 1e-10:
                return states, scale
            states[t] = now
        after = np.concatenate([model.start[None], now[:-1]])
        if np.abs(after - before).max() < 1e-10:
            return states, scale
        before, repeated = after, True


def backward(model: Model, tokens: np.ndarray, first: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """What follows each token, relative to the forward scale; texts end with weight 1."""
    out = np.empty((*tokens.shape, len(model.start)))
    after = np.ones((tokens.shape[1], len(model.start)))
    repeated = False
    while True:
        now = after  # emission, scale and backward value of the next column's first token
        for t in range(len(tokens) - 1, -1, -1):
            if repeated and t % MEETING == 0 and np.abs(now - out[t]).max() < 1e-8 * max(1.0, np.abs(now).max()):
                return out
            out[t] = now
            now = (model.emit.take(tokens[t], 0) * now / scale[t][:, None]) @ model.change.T
            now[first[t]] = 1.0
        following = np.concatenate([now[1:], np.ones((1, len(model.start)))])
        if np.abs(following - after).max() < 1e-8 * max(1.0, np.abs(after).max()):
            return out
        after, repeated = following, True


def pieces(texts: pa.Array, tokens: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and text beginnings of consecutive blocks of texts."""
    bounds = np.append(starts, len(tokens))
    for first, count in blocks(texts):
        yield tokens[bounds[first]:bounds[first + count]], starts[first:first + count] - bounds[first]


def add_expected_counts(total: np.ndarray, model: Model, tokens: np.ndarray, starts: np.ndarray) -> None:
    """Add the Baum-Welch counts of a block of texts, by state: a row of starts, changes, emissions."""
    table, first = _columns(tokens, starts, len(model.emit) - 1)
    states, scale = forward(model, table, first)
    later = backward(model, table, first, scale)
    n = len(tokens)
    flat = lambda x: np.swapaxes(x, 0, 1).reshape(-1, x.shape[-1])[:n]
    states, later, scale = flat(states), flat(later), flat(scale[..., None])
    shares = states * later
    inner = np.ones(n, bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    ahead = model.emit.take(tokens[inner], 0) * later[inner] / scale[inner]
    s = len(model.start)
    total[0] += shares[starts].sum(0)
    total[1:1 + s] += model.change * (states[inner - 1].T @ ahead)
    for column, share in zip(total[1 + s:].T, shares.T):
        np.add.at(column, tokens, share)  # its cost depends on the block, not on the vocabulary


def _updated(model: Model, counts: np.ndarray) -> Model:
    """The model that the expected counts suggest, smoothed."""
    s = len(model.start)
    start, change, emit = counts[0] + 1, counts[1:1 + s] + 1, counts[1 + s:]
    # a state's rare classes lean on how often all states emit them
    emit = emit + 5 * s * (emit.sum(1, keepdims=True) + SMOOTHING) / (emit.sum() + SMOOTHING * len(emit))
    # and each class on how often the states are visited, as if it occurred a few times more
    emit = emit + LEAN * emit.sum(0) / emit.sum()
    return Model(model.frequent, model.counts, start / start.sum(), change / change.sum(1, keepdims=True),
                 (emit / emit.sum(0)).astype(np.float32))


def count_words(docs: DataFrame, text_column: str) -> DataFrame:
    """``word`` (binary, lower-cased), its ``shape`` and ``count``; tasks add up their own words first."""
    text = docs.select(F.col(quoted(text_column)).cast("string").alias("text"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "").cast(pa.string())
            counted = pc.value_counts(split_words(texts).words)
            words = counted.field("values")
            yield pa.RecordBatch.from_arrays([words, pa.array(shapes(words)), counted.field("counts")],
                                             names=["word", "shape", "n"])

    return (text.mapInArrow(tally, "word binary, shape long, n long")
            .groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("count")))


def train(docs: DataFrame, counts: DataFrame, text_column: str = "text", frequent: int = FREQUENT,
          states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all documents, from word counts of the same documents.

    Every word that occurs at least ``frequent`` times has emissions of its own, so the
    model grows with the corpus.
    """
    top = counts.where(F.col("count") >= frequent).orderBy(F.desc("count"), "word").toArrow()
    words = top["word"].combine_chunks().cast(pa.binary()) if top.num_rows else pa.array([], pa.binary())
    draw = np.random.default_rng(SEED)
    share = np.concatenate([top["count"].to_numpy(), np.full(SHAPES + 1, max(1.0, top.num_rows))]).astype(float)
    emit = share[:, None] * draw.uniform(0.2, 1.8, (len(share), states))
    change = np.full((states, states), 0.1 / max(1, states - 1)) + (0.9 - 0.1 / max(1, states - 1)) * np.eye(states)
    model = Model(words, top["count"].to_numpy(), np.full(states, 1 / states), change / change.sum(1, keepdims=True),
                  (emit / emit.sum(0)).astype(np.float32))
    text = docs.select(F.col(quoted(text_column)).cast("string").alias("text"))
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        model = _updated(model, _summed(text, shared))
        shared.unpersist()
    return model


def _summed(text: DataFrame, shared) -> np.ndarray:
    """Expected counts over all texts: summed in each task, then across tasks by part of the vocabulary.

    Tasks hand over places and counts as plain bytes in single precision, half of what columns would take.
    """
    model = shared.value
    states = len(model.start)
    size = 1 + states + len(model.emit), states

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "").cast(pa.string())
            for first, count in blocks(texts, LOOKUP_BYTES):
                some = texts.slice(first, count)
                tokens, starts, _ = classes(split_words(some), shared.value.frequent)
                for piece in pieces(some, tokens, starts):
                    add_expected_counts(total, shared.value, *piece)
        for part in range(0, len(total), PART_ROWS):
            met = np.flatnonzero(total[part:part + PART_ROWS].any(1))
            if len(met):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int64()), "places": [met.astype(np.int32).tobytes()],
                    "counts": [total[part + met].astype(np.float32).tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros((PART_ROWS, states))
        done = lambda: pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "counts": [total.astype(np.float32).tobytes()]})
        for batch in batches:
            for at, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if at != part:
                    if part is not None:
                        yield done()
                    part, total = at, np.zeros((PART_ROWS, states))
                total[np.frombuffer(places, np.int32)] += np.frombuffer(counts, np.float32).reshape(-1, states)
        if part is not None:
            yield done()

    parts = text.mapInArrow(add, "part long, places binary, counts binary").repartition("part").sortWithinPartitions("part")
    total = np.zeros(size)
    for part, counts in parts.mapInArrow(merge, "part long, counts binary").collect():
        total[part:part + PART_ROWS] = np.frombuffer(counts, np.float32).reshape(-1, states)[:len(total) - part]
    return total


FOUND = StructType([
    StructField("n_tokens", LongType()),
    StructField("n_frequent", LongType()),
    StructField("base", DoubleType()),             # log10(count + SMOOTHING) of the frequent tokens and the end
    StructField("score", DoubleType()),            # likelihood of the classes, and shares of the shapes
    StructField("rare", ArrayType(BinaryType())),  # the other words
])


class Corpus(NamedTuple):
    """Totals of the training corpus."""

    tokens: int
    distinct: int
    known: np.ndarray   # log10(count + SMOOTHING) of each class with one word, 0 for shapes
    shares: np.ndarray  # log10 of each shape's total, to divide its words' counts by


def totals(counts: DataFrame, texts: int, model: Model) -> Corpus:
    """Add up word counts; every text adds one end to the tokens."""
    by_shape = counts.groupBy("shape").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    n, v = np.zeros(SHAPES), np.zeros(SHAPES)
    for r in by_shape:
        n[r["shape"]], v[r["shape"]] = r["n"], r["v"]
    corpus = int(n.sum()) + texts, int(v.sum()) + (texts > 0)
    own = shapes(model.frequent)
    n -= np.bincount(own, model.counts, SHAPES)
    v -= np.bincount(own, minlength=SHAPES)
    known = np.concatenate([np.log10(model.counts + SMOOTHING), np.zeros(SHAPES), [np.log10(texts + SMOOTHING)]])
    return Corpus(*corpus, known, np.log10(n + SMOOTHING * (v + 1)))


def likelihoods(texts: pa.Array, model: Model, corpus: Corpus) -> list:
    """The fields of FOUND for each text."""
    split = split_words(texts)
    tokens, starts, rare = classes(split, model.frequent)
    logs = [np.zeros(0)]
    for piece, begins in pieces(texts, tokens, starts):
        logs.append(np.log10(forward(model, *_columns(piece, begins, len(model.emit) - 1))[1]).T.ravel()[:len(piece)])
    logs = np.concatenate(logs)
    shape = tokens - len(model.frequent)
    odd = (shape >= 0) & (shape < SHAPES)
    logs[odd] -= corpus.shares[shape[odd]]
    n_tokens = np.diff(np.append(starts, len(tokens)))
    owner = np.repeat(np.arange(len(texts)), n_tokens)
    places = np.concatenate([[0], np.cumsum(rare)])[split.bounds].astype(np.int32)
    known = corpus.known[tokens]
    known_end = corpus.distinct > 0  # without a training text, not even the end is known
    return [n_tokens, n_tokens - np.diff(places) - (not known_end), np.bincount(owner, known, len(texts)),
            np.bincount(owner, logs, len(texts)),
            pa.ListArray.from_arrays(places, split.words.filter(pa.array(rare)))]


def score(docs: DataFrame, counts: DataFrame, model: Model, corpus: Corpus, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """The log10 probability of every text, by the model and by word counts alone.

    Returns one row per row of ``docs``: the id column, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the training corpus), ``base_score`` (smoothed word
    counts) and ``score`` (the model). Null and empty texts consist of their end. Counts of
    rare words are joined by word, so no task needs the whole vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, corpus))
    found = (scan(docs, text_column, [id_column], FOUND, lambda texts: likelihoods(texts, *shared.value),
                  block_bytes=LOOKUP_BYTES)
             .select(F.monotonically_increasing_id().alias("no"), F.col("row")[id_column].alias("id"), "found"))
    # each rare word is a row; the first one, or one without a word, carries the text's own figures
    words = found.select("no", "id", "found", F.posexplode_outer("found.rare").alias("place", "word"))
    once = F.coalesce(F.col("place") == 0, F.lit(True))
    words = words.select("no", F.when(once, F.col("id")).alias("id"), F.col("word").isNotNull().alias("is_word"),
                         F.coalesce("word", F.encode(F.col("no").cast("string"), "UTF-8")).alias("word"),
                         *[F.when(once, F.col("found")[c]).alias(c) for c in ("n_tokens", "n_frequent", "base", "score")])
    count = F.when(F.col("is_word"), F.coalesce("count", F.lit(0)))
    part = F.log10(count + SMOOTHING)
    size = float(np.log10(corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
    return (words.join(counts.select("word", "count"), "word", "left").groupBy("no")
            .agg(F.max("id").alias(id_column), F.max("n_tokens").alias("n_tokens"),
                 (F.max("n_frequent") + F.coalesce(F.sum((count > 0).cast("long")), F.lit(0))).alias("n_known"),
                 (F.max("base") + F.coalesce(F.sum(part), F.lit(0.0)) - F.max("n_tokens") * size).alias("base_score"),
                 (F.max("score") + F.coalesce(F.sum(part), F.lit(0.0))).alias("score"))
            .drop("no"))
