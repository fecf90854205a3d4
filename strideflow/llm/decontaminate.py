"""Finding and cutting out passages of benchmark items in training documents.

Each shard of documents gets an FM-index over its words, in which all windows of the
benchmark items are searched at once; overlapping occurrences merge into removal spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm.fm_index import FMIndex
from strideflow.llm.texts import ALPHANUMERIC, scan, split_words, text_bytes

#: Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 32 << 20

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("hits", ArrayType(LongType())),
    StructField("spans", ArrayType(LongType())),
    StructField("clean", StringType()),
])


class Phrases(NamedTuple):
    """Windows of benchmark items, as stretches of the items' words one after another."""

    vocabulary: pa.Array
    words: np.ndarray    # places in the vocabulary, from 1
    ends: np.ndarray     # where each window ends (exclusive) ...
    lengths: np.ndarray  # ... and how many words it has
    owners: np.ndarray   # the item that it comes from
    names: list[str | None]


def windows(items: list[tuple[str | None, str]], size: int) -> Phrases:
    """All windows of ``size`` words of each item; a shorter item is one window."""
    split = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    coded = split.words.dictionary_encode()
    total = np.diff(split.bounds)
    count = np.where(total > 0, np.maximum(total - size + 1, 1), 0)
    owners = np.repeat(np.arange(len(items), dtype=np.int32), count)
    lengths = np.minimum(total, size).astype(np.int32)[owners]
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(count) - count, count)
    ends = (split.bounds[:-1][owners] + nth + lengths).astype(np.int32)
    return Phrases(coded.dictionary, coded.indices.to_numpy() + np.int32(1), ends, lengths, owners, [item for item, _ in items])


def occurrences(codes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of every place in the texts where a phrase occurs.

    Only stretches of benchmark vocabulary that are long enough for the shortest phrase
    can hold one, so only these enter the index.
    """
    known = codes > 0
    first = known.copy()
    first[1:] &= ~known[:-1]
    edges = bounds[:-1][bounds[:-1] < len(codes)]
    first[edges] = known[edges]
    starts = np.flatnonzero(first)
    if not len(starts) or not len(phrases.lengths):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.add.reduceat(known, starts, dtype=np.int64)
    enough = lengths >= phrases.lengths.min()
    starts, lengths = starts[enough], lengths[enough]
    if not len(starts):
        return starts, starts
    # the stretches one after another, each followed by a separator
    total = int(lengths.sum()) + len(starts)
    ends = np.cumsum(lengths + 1)
    words = np.arange(total) + np.repeat(starts - (ends - lengths - 1), lengths + 1)
    sequence = codes[np.minimum(words, len(codes) - 1)].copy()
    sequence[ends - 1] = 0
    index = FMIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.ends, phrases.lengths)
    times = high - low
    rows = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return words[index.locate(rows)], np.repeat(np.arange(len(times)), times)


def _runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of True; runs end with their text."""
    cut = np.zeros(len(mask) + 1, bool)
    cut[bounds] = True
    first = np.flatnonzero(mask & (cut[:-1] | ~np.concatenate([[False], mask[:-1]])))
    last = np.flatnonzero(mask & (cut[1:] | ~np.concatenate([mask[1:], [False]])))
    return first, last


def find_passages(texts: pa.Array, earlier: pa.StructArray | None, phrases: Phrases, clean: bool) -> list:
    """The fields of FOUND for each text; ``earlier`` holds those of a previous pass."""
    split = split_words(texts, ALPHANUMERIC)
    codes = pc.fill_null(pc.add(pc.index_in(split.words, phrases.vocabulary), 1), 0).to_numpy().astype(np.int64)
    places, which = occurrences(codes, split.bounds, phrases)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + phrases.lengths[which], -1)
    hit = np.cumsum(change)[:-1] > 0
    items: dict[int, set[str]] = {}
    pairs = np.unique(np.stack([np.searchsorted(split.bounds, places, "right") - 1, phrases.owners[which]]), axis=1)
    for text, item in pairs.T.tolist():
        if phrases.names[item] is not None:
            items.setdefault(text, set()).add(phrases.names[item])
    if earlier is not None:
        for text, old in enumerate(earlier.to_pylist()):
            if old["items"]:
                items.setdefault(text, set()).update(old["items"])
            for a, b in zip(old["hits"][::2], old["hits"][1::2]):
                hit[split.bounds[text] + a:split.bounds[text] + b] = True
    counts = np.concatenate([[0], np.cumsum(hit)])
    hits: list[list[int]] = [[] for _ in range(len(texts))]
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    cleaned: list[str | None] = [None] * len(texts)
    data, begins = text_bytes(texts)
    first, last = _runs(hit, split.bounds)
    ends = split.starts[last] + np.asarray(pc.binary_length(split.words.take(pa.array(last))))
    for text, a, b, start, end in zip((np.searchsorted(split.bounds, first, "right") - 1).tolist(), first.tolist(),
                                      last.tolist(), split.starts[first].tolist(), ends.tolist()):
        hits[text] += [a - int(split.bounds[text]), b + 1 - int(split.bounds[text])]
        spans[text] += [start - int(begins[text]), end - int(begins[text])]
    for text, marks in enumerate(spans):
        if marks:
            body = data[begins[text]:begins[text + 1]]
            points = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
            if clean:
                pieces = zip([0, *marks[1::2]], [*marks[::2], len(body)])
                cleaned[text] = b"\n".join(body[a:b].tobytes() for a, b in pieces).decode("utf-8", "replace")
            spans[text] = points[marks].tolist()
    return [np.diff(split.bounds).tolist(), (counts[split.bounds[1:]] - counts[split.bounds[:-1]]).tolist(),
            [sorted(items.get(k, ())) for k in range(len(texts))], hits, spans, cleaned]


def scan_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", window_words: int = 10,
                  clean: bool = False) -> DataFrame:
    """Benchmark passages in each document, as ``row`` (the kept columns) and ``found``.

    Words are runs of letters and digits (every character beyond ASCII counts as a
    letter), with A-Z in lower case. A window is ``window_words`` consecutive words of an
    item, or all words of a shorter item. ``found`` has ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (ids of items with an occurring window, as sorted
    text), ``hits`` and ``spans`` (start and end, exclusive, of each merged passage, in
    words and in code points) and, if asked for, ``clean`` (the text without the spans,
    null if it has none). Null texts have no words; items without words match nothing.
    Passages of items with a null id count like any other, but add nothing to ``items``. The benchmark is read in passes of bounded size.
    """
    items = benchmark.select(F.col(quoted(item_column)).cast("string").alias("item"),
                             F.col(quoted(item_text)).cast("string").alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    state = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(windows([tuple(r) for r in part], window_words))
        state = _one_pass(state, keep, text_column, phrases, clean, first=k == 0, last=k == passes - 1)
    return state


def _one_pass(state: DataFrame, keep: list[str], text_column: str, phrases, clean: bool,
              first: bool, last: bool) -> DataFrame:
    """Search one part of the benchmark; between passes the text stays beside what was found."""
    wanted = keep if last else list(dict.fromkeys([*keep, text_column]))
    if first:
        return scan(state, text_column, wanted, FOUND,
                    lambda texts: find_passages(texts, None, phrases.value, clean and last))
    whole = state.select("found", F.col("row")[text_column].alias("text"), F.col("row").alias("kept"))
    done = scan(whole, "text", ["kept", "found"], FOUND,
                lambda texts, rows: find_passages(texts, rows.field("found"), phrases.value, clean and last),
                with_rows=True)
    kept = F.struct(*[F.col("row.kept")[c].alias(c) for c in wanted]).alias("row")
    return done.select(kept, "found")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                    window_words: int = 10) -> DataFrame:
    """Documents without the benchmark passages in their texts; a line break takes their place.

    All rows and columns stay, but for documents that hold nothing except passages.
    Clean texts, null ones included, are left as they are.
    """
    found = scan_passages(docs, benchmark, docs.columns, text_column, window_words=window_words, clean=True)
    text = F.coalesce("found.clean", F.col("row")[text_column])
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return found.where("found.n_hit = 0 or found.n_hit < found.n_words").select(*columns)
