"""Running Arrow functions over document texts in bounded blocks, and splitting words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strideflow.functions.names import quoted

#: Texts reach a function in blocks of about this many bytes, so memory does not depend
#: on how many rows Spark puts into a batch. One longer text is a block of its own.
BLOCK_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes that are not ASCII white space (space, tab, line feed, vertical tab, form feed, return).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))
#: A-Z in lower case, every other byte as it is.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class Words(NamedTuple):
    """The words of a block of texts, lower-cased (A-Z only), in order."""

    words: pa.Array     # the words as binary values
    starts: np.ndarray  # byte position of each word within the block
    bounds: np.ndarray  # text k has the words bounds[k] .. bounds[k + 1] - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins (and the last ends)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def word_starts(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Positions where words begin; a word never runs from one text into the next."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    return np.flatnonzero(first)


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> Words:
    """Cut texts into maximal runs of the bytes marked in ``letters``."""
    data, bounds = text_bytes(texts)
    inside = letters[data]
    starts = word_starts(data, bounds, inside)
    ends = np.zeros(len(starts) + 1, np.int32)
    if len(starts):
        np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32), out=ends[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]])])
    return Words(words, starts, np.searchsorted(starts, bounds))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, rows) of consecutive blocks of at most ``size`` bytes, or of one row."""
    _, bounds = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, stop - row
        row = stop


def scan(docs: DataFrame, text: str, keep: list[str], found: StructType,
         find: Callable[..., list], with_rows: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What ``find`` makes of each text, beside the kept columns of its row.

    The result has two columns, ``row`` (a struct of ``keep``) and ``found`` (a struct of
    the given type), so kept columns may have any names. ``find`` gets an Arrow string
    array without nulls (a null text counts as empty) and returns one array or list per
    field of ``found``; ``with_rows`` gives it the kept columns as well. Rows stay in their partition: nothing is shuffled.
    """
    row = F.struct(*[F.col(quoted(c)) for c in keep]).alias("row")
    whole = text in keep
    packed = docs.select(row) if whole else docs.select(row, F.col(quoted(text)).cast("string").alias("text"))
    place = keep.index(text) if whole else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        kind = to_arrow_type(found)
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if place is None else rows.field(place)
            texts = pc.fill_null(texts.cast(pa.string()), "")
            for first, count in blocks(texts, block_bytes):
                more = [rows.slice(first, count)] if with_rows else []
                values = [v if isinstance(v, pa.Array) else pa.array(v, f.type)
                          for v, f in zip(find(texts.slice(first, count), *more), kind, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, count), pa.StructArray.from_arrays(values, fields=list(kind))],
                    names=["row", "found"])

    schema = StructType([StructField("row", packed.schema["row"].dataType), StructField("found", found)])
    return packed.mapInArrow(run, schema)
