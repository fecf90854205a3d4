"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` bits of each other are found by equality joins: the 64
bits are cut into so few segments that two such fingerprints differ by at most one bit in
one of them. Each segment is indexed once per bit with that bit left out, so the two meet
under the variant that leaves out the differing bit; their full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm import buckets
from strideflow.llm.texts import LOWER, NOT_SPACE, scan, text_bytes, word_starts
from strideflow.operators.groups import components
from strideflow.workspace import checkpoint_root

HASH_SEED = 42


def _shingle_places(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray,
                    size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's shingles begin and end, and how many each text has."""
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    first = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    last = np.minimum(first + size, np.repeat(bounds[1:], counts)) - 1
    return starts[first], ends[last], counts


def fingerprint(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its lower-cased word shingles, repeats included.

    A bit is set if it is set in over half the shingles' XXH64 values. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    data, bounds = text_bytes(texts)
    inside = NOT_SPACE[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # one separator stays after each word
    starts = word_starts(data, bounds, inside)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    spaced = np.where(inside, LOWER[data], np.uint8(0x20))[kept].tobytes()
    before = int(np.count_nonzero(kept[:starts[0]]))
    places = before + np.concatenate([[0], np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))])[:-1]
    ends = places + np.add.reduceat(inside, starts, dtype=np.int64)
    a, b, counts = _shingle_places(places, ends, np.searchsorted(starts, bounds), shingle_words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[i:j], HASH_SEED) for i, j in zip(a.tolist(), b.tolist())),
                         np.uint64, len(a))
    at = 0
    for k, n in enumerate(counts.tolist()):
        set_bits = np.zeros(64, np.int64)
        for part in range(at, at + n, 1 << 18):
            piece = hashes[part:min(part + (1 << 18), at + n)].astype(">u8").view(np.uint8).reshape(-1, 8)
            set_bits += np.unpackbits(piece, axis=1).sum(0, dtype=np.int64)
        out[k] = np.packbits(2 * set_bits > n).view(">u8")[0]
        at += n
    return out


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a signed long) of every document."""
    found = StructType([StructField("fingerprint", LongType())])
    rows = scan(docs, text_column, [id_column], found,
                lambda texts: [pa.array(fingerprint(texts, shingle_words).view(np.int64))])
    return rows.select(F.col("row")[id_column].alias("id"), "found.fingerprint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First and last bit (exclusive) of so few segments that one differs in at most one bit."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return list(zip(cuts, cuts[1:]))


def _full_buckets(prints: DataFrame, segments: list[tuple[int, int]], variants: Column) -> DataFrame:
    """The variants with more fingerprints than a block holds, with a bound on their number.

    A variant unites two values of its segment, so one of them alone fills half a block:
    counting segment values finds all candidates with three rows per fingerprint, not 64.
    """
    half = buckets.BLOCK_ROWS // 2
    values = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"),
                                F.col("fingerprint").bitwiseAND(F.lit(_signed((1 << high) - (1 << low)))).alias("value"))
                       for low, high in segments])
    many = (prints.select(F.explode(values).alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > half).select("s.*", "n", variants.alias("bit", "mask")).where("bit >= low and bit < high"))
    return (many.groupBy("bit", F.col("value").bitwiseAND(F.col("mask")).alias("rest"))
            .agg((F.sum("n") + half).alias("bucket_rows")))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``max_bits`` apart.

    Within a block of a bucket each group of linked fingerprints is returned as a star, so
    a dense group yields as many links as members, not as many as pairs.
    """
    segments = _segments(max_bits)
    masks = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in segments for bit in range(low, high)]
    variants = F.posexplode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))
    # 64 rows will come of each, so they are spread first
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    rows = (spread.select("fingerprint", variants.alias("bit", "mask"))
            .select("bit", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), "fingerprint"))

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buckets.whole_blocks(batches):
            bits = rows["fingerprint"].to_numpy().view(np.uint64)
            label = np.arange(len(bits))
            for i, j in buckets.pairs(rows["block"].to_numpy()):
                near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
                label = buckets.merge(label, i[near], j[near])
            tied = np.flatnonzero(bits != bits[label])
            pair = np.unique(np.stack([bits[tied], bits[label[tied]]]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], names=["a", "b"])

    blocks = buckets.pair_blocks(rows, ["bit", "rest"], "fingerprint",
                                 _full_buckets(prints, segments, variants)).select("block", "fingerprint")
    return buckets.gathered(blocks).mapInArrow(stars, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group. Null, empty and blank texts have
    fingerprint 0 and link like any other. Repeated ids each keep their row; a null id is
    never a group's smallest unless all are null. An empty table gives no rows; other
    columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = _rooted(classes, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(member, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def _rooted(classes: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` and ``root``, the smallest fingerprint connected to it."""
    groups = components(links(classes, max_bits))
    return (classes.join(groups, classes["fingerprint"] == groups["node"], "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    All columns stay. Documents are told apart by id and text, so different texts under one
    id count as different documents. A document without an id is kept only if no other of
    its group has one; among equal ids a hash of the text decides, and of equal rows one stays.
    """
    checkpoint_root(docs.sparkSession)
    own_id, text = F.col(quoted(id_column)), F.col(quoted(text_column)).cast("string")
    # two hashes, as one of 64 bits could be shared by chance; nulls leave a hash as it is, so they are marked
    marks = [F.xxhash64(F.lit(seed), own_id.isNull(), own_id, text.isNull(), text).alias(name)
             for seed, name in ((1, "mark"), (2, "check"))]
    keyed = docs.select(F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), *marks).alias("key"), text.alias("text"))
    prints = fingerprints(keyed, "key", "text", shingle_words).checkpoint()
    groups = _rooted(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), max_bits)
    kept = groups.groupBy("root").agg(F.min("first").alias("key")).select("key.mark", "key.check")
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), *marks)
    return rows.join(kept, ["mark", "check"], "left_semi").dropDuplicates(["mark", "check"]).select("row.*")
