"""Windows that overlap: the last samples of one are the first samples of another.

Overlapping windows are nearly the same example, so a model tested on one has seen it if
it learned from the other. Windows are compared by the digests of their ends; those that
share an end are linked to its smallest id, never to each other, so common ends cost no more.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.operators.groups import components


def _ends(windows: DataFrame, within: str, samples: list[str], shortest: int) -> DataFrame:
    """Every window once per end: its first (``head``) and last samples, in each length."""
    size = len(samples)

    def end(n: int, head: bool) -> Column:
        values = [F.col(c) + F.lit(0.0) for c in (samples[:n] if head else samples[size - n:])]  # 0 for -0
        what = [F.lit(n), F.col(within).isNull(), F.col(within), *values]
        return F.struct(F.lit(head).alias("head"), F.xxhash64(F.lit(1), *what).alias("a"), F.xxhash64(F.lit(2), *what).alias("b"))

    every = [end(n, head) for n in range(shortest, size + 1) for head in (True, False)]
    rest = [c for c in windows.columns if c not in samples and c != within]
    return windows.select(*rest, F.explode(F.array(*every)).alias("end")).select(*rest, "end.*")


def overlap_groups(windows: DataFrame, id_column: str, within: str, samples: list[str], shortest: int) -> DataFrame:
    """Windows connected by overlaps, directly or through others: ``node`` and ``component``.

    Two windows overlap if ``within`` is equal (null equals null) and the last n ``samples`` of
    one equal the first n of the other, for an n from ``shortest`` on. Returns the smallest
    connected id for every window that reaches a smaller one than its own.
    """
    ends = _ends(windows.select(id_column, within, *samples), within, samples, shortest)
    shared = ends.groupBy("a", "b").agg(F.min(id_column).alias("first"), F.max(id_column).alias("last"),
                                        F.bool_or("head").alias("heads"), F.bool_or(~F.col("head")).alias("tails"))
    shared = shared.where("heads AND tails AND first < last").select("a", "b", "first")
    return components(ends.join(shared, ["a", "b"]).select(id_column, "first"))


def leaking_rows(windows: DataFrame, held_out: str, id_column: str, within: str, samples: list[str], shortest: int) -> int:
    """How many held-out windows (by a boolean column) overlap a window that is not held out."""
    return leaking_rows_by_split(windows, [held_out], id_column, within, samples, shortest)[held_out]


def leaking_rows_by_split(windows: DataFrame, splits: list[str], id_column: str, within: str, samples: list[str],
                          shortest: int) -> dict[str, int]:
    """``leaking_rows`` for several splits at once, each a boolean column that marks its held-out windows.

    The windows' ends are made and exchanged once for all splits.
    """
    ends = _ends(windows.select(id_column, *splits, within, *samples), within, samples, shortest)
    head = F.col("head")
    learned = ends.where(reduce(or_, [~F.col(s) for s in splits])).groupBy("a", "b").agg(
        *[F.bool_or(head & ~F.col(s)).alias(f"_heads_{s}") for s in splits],
        *[F.bool_or(~head & ~F.col(s)).alias(f"_tails_{s}") for s in splits])
    leaks = {s: F.col(s) & ((head & F.col(f"_tails_{s}")) | (~head & F.col(f"_heads_{s}"))) for s in splits}
    found = (ends.where(reduce(or_, [F.col(s) for s in splits])).join(learned, ["a", "b"]).where(reduce(or_, leaks.values()))
             .groupBy(id_column).agg(*[F.bool_or(leak).alias(s) for s, leak in leaks.items()]))
    return found.agg(*[F.count_if(s).alias(s) for s in splits]).first().asDict()
