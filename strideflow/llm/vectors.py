"""Embeddings as whole numbers: what the operators on vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vector: Column, scale: float, largest: float) -> Column:
    """Each component times ``scale``, rounded down, as an array of ints; null for unusable vectors.

    Unusable are vectors that are null or empty and those with a component that is null, not
    finite or, scaled, not below ``largest`` (2**31 at most) in size.
    """
    values = vector.cast("array<double>")
    # NaN is the largest double in Spark's order, so it does not pass either
    fits = F.forall(values, lambda c: F.coalesce(F.abs(c * scale) < largest, F.lit(False)))
    usable = F.coalesce((F.size(values) > 0) & fits, F.lit(False))
    return F.when(usable, F.transform(values, lambda c: F.floor(c * scale).cast("int")))


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the smaller of equally common ones; 0 without vectors."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.col("count").desc(), "length").first()
    return most["length"] if most else 0


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one common length as the rows of a matrix of longs."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(len(vectors), -1)
