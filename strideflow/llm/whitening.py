"""Whitening embeddings: their principal components, each scaled to unit variance.

Vectors are scaled to whole numbers, so their sums are exact on any number of tasks. The
covariance is summed per partition and its eigenvectors are found in single precision, then
corrected by matrix products in extended precision (Ogita and Aishima's iteration), which
doubles the right digits each time. Vectors whose eigenvalues lie too close together for
that are turned within their common subspace by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm.vectors import common_length, matrix, scaled
from strideflow.workspace import checkpoint_root

SCALE = 256.0
#: Corrections until the eigenvectors no longer change; four or five are usual.
MOST_STEPS = 30


def eigenpairs(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and unit eigenvectors as columns, to double precision.

    The largest entry of each vector is positive. The work grows with the cube of the size.
    """
    size = len(covariance)
    largest = np.abs(covariance).max(initial=0.0)
    if largest == 0:
        return np.zeros(size), np.eye(size)
    exact = covariance.astype(np.longdouble) / largest
    vectors = np.linalg.eigh((covariance / largest).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    norm = np.sqrt((exact * exact).sum())
    last = np.inf
    for _ in range(MOST_STEPS):
        skew = np.eye(size) - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        rest = turned - np.diag(values)
        # eigenvalues closer than this cannot be told apart by the present vectors
        near = 2 * (np.sqrt((rest * rest).sum()) + norm * np.sqrt((skew * skew).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ step
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(size), np.flatnonzero(-np.diff(values) > near) + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _turned_apart(exact, vectors[:, cluster])
        moved = np.abs(step).max()
        if moved < np.finfo(np.float64).eps / 4 or last < 1e-6 and moved > last / 2:
            break  # what still moves are vectors that the covariance does not determine any better
        last = moved
    for _ in range(2):
        vectors = vectors + vectors @ (np.eye(size) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(size)])
    return (values[order] * largest).astype(np.float64), vectors.astype(np.float64)


def _turned_apart(exact: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Eigenvectors within the subspace of ``basis``, whose eigenvalues nearly agree.

    Without what they share, the small differences between them fill all digits again.
    """
    inner = basis.T @ exact @ basis
    inner -= np.eye(len(inner)) * np.trace(inner) / len(inner) @ (basis.T @ basis)
    spread = np.abs(inner).max()
    if spread == 0:
        return basis
    return basis @ np.linalg.eigh((inner / spread).astype(np.float64))[1][:, ::-1]


def _sums(vectors: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum by component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(size, np.int64)
        for batch in batches:
            rows, total = rows + batch.num_rows, total + matrix(batch.column(0)).sum(0)
        if rows:
            yield pa.RecordBatch.from_pydict({"at": np.arange(size), "rows": np.full(size, rows), "total": total})

    parts = vectors.select("x").mapInArrow(add, "at long, rows long, total long")
    found = parts.groupBy("at").agg(F.sum("rows"), F.sum("total")).orderBy("at").collect()
    return (found[0][1] if found else 0), np.array([r[2] for r in found], np.int64)


def _products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of z z' over all vectors x, with z = ``centred(x)``.

    One row of the matrix is added up in one task. Only the finished matrix, whose size
    depends on the length of the vectors alone, reaches the driver.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                z = centred(matrix(batch.column(0).slice(start, 4096)))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "total": list(total)})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.stack(rows.column("total").to_numpy()).sum(0)
        return pa.table({"at": pa.array([key[0].as_py()], pa.int64()), "total": pa.array([total], pa.list_(pa.float64()))})

    kind = "at long, total array<double>"
    parts = vectors.select("x").mapInArrow(multiply, kind)
    return np.array([r["total"] for r in parts.groupBy("at").applyInArrow(add, kind).orderBy("at").collect()])


def whiten(embeddings: DataFrame, keep: list[str], vector_column: str = "embedding", components: int = 4,
           scale: float = SCALE) -> DataFrame:
    """Every vector along the leading principal components, as ``row`` (the kept columns) beside the figures.

    Each component c of a vector becomes x = floor(scale * c). The covariance is that of the
    distinct vectors, each counting once. Returns one row per vector and component (1, 2, ...
    by falling variance): ``n`` (distinct vectors), ``deviation`` (the squared length of
    n * x - the sum of all distinct x, exact; null beyond 63 bits), ``whitened`` (the centred
    x along the component over its standard deviation), ``explained`` (the component's share
    of the variance) and ``identity_error`` (the largest amount by which the whitened
    distinct vectors' covariance misses the identity).

    Left out are vectors that are null or empty, those with a component that is null, not
    finite or, scaled, beyond 31 bits, and those of another length than most. Components
    without variance have no ``whitened``; without any variance, ``explained`` and
    ``identity_error`` are null too. Repeated rows give repeated rows. An empty table gives none.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    row = F.struct(*[F.col(quoted(c)) for c in keep]).alias("row")
    rows = embeddings.select(row, scaled(F.col(quoted(vector_column)), scale, 2.0**31).alias("x")).where("x IS NOT NULL")
    size = common_length(rows, "x")
    rows = rows.where(F.size("x") == size)
    fit = rows.select("x").distinct().checkpoint()
    n, total = _sums(fit, size)
    top = min(components, size)
    mean = total / max(n, 1)
    variances, axes = eigenpairs(_products(fit, lambda x: x - mean) / n) if n else (np.zeros(0), np.zeros((0, 0)))
    spread = variances.sum()
    some = variances[:top] > spread * size * np.finfo(np.float64).eps
    turn = axes[:, :top][:, some] / np.sqrt(variances[:top][some]) if n else axes
    error = None
    if some.any():
        error = float(np.abs(_products(fit, lambda x: (x - mean) @ turn) / n - np.eye(some.sum())).max())
    explained = [float(v / spread) if spread > 0 else None for v in np.maximum(variances[:top], 0)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = matrix(part.column(1))
                gap = n * x - total  # wraps around beyond 64 bits, and so does the sum of squares
                fits = ((n * x.astype(np.float64) - total) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                whitened = np.full((len(x), top), np.nan)
                whitened[:, some] = (x - mean) @ turn
                at = np.repeat(np.arange(len(x)), top)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, top + 1, dtype=np.int32), len(x))),
                     pa.array((gap * gap).sum(1)[at], mask=~fits[at]),
                     pa.array(whitened.ravel(), from_pandas=True), pa.array(explained * len(x), pa.float64())],
                    names=["row", "component", "deviation", "whitened", "explained"])

    figures = StructType.fromDDL("component int, deviation long, whitened double, explained double")
    out = StructType([StructField("row", rows.schema["row"].dataType), *figures])
    return rows.mapInArrow(project, out).select(
        "row", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))
