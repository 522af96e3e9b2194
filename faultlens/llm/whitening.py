"""Whitening vectors: their principal components, uncorrelated and with unit variance.

Every task centres its rows and reduces them to a small triangle R by blockwise
QR; triangles are stacked and reduced again in a tree until one is left. R has the
singular values and right singular vectors of all centred rows without their
products ever being formed, so a large common offset costs no precision. The
solver for R is in ``bidiagonal``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bidiagonal import right_singular
from .storage import stored
from .vectors import complete_vectors

COMPONENTS = 8
_BLOCK = 4_096


@dataclass(frozen=True)
class Whitening:
    """What the vectors have in common, and how to whiten them."""

    count: int
    sums: np.ndarray  # per dimension
    variances: np.ndarray  # of the components kept, falling
    total_variance: float
    directions: np.ndarray  # unit vectors, one per column

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance if len(self.variances) else self.variances


def _blocks(batches: Iterator[pa.RecordBatch], column: int, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(start, _BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, dims)


def _sums(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dims + 1)
        for _, rows in _blocks(batches, 0, dims):
            sums += np.r_[rows.sum(axis=0), len(rows)]
        yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1), pa.int32()), pa.array(sums)], names=["dim", "sum"])

    parts = vectors.mapInArrow(add, "dim int, sum double").groupBy("dim").agg(F.sum("sum").alias("sum"))
    sums = np.zeros(dims + 1)
    for row in parts.collect():  # one row per dimension
        sums[row.dim] = row.sum
    return int(sums[-1]), sums[:-1]


def _triangle(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The R of two stacked matrices."""
    return np.linalg.qr(np.concatenate([upper, lower]), mode="r")


def _reduced(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The R of all centred vectors, square."""
    dims = len(mean)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, dims))
        for _, rows in _blocks(batches, 0, dims):
            r = _triangle(r, rows - mean)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    triangles = vectors.mapInArrow(reduce, "r binary").rdd.map(lambda row: np.frombuffer(row.r).reshape(-1, dims))
    r = triangles.treeReduce(_triangle, depth=3)
    return np.pad(r, ((0, dims - len(r)), (0, 0)))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The first ``components`` principal components of all complete vectors (see ``complete_vectors``).

    Directions in which the vectors don't differ beyond rounding are left out,
    so there may be fewer components, and none for fewer than two different vectors.
    """
    usable, dims = complete_vectors(vectors.select(F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    if not dims:
        return Whitening(0, np.zeros(0), np.zeros(0), 0.0, np.zeros((0, 0)))
    count, sums = _sums(usable, dims)
    squares, directions = right_singular(_reduced(usable, sums / count))
    rounding = np.finfo(float).eps * dims * (np.sqrt(squares[0]) + np.sqrt(count) * np.abs(sums / count).max())
    kept = min(components, int(np.count_nonzero(squares > rounding**2)))
    return Whitening(count, sums, squares[:kept] / count, float(squares.sum()) / count, directions[:, :kept])


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id_col, vector_col as doubles and ``whitened``, the components of every complete vector.

    Vectors that are null, hold null or non-finite entries, or are shorter than
    those fitted have no row. Repeated rows and null ids stay; other columns are ignored.
    """
    dims, mean = len(fitted.sums), fitted.mean
    projection = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, 1, dims):
            whitened = (rows - mean) @ projection
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["id", "vector", "whitened"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable, longest = complete_vectors(rows, "vector")
    if longest != dims:
        usable = usable.limit(0)
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = usable.mapInArrow(project, f"id {id_type}, vector array<double>, whitened array<double>")
    return result.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), "whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    value = functools.partial(F.get, F.col("whitened"))
    errors = [F.abs(F.covar_pop(value(F.lit(i)), value(F.lit(j))) - int(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0] or 0.0


def _deviation(vector: Column, fitted: Whitening) -> Column:
    """The squared distance of a vector of whole numbers from the mean, times the squared count; null beyond 64 bits."""
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    scaled = F.zip_with(vector, sums, lambda x, s: (x.cast("long") * fitted.count - s).cast("decimal(19,0)"))
    total = F.aggregate(scaled, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    return total.try_cast("bigint")


def whitened_components(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per vector of whole numbers and component, with what tells how good the whitening is.

    Columns: id_col, component (from 1), n (vectors fitted), deviation (squared
    distance from the mean times n squared, exact), whitened, explained (the
    component's share of the variance) and identity_error.
    """
    fitted = fit_whitening(vectors, vector_col, components)
    whitened = stored(whiten(vectors, fitted, id_col, vector_col), "whitened")
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    rows = whitened.select(
        id_col, _deviation(F.col(vector_col), fitted).alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(whitened, len(fitted.variances))).alias("identity_error"),
    )
