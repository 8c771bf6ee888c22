"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the covariance.  Its eigenvectors are first solved for in single
precision and then corrected by the matrix multiplications of Ogita and
Aishima in extended precision, each of which about doubles the number of right
digits.  Eigenvalues that lie too close together for that are told apart by
solving the small problem between their eigenvectors alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.sums import sum_arrays

COMPONENTS = 32
# Corrections to make at most; three are typical, and eigenvalues that agree in many digits take more.
MOST_STEPS = 8
# Steps between neighbouring grid values in one unit of an embedding, and where the grid puts zero.
GRID, GRID_ZERO = 64, 1_000_000


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: their sums by dimension, and the components by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    total_variance: float


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """How to correct the eigenvectors ``x`` of ``a``, their eigenvalues, and the gap below which these are not told apart."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    s, r = (s + s.T) / 2, (r + r.T) / 2  # or rounding errors over a small gap would bend the vectors out of square
    values = np.diag(s) / (1 - np.diag(r))
    norm = lambda m: np.sqrt((m * m).sum())
    unsure = 2 * (norm(s - np.diag(values)) + norm(a) * norm(r))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > unsure
    return np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2), values, unsure


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and unit eigenvectors in its columns, to double precision."""
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a.astype(np.longdouble) / size
    noise = len(a) * np.finfo(a.dtype).eps
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_STEPS):
        change, values, unsure = corrected(a, x)
        order = np.argsort(-values, kind="stable")
        x, values = (x + x @ change)[:, order], values[order]
        settled = np.abs(change).max() < np.finfo(np.float64).eps / 16
        for own in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > unsure) + 1):
            # Less their common part, the eigenvalues of a cluster differ enough for double precision.
            inner = x[:, own].T @ (a @ x[:, own] - values[own].mean() * x[:, own])
            if np.abs(inner - np.diag(np.diag(inner))).max() > noise:
                x[:, own] = x[:, own] @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1]
                settled = False
        if settled:
            break
    x = x + x @ (np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def covariance(vectors: DataFrame, embedding: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``vectors``, their sums by dimension, and their covariance (divisor n).

    The vectors are centred before they are multiplied: on their mean in single
    precision, which keeps differences of whole numbers exact, and what that
    rounding leaves over is taken off the result.
    """
    with_one = lambda m: np.hstack([np.ones((len(m), 1)), m])
    sums = sum_arrays(vectors.select(embedding), lambda batch: with_one(matrix(batch.column(0))).sum(axis=0))
    if sums is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    n, centre = int(sums[0]), (sums[1:] / sums[0]).astype(np.float32).astype(np.float64)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = with_one(matrix(batch.column(0)) - centre)
        return centred.T @ centred

    summed = sum_arrays(vectors.select(embedding), products).astype(np.longdouble) / n
    return n, sums[1:], summed[1:, 1:] - np.outer(summed[0, 1:], summed[0, 1:])


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS, embedding: str = "embedding") -> Whitening:
    """Components of the column ``embedding`` of ``vectors``, which is read twice.

    Vectors must be as ``usable`` finds them and equally long.  Repeated rows
    count as often as they occur.  Directions in which the vectors do not vary
    are no components, so there can be fewer than asked for, and none for an
    empty table or copies of one vector.
    """
    n, sums, cov = covariance(vectors, embedding)
    values, directions = eigenvectors(cov)
    total = float(np.trace(cov))
    kept = np.flatnonzero(values > len(values) * np.finfo(np.float64).eps * total)[:components]
    return Whitening(n, sums, directions[:, kept], values[kept], total)


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its entries are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def whitened(vector: Column, learned: Whitening) -> Column:
    """Each vector less the mean, on every component, in units of its standard deviation."""
    mean, scaled = learned.sums / max(1, learned.n), learned.directions / np.sqrt(learned.variances)

    @F.arrow_udf("array<double>")
    def on_components(vectors: pa.Array) -> pa.Array:
        # Not a matrix product: equal vectors must get equal values wherever they stand.
        out = np.einsum("nd,dk->nk", matrix(vectors) - mean, scaled)
        ends = np.arange(0, out.size + 1, max(1, out.shape[1]), dtype=np.int32) if out.shape[1] else np.zeros(len(out) + 1, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return on_components(vector)


def identity_error(vectors: DataFrame, column: str) -> float:
    """Largest difference between the covariance of a whitened ``column`` and the identity."""
    _, _, cov = covariance(vectors, column)
    return float(np.abs(cov - np.eye(len(cov))).max(initial=0))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components, with how well the components fit.

    Embeddings are put on a grid of whole numbers first, which makes their sums exact.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    on_grid = lambda c: F.floor(c.cast("double") * GRID).cast("long") + GRID_ZERO
    points = vectors.select("vec_id", F.transform("embedding", on_grid).alias("x"))
    learned = learn_whitening(points, embedding="x")
    out = points.select("vec_id", "x", whitened(F.col("x"), learned).alias("whitened"))
    error = identity_error(out, "whitened")

    sums = F.lit([int(s) for s in learned.sums]).cast("array<long>")
    away = F.zip_with("x", sums, lambda x, s: x * F.lit(learned.n) - s)
    shares = F.lit([float(v / learned.total_variance) for v in learned.variances]).cast("array<double>")
    return out.select(
        "vec_id",
        F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        "whitened",
    ).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
