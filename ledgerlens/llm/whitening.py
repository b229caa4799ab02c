"""Whitened embeddings: rotated and scaled so that components are uncorrelated with variance one.

Vectors are taken as fixed-point numbers, so counts, sums and deviations are exact however
the rows are spread. Every distinct vector weighs once in the fit, so copies don't bend it.
Tasks add up products of centred vectors; only that scatter matrix, whose size depends on
the vectors' length alone, reaches the driver. There a pivoted Cholesky factorisation turns
it into a triangular factor, and a one-sided Jacobi method rotates the factor's columns until
they are orthogonal: their squared lengths are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

SCALE, COMPONENTS = 256, 4
# Fixed-point entries stay below this, so that they fit in a long.
LARGEST = float(1 << 62)
EPSILON = np.finfo(float).eps
SWEEPS = 60
OUT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns L with L @ L.T = ``matrix``, which is symmetric without negative eigenvalues.

    Each step takes the row with the largest remaining variance; in the order of these pivots L is
    triangular. It has as many columns as the matrix has rank.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), np.diag(matrix).copy()
    least, open_rows = size * EPSILON * left.max(initial=0), np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, left, -1)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_rows, k] = column[open_rows]
        left -= factor[:, k] ** 2
        open_rows[pivot] = False
    return factor


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (rows) of ``factor @ factor.T``.

    Pairs of columns are rotated until all are orthogonal; half as many pairs as there are columns at a time.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    order, half = np.arange(len(columns)), len(columns) // 2
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(columns) - 1):
            a, b = order[:half], order[:half - 1:-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            worst = max(worst, float(np.max(np.abs(xy) / np.maximum(size, np.finfo(float).tiny))))
            tau = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(xy == 0, 0, np.where(tau < 0, -1, 1) / (np.abs(tau) + np.hypot(1, tau)))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if worst <= len(columns) * EPSILON:
            break
    values = np.einsum("ij,ij->i", columns, columns)
    first = np.argsort(-values, kind="stable")[:factor.shape[1]]
    return values[first], columns[first] / np.sqrt(values[first])[:, None]


@dataclass
class Whitening:
    """What was fitted: ``n`` distinct vectors with exact ``sums``, and the leading components of their covariance."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    def scaled_deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: as Python numbers where a long might not hold them."""
        fits = self.n * (np.abs(vectors).max(initial=0).astype(object) + 1) * 2 < LARGEST
        return vectors * self.n - self.sums.astype(np.int64) if fits else vectors.astype(object) * self.n - self.sums

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled_deviations(vectors).astype(float) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.eigenvalues)


def _products(rows: DataFrame, of_vectors, size: int) -> np.ndarray:
    """Sum over ``rows`` (x) of the outer product of ``of_vectors(x)``, ``size`` numbers, with itself."""
    names = [f"p{i}" for i in range(size)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                values = of_vectors(np.stack(batch["x"]))
                total += values.T @ values
        yield pd.DataFrame(total, columns=names).assign(row=np.arange(size))

    sums = (rows.select("x").mapInPandas(partial, ", ".join(f"{n} double" for n in names) + ", row int")
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    out = np.zeros((size, size))
    out[sums["row"]] = sums[names]
    return out


def fit_whitening(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``distinct`` (x), arrays of ``size`` longs; constant vectors have no components."""
    row = distinct.agg(F.count("*").alias("n"), *[F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}")
                                                  for i in range(size)]).first()
    fit = Whitening(row["n"], np.array([int(row[f"s{i}"] or 0) for i in range(size)], object), np.zeros(0), np.zeros((0, size)), 0.0)
    if fit.n:
        covariance = _products(distinct, fit.centred, size) / fit.n
        values, vectors = one_sided_jacobi(pivoted_cholesky(covariance))
        fit.eigenvalues, fit.components = values[:components], vectors[:components]
        fit.total_variance = float(np.trace(covariance))
    return fit


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """One row per vector and component: id, component (from 1, by falling variance), whitened value, and how good the fit is.

    An entry c counts as floor(scale * c). ``n`` is the number of distinct vectors, ``deviation`` the exact sum over
    dimensions of (n * x - sums)^2, ``explained`` the component's share of all variance, and ``identity_error`` the
    largest difference between the covariance of whitened distinct vectors and the identity.

    Vectors that are null, hold nulls, NaN, infinities or entries beyond a long, or differ in length from most others
    take no part. Repeated rows and ids get their rows each. There are fewer components where vectors vary in fewer
    directions, so none, and no rows, if all are equal.
    """
    context = vectors.sparkSession.sparkContext
    entry_bad = lambda c: F.coalesce(F.isnan(c) | (F.abs(c.cast("double")) * scale >= LARGEST), F.lit(True))
    fixed = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter(F.col("v").isNotNull() & ~F.exists("v", entry_bad))
             .select("id", F.transform("v", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x")))
    lengths = fixed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    fixed = fixed.filter(F.size("x") == size)
    distinct = materialize(fixed.select("x").distinct())
    fit = fit_whitening(distinct, size, components)
    found = len(fit.eigenvalues)
    error = 0.0
    if found:
        error = float(np.abs(_products(distinct, fit.whitened, found) / fit.n - np.eye(found)).max())
    shared = context.broadcast(fit)
    id_type = vectors.schema[id_col].dataType.simpleString()

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = shared.value
        explained = fit.eigenvalues / (fit.total_variance or 1)
        for batch in batches:
            if len(batch) and found:
                x = np.stack(batch["x"])
                deviation = [Decimal(int(d)) for d in (fit.scaled_deviations(x).astype(object) ** 2).sum(axis=1)]
                yield pd.DataFrame({
                    "id": batch["id"].repeat(found), "component": np.tile(np.arange(1, found + 1), len(batch)), "n": fit.n,
                    "deviation": np.repeat(np.array(deviation, object), found), "whitened": fit.whitened(x).ravel(),
                    "explained": np.tile(explained, len(batch)), "identity_error": error})

    return fixed.mapInPandas(rows_of, f"id {id_type}, {OUT}").withColumnRenamed("id", id_col)
