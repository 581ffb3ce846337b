"""Whitening of embeddings: uncorrelated components of variance one.

Two passes over the vectors give their exact sums and the scatter of the centred
vectors; each task adds up its own part, so only numbers per pair of dimensions
are shuffled. The scatter, whose size depends on the dimensions alone, is factored
on the driver: a Cholesky factor with pivots, then one-sided Jacobi rotations of
that triangular factor until its columns are orthogonal. Their squared lengths are
the eigenvalues and their directions the components. The covariance itself is
never diagonalised, which keeps small eigenvalues accurate.

Edge cases: vectors that are null, empty, or hold null or non-finite components
take no part; shorter vectors count as ending in zeros; directions without
variance give no component, so equal vectors, or a single one, give no rows.
Repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged
from ledger_audit.llm.vectors import as_matrix, sound_vectors

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
EXACT = 2.0**62


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == a``: triangular but for the order of its rows, one column per unit of rank."""
    left = a.diagonal().copy()
    smallest = len(a) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros_like(a)
    for k in range(len(a)):
        pivot = int(left.argmax())
        if left[pivot] <= smallest:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        factor[:, k] = column
        left -= column**2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns rotated pairwise (one-sided Jacobi) until all are orthogonal, longest first.

    Each round turns disjoint pairs at once; a sweep of rounds meets every pair.
    """
    count = factor.shape[1]
    tolerance = len(factor) * np.finfo(float).eps
    rows = np.zeros((count + count % 2, factor.shape[0]))
    rows[:count] = factor.T
    order = np.arange(len(rows))
    turned = True
    while turned:
        turned = False
        for _ in range(len(rows) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = rows[p], rows[q]
            a, b, c = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            skewed = np.abs(c) > tolerance * np.sqrt(a * b)
            if skewed.any():
                turned = True
                ratio = (b - a) / (2 * np.where(skewed, c, 1.0))
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.sqrt(1 + ratio**2))
                cosine = 1 / np.sqrt(1 + tangent**2)
                cosine, sine = np.where(skewed, cosine, 1.0)[:, None], np.where(skewed, tangent * cosine, 0.0)[:, None]
                rows[p], rows[q] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    lengths = (rows[:count] ** 2).sum(1)
    return rows[:count][np.argsort(-lengths, kind="stable")].T


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, and the components with their eigenvalues, largest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, in whole numbers."""
        return self.count * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The entries, row by row, of the sum of the matrices that ``part`` makes of all batches."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                one = part(as_matrix(batch.column("x")))
                total = one if total is None else total + one
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(add_up, f"i long, j long, value {kind}")
    return parts.groupBy("i", "j").agg(F.sum("value")).toPandas().sort_values(["i", "j"]).iloc[:, 2].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of all ``vectors`` (column ``x``, whole numbers of one length)."""
    count = vectors.count()
    sums = _summed(vectors, lambda x: x.sum(axis=0)[None], "long").astype(np.int64)
    centre = Whitening(count, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = centre.centred(x)
        return centred.T @ centred

    covariance = _summed(vectors, scatter, "double").reshape(len(sums), len(sums)) / max(count, 1)
    axes = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))
    lengths = np.sqrt((axes**2).sum(axis=0))
    chosen = slice(0, components)
    return Whitening(count, sums, (axes / lengths)[:, chosen], lengths[chosen] ** 2, float(covariance.trace()))


def whole_numbers(embeddings: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and ``x``: every component as ``floor(scale * component) + offset``."""
    rows = sound_vectors(embeddings, "vec_id")
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(c.cast("double") * scale).cast("long") + offset).alias("x"))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along each leading component, scaled to variance one.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (vectors fitted), ``deviation``
    (sum over dimensions of the squared difference between ``n`` times the vector
    and the sum of all; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened
    covariance, measured over all vectors, is from the identity).
    """
    vectors = staged(whole_numbers(embeddings), "whitening")
    model = fit_whitening(vectors, components)
    kept = len(model.eigenvalues)

    def spread(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    error = 0.0
    if kept:
        measured = _summed(vectors, spread, "double").reshape(kept, kept) / model.count
        error = float(np.abs(measured - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not kept:
                continue
            x, ids = as_matrix(batch.column("x")), batch.column("vec_id").to_numpy()
            away = model.deviations(x)
            exact = (away.astype(float) ** 2).sum(axis=1) < EXACT
            squares = pa.array((away**2).sum(axis=1), mask=~exact)
            columns = {
                "vec_id": np.repeat(ids, kept),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(ids)),
                "deviation": squares.take(pa.array(np.repeat(np.arange(len(ids)), kept))),
                "whitened": model.whiten(x).ravel(),
                "explained": np.tile(model.eigenvalues / model.variance, len(ids)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = vectors.mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return rows.select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )
