"""Whitening of embeddings by shifted CholeskyQR.

The centred rows are a tall matrix that stays distributed. Each pass sums its
Gram matrix over all partitions and factors it on the driver; the next pass
solves every row against the triangular factors found so far, which brings the
columns closer to orthogonal. The product of the factors is the R of a QR
decomposition, and R's singular values and vectors are those of the rows. The
covariance matrix itself, whose rounding errors are squared, is never factored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.sources.store import materialize

BLOCK = 4096


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on.

    ``sums`` per dimension over ``n`` vectors, ``axes`` as one unit vector per
    row, the variance along each, ``total`` variance over all dimensions, and
    ``error``, the largest absolute difference between the covariance of the
    whitened vectors and the identity matrix.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as columns, less their mean; whole numbers lose nothing before the division."""
        return (self.n * vectors - self.sums[:, None]) / max(self.n, 1)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """One row per axis, one column per vector."""
        return self.axes @ self.centred(vectors) / np.sqrt(self.variances)[:, None]


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of every entry, as whole numbers.

    Null for a vector that is null or has a null or non-finite entry. Whole
    numbers make copies recognisable and sums the same in any order.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _columns(vectors: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as columns, block by block."""
    for start in range(0, len(vectors), BLOCK):
        rows = vectors.slice(start, BLOCK)
        yield rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T


def solve_triangular(upper: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``X`` with ``upper.T @ X = rows``, by forward substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[j] = (rows[j] - upper[:j, j] @ out[:j]) / upper[j, j]
    return out


def gram(fit: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """``Y @ Y.T`` for the columns ``Y = prepare(vectors)`` of all rows.

    Every partition returns the upper half of its own matrix; Spark adds them
    up entry by entry, so the driver gets one matrix whatever the row count.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for vectors in _columns(batch.column("vector")):
                y = prepare(vectors)
                total += y @ y.T
        i, j = np.triu_indices(size)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    parts = fit.select("vector").mapInArrow(products, "i bigint, j bigint, value double")
    out = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["value"]
    return out


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(vectors.sum(1) for vectors in _columns(batch.column("vector")))
            counted = pa.array(np.full(len(total), batch.num_rows))
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), counted], ["i", "total", "n"])

    parts = fit.select("vector").mapInArrow(add, "i bigint, total bigint, n bigint")
    rows = sorted(parts.groupBy("i").agg(F.sum("total"), F.sum("n")).collect())
    return (rows[0][2] if rows else 0), np.array([r[1] for r in rows], np.int64)


def fit_whitening(fit: DataFrame, components: int, passes: int = 5) -> Whitening:
    """Axes of greatest variance of the whole-number arrays in column ``vector``, by falling variance.

    Every row counts once, so remove copies first where they should not weigh
    more. At most ``components`` axes are returned, and none along which the
    vectors do not vary: fewer for few or dependent dimensions, none for an
    empty table or a single vector.
    """
    n, sums = _sums(fit)
    size, eps = len(sums), np.finfo(float).eps
    model = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(vectors: np.ndarray) -> np.ndarray:
        rows = model.centred(vectors)
        for factor in factors:
            rows = solve_triangular(factor, rows)
        return rows

    upper = np.eye(size)
    for left in range(passes - 1, -1, -1):
        products = gram(fit, orthogonalised, size)
        if not factors:
            model.total = float(np.trace(products)) / max(n, 1)
            if not model.total:
                return model
        lengths, turn = np.linalg.eigh(products)
        # Directions without variance stay at zero; all others reach length one.
        if not left or np.all((np.abs(lengths - 1) < 1e-10) | (lengths < 1e-20)):
            break
        shift = 0.0
        if not factors or lengths[0] < 1e-8 * lengths[-1]:
            # Without it, Cholesky breaks down on columns that are nearly dependent.
            shift = lengths[-1] * min(11 * size * (n + size + 1) * eps, 0.01)
        factors.append(np.linalg.cholesky(products + shift * np.eye(size)).T)
        upper = factors[-1] @ upper
    # What the last pass left to correct belongs to R as well.
    _, spread, axes = np.linalg.svd(np.sqrt(np.maximum(lengths, 0))[:, None] * (turn.T @ upper))
    kept = min(components, int((spread > spread[0] * size * eps * 1000).sum()))
    model.axes, model.variances = axes[:kept], spread[:kept] ** 2 / n
    model.error = float(np.abs(gram(fit, model.whitened, kept) / n - np.eye(kept)).max(initial=0))
    return model


def whiten(vectors: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening]:
    """Whitened coordinates of the vectors in ``vec_id`` and ``vector``, and the model behind them.

    ``vector`` holds whole numbers, as :func:`fixed_point` makes them. The
    model is fitted on every distinct vector once, so copies do not pull the
    axes; all rows are then projected, copies and repeated ids included. The
    table has ``vec_id``, ``vector`` and ``whitened``, an array with one number
    per component. Rows without a vector are left out, and so are vectors of
    another length than the most common one (of equally common ones the
    longest). Other columns are not read.
    """
    rows = vectors.select("vec_id", "vector").filter("vector is not null and size(vector) > 0")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("vector") == (sizes["size"] if sizes else 0))
    model = fit_whitening(materialize(rows.select("vector").distinct(), "distinct-vectors"), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for block in _columns(batch.column("vector")) for row in model.whitened(block).T]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.float64()))], ["vec_id", "vector", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, vector array<bigint>, whitened array<double>"), model
