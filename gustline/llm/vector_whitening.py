"""Whiten embeddings by a shifted Cholesky QR factorisation.

The centred rows form a tall matrix A.  Each pass over them adds up a small
Gram matrix where the rows lie, takes its Cholesky factor, and later passes
solve the rows by the factors found so far, until they are orthonormal.  The
factors' product R has the singular values and right singular vectors of A,
and these are the whitening components.  A small shift lets the first pass
succeed however ill-conditioned the rows are.

Entries are put on a grid of whole numbers first, so that sums and deviations
are exact and equal vectors are recognised; the fit takes each distinct vector
once, so copies do not pull the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.scratch import stored

#: Steps of the grid in one unit, and the number that stands for 0.
GRID, ZERO = 64, 1_000_000
#: Partial matrices that reach the driver, at most.
PARTIALS = 16
#: Passes before the rows count as orthonormal for good.
PASSES = 8
#: Entries are held within this bound, so that their sums can be exact.
_FAR = float(1 << 62)
_ROWS = 8192


def grid_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` finite entries, and the grid numbers of
    those less ``ZERO``."""
    fits = np.asarray(vectors.is_valid()) & (np.asarray(vectors.value_lengths().fill_null(-1)) == width)
    rows = vectors.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    good = np.isfinite(rows).all(1)  # null entries have become NaN
    fits[fits] = good
    return fits, np.clip(np.floor(GRID * rows[good]), -_FAR, _FAR).astype(np.int64)


def _packed(rows: np.ndarray) -> list[bytes]:
    """Each row as its bytes in the narrowest type that holds it; equal rows give equal bytes."""
    far = np.maximum(rows.max(1, initial=0), -rows.min(1, initial=0) - 1)
    out = np.empty(len(rows), object)
    for kind, low, high in (("<i2", -1, 1 << 15), ("<i4", 1 << 15, 1 << 31), ("<i8", 1 << 31, 1 << 63)):
        some = np.flatnonzero((far >= low) & (far < high))
        out[some] = [row.tobytes() for row in rows[some].astype(kind)]
    return out.tolist()


def _unpacked(packed: list[bytes], width: int) -> np.ndarray:
    out = np.empty((len(packed), width), np.int64)
    size = np.fromiter(map(len, packed), np.int64, len(packed)) // width
    for step in np.unique(size):
        some = np.flatnonzero(size == step)
        out[some] = np.frombuffer(b"".join([packed[i] for i in some]), f"<i{step}").reshape(-1, width)
    return out


@dataclass
class Whitening:
    """Components of a fit over ``n`` distinct grid vectors with entry sums ``total``."""

    n: int
    total: list[int]
    vectors: np.ndarray  # a column per component
    values: np.ndarray  # falling variances of the components
    variance: float  # of all dimensions together
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Grid rows less their mean.  Small differences are taken exactly."""
        whole = [t // self.n for t in self.total]
        rest = np.array([(t - w * self.n) / self.n for t, w in zip(self.total, whole)])
        return (rows - np.array(whole, np.int64)) - rest

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors / np.sqrt(self.values)

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """Exact sum of (n x - total)^2 over the dimensions; null beyond 64 bits."""
        wrapped = np.array([t % (1 << 64) for t in self.total], np.uint64)  # arithmetic modulo 2**64 is exact
        off = rows.astype(np.uint64) * np.uint64(self.n) - wrapped
        about = ((self.centred(rows) * self.n) ** 2).sum(1)
        return pa.array((off * off).sum(1).astype(np.int64), mask=about >= 2.0**63)


def _gram(fit: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray], out: int) -> np.ndarray:
    """Gram matrix of all changed rows, added up task by task."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((out, out))
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                rows = change(_unpacked(batch.column("x").slice(a, _ROWS).to_pylist(), width))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["gram"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(out * out)
        for batch in batches:
            for part in batch.column("gram").to_pylist():
                total += np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["gram"])

    parts = fit.mapInArrow(own, "gram binary").repartition(PARTIALS).mapInArrow(merged, "gram binary").collect()
    return sum(np.frombuffer(p.gram).reshape(out, out) for p in parts)


def _entry_sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of each entry."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unpacked(batch.column("x").to_pylist(), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width)), pa.array((rows >> 32).sum(0)), pa.array((rows & 0xFFFFFFFF).sum(0)),
                 pa.array(np.full(width, len(rows)))], names=["entry", "high", "low", "n"])

    sums = (fit.mapInArrow(own, "entry long, high long, low long, n long").groupBy("entry")
            .agg(*(F.sum(F.col(c).cast("decimal(30,0)")).alias(c) for c in ("high", "low", "n"))).orderBy("entry").collect())
    return (int(sums[0].n) if sums else 0), [(int(r.high) << 32) + int(r.low) for r in sums]


def _solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        rows = rows.copy()
        for j in range(len(factor)):
            rows[:, j] = (rows[:, j] - rows[:, :j] @ factor[:j, j]) / factor[j, j]
    return rows


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor, with the smallest shift from ``shift`` on that allows one."""
    least = np.trace(gram) * len(gram) * np.finfo(float).eps
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def _width(vectors: DataFrame) -> int:
    usual = (vectors.where("size(v) > 0").groupBy(F.size("v").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    return usual.n if usual else 0


def fit_whitening(vectors: DataFrame, components: int = 16, vector: str = "embedding") -> Whitening | None:
    """Fit on all distinct grid vectors of the usual length.

    Components beyond the rank of the data do not exist; without two distinct
    vectors there is none, and the result is ``None``.
    """
    rows = vectors.select(F.col(vector).alias("v"))
    width = _width(rows)
    if not width:
        return None

    def on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_packed(grid_rows(batch.column("v"), width)[1]), pa.binary())], names=["x"])

    fit = stored(rows.mapInArrow(on_grid, "x binary").distinct(), "grid-vectors")
    n, total = _entry_sums(fit, width)
    if n < 2:
        return None
    model = Whitening(n, total, np.eye(width), np.ones(width), 0.0)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        gram = _gram(fit, width, lambda x: _solve(model.centred(x), factors), width)
        shift = 0.0
        if not factors:
            model.variance = np.trace(gram) / n
            shift = np.trace(gram) * min(11 * width * (n + width + 1) * np.finfo(float).eps, 1e-3 / width)
        factors.append(_cholesky(gram, shift))
        if np.abs(gram @ gram - gram).max() < 1e-8:  # the identity, but for directions without variance
            break
    product = np.eye(width)
    for factor in factors:
        product = factor @ product
    _, singular, right = np.linalg.svd(product)
    kept = min(components, int((singular > singular[0] * 1e-7).sum()))
    model.values, model.vectors = singular[:kept] ** 2 / n, right[:kept].T
    model.identity_error = float(np.abs(_gram(fit, width, model.whiten, kept) / n - np.eye(kept)).max())
    return model


def whiten_vectors(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``vec_id``, ``deviation`` (the exact sum of the squares of n x
    minus the entry sums, null if it exceeds 64 bits) and ``whitened``, an
    entry per component.

    Vectors that are null, hold null or non-finite entries or have another than
    the usual length are left out; so are all without a model.  Repeated rows
    each get their result.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("v"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    shape = f"vec_id {kind}, deviation long, whitened array<double>"
    if model is None:
        return rows.sparkSession.createDataFrame([], shape)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            fits, x = grid_rows(batch.column("v"), len(own.total))
            flat = own.whiten(x)
            ends = pa.array(np.arange(len(x) + 1) * flat.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(fits)), own.deviation(x), pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(whiten, shape)
