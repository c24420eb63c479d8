"""Whitening of embeddings by shifted Cholesky QR.

Vectors are whole numbers (fixed point), so they are centred without rounding.  Each pass
sums the Gram matrix of the rows, solved by the triangular factors found so far, and adds
its Cholesky factor.  The first factor is that of a slightly shifted matrix, which exists
however badly conditioned the vectors are; later passes remove what the shift left.  The
singular values and right singular vectors of the factors' product are the scales and
directions of the components, without the square of the condition number that an
eigendecomposition of one covariance matrix would suffer from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
SHIFT = 1e-14                # by dimension and trace, added to the diagonal
LEAST_SCALE = 1e-10          # of a component, against the first one's; below it is rounding
LARGEST = float(2**53)       # fixed-point numbers beyond it are not exact


def fixed_point(vector: Column | str, scale: int = 64, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of each entry as long.

    NULL if the vector is NULL or holds an entry that is NULL, not finite or too large."""
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST))
    return F.when(usable, F.transform(entries, lambda x: x + F.lit(offset).cast("long")))


def _blocks(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of each batch as matrices, by length; only those of ``width`` if given."""
    for batch in batches:
        vectors = batch.column(batch.num_columns - 1)
        lengths = np.diff(vectors.offsets.to_numpy())
        for own in np.unique(lengths) if width is None else [width]:
            rows = np.flatnonzero(lengths == own)
            if len(rows):
                held = batch.take(pa.array(rows))
                yield held, held.column(held.num_columns - 1).flatten().to_numpy().reshape(len(rows), own)


def _summed(vectors: DataFrame, width: int | None, part: Callable[[np.ndarray], dict[int, np.ndarray]], kind: str) -> dict[int, np.ndarray]:
    """The sums by key of the arrays that ``part`` makes of all blocks of vectors.

    Each partition sends one array per key, and these are added up in tasks by key, so the
    caller gets as much as one partition sends."""
    schema = f"key int, total array<{kind}>"

    def batch(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()))], ["key", "total"])

    def add(totals: dict[int, np.ndarray], more: dict[int, np.ndarray]) -> None:
        for key, value in more.items():
            totals[key] = totals[key] + value if key in totals else value

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, x in _blocks(batches, width):
            add(totals, part(x))
        yield from batch(totals)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for found in batches:
            for key, value in zip(found.column(0).to_pylist(), found.column(1)):
                add(totals, {key: value.values.to_numpy()})
        yield from batch(totals)

    rows = vectors.mapInArrow(partial, schema).repartition("key").mapInArrow(whole, schema).collect()
    return {row["key"]: np.array(row["total"]) for row in rows}


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


@dataclass
class Whitening:
    """Directions that make fixed-point vectors uncorrelated, each with unit variance."""

    n: int                   # vectors that it was fitted on
    sums: np.ndarray         # of these, by dimension
    directions: np.ndarray   # unit vectors, one column per component
    variances: np.ndarray    # along the directions, falling
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        return np.int64(self.n) * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.directions / np.sqrt(self.variances)

    def apply(self, vectors: DataFrame, id_column: str = "vec_id", column: str = "vector") -> DataFrame:
        """Each vector's id, ``deviation`` (the summed squares of ``n * vector - sums``,
        exact; NULL where it exceeds a long) and ``whitened`` coordinates.

        Rows whose vector is NULL or of another length than the fitted ones are left out."""
        kind = vectors.schema[id_column].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for held, x in _blocks(batches, len(self.sums)):
                far = self.centred(x)
                too_far = (far.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
                deviation = pa.array((far * far).sum(axis=1), mask=too_far)
                yield pa.RecordBatch.from_arrays([held.column(0), deviation, pa.array(list(self.project(x)), pa.list_(pa.float64()))],
                                                 [id_column, "deviation", "whitened"])

        return vectors.where(F.col(column).isNotNull()).select(id_column, column).mapInArrow(
            run, f"`{id_column}` {kind}, deviation long, whitened array<double>")

    def identity_error(self, vectors: DataFrame, column: str = "vector") -> float:
        """The largest entry of the whitened vectors' covariance matrix minus the identity."""
        def part(x: np.ndarray) -> dict[int, np.ndarray]:
            white = self.project(x)
            return dict(enumerate(white.T @ white))

        sums = _summed(vectors.where(F.col(column).isNotNull()).select(column), len(self.sums), part, "double")
        covariance = np.stack([sums[k] for k in sorted(sums)]) / self.n
        return float(np.abs(covariance - np.eye(len(covariance))).max())


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Fit up to ``components`` whitening directions on all ``vectors`` (array of long).

    NULL vectors are left out, and so are those of another length than most (of equally
    common lengths, the greatest counts).  Repeated rows count each.  Directions in which
    the vectors don't vary give no component.  None if no vector varies at all, as in an
    empty table.
    """
    given = vectors.where(F.col(column).isNotNull()).select(column)
    by_length = _summed(given, None, lambda x: {x.shape[1]: np.append(len(x), x.sum(axis=0))}, "long")
    if not by_length:
        return None
    width = max(by_length, key=lambda length: (by_length[length][0], length))
    n, sums = int(by_length[width][0]), by_length[width][1:]
    centre = Whitening(n, sums, np.empty((width, 0)), np.empty(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> dict[int, np.ndarray]:
        rows = centre.centred(x) / n
        for factor in factors:
            rows = _solve(rows, factor)
        return dict(enumerate(rows.T @ rows))

    product, total = np.eye(width), 0.0
    for k in range(PASSES):
        found = _summed(given, width, gram, "double")
        matrix = np.stack([found[j] for j in range(width)]) if width else np.empty((0, 0))
        trace = float(np.trace(matrix))
        if not trace:
            return None
        total = total or trace
        if k == 0 or np.linalg.eigvalsh(matrix)[0] < 0.5:  # far from orthonormal, or without full rank
            matrix = matrix + np.eye(width) * (SHIFT * width * trace)
        factors.append(np.linalg.cholesky(matrix).T)
        product = factors[-1] @ product
    scales, directions = np.linalg.svd(product)[1:]
    kept = min(components, int((scales > LEAST_SCALE * scales[0]).sum()))
    return Whitening(n, sums, directions[:kept].T, scales[:kept] ** 2 / n, total / n)
