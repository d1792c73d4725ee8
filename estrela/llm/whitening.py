"""Embedding whitening by shifted CholeskyQR.

Whitened vectors have mean 0, variance 1 and no correlation.  The centred
vectors are the rows of a tall matrix.  Each pass over them adds up a Gram
matrix, whose Cholesky factor makes the columns nearly orthogonal; the next
pass repeats that on the rows that triangular solves give.  A shift keeps the
first, badly conditioned Gram matrix positive.  The product of all factors
has one row and column per dimension.  Its singular values give the
components in full precision, which a covariance matrix, holding their
squares, would not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: Entries become whole numbers: thousandths, roughly, and never negative for entries above -97.
SCALE, OFFSET = 1024, 100_000
ROUNDING = float(np.finfo(float).eps)
MOST_PASSES = 6

OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with ``width`` finite entries as whole numbers, and their places among all."""
    right = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    # A null entry becomes NaN here.
    entries = vectors.take(pa.array(right, pa.int64())).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(entries).all(axis=1)
    return np.floor(entries[finite] * SCALE).astype(np.int64) + OFFSET, right[finite]


def summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a small array, which ``of`` computes for some of them at a time.

    Tasks add up their own and send one row per entry.  Entries are summed
    apart from each other, so the driver gets a single array.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(fixed_point(batch["vector"], width)[0]) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    parts = vectors.select("vector").mapInArrow(sums, f"place long, value {kind}")
    return np.array([value for _, value in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


@dataclass
class Whitening:
    """Mean and components of ``n`` vectors; ``factors`` turn centred rows into nearly orthonormal columns."""

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    directions: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def orthogonal(self, x: np.ndarray) -> np.ndarray:
        """Centred rows after the triangular solve of every factor so far."""
        rows = self.centred(x)
        for factor in self.factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with variance 1."""
        return self.centred(x) @ self.directions

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sums) squared; None where a 64-bit integer can't hold one."""
        away = self.n * x - self.sums
        if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 2**62:
            return (away**2).sum(axis=1).tolist()
        exact = (sum(d * d for d in row) for row in away.tolist())
        return [e if e < 2**63 else None for e in exact]


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = ``gram`` + a multiple of the identity, ``shift`` or the least larger one that works."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Mean and leading components of all usable ``vectors``; None if there are none."""
    counted = summed(vectors, width, lambda x: np.r_[len(x), x.sum(axis=0)], "long")
    if not counted.any():
        return None
    model = Whitening(int(counted[0]), counted[1:])

    def gram_of(x: np.ndarray) -> np.ndarray:
        rows = model.orthogonal(x)
        return rows.T @ rows

    for turn in range(MOST_PASSES):
        gram = summed(vectors, width, gram_of, "double").reshape(width, width)
        if turn == 0:
            scatter = np.trace(gram)
            if not scatter:
                break
            shift = 11 * (model.n * width + width * (width + 1)) * ROUNDING / 2 * np.linalg.norm(gram, 2)
        # Columns are orthonormal or, where vectors don't vary, zero.
        elif np.abs(gram @ gram - gram).max() < 1e-6:
            break
        model.factors.append(upper_factor(gram, shift))
        shift = 100 * width * ROUNDING
    composed = np.linalg.multi_dot([np.eye(width), *model.factors[::-1], np.eye(width)])
    # The last pass shows what is still missing to orthonormal columns; its root completes the product.
    values, axes = np.linalg.eigh(gram)
    _, singular, directions = np.linalg.svd((axes * np.sqrt(np.maximum(values, 0))) @ axes.T @ composed)
    varies = singular[:components] > max(singular[0], 1e-300) * 100 * width * ROUNDING
    deviation = np.where(varies, singular[:components] / np.sqrt(model.n), np.nan)
    model.directions = directions[:components].T / deviation
    model.explained = singular[:components] ** 2 / (scatter or 1.0)

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.c_[np.ones(len(x)), model.whitened(x)[:, varies]]
        return rows.T @ rows

    if varies.any():
        found = summed(vectors, width, moments, "double").reshape(varies.sum() + 1, -1) / model.n
        covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(embeddings: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates: one row per vector and component, strongest component first.

    Vectors that are null, or hold a null, NaN or infinite entry, are left
    out; so are those of another length than most (the longer on ties).
    Repeated rows count and are returned each.  A component along which no
    vector differs has no ``whitened`` value and no part in
    ``identity_error``, the largest deviation of the whitened covariance from
    the identity.  ``deviation`` is null if it exceeds a 64-bit integer.
    """
    vectors = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    model = fit(vectors, common["width"], components) if common else None
    if model is None:
        return embeddings.sparkSession.createDataFrame([], OUTPUT)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, places = fixed_point(batch["vector"], common["width"])
            whitened = model.whitened(x)
            each = whitened.shape[1]
            repeated = np.repeat(np.arange(len(x)), each)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(places[repeated], pa.int64())),
                    "component": pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(repeated), model.n)),
                    "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(repeated, pa.int64())),
                    "whitened": pa.array(whitened.ravel(), from_pandas=True),
                    "explained": pa.array(np.tile(model.explained, len(x))),
                    "identity_error": pa.array(np.full(len(repeated), model.identity_error)),
                }
            )

    return vectors.mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened coordinates of all embeddings."""
    return whiten(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
