"""Whitening of embeddings, by QR factors computed from Gram matrices.

The centred vectors are the rows of a matrix X that no machine holds. One pass
over them gives the Gram matrix X'X, whose Cholesky factor R nearly
orthogonalises X: Q = X/R. Two more passes do the same to what rounding left, and
the product of the factors is the R of X to double precision. Its singular values
and vectors are those of X. A small shift of the first Gram matrix keeps it
positive definite, however close to dependent the dimensions are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
#: Components with less than this part of the first one's variance are rounding.
LEAST_VARIANCE = 1e-12
WHITE_DDL = "deviation long, whitened array<double>"


@dataclass
class Whitening:
    """Components of a set of vectors, and how exactly they whiten it."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Whole numbers are subtracted first, so that
        large entries lose no digits."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (steps - whole) - rest / max(self.n, 1)

    def white(self, steps: np.ndarray) -> np.ndarray:
        """Vectors along the components, each with unit variance."""
        return self.centred(steps) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """For each vector, the exact sum of ``(n * x - sum)**2`` over its entries;
        None where that exceeds 64 bits."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        if self.n * float(np.abs(steps - whole).max(initial=0)) * steps.shape[1] ** 0.5 < 2 ** 31:
            return ((self.n * (steps - whole) - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * (steps - whole).astype(object) - rest) ** 2).sum(axis=1)
        return [value if value < 2 ** 63 else None for value in exact]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors, of the shape it has for none.

    Each task adds up its own batches; the sums of all tasks are added cell by cell.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0), size)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.mapInArrow(add, f"cell long, part {kind}").groupBy("cell").agg(F.sum("part").alias("part"))
    total = np.zeros_like(part(np.zeros((0, size), np.int64)))
    found = cells.toArrow()
    total.ravel()[found["cell"].to_numpy()] = found["part"].to_numpy()
    return total


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix over ``n`` rows."""
    size = len(gram)
    shift = 11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.trace(gram) * np.eye(size)
    try:
        return np.linalg.cholesky(gram + shift if shifted else gram).T
    except np.linalg.LinAlgError:  # dependent dimensions stay so in every pass
        return np.linalg.cholesky(gram + shift).T


def fit_whitening(vectors: DataFrame, steps: str, most: int) -> Whitening:
    """The ``most`` strongest components of the covariance of all vectors.

    ``steps`` holds arrays of whole numbers, such as multiples of a small step, so
    that their sums are exact. Vectors count if they have the commonest length
    (the greater of two equally common ones) and no null. Dimensions that depend on
    others add no component; equal vectors, or none at all, have no components.
    """
    lengths = vectors.groupBy(F.size(steps).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    first = lengths.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    size, n = (first["size"], first["n"]) if first else (0, 0)
    nothing = Whitening(n, np.zeros(size, np.int64), np.zeros((0, size)), np.zeros(0), np.zeros(0))
    if not n:
        return nothing
    rows = vectors.where(F.size(steps) == size).select(steps)
    nothing.sums = _total(rows, size, lambda x: x.sum(axis=0), "long")

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = nothing.centred(x).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q @ q.T

    r = np.eye(size)
    for i in range(PASSES):
        total = _total(rows, size, gram, "double")
        if not total.any():
            return nothing
        factors.append(_factor(total, n, shifted=i == 0))
        r = factors[-1] @ r
    _, spread, directions = np.linalg.svd(r)
    variances = spread ** 2 / n
    kept = min(most, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    model = Whitening(n, nothing.sums, directions[:kept], variances[:kept], variances[:kept] / variances.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.white(x), np.ones(len(x))])
        return white.T @ white

    total = _total(rows, size, moments, "double") / n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str, steps: str) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Returns the key, ``component``, ``n`` (vectors fitted), ``deviation`` (the sum
    of ``(n * x - sum)**2`` over the entries, null beyond 64 bits), ``whitened``,
    ``explained`` (the component's part of all variance) and ``identity_error`` (how
    far the covariance of all whitened vectors is from the identity). Every usable
    row of ``vectors`` counts, repeated ones too; those of another length, or
    null, give no row.
    """
    size = len(model.sums)
    result = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf(f"struct<{WHITE_DDL}>")
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column, size)
        white = pa.FixedSizeListArray.from_arrays(model.white(x).ravel(), len(model.variances))
        return pa.StructArray.from_arrays([pa.array(model.deviations(x), pa.int64()), white.cast(result[1].type)],
                                          fields=list(result))

    if not len(model.variances):
        vectors = vectors.limit(0)
    white = vectors.where(F.size(steps) == size).select(F.col(key), project(steps).alias("_white"))
    rows = white.select(key, "_white.deviation", F.posexplode("_white.whitened").alias("_at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        key, (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
