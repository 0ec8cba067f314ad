"""Whitening of embeddings: eigenvectors of their covariance by spectral divide and conquer.

The covariance is summed on the executors and has only dimensions x dimensions numbers. It is
taken apart as Nakatsukasa and Higham (2013) do: the polar factor of the covariance less a shift
tells directions above the shift from those below, which gives two invariant subspaces; each is
split again until single components are left. The polar factors come from the QDWH iteration.
Every vector is then projected on the leading components and scaled to unit variance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value

EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """count and sums of the vectors, and unit eigenvectors (columns) by falling eigenvalue."""
    count: int
    sums: list
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole parts go first, so that integers keep every digit."""
        whole = [s // self.count for s in self.sums]
        rest = [(s - self.count * w) / self.count for s, w in zip(self.sums, whole)]
        return (matrix - np.array(whole, matrix.dtype)).astype(float) - np.array(rest)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root), 0)) / 2
        b = (weight - 1)**2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        nearer = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        nearer = (nearer + nearer.T) / 2
        moved, x = np.linalg.norm(nearer - x), nearer
        low = min(low * (weight + b * low**2) / (1 + c * low**2), 1.0)
        if moved < 1e-10 and low > 0.999:
            break
    return x


def eigenvectors(a: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors (columns) of a symmetric matrix, in no fixed order.

    A subspace whose eigenvalues agree to rounding keeps any basis.
    """
    n = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    middle = np.trace(a) / max(n, 1)
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n < 2 or spread <= 2 * EPS * scale:
        return np.eye(n)
    mix, best = np.random.default_rng(n).standard_normal((n, n)), (np.inf, None, 0)
    for shift in (np.median(np.diag(a)), middle, middle + spread / (7 * n), middle - spread / (7 * n)):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n:
            q, _ = np.linalg.qr(above @ mix[:, :k], mode="complete")
            q, _ = np.linalg.qr(above @ q[:, :k], mode="complete")
            best = min(best, (np.linalg.norm(q[:, k:].T @ a @ q[:, :k]), q, k), key=lambda found: found[0])
            if best[0] <= 8 * n * EPS * scale:
                break
    _, q, k = best
    if q is None:
        return np.eye(n)
    halves = []
    for basis in (q[:, :k], q[:, k:]):
        inner = basis.T @ a @ basis
        halves.append(basis @ eigenvectors((inner + inner.T) / 2, scale))
    return np.hstack(halves)


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(rows: DataFrame, column: str, measure: Callable, kind: str) -> np.ndarray:
    """Sum over all rows of `measure(matrix)`, a fixed number of values, one partial sum a task."""
    def run(batches):
        found = None
        for batch in batches:
            if batch.num_rows:
                part = np.asarray(measure(matrix_of(batch.column(0)))).ravel()
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_pydict({"sums": [found]})

    parts = rows.select(column).mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums"))
    sums = parts.groupBy("pos").agg(F.sum("col").alias("sum")).toArrow().sort_by("pos")
    return sums.column("sum").to_numpy()


def fit_whitening(rows: DataFrame, column: str) -> Whitening:
    """Components of the vectors in `column`: arrays of equal length without null entries.

    Directions without variance have no component: none at all for fewer than two vectors or an
    empty table.
    """
    whole = isinstance(rows.schema[column].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    counted = total(rows, column, lambda m: np.append(m.sum(0, dtype=np.int64 if whole else float), len(m)), kind)
    if not len(counted) or len(counted) == 1:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    model = Whitening(int(counted[-1]), counted[:-1].tolist(), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(model.sums)
    upper = np.triu_indices(size)

    def products(matrix):
        centred = model.centred(matrix)
        return (centred.T @ centred)[upper]

    covariance = np.zeros((size, size))
    covariance[upper] = total(rows, column, products, "double") / model.count
    covariance = covariance + np.triu(covariance, 1).T
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values)
    order = order[values[order] > size * EPS * np.linalg.norm(covariance)]
    return Whitening(model.count, model.sums, vectors[:, order], values[order], float(np.trace(covariance)))


def with_whitened(rows: DataFrame, column: str, model: Whitening, components: int, name: str) -> DataFrame:
    """All rows with `name`: their whitened leading components; it replaces a column of that name."""
    rows = rows.drop(name)
    place = rows.columns.index(column)
    projection = model.vectors[:, :components] / np.sqrt(model.values[:components])

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                white = (model.centred(matrix_of(batch.column(place))) @ projection if projection.size
                         else np.zeros((batch.num_rows, 0)))
                starts = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(white.ravel()))],
                    [*batch.schema.names, name])

    return rows.mapInArrow(project, T.StructType([*rows.schema, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def identity_error(rows: DataFrame, column: str, count: int) -> float:
    """Largest absolute entry of the covariance of `column` less the identity, over all rows."""
    sums = total(rows, column, lambda m: np.vstack([m.sum(0), m.T @ m]), "double")
    if not len(sums):
        return 0.0
    size = int(np.sqrt(len(sums) + 0.25))
    mean, squares = sums[:size] / count, sums[size:].reshape(size, size) / count
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector and entries are neither null nor infinite nor NaN.

    Where lengths differ, only vectors of the commonest length stay (the shorter one on ties).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & finite)
    size = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows if size is None else rows.where(F.size(column) == size["size"])


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's 32 leading whitened components, from 64ths of its entries as integers."""
    rows = usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000).alias("x"))
    model = fit_whitening(rows, "x")
    white = with_whitened(rows, "x", model, 32, "whitened")
    error = identity_error(white, "whitened", model.count)
    sums = F.lit(model.sums).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x), s))
    # Null where the exact sum of squares passes 64 bits.
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit((model.values[:32] / (model.trace or 1)).tolist()).cast("array<double>")
    return (white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


ship_by_value(__name__)
