"""Least squares, ridge and lasso from sufficient statistics.

One distributed pass computes, per group (a cross-validation fold, or train/test), the
count, sums, cross-product matrix X'X, X'y and y'y. Every penalty, every fold's
complement and every held-out error then follows from those model-sized statistics, so a
30-alpha, 5-fold search costs one scan of the data however large the table is.

The pass runs NumPy on Arrow batches inside each task (a BLAS product per batch); the
per-partition partial sums are combined by Spark in a two-level tree, so no task ever holds
more than a bounded number of partial matrices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.shipping import ship_by_value

ship_by_value(__name__)


@dataclass
class Moments:
    """Sufficient statistics of (x - shift, y) over a set of rows.

    The shift is a typical row, so that squares stay small and variances keep their digits.
    """

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    shift: np.ndarray | float = 0.0

    @classmethod
    def zeros(cls, p: int) -> "Moments":
        return cls(0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0)

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx,
                       self.sxy + o.sxy, self.syy + o.syy,
                       self.shift if self.n else o.shift)

    @property
    def p(self) -> int:
        return len(self.sx)

    def flat(self) -> np.ndarray:
        return np.concatenate([[self.n, self.sy, self.syy], self.sx, self.sxy,
                               self.sxx.ravel()])

    @classmethod
    def from_flat(cls, v: np.ndarray, p: int, shift: np.ndarray | float = 0.0) -> "Moments":
        v = np.asarray(v, dtype=float)
        return cls(v[0], v[3:3 + p], v[1], v[3 + 2 * p:].reshape(p, p), v[3 + p:3 + 2 * p], v[2],
                   shift)

    def mean_x(self) -> np.ndarray:
        return self.sx / self.n + self.shift

    def mean_y(self) -> float:
        return self.sy / self.n

    def cov_xx(self) -> np.ndarray:
        m = self.sx / self.n
        return self.sxx / self.n - np.outer(m, m)

    def cov_xy(self) -> np.ndarray:
        return self.sxy / self.n - self.sx / self.n * self.mean_y()

    def std_x(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov_xx()), 0.0))


def _partial_moments(key_col: str, x_col: str, y_col: str, p: int, shift: np.ndarray):
    def run(batches):
        acc: dict[int, Moments] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            keys = b.column(key_col).to_numpy(zero_copy_only=False)
            xs = b.column(x_col)
            flat = xs.flatten().to_numpy(zero_copy_only=False).astype(float)
            X = flat.reshape(-1, p) - shift if p else np.zeros((b.num_rows, 0))
            y = b.column(y_col).to_numpy(zero_copy_only=False).astype(float)
            for k in np.unique(keys):
                sel = keys == k
                Xk, yk = X[sel], y[sel]
                m = Moments(float(sel.sum()), Xk.sum(0), float(yk.sum()), Xk.T @ Xk,
                            Xk.T @ yk, float(yk @ yk))
                acc[int(k)] = acc[int(k)] + m if int(k) in acc else m
        if acc:
            keys = list(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()),
                 pa.array([acc[k].flat().tolist() for k in keys], pa.list_(pa.float64()))],
                names=["key", "stats"])
    return run


def sum_arrays_by_key(partial: DataFrame, size: int, n_partitions: int,
                      fan_in: int = 64) -> dict[int, np.ndarray]:
    """Element-wise sum of `stats` arrays per integer `key`, as a tree of bounded fan-in.

    `partial` holds one row per (input partition, key). Each level combines up to `fan_in`
    neighbouring partitions, until at most `fan_in` rows a key are left, so no task ever
    gathers more than `fan_in` arrays of a key; only the per-key totals reach the driver.
    """
    zero = F.array_repeat(F.lit(0.0), size)

    def total(c):
        return F.aggregate(F.collect_list(c), zero,
                           lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))

    if n_partitions > fan_in:
        partial = partial.withColumn("b", F.spark_partition_id())
    while n_partitions > fan_in:
        partial = (partial.groupBy("key", F.floor(F.col("b") / fan_in).alias("b"))
                   .agg(total(F.col("stats")).alias("stats")))
        n_partitions = math.ceil(n_partitions / fan_in)
    rows = partial.groupBy("key").agg(total(F.col("stats")).alias("stats")).collect()
    return {r["key"]: np.array(r["stats"], dtype=float) for r in rows}


def moments_by_key(df: DataFrame, key: F.Column, x: F.Column, y: F.Column, p: int,
                   fan_in: int = 64) -> dict[int, Moments]:
    """Sufficient statistics per integer key, in one pass over `df`.

    Rows with a null key, a null target or any null feature must be filtered beforehand.
    """
    size = 3 + 2 * p + p * p
    src = df.select(key.cast("int").alias("key"), x.alias("x"), y.cast("double").alias("y"))
    typical = src.select("x").first()
    shift = np.array(typical["x"] if typical else np.zeros(p), dtype=float)
    partial = src.mapInArrow(_partial_moments("key", "x", "y", p, shift),
                             "key int, stats array<double>")
    sums = sum_arrays_by_key(partial, size, src.rdd.getNumPartitions(), fan_in)
    return {k: Moments.from_flat(v, p, shift) for k, v in sums.items()}


def _partial_pairwise(p: int, shift: np.ndarray):
    def run(batches):
        acc = None
        for b in batches:
            if b.num_rows == 0:
                continue
            cols = [b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(p)]
            X = np.column_stack(cols) - shift
            M = (~np.isnan(X)).astype(float)
            A = np.where(M > 0, X, 0.0)
            part = np.concatenate([(M.T @ M).ravel(), (A.T @ M).ravel(),
                                   ((A * A).T @ M).ravel(), (A.T @ A).ravel()])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([0], pa.int32()), pa.array([acc.tolist()], pa.list_(pa.float64()))],
                names=["key", "stats"])
    return run


def pairwise_correlations(df: DataFrame, columns: list[str], fan_in: int = 64
                          ) -> tuple[np.ndarray, np.ndarray]:
    """Pearson r and pair counts of every column pair over rows where both are non-null.

    One pass: per Arrow batch, masked cross products give each pair's count, sums, sums
    of squares and cross sum. Values are taken from those of a few rows, so that large values with
    a small spread keep their digits. r is NaN with fewer than two pairs or zero variance.
    """
    p = len(columns)
    src = df.select(*[F.col("`" + c + "`").cast("double").alias(f"c{i}")
                      for i, c in enumerate(columns)])
    few = np.array(src.limit(100).collect(), dtype=float).reshape(-1, p)
    shift = np.array([np.median(c[~np.isnan(c)]) if (~np.isnan(c)).any() else 0.0 for c in few.T])
    partial = src.mapInArrow(_partial_pairwise(p, shift), "key int, stats array<double>")
    sums = sum_arrays_by_key(partial, 4 * p * p, src.rdd.getNumPartitions(), fan_in)
    v = sums.get(0, np.zeros(4 * p * p))
    n, sa, saa, sab = (v[i * p * p:(i + 1) * p * p].reshape(p, p) for i in range(4))
    # sa[i, j]: sum of column i over rows where j is also present.
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sa.T / n
        va = saa - sa * sa / n
        vb = va.T
        r = cov / np.sqrt(va * vb)
    ok = (n >= 2) & (va > 1e-12 * np.maximum(saa, 1)) & (vb > 1e-12 * np.maximum(saa.T, 1))
    r = np.where(ok, np.clip(r, -1.0, 1.0), np.nan)
    return r, n


def combine(ms: list[Moments], p: int) -> Moments:
    out = Moments.zeros(p)
    for m in ms:
        out = out + m
    return out


def sse(m: Moments, b0: float, beta: np.ndarray) -> float:
    """Sum of squared errors of y - b0 - x'beta over the rows summarised by `m`."""
    b0 = b0 + float(np.sum(beta * m.shift))
    v = (m.syy - 2 * b0 * m.sy - 2 * beta @ m.sxy + m.n * b0 * b0
         + 2 * b0 * (beta @ m.sx) + beta @ m.sxx @ beta)
    return max(float(v), 0.0)


def rmse(m: Moments, b0: float, beta: np.ndarray) -> float:
    return math.sqrt(sse(m, b0, beta) / m.n) if m.n else float("nan")


def ols(m: Moments, rel_tol: float = 1e-10) -> tuple[float, np.ndarray]:
    """Least squares with intercept; the minimum-norm slope vector when rank deficient.

    The centred problem is solved in standardized coordinates for accuracy; the null
    directions found there are mapped back so the returned slopes have minimum norm in the
    original units. Constant columns get slope 0.
    """
    p = m.p
    beta = np.zeros(p)
    if p == 0 or m.n == 0:
        return (m.mean_y() if m.n else 0.0), beta
    cxx, cxy = m.cov_xx(), m.cov_xy()
    sd = np.sqrt(np.maximum(np.diag(cxx), 0.0))
    live = sd > 1e-12 * max(1.0, float(sd.max()))
    if live.any():
        d = 1.0 / sd[live]
        s = cxx[np.ix_(live, live)] * np.outer(d, d)
        lam, vec = np.linalg.eigh(s)
        keep = lam > rel_tol * max(float(lam.max()), 1e-300)
        vk = vec[:, keep]
        bp = d * (vk @ ((vk.T @ (d * cxy[live])) / lam[keep]))
        null = vec[:, ~keep]
        if null.shape[1]:
            q, _ = np.linalg.qr(d[:, None] * null)
            bp = bp - q @ (q.T @ bp)
        beta[live] = bp
    b0 = m.mean_y() - m.mean_x() @ beta
    return float(b0), beta


def standardizer(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Population mean and std of each feature; a zero std is replaced by 1."""
    sd = m.std_x()
    return m.mean_x(), np.where(sd > 0, sd, 1.0)


def ridge(m: Moments, alpha: float) -> tuple[float, np.ndarray]:
    """min ||y - b0 - Zw||^2 + alpha ||w||^2 on standardized Z; returned in original units."""
    mu, sd = standardizer(m)
    d = 1.0 / sd
    g = m.n * m.cov_xx() * np.outer(d, d)
    c = m.n * d * m.cov_xy()
    w = np.linalg.solve(g + alpha * np.eye(m.p), c) if m.p else np.zeros(0)
    beta = d * w
    return float(m.mean_y() - mu @ beta), beta


def lasso(m: Moments, alpha: float, max_iter: int = 50_000, tol: float = 1e-12,
          warm: np.ndarray | None = None) -> tuple[float, np.ndarray, np.ndarray, int]:
    """min (1/2n)||y - b0 - Zw||^2 + alpha ||w||_1 on standardized Z, by coordinate descent
    on the covariance matrix (Friedman, Hastie and Tibshirani, 2010).

    Returns intercept and slopes in original units, the standardized weights (usable as a
    warm start) and the number of sweeps.
    """
    mu, sd = standardizer(m)
    d = 1.0 / sd
    g = m.cov_xx() * np.outer(d, d)
    c = d * m.cov_xy()
    p = m.p
    w = np.zeros(p) if warm is None else warm.copy()
    diag = np.diag(g).copy()
    grad = c - g @ w  # c - G w
    sweeps = 0
    full = True
    active = np.arange(p)
    while sweeps < max_iter:
        sweeps += 1
        idx = np.arange(p) if full else active
        biggest = 0.0
        for j in idx:
            gj = diag[j]
            if gj <= 0:
                continue
            old = w[j]
            z = grad[j] + gj * old
            new = math.copysign(max(abs(z) - alpha, 0.0), z) / gj
            if new != old:
                delta = new - old
                grad -= delta * g[:, j]
                w[j] = new
                biggest = max(biggest, abs(delta) * math.sqrt(gj))
        if biggest <= tol:
            if full:
                break
            full = True
        else:
            full = False
            active = np.flatnonzero(w)
            if active.size == 0:
                full = True
    beta = d * w
    return float(m.mean_y() - mu @ beta), beta, w, sweeps
