"""Model fitting and evaluation on the (id, split, fold, x, y) model frame.

Linear models come from per-fold sufficient statistics (`linear.moments_by_key`): one scan
serves every fold and penalty. Tree models take the vector form of
the same frame.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators import linear as L


@dataclass
class LinearFit:
    intercept: float
    coefficients: list[float]

    def predict(self, x: F.Column) -> F.Column:
        """b0 + x'b as a built-in expression (no Python in the scoring path)."""
        coef = F.array(*[F.lit(float(c)) for c in self.coefficients])
        return F.aggregate(F.zip_with(x, coef, lambda a, b: a * b), F.lit(float(self.intercept)),
                           lambda acc, v: acc + v)

    def to_json(self) -> dict:
        return {"intercept": self.intercept, "coefficients": list(map(float, self.coefficients))}

    @classmethod
    def from_json(cls, d: dict) -> "LinearFit":
        return cls(float(d["intercept"]), [float(c) for c in d["coefficients"]])


def fold_moments(frame: DataFrame, p: int, target: str = "y") -> dict[int, L.Moments]:
    """Sufficient statistics per fold of the train rows (keys 0..k-1) and of test rows (-1)."""
    key = F.when(F.col("split") == "test", F.lit(-1)).otherwise(F.col("fold"))
    return L.moments_by_key(frame, key, F.col("x"), F.col(target), p)


def train_moments(ms: dict[int, L.Moments], p: int, exclude: int | None = None) -> L.Moments:
    return L.combine([m for k, m in ms.items() if k >= 0 and k != exclude], p)


def cross_validate(ms: dict[int, L.Moments], p: int, folds: int, fit) -> list[tuple[int, float, int]]:
    """(fold, held-out RMSE, held-out rows) for a fit function of Moments -> (b0, beta)."""
    out = []
    for k in range(folds):
        held = ms.get(k)
        if held is None or held.n == 0:
            continue
        b0, beta = fit(train_moments(ms, p, exclude=k))
        out.append((k, L.rmse(held, b0, beta), int(held.n)))
    return out


def ridge_search(ms, p, folds, alphas) -> list[tuple[float, float]]:
    rows = []
    for a in alphas:
        cv = cross_validate(ms, p, folds, lambda m, a=a: L.ridge(m, a))
        rows.append((a, float(np.mean([r for _, r, _ in cv]))))
    return rows


def lasso_search(ms, p, folds, alphas, max_iter) -> list[tuple[float, float, int]]:
    """(alpha, cv_rmse, nonzero weights of the all-train fit); warm starts down the path."""
    order = sorted(range(len(alphas)), key=lambda i: -alphas[i])
    cv_scores = {i: [] for i in order}
    for k in range(folds):
        held = ms.get(k)
        if held is None or held.n == 0:
            continue
        m = train_moments(ms, p, exclude=k)
        warm = None
        for i in order:
            b0, beta, warm, _ = L.lasso(m, alphas[i], max_iter=max_iter, warm=warm)
            cv_scores[i].append(L.rmse(held, b0, beta))
    full = train_moments(ms, p)
    warm, nonzero = None, {}
    for i in order:
        _, _, warm, _ = L.lasso(full, alphas[i], max_iter=max_iter, warm=warm)
        nonzero[i] = int(np.count_nonzero(warm))
    return [(alphas[i], float(np.mean(cv_scores[i])), nonzero[i]) for i in range(len(alphas))]


def best_index(scores: list[float]) -> int:
    """Lowest score, first on ties."""
    best = 0
    for i, s in enumerate(scores):
        if s < scores[best]:
            best = i
    return best


def vector_frame(frame: DataFrame) -> DataFrame:
    return frame.select("*", array_to_vector(F.col("x")).alias("features"))
