import numpy as np
from pyspark.sql import functions as F

from tabreg.operators import linear as L


def _frame(spark, X, y, keys):
    rows = [(int(k), [float(v) for v in x], float(t)) for k, x, t in zip(keys, X, y)]
    return spark.createDataFrame(rows, "k int, x array<double>, y double")


def test_moments_match_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 4)) * [1, 10, 100, 0.1]
    y = X @ [1.0, -0.5, 0.02, 3.0] + 2 + rng.normal(scale=0.1, size=300)
    keys = rng.integers(0, 3, size=300)
    ms = L.moments_by_key(_frame(spark, X, y, keys).repartition(7), F.col("k"), F.col("x"),
                          F.col("y"), 4)
    allm = L.combine(list(ms.values()), 4)
    b0, beta = L.ols(allm)
    A = np.column_stack([np.ones(300), X])
    ref = np.linalg.lstsq(A, y, rcond=None)[0]
    assert np.allclose([b0, *beta], ref, rtol=1e-8, atol=1e-8)
    held = ms[0]
    Xk, yk = X[keys == 0], y[keys == 0]
    direct = np.sqrt(np.mean((yk - b0 - Xk @ beta) ** 2))
    assert abs(L.rmse(held, b0, beta) - direct) < 1e-9


def test_min_norm_when_rank_deficient(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    X = np.column_stack([a, 2 * a, np.zeros(200)])
    y = 3 * a + 1
    ms = L.moments_by_key(_frame(spark, X, y, np.zeros(200)), F.col("k"), F.col("x"),
                          F.col("y"), 3)
    b0, beta = L.ols(ms[0])
    Xc = X - X.mean(0)
    ref = np.linalg.pinv(Xc) @ (y - y.mean())
    assert np.allclose(beta, ref, atol=1e-8) and abs(beta[2]) < 1e-12


def test_ridge_and_lasso_closed_forms(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400) * 5 + 2
    y = 0.7 * x + rng.normal(size=400)
    ms = L.moments_by_key(_frame(spark, x[:, None], y, np.zeros(400)), F.col("k"), F.col("x"),
                          F.col("y"), 1)[0]
    z = (x - x.mean()) / x.std()
    c = np.mean(z * (y - y.mean()))
    n = len(y)
    for alpha in (0.01, 1.0, 50.0):
        _, beta = L.ridge(ms, alpha)
        assert np.isclose(beta[0] * x.std(), n * c / (n + alpha), rtol=1e-9)
        _, beta_l, w, _ = L.lasso(ms, alpha / 10)
        assert np.isclose(w[0], np.sign(c) * max(abs(c) - alpha / 10, 0.0), atol=1e-10)


def test_pairwise_correlations_match_numpy(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=100)
    b = a + rng.normal(size=100)
    b[::7] = np.nan
    df = spark.createDataFrame([(float(u), None if np.isnan(v) else float(v)) for u, v in zip(a, b)],
                               "a double, b double")
    r, n = L.pairwise_correlations(df, ["a", "b"])
    ok = ~np.isnan(b)
    assert n[0, 1] == ok.sum()
    assert np.isclose(r[0, 1], np.corrcoef(a[ok], b[ok])[0, 1], rtol=1e-9)


def test_fast_correlation_matrix_matches_aggregates(spark, small):
    from tabreg import presets as P
    from tabreg.operators import profile as PR
    from tabreg.plans.common import raw_sales
    raw = raw_sales(spark, small)
    a = {(r.column_a, r.column_b): r for r in PR.correlation_matrix(raw, P.CORRELATION_COLUMNS).collect()}
    b = {(r.column_a, r.column_b): r for r in
         PR.correlation_matrix_fast(raw, P.CORRELATION_COLUMNS).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].pairs == b[k].pairs
        assert (a[k].r is None) == (b[k].r is None)
        if a[k].r is not None:
            assert abs(a[k].r - b[k].r) < 1e-9
