"""Whitening against NumPy's eigenvalue solver. All vectors are made up."""

import numpy as np
import pytest

from tabreg.llm import whitening


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 0, 0], [1e6, 1, 1, 1e-6, 0], [2, 2, 2, 2, 2], [3, -3, 3, -3, 0]])
def test_eigenvectors_take_a_matrix_apart(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))
    matrix = basis @ np.diag(values) @ basis.T
    found = whitening.eigenvectors((matrix + matrix.T) / 2)
    inner = found.T @ matrix @ found
    assert np.abs(found.T @ found - np.eye(5)).max() < 1e-13
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-13 * max(map(abs, values))
    assert sorted(np.diag(inner)) == pytest.approx(sorted(values), abs=1e-13 * max(map(abs, values)))


def test_query_equals_a_plain_calculation(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 40)) * np.linspace(3, 0.5, 40)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0] * 39 + [None]), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>").repartition(5)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(np.float32).astype(float) * 64) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ basis[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 301 * 32 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for r in found.itertuples():
        assert abs(abs(r.whitened) - abs(white[r.vec_id, r.component - 1])) < 1e-8
        assert r.deviation == int(((n * x[r.vec_id] - sums)**2).sum())
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, None)], [(1, [])], [(1, [1.0, 2.0])] * 3])
def test_tables_without_variance_have_no_component(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
