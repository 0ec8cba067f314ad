"""Boosted trees against MLlib's own estimates and leaf values worked out by hand."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tabreg.operators import boosting as B


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(size=1500), draw.integers(0, 3, 1500), draw.random(1500)]).round(3)
    y = 3 * x[:, 0] + x[:, 1] * (x[:, 2] > 0.5) + draw.normal(size=1500)
    return spark.createDataFrame([(i, a, float(b)) for i, (a, b) in enumerate(zip(x.tolist(), y))], "id long, x array<double>, y double") \
        .withColumn("draw", F.xxhash64("id")).repartition(2).cache()


def test_node_table_equals_the_estimates_of_mllib(rows):
    data = rows.withColumn("features", array_to_vector("x"))
    model = GBTRegressor(labelCol="y", maxIter=12, maxDepth=4, seed=1).fit(data)
    table = B.BoostedTrees.empty(0.0, 4)
    for tree, weight in zip(model.trees, model.treeWeights):
        grown = B.grown_tree(tree.toDebugString, 4)
        table.add(grown.features, grown.thresholds, weight * np.array(grown.means)[grown.leaf])
    found = B.with_estimates(model.transform(data).select("x", "prediction"), {"p": table}).collect()
    assert [r.p for r in found] == pytest.approx([r.prediction for r in found], abs=1e-12)


@pytest.mark.parametrize("quantile", [None, 0.9])
def test_leaf_values_by_hand(rows, quantile):
    settings = B.BoostSettings(rounds=1, learning_rate=0.5, max_depth=2, row_share=1.0, column_share=1.0, l1=3.0, l2=7.0)
    model = B.fit_boosted(rows, settings, quantile)
    data = rows.toPandas()
    x, y = np.array(data.x.tolist()), data.y.to_numpy()
    centre = (lambda v: v.mean()) if quantile is None else (lambda v: np.sort(v)[int(np.ceil(quantile * len(v))) - 1])
    assert model.start == pytest.approx(centre(y))
    right = lambda node: x[:, model.features[0, node]] > model.thresholds[0, node]
    leaf = np.where(right(0), 2 + right(2), 0 + right(1))
    for k in range(4):
        r = y[leaf == k] - model.start
        total = centre(r) * len(r)
        assert model.leaves[0, k] == pytest.approx(0.5 * np.sign(total) * max(abs(total) - 3, 0) / (len(r) + 7))


def test_sums_by_bin_count_every_row_once():
    draw = np.random.default_rng(5)
    bins, place, gradient = draw.integers(0, 3, (5000, 4)).astype(np.uint8), draw.integers(0, 2, 5000), draw.normal(size=5000)
    found = B.gradient_sums(bins, gradient, place, 2)
    for node, feature, value in np.ndindex(2, 4, 3):
        here = (place == node) & (bins[:, feature] == value)
        assert found[:, node, feature, value] == pytest.approx([here.sum(), gradient[here].sum()], abs=1e-9)
    assert not found[..., 3:].any()


def test_a_round_is_a_few_jobs(spark, rows):
    """Hundreds of rounds are run, so each may start one job a level and one for the leaves."""
    jobs = {}
    for rounds in (1, 3):
        group = f"boosting-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        B.fit_boosted(rows, B.BoostSettings(rounds=rounds, max_depth=2), 0.5)
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[3] - jobs[1] <= 2 * 3


def test_rounds_lower_the_error_and_bounds_cover(spark, rows, tmp_path):
    settings = B.BoostSettings(rounds=25, learning_rate=0.2)
    models = {"mean": B.fit_boosted(rows, settings, store_every=10), "low": B.fit_boosted(rows, settings, 0.05, store_every=10),
              "high": B.fit_boosted(rows, settings, 0.95)}
    B.save_boosted(spark, models, str(tmp_path / "trees"))
    again = B.load_boosted(spark, str(tmp_path / "trees"))
    both = B.with_estimates(B.with_estimates(rows, models), {f"{k}2": m for k, m in again.items()}).toPandas()
    assert all((both[k] == both[f"{k}2"]).all() for k in models)
    assert ((both.y - both["mean"])**2).mean() < 0.25 * both.y.var()
    assert 0.85 < ((both.y >= both.low) & (both.y <= both.high)).mean() < 0.95
