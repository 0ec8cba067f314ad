import numpy as np
import pytest
from tabreg.operators.blending import blend_weights
from tabreg.plans import  predictions


def broadcast_columns(plan):
    """The column names of every table that a plan broadcasts."""
    if plan.nodeName() == "BroadcastExchange":
        yield {plan.output().apply(i).name() for i in range(plan.output().size())}
    for i in range(plan.children().size()):
        yield from broadcast_columns(plan.children().apply(i))


def test_blend_weights_match_a_grid_search():
    rng = np.random.default_rng(2)
    grid = [(a / 100, b / 100, 1 - (a + b) / 100) for a in range(101) for b in range(101 - a)]
    for _ in range(20):
        e = rng.normal(size=(9, 3)) * [1, 2, 3] + rng.normal(size=(9, 1)) * rng.integers(0, 5)
        products = e.T @ e / 9
        w = blend_weights(products)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        assert w @ products @ w <= min(np.array(g) @ products @ g for g in grid) + 1e-12
    assert blend_weights(np.ones((2, 2))).sum() == pytest.approx(1)  # two equal models
    assert blend_weights(np.zeros((2, 2))).sum() == pytest.approx(1)  # two perfect ones


def test_blend_of_opposite_errors_is_exact(spark):
    ddl = "model_name string, order_no long, predicted double, actual_price long"
    rows = [(m, i, 100.0 * i + e, 100 * i) for i in range(1, 60) for m, e in (("007", 10.0), ("b", -30.0))]
    report, estimates = predictions.blended(spark.createDataFrame([*rows, ("b", 99, 1.0, 1), ("b", 70, 7.0, None), ("007", 70, 7.0, None)], ddl))
    found = {r.model_name: r for r in report.collect()}
    assert found["007"].weight == pytest.approx(0.75) and found["b"].fit_rmse == pytest.approx(30)
    assert found["(blend)"].weight is None and found["(blend)"].rmse == pytest.approx(0, abs=1e-4)
    assert found["(blend)"].n_check == found["b"].n_check > 0
    assert estimates.count() == 60 and estimates.where("order_no = 70").first().predicted == pytest.approx(7)
    assert [t.count() for t in predictions.blended(spark.createDataFrame([], ddl))] == [0, 0]
