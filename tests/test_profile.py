import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import linear as L
from tabreg.operators import profile as PR


def test_describe_keeps_the_digits_of_large_ids(spark):
    df = spark.createDataFrame([(10**12 + i, i) for i in (1, 2, 3, 4, 10)] + [(None, None)], "id long, n int")
    found = {r.column_name: r for r in PR.describe(df).collect()}
    for name, shift in (("id", 10**12), ("n", 0)):
        r = found[name]
        assert r["count"] == 5
        assert r["std"] == pytest.approx(math.sqrt(12.5), rel=1e-9)
        assert [r[c] - shift for c in ("min", "p25", "p50", "p75", "max")] == [1, 2, 3, 4, 10]


def test_box_stats_of_known_prices(spark):
    rows = [("a", v) for v in (1, 2, 3, 4, 100, 100)] + [("b", 7), (None, 1), ("b", None)]
    found = {r.g: r for r in PR.box_stats(spark.createDataFrame(rows, "g string, v int"), "g", "v").collect()}
    a = found["a"]  # quartiles 2.25, 3.5, 76; whiskers reach 1.5 x 73.75 beyond them
    assert (a.n, a.q1, a.median, a.q3, a.iqr) == (6, 2.25, 3.5, 76.0, 73.75)
    assert (a.whisker_low, a.whisker_high, a.outliers) == (1.0, 100.0, 0)
    assert (found["b"].n, found["b"].median, found["b"].outliers) == (1, 7.0, 0)
    wide = [("c", v) for v in (10, 10, 11, 11, 12, 12, 50, 50)]
    c = PR.box_stats(spark.createDataFrame(wide, "g string, v int"), "g", "v").first()
    assert (c.q1, c.q3, c.whisker_high, c.outliers) == (10.75, 21.5, 12.0, 2)


def test_null_profile_ranks_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, "x"), (3, 5, "y")], "a int, b int, c string")
    assert [tuple(r) for r in PR.null_profile(df).collect()] == [(1, "b", 2, 66.7), (2, "c", 1, 33.3)]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (9.0,), (10.0,), (None,)], "v double")
    found = PR.histogram(df, F.col("v"), 5).orderBy("bin").collect()
    assert [r["count"] for r in found] == [2, 0, 0, 0, 2]
    assert (found[0].lower, found[-1].upper) == (0.0, 10.0)


def test_target_correlations_are_pairwise_complete(spark):
    rows = [(1, 1, 5, 3), (2, 2, 5, 2), (3, 3, 5, 1), (4, None, 5, 0)]
    df = spark.createDataFrame(rows, "y int, up int, flat int, down int")
    found = [(r.column_name, r.r, r.pairs) for r in PR.target_correlations(df, "y", ["down", "flat", "up"]).collect()]
    assert found == [("up", pytest.approx(1.0), 3), ("down", pytest.approx(-1.0), 4), ("flat", None, 4)]


def test_grid_counts_place_points_in_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (4, 2), (1, None)], "x int, y int")
    found = {(r.x_bin, r.y_bin): r["count"] for r in PR.grid_counts(df, F.col("x"), F.col("y"), 2, "x", "y").collect()}
    assert found == {(1, 1): 2, (2, 2): 1}


def test_constant_columns_far_from_zero_get_no_slope(spark):
    x = [(float(i), 0.1, 1e9 + i % 3) for i in range(200)]
    rows = [(0, list(v), 3 + 2 * v[0] + 5 * (v[2] - 1e9)) for v in x]
    df = spark.createDataFrame(rows, "k int, x array<double>, y double")
    m = L.moments_by_key(df, F.col("k"), F.col("x"), F.col("y"), 3)[0]
    intercept, slopes = L.ols(m)
    assert slopes == pytest.approx([2.0, 0.0, 5.0], abs=1e-8)
    assert L.rmse(m, intercept, slopes) < 1e-3
    assert m.mean_x() == pytest.approx([99.5, 0.1, 1e9 + 0.995])
