import numpy as np
import pytest

from tabreg.operators.association import text_association
from tabreg.operators.linear import pairwise_correlations


def test_pairs_by_hand(spark):
    rows = [("x", "x", "1", None), ("x", "x", "1", None), ("y", "y", "2", None), ("y", "z", "2", "k"), (None, "z", "2", "k")]
    frame = spark.createDataFrame(rows, "p string, q string, `r s` string, t string").repartition(3)
    found = {(r.field_a, r.field_b): r for r in text_association(frame, ["p", "q", "r s", "t"]).collect()}
    assert list(found) and len(found) == 6
    assert (found["p", "q"].n, found["p", "q"].same_share) == (4, 0.75)
    # Counts x: (2, 0, 0), y: (0, 1, 1): chi2 = 4, smaller side has 2 values.
    assert found["p", "q"].cramers_v == pytest.approx(1.0)
    assert found["p", "r s"].cramers_v == pytest.approx(1.0) and found["p", "r s"].same_share == 0
    assert found["q", "t"].n == 2 and found["q", "t"].cramers_v is None
    assert found["p", "t"].n == 1 and found["p", "t"].cramers_v is None
    skew = spark.createDataFrame([("a", "c")] * 30 + [("a", "d")] * 10 + [("b", "c")] * 10 + [("b", "d")] * 50, "u string, v string")
    # phi of a 2 x 2 table: (30 * 50 - 10 * 10) / sqrt(40 * 60 * 40 * 60)
    assert text_association(skew, ["u", "v"]).first().cramers_v == pytest.approx(1400 / 2400)
    assert text_association(frame.limit(0), ["p", "q"]).first().n == 0


def test_correlation_of_large_values_with_a_small_spread(spark):
    rows = [(1e9 + i % 3, 5.0 - i % 3, float(i)) for i in range(300)]
    r, n = pairwise_correlations(spark.createDataFrame(rows, "a double, b double, c double").repartition(4), ["a", "b", "c"])
    x = np.array(rows) - [1e9, 0, 0]
    assert n.min() == 300 and r == pytest.approx(np.corrcoef(x.T), abs=1e-9)
