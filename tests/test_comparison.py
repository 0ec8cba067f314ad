"""Comparison, calibration and probe reports on hand-made predictions with worked-out answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabreg.operators import calibration as CAL
from tabreg.operators import compare as K
from tabreg.operators import profile as PR
from tabreg.operators import reports as R
from tabreg.sources.tables import PREDICTION_SCHEMA

T0 = dt.datetime(2025, 5, 1)


def outputs(spark, rows):
    """Made-up model outputs: (model, sale, estimate, lower, upper, price)."""
    return spark.createDataFrame([(*r, T0) for r in rows], PREDICTION_SCHEMA)


@pytest.fixture(scope="module")
def two_models(spark):
    return outputs(spark, [
        ("a", 1, 100.0, 90.0, 110.0, 100), ("a", 2, 200.0, 150.0, 250.0, 220), ("a", 3, 300.0, None, 310.0, 300),
        ("b", 1, 110.0, 100.0, 140.0, 100), ("b", 2, 220.0, 100.0, 300.0, 220), ("b", 4, 5.0, 1.0, 9.0, None)])


def test_joined_predictions_agree_as_worked_out(two_models):
    joined = K.join_predictions(two_models, "a", "b")
    rows = {r.order_no: r for r in joined.collect()}
    assert set(rows) == {1, 2} and (rows[1].price_first, rows[1].price_second, rows[1].width_second) == (100, 110, 40)
    agreement = K.model_agreement(joined).first()
    assert (agreement.n, agreement.r, agreement.mean_abs_gap) == (2, pytest.approx(1.0), 15.0)
    widths = K.uncertainty_agreement(joined).first()
    assert (widths.n, widths.r) == (2, pytest.approx(1.0))
    gaps = PR.histogram(joined.select((F.col("price_first") - F.col("price_second")).alias("g")), F.col("g"), 60)
    assert {r.bin: r["count"] for r in gaps.where("count > 0").collect()} == {1: 1, 60: 1}


def test_head_to_head_names_the_winner_of_each_metric(two_models):
    found = {r.metric: r for r in K.head_to_head(two_models, "a", "b").collect()}
    # a misses by 0, 20 and 0 dollars; b by 10 and 0
    assert (found["mae"].value_first, found["mae"].value_second) == (pytest.approx(20 / 3), 5.0)
    assert found["mape"].value_first == pytest.approx(20 / 220 * 100 / 3) and found["mape"].value_second == 5.0
    assert found["r2"].value_second == pytest.approx(1 - 100 / 7200)
    assert [found[m].winner for m in ("mae", "mape", "r2")] == ["b", "a", "b"]
    assert K.head_to_head(two_models, "a", "nobody") is None


def test_probes_without_labels_are_placed_by_position(spark):
    rows = [("p", i, None, None, None) for i in range(6)] + [("q", 9, "outlier", None, None)]
    probes = spark.createDataFrame(rows, "probe_set string, order_no long, segment string, pair_no int, role string")
    found = {r.order_no: (r.segment, r.source) for r in K.probe_segments(probes, pair_rows=2, outlier_rows=3).collect()}
    assert found == {5: ("pair", "position"), 4: ("pair", "position"), 3: ("outlier", "position"),
                     2: ("outlier", "position"), 1: ("outlier", "position"), 0: ("spread", "position"),
                     9: ("outlier", "label")}


def test_gaps_and_studies_of_probes(spark, two_models):
    joined = K.join_predictions(two_models, "a", "b")
    segments = spark.createDataFrame([("p", 1, "outlier"), ("p", 2, "spread"), ("p", 4, "outlier")],
                                     "probe_set string, order_no long, segment string")
    assert [(r.order_no, r.gap) for r in K.outlier_gaps(joined, segments).collect()] == [(1, -10)]
    study = {r.order_no: tuple(r) for r in K.probe_study(joined, segments).collect()}
    assert study == {1: ("p", 1, "outlier", 100, 110, -10, 20, 40), 2: ("p", 2, "spread", 200, 220, -20, 100, 200)}


def test_pair_effect_is_variant_minus_baseline(spark, two_models):
    probes = spark.createDataFrame([("p", 1, 7, "baseline"), ("p", 2, 7, "variant"), ("p", 3, 8, "baseline"),
                                    ("p", 5, None, None)], "probe_set string, order_no long, pair_no int, role string")
    found = {(r.pair_no, r.model_name): r.effect for r in K.pair_effects(two_models, probes).collect()}
    assert found == {(7, "a"): 100, (7, "b"): 110}


def test_leaderboard_picks_the_best_log_model_on_test_rows(spark):
    import hashlib
    test_ids = [i for i in range(200) if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 20]
    miss = {"a_log": 3.0, "b_log": 2.0, "c_raw": 1.0}
    pred = outputs(spark, [(m, i, 100.0 + i + (d if i in test_ids else 50.0), None, None, 100 + i)
                           for m, d in miss.items() for i in range(200)])
    board = {r.model_name: r for r in R.holdout_leaderboard(pred).collect()}
    assert {m: (r.n, r.rmse, r.is_best) for m, r in board.items()} == {
        m: (len(test_ids), pytest.approx(d), m == "b_log") for m, d in miss.items()}


def test_exemplars_break_ties_by_smaller_id(spark):
    pred = outputs(spark, [("a", 4, 10.0, None, None, 50), ("a", 2, 30.0, None, None, 70), ("a", 3, 30.0, None, None, 70),
                           ("a", 9, 90.0, None, None, None)])
    found = {r.role: (r.order_no, r.score) for r in R.pick_exemplars(pred).collect()}
    assert found == {"typical": (2, 0.0), "highest_actual": (2, 70.0), "worst_underestimate": (2, -40.0)}


def test_widest_intervals_are_ranked_per_model(two_models):
    top = R.widest_intervals(R.prediction_report(two_models), 1).collect()
    assert {(r.model_name, r.order_no, r.interval_width) for r in top} == {("a", 2, 100), ("b", 2, 200)}


def test_calibration_moves_bounds_by_the_right_order_statistic(spark):
    import hashlib
    on_test_side = lambda i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 20
    # price i - 100 lies i - 110 dollars outside [0, 10], or inside where that is negative; bounds are crossed
    rows = [("a", i, 5.0, 10.0, 0.0, i - 100) for i in range(100, 220)]
    rows += [("few", i, 5.0, 0.0, 10.0, 5) for i in range(3)] + [("a", 1000, 5.0, 0.0, 10.0, None)]
    pred = outputs(spark, rows)
    shifts = CAL.interval_shifts(pred)
    misses = sorted(max(0 - (i - 100), i - 110) for i in range(100, 220) if not on_test_side(i))
    k = -(-9 * (len(misses) + 1) // 10)
    bounds = CAL.shifted_bounds(pred, shifts)
    found = {r.model_name: r for r in CAL.calibration_check(bounds, shifts).collect()}
    a = found["a"]
    assert (a.n_fit, a.shift) == (len(misses), misses[k - 1])
    held = [i - 100 for i in range(100, 220) if on_test_side(i)]
    assert a.n_check == len(held) and a.coverage_before == pytest.approx(100 * sum(v <= 10 for v in held) / len(held))
    assert a.coverage_after == pytest.approx(100 * sum(v <= 10 + a.shift for v in held) / len(held))
    assert found["few"].shift is None and found["few"].coverage_after is None
    unpriced = bounds.where("order_no = 1000").first()
    assert (unpriced.new_lower, unpriced.new_upper) == (-a.shift, 10 + a.shift)
