"""Listing drift, daily versions and feature alignment on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sale_rows import frame, row
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators.drift import column_drift, decile_cuts
from tabreg.operators.scoring import PriceBundle, feature_alignment
from tabreg.plans.scoring import latest_by_day
from tabreg.operators.training import LinearFit


def test_decile_cuts_are_distinct_actual_values(spark):
    df = spark.createDataFrame([(i, 5, None) for i in range(1, 21)] + [(None, None, None)], "a int, b int, c int")
    assert decile_cuts(df, ["a", "b", "c"]) == {"a": [2, 4, 6, 8, 10, 12, 14, 16, 18], "b": [5], "c": []}


def test_drift_of_known_shares(spark):
    reference = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2), (None, 2)], "t string, n int")
    batch = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (1, "X", 2), (1, None, 9), (2, "x", 1), (2, "x", 1),
                                   (2, "y", 2), (2, None, 2)], "m int, t string, n int")
    found = {(r.m, r.column_name): r for r in column_drift(batch, reference, ["t", "n"], "m").collect()}
    # month 1: x 2/4 (same), X 1/4 unseen, y missing 1/4, null 1/4 (same)
    assert (found[1, "t"].n, found[1, "t"].drift, found[1, "t"].unseen_share) == (4, pytest.approx(0.25), 0.25)
    # numbers, cuts 1 and 2: classes 0 and 1 hold half each before; now 1/4, 2/4 and 1/4 above 2
    assert (found[1, "n"].drift, found[1, "n"].unseen_share) == (pytest.approx(0.25), None)
    assert found[2, "t"].drift == pytest.approx(0) and found[2, "n"].drift == pytest.approx(0)


def test_a_listing_closes_on_its_first_priced_day(spark):
    at = lambda hour: dt.datetime(2025, 3, 1, hour)
    # made-up deliveries: (record, listing, day, hour, price)
    rows = [(1, 7, 1, 1, None), (2, 7, 2, 2, 100), (3, 7, 2, 3, 120), (4, 7, 3, 4, 130),
            (5, 8, 1, 1, 50), (6, 8, 1, 2, None), (7, 8, 2, 3, 60), (8, 9, 4, 1, 0)]
    feed = spark.createDataFrame([(r, o, d, at(h), p) for r, o, d, h, p in rows],
                                 "record_id long, order_no long, batch_day int, received_at timestamp, sale_price long")
    found = {(r.order_no, r.batch_day): (r.record_id, r.closed_today) for r in latest_by_day(feed).collect()}
    assert found == {(7, 1): (1, False), (7, 2): (3, True), (7, 3): (4, False),
                     (8, 1): (6, False), (8, 2): (7, False), (9, 4): (8, True)}


def test_alignment_names_matched_missing_and_extra_levels(spark):
    sales = C.null_missing_tokens(frame(spark, [row(1), row(2, neighborhood="Zeta"), row(3, neighborhood="Old")]))
    values = C.fit_cleaning(sales)
    vocab = FE.fit_vocabulary(C.apply_cleaning(sales, values))
    size = len(FE.model_feature_names(vocab))
    bundle = PriceBundle("m", "linear", "log1p", values, vocab, [0.0] * size, linear=LinearFit(0.0, [0.0] * size))
    batch = C.null_missing_tokens(frame(spark, [row(4, neighborhood="Zeta"), row(5, neighborhood="Zeta"),
                                                row(6, neighborhood="zeta"), row(7, neighborhood=None), row(8)]))
    found = {r.feature: (r.status, r.row_count) for r in feature_alignment(bundle, batch).collect()}
    assert found["neighborhood_Zeta"] == ("matched", 2) and found["neighborhood_zeta"] == ("extra", 1)
    assert found["neighborhood_Old"] == ("missing", 0) and "neighborhood_NAmes" not in found
    assert found["lot_area"] == ("matched", None)
    expected = {f for f, (status, _) in found.items() if status != "extra"}
    assert expected == set(FE.model_feature_names(vocab))
    assert bundle.prepare(batch, ["order_no"]).where(F.size("x") != size).count() == 0
