import datetime as dt

from pyspark.sql import functions as F

from tabreg.functions.exprs import hash_bucket, round_even
from tabreg.operators import reports as R
from tabreg.sources.tables import PREDICTION_SCHEMA

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (1.015,)], "v double")
    out = [r[0] for r in df.select(round_even(F.col("v"))).collect()]
    assert out == [2.0, 4.0, -2.0, 1.0]
    assert df.select(round_even(F.col("v"), 2)).collect()[3][0] == 1.01  # NumPy gives 1.01


def test_hash_matches_python_md5(spark):
    import hashlib
    ids = [1, 42, 1000000000123]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(hash_bucket(F.col("id"), "42", 100)).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_prediction_report_edge_rows(spark):
    # Made-up model outputs: crossed bounds, a lone bound, a .5 estimate, a zero price.
    rows = [("m", 1, 100.5, 120.0, 80.0, 100, T0), ("m", 2, 99.5, None, 90.0, 100, T0),
            ("m", 3, 10.0, 5.0, 15.0, 0, T0), ("m", 4, 10.0, 5.0, 15.0, None, T0)]
    rep = {r.order_no: r for r in R.prediction_report(
        spark.createDataFrame(rows, PREDICTION_SCHEMA)).collect()}
    assert rep[1].predicted_price == 100 and (rep[1].price_lower, rep[1].price_upper) == (80, 120)
    assert rep[1].interval_width == 40 and rep[1].error == 0 and rep[1].error_pct == 0.0
    assert rep[2].predicted_price == 100 and rep[2].price_lower is None
    assert rep[2].interval_width is None
    assert rep[3].error == 10 and rep[3].error_pct is None
    assert rep[4].error is None and rep[4].error_pct is None


def test_latest_per_key_is_order_free(spark):
    rows = [("m", 1, 1.0, None, None, 5, T0), ("m", 1, 2.0, None, None, 5, T0),
            ("m", 1, 0.5, None, None, 5, T0 + dt.timedelta(days=1)),
            ("m", 2, 3.0, 1.0, 4.0, None, T0)]
    df = spark.createDataFrame(rows, PREDICTION_SCHEMA)
    once = R.latest_per_key(df, ["model_name", "order_no"], ["scored_at", "predicted"])
    twice = R.latest_per_key(df.unionByName(df.orderBy(F.desc("predicted"))),
                             ["model_name", "order_no"], ["scored_at", "predicted"])
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    assert {r.order_no: r.predicted for r in a} == {1: 0.5, 2: 3.0}


def test_top_k_is_exact_under_salting(spark):
    rows = [("a", i, float(i % 17)) for i in range(500)] + [("b", i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id int, w double")
    top = R.top_k_per_group(df, ["g"], [F.desc("w"), F.asc("id")], 5, salt_buckets=8)
    got = [(r.g, r.id) for r in top.orderBy("g", "rank").collect()]
    want_a = sorted([r for r in rows if r[0] == "a"], key=lambda r: (-r[2], r[1]))[:5]
    assert got == [("a", r[1]) for r in want_a] + [("b", 0), ("b", 1), ("b", 2)]


def test_written_report_keeps_text_names_and_empty_tables(spark, tmp_path):
    from tabreg.plans.predictions import prediction_report
    from tabreg.sources.tables import PREDICTION_SCHEMA
    rows = [(name, 1, 100.5, None, None, 100, None) for name in ("007", "1e3")]
    for folder, found in (("some", rows), ("none", [])):
        spark.createDataFrame(found, PREDICTION_SCHEMA).write.parquet(str(tmp_path / folder / "price_predictions.parquet"))
        report = prediction_report(spark, str(tmp_path / folder))
        assert sorted(r.model_name for r in report.collect()) == [r[0] for r in found]
