import tempfile

from pyspark.sql import functions as F

from sale_rows import frame, row
from tabreg import presets as P
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators.scoring import (PriceBundle, feature_drift, score_differences,
                                      score_raw)
from tabreg.operators.training import LinearFit
from tabreg.plans.scoring import store_scores


def _bundle(spark):
    rows = [row(i, gr_liv_area=900 + 50 * i, neighborhood=("Gilbert" if i % 2 else "NAmes"),
                sale_price=100000 + 5000 * i) for i in range(1, 9)]
    raw = C.null_missing_tokens(frame(spark, rows))
    values = C.fit_cleaning(raw)
    vocab = FE.fit_vocabulary(C.apply_cleaning(raw, values))
    p = len(FE.model_feature_names(vocab))
    coef = [0.0] * p
    coef[P.BASE_FEATURES.index("gr_liv_area")] = 0.0004
    coef[P.BASE_FEATURES.index("overall_qual")] = 0.05
    return PriceBundle(model_name="linear", kind="linear", target_transform="log1p",
                       cleaning=values, vocab=vocab, feature_means=[1.0] * p,
                       linear=LinearFit(11.0, coef)), raw


def test_row_scores_the_same_alone_and_in_a_batch(spark):
    bundle, raw = _bundle(spark)
    batch = {r.order_no: r.predicted for r in score_raw(bundle, raw, ["order_no"]).collect()}
    alone = score_raw(bundle, raw.where(F.col("order_no") == 3), ["order_no"]).collect()[0]
    assert alone.predicted == batch[3]
    assert alone.lower is None and alone.upper is None


def test_bundle_save_and_load_score_identically(spark):
    bundle, raw = _bundle(spark)
    path = tempfile.mkdtemp(prefix="bundle-", dir="/tmp") + "/b"
    bundle.save(path)
    again = PriceBundle.load(spark, path)
    a = sorted(score_raw(bundle, raw, ["order_no"]).collect())
    b = sorted(score_raw(again, raw, ["order_no"]).collect())
    assert a == b


def test_missing_bundle_is_an_error(spark):
    import pytest
    with pytest.raises(FileNotFoundError):
        PriceBundle.load(spark, tempfile.mkdtemp(prefix="none-", dir="/tmp") + "/absent")


def test_carried_price_is_the_raw_value(spark):
    bundle, raw = _bundle(spark)
    one = raw.where(F.col("order_no") == 2).withColumn("sale_price", F.lit(None).cast("long"))
    out = score_raw(bundle, one.withColumn("known", F.col("sale_price")), ["order_no", "known"])
    assert out.collect()[0].known is None


def test_linear_scoring_plan_stays_in_the_jvm(spark):
    bundle, raw = _bundle(spark)
    plan = score_raw(bundle, raw, ["order_no"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan  # narrow, no Python, no shuffle


def test_linear_scores_need_no_feature_array(spark):
    bundle, raw = _bundle(spark)
    bundle.linear.coefficients = [0.001 * (i % 7) / (i + 3) for i in range(len(bundle.feature_means))]
    bundle.linear.coefficients[-1] = 0.25
    odd = C.null_missing_tokens(frame(spark, [row(20, neighborhood=None), row(21, neighborhood="Edwards", overall_qual=None)]))
    rows = raw.unionByName(odd)
    scored = score_raw(bundle, rows, ["order_no"])
    expected = bundle.predict(bundle.prepare(rows, ["order_no"]), "order_no").drop("x")
    assert sorted(map(tuple, scored.select("order_no", "predicted").collect())) \
        == sorted(map(tuple, expected.select("order_no", "predicted").collect()))
    assert "lambda" not in scored._jdf.queryExecution().executedPlan().toString()
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000  # longer methods stay uncompiled


def test_copies_of_a_sale_are_stored_once(spark):
    bundle, raw = _bundle(spark)
    path = tempfile.mkdtemp(prefix="scores-", dir="/tmp") + "/s"
    stored = store_scores(bundle, raw.union(raw), path, copies=True)
    assert sorted(r.order_no for r in stored.collect()) == list(range(1, 9))
    checks = {r.check: r.value for r in spark.read.parquet(f"{path}_checks").collect()}
    assert checks["n"] == 8


def test_drift_names_levels_on_one_side_only(spark):
    bundle, _ = _bundle(spark)
    batch = C.null_missing_tokens(frame(spark, [row(1, neighborhood="NAmes"), row(2, neighborhood="Edwards")]))
    assert feature_drift(bundle, batch) == [("extra", "neighborhood_Edwards")]
    only_baseline = batch.where("order_no = 0").union(
        C.null_missing_tokens(frame(spark, [row(3, neighborhood="Gilbert")])))
    assert feature_drift(bundle, only_baseline) == [("missing", "neighborhood_NAmes")]


def test_score_differences_find_a_changed_coefficient(spark):
    bundle, raw = _bundle(spark)
    other, _ = _bundle(spark)
    assert tuple(score_differences(bundle, other, raw).first()) == (8, 0)
    assert tuple(score_differences(bundle, other, raw.union(raw)).first()) == (8, 0)
    other.linear.coefficients[P.BASE_FEATURES.index("overall_qual")] += 0.01
    assert tuple(score_differences(bundle, other, raw).first()) == (8, 8)
