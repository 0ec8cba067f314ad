import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import linear as L
from tabreg.operators.profile import target_skew
from tabreg.operators.reports import latest_per_key
from tabreg.operators.scoring import PriceBundle, score_differences, score_raw
from tabreg.plans import training
from tabreg.plans.common import raw_sales
from tabreg.sources.store import VersionedTable


def test_partial_sums_of_many_partitions(spark):
    rows = (spark.range(0, 70, 1, 70)
            .select((F.col("id") % 2).cast("int").alias("key"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("stats")))
    sums = L.sum_arrays_by_key(rows, 2, 70, fan_in=4)
    assert sums[0].tolist() == [35, sum(range(0, 70, 2))] and sums[1].tolist() == [35, sum(range(1, 70, 2))]


def test_interrupted_upsert_keeps_the_old_version(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = lambda v: spark.createDataFrame([(1, v)], "k long, v long")
    table.upsert(rows(1), ["k"], ["v"], latest_per_key)
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *a, **b: (_ for _ in ()).throw(OSError("lost")))
        update = spark.range(1).select(F.lit(1).cast("long").alias("k"), F.lit(2).cast("long").alias("v"))
        with pytest.raises(OSError):
            table.upsert(update, ["k"], ["v"], latest_per_key)
    assert table.read().first()["v"] == 1
    table.upsert(rows(2), ["k"], ["v"], latest_per_key)
    assert [tuple(r) for r in table.read().collect()] == [(1, 2)]


def test_skew_of_known_values(spark):
    row = target_skew(spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 10)], "p long"), "p").first()
    x = np.array([1, 2, 3, 4, 10.0])
    g = ((x - x.mean()) ** 3).mean() / x.std() ** 3
    assert row["skew_raw"] == pytest.approx(g * np.sqrt(20) / 3)


def test_forest_is_fitted_as_reported_and_reloads(spark, small):
    row = training.train_forest_model(spark, small, num_trees=7, max_depth=4).first()
    bundle = PriceBundle.load(spark, training.bundle_path(spark, small, "forest_bundle"))
    assert row.num_trees == len(bundle.tree.trees) == 7
    assert max(t.depth for t in bundle.tree.trees) <= row.max_depth == 4
    assert row.rmse >= row.mae >= 0 and bundle.metrics["rmse"] == row.rmse
    assert score_raw(bundle, raw_sales(spark, small).limit(20), ["order_no"]).where("predicted > 0").count() == 20


def test_boosted_model_is_saved_with_its_bounds(spark, small):
    from tabreg.operators.boosting import BoostSettings
    row = training.train_boosted_model(spark, small, BoostSettings(rounds=12, learning_rate=0.3)).first()
    bundle = PriceBundle.load(spark, training.bundle_path(spark, small, "boosted_bundle"))
    assert bundle.interval_kind == "quantile_models" and {len(m.leaves) for m in bundle.boosted.values()} == {12}
    assert row.rounds == 12 and row.rmse >= row.mae >= 0 and bundle.metrics["rmse"] == row.rmse and row.r2 > 0.3
    sales = raw_sales(spark, small).dropDuplicates(["order_no"])
    scored = score_raw(bundle, sales, ["order_no", "sale_price"]).toPandas()
    assert len(scored) == sales.count() and (scored.lower < scored.upper).mean() > 0.95
    assert "MapInArrow" in score_raw(bundle, sales, ["order_no"])._jdf.queryExecution().simpleString()


def test_every_test_sale_gets_an_interval(spark, small):
    from tabreg import presets as P
    from tabreg.plans.common import with_split
    expected = with_split(raw_sales(spark, small)).where("split = 'test'").select(P.ID_COL).distinct()
    found = training.quantile_forest_intervals(spark, small)
    assert {r[0] for r in expected.collect()} == {r[0] for r in found.collect()}
    assert found.where("q05 > q50 or q50 > q95").count() == 0


def test_interval_bundle_scores_the_same_after_reloading(spark, small, tmp_path):
    from tabreg.operators.quantiles import fit_quantile_forest
    from tabreg.operators.training import vector_frame
    from tabreg.plans.common import filled_frame, prepare_sales
    prep = prepare_sales(spark, small)
    frame, means = filled_frame(prep.featured)
    forest = fit_quantile_forest(vector_frame(frame).where("y is not null"), numTrees=5, maxDepth=4)
    bundle = PriceBundle(model_name="quantile_forest", kind="quantile_forest", target_transform="log1p",
                         cleaning=prep.cleaning, vocab=prep.vocab, feature_means=means, qforest=forest)
    bundle.save(str(tmp_path / "bundle"))
    sales = raw_sales(spark, small).dropDuplicates(["order_no"])
    again = PriceBundle.load(spark, str(tmp_path / "bundle"))
    row = score_differences(bundle, again, sales).first()
    assert row.rows == sales.count() and row.mismatches == 0
    assert score_raw(again, sales, ["order_no"]).where("lower <= predicted and predicted <= upper").count() == row.rows
