"""Jobs that tune, compare and save the price models, and fit the interval models.

The linear family (least squares, ridge, lasso, raw-target least squares) is tuned exactly
from per-fold sufficient statistics. Forests are fitted at given settings, on all rows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.ml.regression import RandomForestRegressor
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.operators import linear as L
from tabreg.operators import quantiles as Q
from tabreg.operators.boosting import BoostedTrees, BoostSettings, fit_boosted
from tabreg.operators import reports as R
from tabreg.operators import training as T
from tabreg.operators.scoring import PriceBundle
from tabreg.plans.common import (Prepared, complete_rows, fill_features, filled_frame, prepare_sales,
                                 stored_frame)
from tabreg.session import work_dir
from tabreg.sources.bundle import bundle_exists
from tabreg.sources.tables import write_table


log = logging.getLogger(__name__)
BOOST_ROWS_A_TASK = 20_000
FOREST_SETTINGS = {"num_trees": 200, "max_depth": 10, "min_leaf": 4, "feature_share": 0.5}


def bundle_path(spark: SparkSession, sf_dir: str, name: str = "price_bundle") -> str:
    return work_dir(spark, sf_dir, name)


def _test_metrics(frame: DataFrame, pred_dollars: F.Column) -> dict:
    row = frame.where(F.col("split") == "test").select(
        pred_dollars.alias("pred"), F.col("price").cast("double").alias("price")) \
        .agg(*R.regression_metric_columns(F.col("pred"), F.col("price"))).first()
    return row.asDict()


def _linear_bundle_fit(ms, p, kind, alphas=None):
    if kind == "linear":
        b0, beta = L.ols(T.train_moments(ms, p))
        return T.LinearFit(b0, beta.tolist()), {}
    if kind == "ridge":
        rows = T.ridge_search(ms, p, P.N_FOLDS, alphas)
        a = rows[T.best_index([s for _, s in rows])][0]
        b0, beta = L.ridge(T.train_moments(ms, p), a)
        return T.LinearFit(b0, beta.tolist()), {"alpha": a}
    rows = T.lasso_search(ms, p, P.N_FOLDS, alphas, P.LASSO_MAX_ITER)
    a = rows[T.best_index([s for _, s, _ in rows])][0]
    b0, beta, _, _ = L.lasso(T.train_moments(ms, p), a, max_iter=P.LASSO_MAX_ITER)
    return T.LinearFit(b0, beta.tolist()), {"alpha": a}


def fit_price_models(prep: Prepared) -> tuple[list[dict], PriceBundle]:
    """Tune and compare the linear models; return leaderboard rows and the winner's bundle.

    Fits use the complete training rows; every test row with a price counts in the metrics.
    """
    stored = stored_frame(prep.featured)
    complete = complete_rows(stored)
    frame, means = fill_features(stored)
    p = len(prep.feature_names())
    fits: dict[str, dict] = {}
    logs, raws = T.fold_moments(complete, p, "y"), T.fold_moments(complete, p, "price")
    for model, ms, kind, alphas, transform in (
            ("linear", logs, "linear", None, "log1p"),
            ("ridge", logs, "ridge", P.RIDGE_ALPHAS, "log1p"),
            ("lasso", logs, "lasso", P.LASSO_ALPHAS, "log1p"),
            ("linear_raw_target", raws, "linear", None, "none")):
        fit, params = _linear_bundle_fit(ms, p, kind, alphas)
        estimate = fit.predict(F.col("x"))
        metrics = _test_metrics(frame, F.expm1(estimate) if transform == "log1p" else estimate)
        fits[model] = {"fit": fit, "params": params, "metrics": metrics, "transform": transform}

    log_models = [m for m, f in fits.items() if f["transform"] == "log1p"]
    winner = log_models[T.best_index([fits[m]["metrics"]["rmse"] for m in log_models])]
    rows = [{"model": m, "target_transform": f["transform"], **f["metrics"], "is_best": m == winner}
            for m, f in fits.items()]
    w = fits[winner]
    return rows, PriceBundle(model_name=winner, kind="linear", target_transform="log1p",
                             cleaning=prep.cleaning, vocab=prep.vocab, feature_means=means,
                             linear=w["fit"], metrics=w["metrics"], params=w["params"])


LEADERBOARD_DDL = ("model string, target_transform string, rmse double, mae double, "
                   "mape double, r2 double, is_best boolean")


def train_linear_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and compare four linear price models, write the leaderboard and save the winner."""
    prep = prepare_sales(spark, sf_dir)
    rows, bundle = fit_price_models(prep)
    bundle.save(bundle_path(spark, sf_dir))
    board = spark.createDataFrame(
        [(r["model"], r["target_transform"], r["rmse"], r["mae"], r["mape"], r["r2"],
          r["is_best"]) for r in rows], LEADERBOARD_DDL)
    path = work_dir(spark, sf_dir, "leaderboard")
    write_table(board, path)
    return spark.read.parquet(path)


def ensure_bundle(spark: SparkSession, sf_dir: str) -> PriceBundle:
    """The saved price bundle for this sale history, training it first when absent."""
    path = bundle_path(spark, sf_dir)
    if not bundle_exists(spark, path):
        log.warning("no saved price model for %s: training one first", sf_dir)
        train_linear_models(spark, sf_dir)
    return PriceBundle.load(spark, path)


def ensure_quantile_bundle(spark: SparkSession, sf_dir: str) -> PriceBundle:
    """The saved quantile forest for this sale history, training it first when absent."""
    path = bundle_path(spark, sf_dir, "quantile_forest_bundle")
    if not bundle_exists(spark, path):
        log.warning("no saved quantile forest for %s: training one first", sf_dir)
        train_quantile_forest_track(spark, sf_dir)
    return PriceBundle.load(spark, path)


def train_forest_model(spark: SparkSession, sf_dir: str, num_trees: int = 200, max_depth: int = 10,
                       min_leaf: int = 4, feature_share: float = 0.5, seed: int = P.SEED) -> DataFrame:
    """Fit one random forest at the given settings, test it and save its bundle.

    Every priced training sale is used, copies included; one row tells the settings as fitted
    and the errors over every priced test sale in dollars.
    """
    prep = prepare_sales(spark, sf_dir)
    frame, means = filled_frame(prep.featured)
    vec = T.vector_frame(frame.where(F.col("y").isNotNull())).cache()
    train, test = (vec.where(F.col("split") == side) for side in ("train", "test"))
    model = RandomForestRegressor(
        featuresCol="features", labelCol="y", numTrees=num_trees, maxDepth=max_depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy=str(feature_share), seed=seed).fit(train)
    metrics = model.transform(test).agg(*R.regression_metric_columns(
        F.expm1("prediction"), F.col("price").cast("double"))).first().asDict()
    settings = {"num_trees": model.getNumTrees, "max_depth": model.getMaxDepth(),
                "min_leaf": model.getMinInstancesPerNode(),
                "feature_share": float(model.getFeatureSubsetStrategy())}
    PriceBundle(model_name="random_forest", kind="random_forest", target_transform="log1p",
                cleaning=prep.cleaning, vocab=prep.vocab, feature_means=means, tree=model,
                metrics=metrics, params=settings, random_state=seed
                ).save(bundle_path(spark, sf_dir, "forest_bundle"))
    row = (*settings.values(), train.count(), test.count(),
           *(metrics[m] for m in ("rmse", "mae", "mape", "r2")))
    vec.unpersist()
    return spark.createDataFrame([row], "num_trees int, max_depth int, min_leaf int, feature_share double, "
                                        "train_rows bigint, test_rows bigint, rmse double, mae double, "
                                        "mape double, r2 double")


def ensure_forest(spark: SparkSession, sf_dir: str) -> str:
    """Train the forest of this sale history if none is saved yet; return its bundle's path."""
    path = bundle_path(spark, sf_dir, "forest_bundle")
    if not bundle_exists(spark, path):
        train_forest_model(spark, sf_dir)
    return path


def fit_boosted_bounds(train: DataFrame, settings: BoostSettings) -> dict[str, BoostedTrees]:
    """Boosted trees for the mean of `y` and its 5% and 95% quantiles.

    The rounds of one model follow one another, so the three models' jobs share the cluster. Small
    tables get few partitions, since each round runs several jobs over them.
    """
    rows = train.select("x", "y", F.xxhash64(P.ID_COL, F.lit(settings.seed)).alias("draw"))
    rows = rows.coalesce(1 + rows.count() // BOOST_ROWS_A_TASK).cache()
    losses = {"mean": None, "lower": 0.05, "upper": 0.95}
    with ThreadPoolExecutor(len(losses)) as pool:
        fits = {name: pool.submit(inheritable_thread_target(train.sparkSession)(fit_boosted), rows, settings, quantile)
                for name, quantile in losses.items()}
        models = {name: fit.result() for name, fit in fits.items()}
    rows.unpersist()
    return models


def train_boosted_model(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Fit boosted trees for the log price and its 5% and 95% quantiles, test them and save the bundle.

    Every priced training sale is used, copies included. One row tells the settings, the errors
    over every priced test sale in dollars and the share of prices within the bounds.
    """
    prep = prepare_sales(spark, sf_dir)
    frame, means = filled_frame(prep.featured)
    priced = frame.where(F.col("y").isNotNull()).select(P.ID_COL, "split", "x", "y", "price")
    path = work_dir(spark, sf_dir, "boosting_rows")
    write_table(priced, path)
    stored = spark.read.parquet(path)
    train, test = (stored.where(F.col("split") == side) for side in ("train", "test"))
    models = fit_boosted_bounds(train, settings)
    bundle = PriceBundle(model_name="gradient_boosting", kind="gradient_boosting", target_transform="log1p",
                         cleaning=prep.cleaning, vocab=prep.vocab, feature_means=means, boosted=models,
                         params=asdict(settings), random_state=settings.seed)
    scored, price = bundle.predict(test, P.ID_COL), F.col("price").cast("double")
    inside = price.between(F.least("lower", "upper"), F.greatest("lower", "upper"))
    metrics = scored.agg(*R.regression_metric_columns(F.col("predicted"), price),
                         (F.avg(inside.cast("double")) * 100).alias("coverage_pct")).first().asDict()
    bundle.metrics = metrics
    bundle.save(bundle_path(spark, sf_dir, "boosted_bundle"))
    row = (settings.rounds, settings.learning_rate, settings.max_depth, settings.row_share, settings.column_share,
           settings.l1, settings.l2, train.count(), test.count(),
           *(metrics[m] for m in ("rmse", "mae", "mape", "r2", "coverage_pct")))
    return spark.createDataFrame([row], "rounds int, learning_rate double, max_depth int, row_share double, "
                                        "column_share double, l1 double, l2 double, train_rows bigint, test_rows bigint, "
                                        "rmse double, mae double, mape double, r2 double, coverage_pct double")


def _quantile_forest(vec: DataFrame, label: str) -> Q.QuantileForest:
    """Quantile regression forest with the usual defaults: deep trees that try every feature at each split."""
    priced = (F.col("split") == "train") & F.col("y").isNotNull()
    return Q.fit_quantile_forest(vec.where(priced), seed=P.SEED, label=label,
                                 **P.QUANTILE_FOREST_PARAMS)


def quantile_forest_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Untuned quantile forest on log price: 5%, 50%, 95% for every distinct test sale."""
    prep = prepare_sales(spark, sf_dir)
    vec = T.vector_frame(filled_frame(prep.featured)[0]).cache()
    qf = _quantile_forest(vec, "y")
    test = vec.where(F.col("split") == "test").dropDuplicates([P.ID_COL])
    q = qf.predict(test, P.ID_COL, [0.05, 0.5, 0.95])
    price = test.select(P.ID_COL, F.col("price").cast("long").alias("actual_price"))
    return q.join(price, P.ID_COL).select(
        P.ID_COL, F.expm1("q0").alias("q05"), F.expm1("q1").alias("q50"),
        F.expm1("q2").alias("q95"), "actual_price")


def train_quantile_forest_track(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantile forests on log and raw price; the better one is saved with native quantiles."""
    prep = prepare_sales(spark, sf_dir)
    frame, means = filled_frame(prep.featured)
    vec = T.vector_frame(frame).cache()
    test = vec.where(F.col("split") == "test")
    rows, models = [], {}
    for transform, label in (("log1p", "y"), ("none", "price")):
        qf = _quantile_forest(vec.withColumn("price", F.col("price").cast("double")), label)
        q = qf.predict(test.dropDuplicates([P.ID_COL]), P.ID_COL, [0.5])
        est = F.expm1("q0") if transform == "log1p" else F.col("q0")
        scored = test.join(q, P.ID_COL).select(est.alias("pred"),
                                               F.col("price").cast("double").alias("price"))
        m = scored.agg(*R.regression_metric_columns(F.col("pred"), F.col("price"))).first()
        rows.append((transform, m["rmse"], m["mae"], m["mape"], m["r2"]))
        models[transform] = qf
    best = 0 if rows[0][1] <= rows[1][1] else 1
    transform = rows[best][0]
    bundle = PriceBundle(model_name="quantile_forest", kind="quantile_forest",
                         target_transform=transform, cleaning=prep.cleaning, vocab=prep.vocab,
                         feature_means=means, qforest=models[transform],
                         metrics=dict(zip(["rmse", "mae", "mape", "r2"], rows[best][1:])))
    bundle.save(bundle_path(spark, sf_dir, "quantile_forest_bundle"))
    return spark.createDataFrame([r + (i == best,) for i, r in enumerate(rows)],
                                 "target_transform string, rmse double, mae double, "
                                 "mape double, r2 double, is_best boolean")
