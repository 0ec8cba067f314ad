"""Jobs over stored model outputs (`price_predictions`) and the probe batches.

Identical repeated prediction rows count once: every job starts from the distinct rows.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.functions.exprs import equal_width_bin, round_to_long, split_label
from tabreg.operators import calibration as CAL
from tabreg.operators import compare as K
from tabreg.operators import linear as L
from tabreg.operators import profile as PR
from tabreg.operators import reports as R
from tabreg.operators.blending import blend_weights
from tabreg.session import work_dir
from tabreg.sources.store import VersionedTable
from tabreg.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Reference SQL (DuckDB dialect) for the exact reports, over a view named price_predictions.
REPORT_ROWS_SQL = """
WITH p AS (SELECT DISTINCT * FROM price_predictions)
SELECT model_name, order_no,
       CAST(round_even(predicted, 0) AS BIGINT) AS predicted_price,
       CASE WHEN lower IS NOT NULL AND upper IS NOT NULL
            THEN CAST(round_even(least(lower, upper), 0) AS BIGINT) END AS price_lower,
       CASE WHEN lower IS NOT NULL AND upper IS NOT NULL
            THEN CAST(round_even(greatest(lower, upper), 0) AS BIGINT) END AS price_upper,
       CASE WHEN lower IS NOT NULL AND upper IS NOT NULL
            THEN CAST(round_even(greatest(lower, upper) - least(lower, upper), 0) AS BIGINT)
       END AS interval_width,
       actual_price,
       CAST(round_even(predicted, 0) AS BIGINT) - actual_price AS error,
       CASE WHEN actual_price <> 0 THEN round_even(
            abs(CAST(round_even(predicted, 0) AS BIGINT) - actual_price) / actual_price * 100, 2)
       END AS error_pct
FROM p
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM price_predictions WHERE actual_price IS NOT NULL)
SELECT model_name, count(*) AS n,
       sqrt(avg((predicted - actual_price) * (predicted - actual_price))) AS rmse,
       avg(abs(predicted - actual_price)) AS mae,
       avg(CASE WHEN actual_price <> 0 THEN abs(predicted - actual_price) / actual_price * 100 END)
           AS mape,
       CASE WHEN var_pop(actual_price) > 0 THEN 1 - avg((predicted - actual_price)
           * (predicted - actual_price)) / var_pop(actual_price) END AS r2
FROM p GROUP BY model_name
"""

ERROR_SUMMARY_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT model_name, count(*) AS n, avg(abs(error)) AS mae, avg(error_pct) AS mape
FROM r WHERE actual_price IS NOT NULL GROUP BY model_name
"""

MODEL_AGREEMENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM price_predictions),
a AS (SELECT order_no, CAST(round_even(predicted, 0) AS BIGINT) AS pf FROM p
      WHERE model_name = 'gbt_log'),
b AS (SELECT order_no, CAST(round_even(predicted, 0) AS BIGINT) AS ps FROM p
      WHERE model_name = 'qforest_log'),
j AS (SELECT * FROM a JOIN b USING (order_no))
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(pf) > 0 AND stddev_samp(ps) > 0
            THEN corr(pf, ps) END AS r,
       avg(abs(pf - ps)) AS mean_abs_gap
FROM j
"""

INTERVAL_COVERAGE_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT model_name, count(*) AS n,
       sum(CASE WHEN actual_price BETWEEN price_lower AND price_upper THEN 1 ELSE 0 END) AS inside,
       sum(CASE WHEN actual_price BETWEEN price_lower AND price_upper THEN 1 ELSE 0 END)
           * 100.0 / count(*) AS coverage_pct
FROM r WHERE actual_price IS NOT NULL AND price_lower IS NOT NULL AND price_upper IS NOT NULL
GROUP BY model_name
"""


def predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "price_predictions").distinct()


def prediction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prediction table of every model, written per model, overwriting."""
    rep = R.prediction_report(predictions(spark, sf_dir))
    path = work_dir(spark, sf_dir, "prediction_report")
    rep.write.mode("overwrite").partitionBy("model_name").parquet(path)
    # With the schema, names such as 007 stay text and a table without rows can be read.
    return spark.read.schema(rep.schema).parquet(path).select(*rep.columns)


def interval_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.interval_coverage(R.prediction_report(predictions(spark, sf_dir)), ["model_name"])


def error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.error_summary(R.prediction_report(predictions(spark, sf_dir)), ["model_name"])


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.regression_metrics(predictions(spark, sf_dir), ["model_name"])


def holdout_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.holdout_leaderboard(predictions(spark, sf_dir), P.SEED, P.TEST_PERCENT)


def join_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.join_predictions(predictions(spark, sf_dir), P.FIRST_MODEL, P.SECOND_MODEL)


def compare_model_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Head-to-head accuracy of two models; skipped with a notice if either is absent."""
    out = K.head_to_head(predictions(spark, sf_dir), P.FIRST_MODEL, P.SECOND_MODEL)
    if out is None:
        log.warning("comparison skipped: %s or %s has no predictions",
                    P.FIRST_MODEL, P.SECOND_MODEL)
        return spark.createDataFrame(
            [], "metric string, value_first double, value_second double, winner string")
    return out


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.model_agreement(join_predictions(spark, sf_dir))


def disagreement_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    j = join_predictions(spark, sf_dir).select(
        (F.col("price_first") - F.col("price_second")).alias("gap")).cache()
    return PR.histogram(j, F.col("gap"), 60)


def uncertainty_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.uncertainty_agreement(join_predictions(spark, sf_dir))


def probe_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.probe_segments(read_table(spark, sf_dir, "probe_houses"))


def outlier_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    seg = K.probe_segments(read_table(spark, sf_dir, "probe_houses"))
    return K.outlier_gaps(join_predictions(spark, sf_dir), seg)


def pair_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.pair_effects(predictions(spark, sf_dir), read_table(spark, sf_dir, "probe_houses"))


def probe_model_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two models side by side on every probe house that both scored, with its segment.

    The table `probe_agreement` beside it tells how closely estimates and widths agree.
    """
    path = work_dir(spark, sf_dir, "probe_model_study")
    write_table(K.probe_study(join_predictions(spark, sf_dir), probe_segments(spark, sf_dir)), path)
    study = spark.read.parquet(path)
    widths = K.uncertainty_agreement(study).select(F.col("r").alias("width_r"))
    write_table(K.model_agreement(study).crossJoin(widths), work_dir(spark, sf_dir, "probe_agreement"))
    return study


def calibrate_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct each model's 90% bounds and check them; writes the bounds of every prediction."""
    pred = predictions(spark, sf_dir)
    shifts = CAL.interval_shifts(pred, P.SEED, P.TEST_PERCENT)
    path = work_dir(spark, sf_dir, "calibrated_intervals")
    write_table(CAL.shifted_bounds(pred, shifts), path)
    return CAL.calibration_check(spark.read.parquet(path), shifts, P.SEED, P.TEST_PERCENT)


def predicted_actual_grid(spark: SparkSession, sf_dir: str, bins: int = 30) -> DataFrame:
    """Counts of (rounded estimate bin, actual bin) per model on one shared range."""
    rows = predictions(spark, sf_dir).where(F.col("actual_price").isNotNull()).select(
        "model_name", round_to_long(F.col("predicted")).cast("double").alias("p"),
        F.col("actual_price").cast("double").alias("a"))
    r = rows.agg(F.least(F.min("p"), F.min("a")).alias("lo"),
                 F.greatest(F.max("p"), F.max("a")).alias("hi")).first()
    if r["lo"] is None:
        return spark.createDataFrame([], "model_name string, predicted_bin int, "
                                     "actual_bin int, count bigint")
    lo, hi = F.lit(float(r["lo"])), F.lit(float(r["hi"]))
    return rows.select("model_name", equal_width_bin(F.col("p"), lo, hi, bins).alias("predicted_bin"),
                       equal_width_bin(F.col("a"), lo, hi, bins).alias("actual_bin")) \
        .groupBy("model_name", "predicted_bin", "actual_bin") \
        .agg(F.count(F.lit(1)).cast("long").alias("count"))


def widest_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.widest_intervals(R.prediction_report(predictions(spark, sf_dir)), 20)


def pick_exemplars(spark: SparkSession, sf_dir: str) -> DataFrame:
    pred = predictions(spark, sf_dir).where(F.col("model_name") == P.FIRST_MODEL)
    return R.pick_exemplars(pred)


def segment_error_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy and coverage per model and neighborhood (null is its own group)."""
    rep = R.prediction_report(predictions(spark, sf_dir))
    hoods = read_table(spark, sf_dir, "home_sales").select("order_no", "neighborhood") \
        .dropDuplicates(["order_no"])
    j = rep.join(hoods, "order_no", "inner").where(F.col("actual_price").isNotNull())
    has_bounds = F.col("price_lower").isNotNull() & F.col("price_upper").isNotNull()
    return j.groupBy("model_name", "neighborhood").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(F.col("error"))).alias("mae"),
        F.avg("error_pct").alias("mape"),
        (F.avg(F.when(has_bounds, R.inside(rep).cast("double"))) * 100.0).alias("coverage_pct"))


def merge_prediction_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stored runs into one prediction table keyed by (model_name, order_no)."""
    runs = read_table(spark, sf_dir, "price_predictions")
    table = VersionedTable(spark, work_dir(spark, sf_dir, "prediction_table"))
    merged = table.upsert(runs, ["model_name", "order_no"],
                          ["scored_at", "predicted"], R.latest_per_key)
    return merged.select("model_name", "order_no", "predicted", "lower", "upper",
                         "actual_price", "scored_at")


def blended(pred: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of all models with the least squared error: its report, and every sale's blended estimate.

    Sales that every model scored take part. Those of the training side with a known price set the
    weights, and those of the test side check them. Without the former both tables are empty.
    """
    spark = pred.sparkSession
    models = [r.model_name for r in pred.select("model_name").distinct().orderBy("model_name").collect()]
    estimates = [F.max(F.when(F.col("model_name") == m, F.col("predicted"))) for m in models]
    rows = (pred.groupBy(P.ID_COL).agg(F.array(*estimates).cast("array<double>").alias("p"), F.max("actual_price").alias("actual_price"))
            .where(F.forall("p", lambda v: v.isNotNull())).withColumn("split", split_label(F.col(P.ID_COL), P.SEED, P.TEST_PERCENT)))
    known = rows.where("actual_price is not null")
    errors = F.transform("p", lambda v: v - F.col("actual_price"))
    moments = L.moments_by_key(known.where("split = 'train'"), F.lit(0), errors, F.lit(0.0), len(models)).get(0)
    report = "model_name string, weight double, fit_rmse double"
    weights, fits = np.zeros(len(models)), []
    if moments is not None:
        products = moments.cov_xx() + np.outer(moments.mean_x(), moments.mean_x())
        weights = blend_weights(products)
        size = np.sqrt(np.maximum([*np.diag(products), weights @ products @ weights], 0)).tolist()
        fits = list(zip([*models, "(blend)"], [*weights.tolist(), None], size))
    mix = F.aggregate(F.zip_with("p", F.array(*map(F.lit, weights.tolist())).cast("array<double>"), lambda v, w: v * w), F.lit(0.0), lambda a, b: a + b)
    scored = rows.withColumn("blend", mix).where(F.lit(bool(fits)))
    named = F.explode(F.arrays_zip(F.array(*map(F.lit, [*models, "(blend)"])).alias("model_name"),
                                   F.concat("p", F.array("blend")).alias("predicted")))
    checks = scored.where("split = 'test' and actual_price is not null").select("actual_price", named.alias("e")).groupBy(
        F.col("e.model_name").alias("model_name")).agg(
        *R.regression_metric_columns(F.col("e.predicted"), F.col("actual_price").cast("double")))
    found = spark.createDataFrame(fits, report).join(checks, "model_name", "left").select(
        "model_name", "weight", "fit_rmse", F.coalesce("n", F.lit(0).cast("long")).alias("n_check"), "rmse", "mae", "mape", "r2")
    return found, scored.select(P.ID_COL, F.col("blend").alias("predicted"), "actual_price")


def blend_model_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights and errors of the models' best mix; its estimates go to `blended_predictions`."""
    report, estimates = blended(predictions(spark, sf_dir))
    write_table(estimates, work_dir(spark, sf_dir, "blended_predictions"))
    return report
