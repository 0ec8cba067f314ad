"""Prediction tables: rounding and interval repair, coverage, errors, metrics, rankings.

A prediction table has one row per (model_name, order_no) with the unrounded estimate
`predicted`, optional 90% bounds `lower` / `upper` and the known price `actual_price`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import col, hash_bucket, pearson, round_even, round_to_long
from tabreg.operators.order_statistics import exact_quantiles


def prediction_report(pred: DataFrame, keys: tuple[str, ...] = ("model_name", "order_no")
                      ) -> DataFrame:
    """Rounded estimate, repaired and rounded bounds, width and errors, per prediction row.

    Crossed bounds are swapped; the width is rounded from the unrounded bounds; the
    estimate is never clamped into the interval. A bound missing alone voids all three.
    """
    both = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    lo = F.least("lower", "upper")
    hi = F.greatest("lower", "upper")
    est = round_to_long(F.col("predicted"))
    err = est - F.col("actual_price")
    return pred.select(
        *[col(k) for k in keys],
        est.alias("predicted_price"),
        F.when(both, round_to_long(lo)).alias("price_lower"),
        F.when(both, round_to_long(hi)).alias("price_upper"),
        F.when(both, round_to_long(hi - lo)).alias("interval_width"),
        F.col("actual_price").cast("long").alias("actual_price"),
        err.cast("long").alias("error"),
        F.when(F.col("actual_price") != 0,
               round_even(F.abs(err) / F.col("actual_price") * 100.0, 2)).alias("error_pct"),
    )


def inside(report: DataFrame) -> F.Column:
    return (F.col("actual_price") >= F.col("price_lower")) & \
        (F.col("actual_price") <= F.col("price_upper"))


def interval_coverage(report: DataFrame, by: list[str]) -> DataFrame:
    """Share of actual prices inside the rounded bounds, both ends inclusive."""
    rows = report.where(F.col("actual_price").isNotNull() & F.col("price_lower").isNotNull()
                        & F.col("price_upper").isNotNull())
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(inside(report)).alias("inside")
    ).select(*by, F.col("n").cast("long"), F.col("inside").cast("long"),
             (F.col("inside") / F.col("n") * 100.0).alias("coverage_pct"))


def error_summary(report: DataFrame, by: list[str]) -> DataFrame:
    """MAE of the rounded errors and MAPE as the mean of the rounded error percentages."""
    rows = report.where(F.col("actual_price").isNotNull())
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(F.col("error"))).alias("mae"),
        F.avg("error_pct").alias("mape"))


def regression_metric_columns(pred: F.Column, actual: F.Column) -> list[F.Column]:
    """n, rmse, mae, mape (over nonzero actuals) and r2 = 1 - MSE / var_pop(actual)."""
    e = pred - actual
    var = F.var_pop(actual)
    return [
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(actual != 0, F.abs(e) / actual * 100.0)).alias("mape"),
        F.when(var > 0, 1.0 - F.avg(e * e) / F.when(var > 0, var)).alias("r2"),
    ]


def regression_metrics(pred: DataFrame, by: list[str], predicted: str = "predicted",
                       actual: str = "actual_price") -> DataFrame:
    rows = pred.where(col(actual).isNotNull())
    return rows.groupBy(*by).agg(*regression_metric_columns(
        col(predicted).cast("double"), col(actual).cast("double")))


def holdout_leaderboard(pred: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Metrics on held-out ids per model; the best '_log' model by rmse, then name."""
    test = pred.where((hash_bucket(F.col("order_no"), str(seed), 100) < test_percent))
    m = regression_metrics(test, ["model_name"])
    w = Window.partitionBy(F.col("model_name").endswith("_log")).orderBy("rmse", "model_name")
    return m.withColumn("is_best", F.col("model_name").endswith("_log")
                        & (F.row_number().over(w) == 1)) \
        .select("model_name", "n", "rmse", "mae", "mape", "r2", "is_best")


def top_k_per_group(df: DataFrame, group: list[str], order: list[F.Column], k: int,
                    salt_buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by `order`, with their rank 1..k.

    Skew-safe: a first window ranks within (group, salt) so a hot group spreads over
    `salt_buckets` tasks, each keeping at most k rows; the final window ranks only those
    survivors, at most k x salt_buckets rows per group.
    """
    salted = df.withColumn("__salt", F.abs(F.xxhash64(*df.columns)) % salt_buckets)
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    pre = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k).drop("__salt", "__r"))


def widest_intervals(report: DataFrame, k: int = 20) -> DataFrame:
    rows = report.where(F.col("interval_width").isNotNull())
    top = top_k_per_group(rows, ["model_name"],
                          [F.desc("interval_width"), F.asc("order_no")], k)
    return top.select("model_name", "rank", "order_no", "interval_width", "predicted_price")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by `order` (then by every other column).

    An aggregate (`max_by` over a total order), so it is idempotent and independent of
    row order and batching, and partial aggregation combines a hot key before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    rank = F.struct(*[col(c) for c in order + rest])
    rec = F.struct(*[col(c) for c in df.columns if c not in keys])
    out = df.groupBy(*keys).agg(F.max_by(rec, rank).alias("__r"))
    return out.select(*keys, "__r.*").select(*df.columns)


def pick_exemplars(pred: DataFrame) -> DataFrame:
    """Nearest the median estimate, highest actual, most negative error; ties: smaller id."""
    m = exact_quantiles(pred, ["predicted"], [0.5])["predicted"][0]
    dist = F.abs(F.col("predicted") - F.lit(m))
    under = F.col("predicted") - F.col("actual_price")
    row = pred.agg(
        F.min_by(F.struct(F.col("order_no"), dist.alias("s")),
                 F.struct(dist, F.col("order_no"))).alias("typical"),
        F.min_by(F.struct(F.col("order_no"), F.col("actual_price").cast("double").alias("s")),
                 F.when(F.col("actual_price").isNotNull(),
                        F.struct(-F.col("actual_price"), F.col("order_no")))
                 ).alias("highest_actual"),
        F.min_by(F.struct(F.col("order_no"), under.alias("s")),
                 F.when(F.col("actual_price").isNotNull(), F.struct(under, F.col("order_no")))
                 ).alias("worst_underestimate"))
    roles = ["typical", "highest_actual", "worst_underestimate"]
    e = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}.order_no").alias("order_no"),
                                     F.col(f"{r}.s").cast("double").alias("score")) for r in roles]))
    return row.select(e.alias("e")).select("e.*").where(F.col("order_no").isNotNull())


def guarded_pearson(x: str, y: str) -> F.Column:
    return pearson(F.col(x), F.col(y))
