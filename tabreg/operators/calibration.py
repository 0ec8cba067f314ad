"""Split-conformal correction of prediction intervals.

Each calibrating row tells by how much its interval missed the actual price (negative when the
price lies inside). Moving both bounds outwards by the right order statistic of these misses
makes the intervals hold the wanted share of new prices, whatever the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.exprs import split_label
from tabreg.operators.order_statistics import exact_quantiles


def interval_shifts(pred: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """model_name, n_fit, shift: how far each model's 90% bounds have to move outwards.

    Calibrating rows are the training side of the id hash. The shift is null where a model has
    too few of them for any order statistic to promise 90%.
    """
    low, high = F.least("lower", "upper"), F.greatest("lower", "upper")
    known = pred.where("actual_price is not null and lower is not null and upper is not null").select(
        "model_name", F.when(split_label(F.col("order_no"), seed, test_percent) == "train",
                             F.greatest(low - F.col("actual_price"), F.col("actual_price") - high)).alias("miss"))
    rows = []
    for model, n in known.groupBy("model_name").agg(F.count("miss")).collect():
        k = -(-9 * (n + 1) // 10)
        shift = None
        if k <= n:
            misses = known.where(F.col("model_name").eqNullSafe(model))
            shift = exact_quantiles(misses, ["miss"], [(k - 1) / max(n - 1, 1)])["miss"][0]
        rows.append((model, n, shift))
    return pred.sparkSession.createDataFrame(rows, "model_name string, n_fit bigint, shift double")


def shifted_bounds(pred: DataFrame, shifts: DataFrame) -> DataFrame:
    """Predictions with both bounds, uncrossed, and `new_lower`, `new_upper` moved by the shift."""
    low, high = F.least("lower", "upper"), F.greatest("lower", "upper")
    return (pred.where("lower is not null and upper is not null")
            .join(F.broadcast(shifts.select("model_name", "shift")), "model_name", "left")
            .select("model_name", "order_no", "actual_price", low.alias("lower"), high.alias("upper"),
                    (low - F.col("shift")).alias("new_lower"), (high + F.col("shift")).alias("new_upper")))


def calibration_check(bounds: DataFrame, shifts: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Per model: its shift, and coverage before and after on rows that did not calibrate it."""
    held = bounds.where((split_label(F.col("order_no"), seed, test_percent) == "test")
                        & F.col("actual_price").isNotNull())

    def coverage(low: str, high: str) -> F.Column:
        return F.avg(F.col("actual_price").between(F.col(low), F.col(high)).cast("double")) * 100.0

    checked = held.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_check"), coverage("lower", "upper").alias("coverage_before"),
        coverage("new_lower", "new_upper").alias("coverage_after"))
    return F.broadcast(shifts).join(checked, "model_name", "left").select(
        "model_name", "n_fit", "shift", F.coalesce("n_check", F.lit(0)).cast("long").alias("n_check"),
        "coverage_before", "coverage_after")
