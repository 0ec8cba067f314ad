"""Head-to-head comparison of two models' stored predictions, and probe-batch studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import pearson, round_to_long
from tabreg.operators.reports import prediction_report


def join_predictions(pred: DataFrame, first: str, second: str) -> DataFrame:
    """Inner join on order_no of the two models' rounded estimates and interval widths."""
    rep = prediction_report(pred)

    def side(name, tag):
        return rep.where(F.col("model_name") == name).select(
            "order_no", F.col("predicted_price").alias(f"price_{tag}"),
            F.col("interval_width").alias(f"width_{tag}"),
            F.col("actual_price").alias(f"actual_{tag}"))

    j = side(first, "first").join(side(second, "second"), "order_no", "inner")
    return j.select("order_no", "price_first", "price_second", "width_first", "width_second",
                    F.col("actual_first").alias("actual_price"))


def head_to_head(pred: DataFrame, first: str, second: str) -> DataFrame | None:
    """MAE, MAPE and R² of each model on its own rows, and the winner of each metric.

    Returns None when either model has no rows with a known price.

    Errors use the estimate rounded half to even. On errors the second model wins only
    when strictly lower; on R² it wins when greater or equal.
    """
    est = round_to_long(F.col("predicted")).cast("double")
    a = F.col("actual_price").cast("double")
    e = est - a
    ss_tot = F.var_pop(a) * F.count(F.lit(1))
    stats = (pred.where(F.col("model_name").isin(first, second) & F.col("actual_price").isNotNull())
             .groupBy("model_name").agg(
                 F.avg(F.abs(e)).alias("mae"),
                 F.avg(F.when(a != 0, F.abs(e) / a * 100.0)).alias("mape"),
                 F.when(ss_tot > 0, 1.0 - F.sum(e * e) / F.when(ss_tot > 0, ss_tot)).alias("r2"))
             .collect())
    by_name = {r["model_name"]: r for r in stats}
    if first not in by_name or second not in by_name:
        return None
    m1, m2 = by_name[first], by_name[second]
    rows = []
    for metric in ("mae", "mape", "r2"):
        v1, v2 = m1[metric], m2[metric]
        if v1 is None or v2 is None:
            winner = None
        elif metric == "r2":
            winner = second if v2 >= v1 else first
        else:
            winner = second if v2 < v1 else first
        rows.append((metric, v1, v2, winner))
    return pred.sparkSession.createDataFrame(
        rows, "metric string, value_first double, value_second double, winner string")


def model_agreement(joined: DataFrame) -> DataFrame:
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        pearson(F.col("price_first"), F.col("price_second")).alias("r"),
        F.avg(F.abs(F.col("price_first") - F.col("price_second"))).alias("mean_abs_gap"))


def uncertainty_agreement(joined: DataFrame) -> DataFrame:
    rows = joined.where(F.col("width_first").isNotNull() & F.col("width_second").isNotNull())
    return rows.agg(F.count(F.lit(1)).cast("long").alias("n"),
                    pearson(F.col("width_first"), F.col("width_second")).alias("r"))


def probe_segments(probes: DataFrame, pair_rows: int = 12, outlier_rows: int = 8) -> DataFrame:
    """Segment of each probe: its explicit label, else its position in its batch.

    Ordered by order_no descending within a batch, the first `pair_rows` are pairs, the
    next `outlier_rows` outliers, the rest the spread.
    """
    w = Window.partitionBy("probe_set").orderBy(F.desc("order_no"))
    pos = F.row_number().over(w)
    by_pos = F.when(pos <= pair_rows, F.lit("pair")) \
        .when(pos <= pair_rows + outlier_rows, F.lit("outlier")).otherwise(F.lit("spread"))
    return probes.select(
        "probe_set", "order_no",
        F.coalesce(F.col("segment"), by_pos).alias("segment"),
        F.when(F.col("segment").isNotNull(), F.lit("label")).otherwise(F.lit("position"))
        .alias("source"))


def outlier_gaps(joined: DataFrame, segments: DataFrame) -> DataFrame:
    out = segments.where(F.col("segment") == "outlier").select("probe_set", "order_no")
    return joined.join(out, "order_no", "inner").select(
        "probe_set", "order_no", "price_first", "price_second",
        (F.col("price_first") - F.col("price_second")).alias("gap"))


def probe_study(joined: DataFrame, segments: DataFrame) -> DataFrame:
    """Both models' estimates, their gap and interval widths for every probe that both scored."""
    return segments.join(joined, "order_no").select(
        "probe_set", "order_no", "segment", "price_first", "price_second",
        (F.col("price_first") - F.col("price_second")).alias("gap"), "width_first", "width_second")


def pair_effects(pred: DataFrame, probes: DataFrame) -> DataFrame:
    """Variant minus baseline rounded estimate, per probe pair and model scoring both."""
    roles = probes.where(F.col("pair_no").isNotNull() & F.col("role").isin("baseline", "variant"))
    base = roles.where(F.col("role") == "baseline").select(
        "probe_set", "pair_no", F.col("order_no").alias("baseline_order_no"))
    var = roles.where(F.col("role") == "variant").select(
        "probe_set", "pair_no", F.col("order_no").alias("variant_order_no"))
    pairs = base.join(var, ["probe_set", "pair_no"], "inner")
    est = pred.select("model_name", "order_no", round_to_long(F.col("predicted")).alias("p"))
    b = est.select("model_name", F.col("order_no").alias("baseline_order_no"),
                   F.col("p").alias("pb"))
    v = est.select("model_name", F.col("order_no").alias("variant_order_no"),
                   F.col("p").alias("pv"))
    j = pairs.join(b, "baseline_order_no").join(v, ["variant_order_no", "model_name"])
    return j.select("probe_set", "pair_no", "model_name", "baseline_order_no",
                    "variant_order_no", (F.col("pv") - F.col("pb")).alias("effect"))
