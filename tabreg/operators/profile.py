"""Profiling of a table: shape, summaries, skew, histograms, correlations, group ranks.

Each report is a small DataFrame. Wide summaries are one aggregate over all columns; only
a handful of scalars (a range for binning) ever return to the driver between jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import col, equal_width_bin, pairs, pearson, round_even
from tabreg.operators import linear as L
from tabreg.operators.order_statistics import exact_quantiles
from tabreg.operators.cleaning import is_numeric, numeric_columns


def _rows_to_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type, numeric or categorical, row count, distinct count.

    Distinct counts unpivot every column to text and count distinct (column, value) pairs;
    partial aggregation removes repeats before the shuffle.
    """
    cols = df.columns
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), col(c).cast("string").alias("v"))
                                for i, c in enumerate(cols)]))
    distinct = (df.select(cells.alias("e")).select("e.i", "e.v")
                .where(F.col("v").isNotNull()).distinct()
                .groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count")))
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    meta = [(c, i + 1, f.dataType.simpleString(),
             "numeric" if is_numeric(f.dataType) else "categorical")
            for i, (c, f) in enumerate(zip(cols, df.schema.fields))]
    spark = df.sparkSession
    m = _rows_to_df(spark, meta, "column_name string, position int, data_type string, kind string")
    joined = m.join(distinct, F.col("position") - 1 == F.col("i"), "left")
    total = rows.first()["row_count"]
    return joined.select(
        "column_name", "position", "data_type", "kind",
        F.lit(total).cast("long").alias("row_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"))


def describe(df: DataFrame, columns: list[str] | None = None,
             approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of each numeric column, in one job.

    Exact quartiles interpolate linearly between order statistics (position (n-1)q). Those of
    ids, prices and fractions, which have any number of distinct values, are found by rank;
    with `approx_accuracy`, quartiles are actual values within rank error n/accuracy.
    """
    cols = columns if columns is not None else numeric_columns(df)
    many = [] if approx_accuracy else [
        c for c in cols if df.schema[c].dataType.typeName() not in ("byte", "short", "integer")]
    quartiles = exact_quantiles(df, many, [0.25, 0.5, 0.75]) if many else {}
    aggs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        if c in quartiles:
            q = F.array(*[F.lit(v).cast("double") for v in quartiles[c]])
        elif approx_accuracy:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], approx_accuracy)
        else:
            q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x - F.lit(quartiles.get(c, [0, 0.0])[1] or 0.0)).alias("std"), F.min(x).alias("min"),
            q.alias("q"), F.max(x).alias("max")).alias(f"s{i}"))
    row = df.agg(*aggs)
    e = F.explode(F.array(*[F.col(f"s{i}") for i in range(len(cols))]))
    out = row.select(e.alias("e")).select("e.*")
    return out.select(
        "column_name", F.col("count").cast("long"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"), "max")


def _skew(x: F.Column) -> F.Column:
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n >= 3) & (F.var_pop(x) > 0), adj)


def target_skew(df: DataFrame, target: str) -> DataFrame:
    """Bias-adjusted sample skewness G1 of the target and of log(1 + target)."""
    x = col(target).cast("double")
    return df.agg(F.count(x).alias("n"), _skew(x).alias("skew_raw"),
                  _skew(F.log1p(x)).alias("skew_log")).select(
        F.col("n").cast("long"), "skew_raw", "skew_log")


def histogram(df: DataFrame, value: F.Column, bins: int, label: str | None = None
              ) -> DataFrame:
    """Equal-width bins 1..bins over [min, max] with empty bins kept; the last is closed.

    The range is one small aggregate; bin counts are a second, grouped aggregate.
    """
    vals = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull())
    r = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if r["lo"] is None:
        out = _rows_to_df(spark, [(i, None, None, 0) for i in range(1, bins + 1)], schema)
    else:
        lo, hi = float(r["lo"]), float(r["hi"])
        counts = (vals.select(equal_width_bin(F.col("v"), F.lit(lo), F.lit(hi), bins).alias("bin"))
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
        width = (hi - lo) / bins
        grid = _rows_to_df(spark, [(i, lo + (i - 1) * width if hi > lo else lo,
                                    lo + i * width if hi > lo else lo)
                                   for i in range(1, bins + 1)],
                           "bin int, lower double, upper double")
        if hi > lo:
            grid = grid.withColumn("upper", F.when(F.col("bin") == bins, F.lit(hi))
                                   .otherwise(F.col("upper")))
        out = grid.join(counts, "bin", "left").select(
            "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    if label is not None:
        out = out.select(F.lit(label).alias("scale"), "*")
    return out


def null_profile(df: DataFrame, top: int = 12) -> DataFrame:
    """Columns with nulls: count and percent of all rows (1 place, half to even); top k."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    e = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                                     F.col(f"c{i}").alias("null_count"))
                            for i, c in enumerate(cols)]))
    long = row.select(F.col("n"), e.alias("e")).select("n", "e.*").where("null_count > 0")
    w = Window.orderBy(F.desc("null_count"), F.asc("pos"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "column_name",
                    F.col("null_count").cast("long"),
                    round_even(F.col("null_count") / F.col("n") * 100.0, 1).alias("null_pct")))


def target_correlations(df: DataFrame, target: str, columns: list[str], top: int = 12
                        ) -> DataFrame:
    """Pearson r of each column with the target (pairwise complete); top k by signed r."""
    y = col(target)
    row = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                            pearson(col(c), y).alias("r"), pairs(col(c), y).alias("pairs"))
                   .alias(f"s{i}") for i, c in enumerate(columns)])
    long = row.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))]))
                      .alias("e")).select("e.*")
    w = Window.orderBy(F.desc_nulls_last("r"), F.asc("pos"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "column_name", "r", F.col("pairs").cast("long")))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, IQR, 1.5 x IQR whiskers and outlier count of `value` per group.

    Equal values of a group are counted before anything is joined on the group, so a group
    with most of the rows brings only its distinct values.
    """
    g, v = col(group).alias("g"), col(value).cast("double").alias("v")
    base = df.select(g, v).where(F.col("g").isNotNull() & F.col("v").isNotNull())
    counts = base.groupBy("g", "v").agg(F.count(F.lit(1)).alias("k"))
    q = (counts.groupBy("g").agg(
        F.sum("k").alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("k")).alias("q"))
        .select("g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = (counts.join(q, "g").groupBy("g", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("k")).otherwise(0)).alias("outliers")))
    return w.select(F.col("g").alias(group), F.col("n").cast("long"), "q1", "median", "q3",
                    "iqr", "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def group_median_rank(df: DataFrame, group: str, value: str) -> DataFrame:
    """Median of `value` per non-null group, ranked low to high, and the high/low ratio."""
    base = df.select(col(group).alias("g"), col(value).cast("double").alias("v")) \
        .where(F.col("g").isNotNull() & F.col("v").isNotNull())
    med = base.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.median("v").alias("median_price"))
    w = Window.orderBy(F.asc("median_price"), F.asc("g"))
    whole = Window.partitionBy()
    return med.select(
        F.col("g").alias(group), F.col("n").cast("long"), "median_price",
        F.row_number().over(w).cast("int").alias("rank"),
        F.try_divide(F.max("median_price").over(whole),
                     F.when(F.min("median_price").over(whole) != 0,
                            F.min("median_price").over(whole))).alias("spread_ratio"))


def correlation_matrix_fast(df: DataFrame, columns: list[str]) -> DataFrame:
    """As `correlation_matrix`, from one pass of masked cross products (NumPy per batch)."""
    r, n = L.pairwise_correlations(df, columns)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = None if math.isnan(r[i, j]) else float(r[i, j])
            if i == j and v is not None:
                v = 1.0
            rows.append((a, b, v, int(n[i, j])))
    return _rows_to_df(df.sparkSession, rows, "column_a string, column_b string, r double, "
                                              "pairs bigint")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every ordered column pair (diagonal included): pairwise-complete r and pair count."""
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            aggs.append(pearson(col(a), col(b)).alias(f"r_{i}_{j}"))
            aggs.append(pairs(col(a), col(b)).alias(f"n_{i}_{j}"))
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            r = F.col(f"r_{lo}_{hi}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    r.alias("r"), F.col(f"n_{lo}_{hi}").cast("long").alias("pairs")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def grid_counts(df: DataFrame, x: F.Column, y: F.Column, bins: int, x_name: str, y_name: str
                ) -> DataFrame:
    """2-D equal-width grid of counts over each axis's [min, max]; non-empty cells only."""
    base = df.select(x.cast("double").alias("x"), y.cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = base.agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                 F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    if r["x0"] is None:
        return df.sparkSession.createDataFrame(
            [], f"{x_name}_bin int, {y_name}_bin int, count bigint, {x_name}_lower double, "
                f"{x_name}_upper double, {y_name}_lower double, {y_name}_upper double")
    x0, x1, y0, y1 = (float(r[k]) for k in ("x0", "x1", "y0", "y1"))
    wx, wy = (x1 - x0) / bins, (y1 - y0) / bins
    cells = base.select(equal_width_bin(F.col("x"), F.lit(x0), F.lit(x1), bins).alias("bx"),
                        equal_width_bin(F.col("y"), F.lit(y0), F.lit(y1), bins).alias("by")) \
        .groupBy("bx", "by").agg(F.count(F.lit(1)).alias("count"))

    def bound(b, lo, w, hi_edge, hi):
        if w == 0:
            return F.lit(lo)
        e = F.lit(lo) + (b - F.lit(1 if not hi_edge else 0)) * F.lit(w)
        if hi_edge:
            e = F.when(b == bins, F.lit(hi)).otherwise(e)
        return e

    return cells.select(
        F.col("bx").alias(f"{x_name}_bin"), F.col("by").alias(f"{y_name}_bin"),
        F.col("count").cast("long"),
        bound(F.col("bx"), x0, wx, False, x1).cast("double").alias(f"{x_name}_lower"),
        bound(F.col("bx"), x0, wx, True, x1).cast("double").alias(f"{x_name}_upper"),
        bound(F.col("by"), y0, wy, False, y1).cast("double").alias(f"{y_name}_lower"),
        bound(F.col("by"), y0, wy, True, y1).cast("double").alias(f"{y_name}_upper"))


def screen_features(df: DataFrame, target: str, exclude: list[str],
                    low_variance_share: float = 0.95) -> DataFrame:
    """Evidence for dropping columns: dominant value and share, price signal, numeric peer.

    Dominant values come from one unpivot + grouped count; numeric correlations from one
    pairwise-moment pass; text columns get the high/low ratio of their level medians.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c not in exclude and c != target]
    nums = [c for c in cols if is_numeric(df.schema[c].dataType)]
    texts = [c for c in cols if c not in nums]
    total = df.count()

    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), col(c).cast("string").alias("v"))
                                for i, c in enumerate(cols)]))
    counts = (df.select(cells.alias("e")).select("e.i", "e.v").where(F.col("v").isNotNull())
              .groupBy("i", "v").agg(F.count(F.lit(1)).alias("k")))
    # Commonest value, smallest text on ties: order by count desc then value asc.
    dom = (counts.groupBy("i").agg(F.min(F.struct((-F.col("k")).alias("less"), "v")).alias("top"))
           .select("i", F.col("top.v").alias("dominant_value"), (-F.col("top.less")).alias("k")))

    peer_rows = []
    if nums:
        allc = nums + [target]
        r, _ = L.pairwise_correlations(df, allc)
        t = len(allc) - 1
        for a, c in enumerate(nums):
            pr = r[a, t]
            best, best_r = None, None
            for b, d in enumerate(nums):
                if b == a or math.isnan(r[a, b]):
                    continue
                if best_r is None or abs(r[a, b]) > abs(best_r):
                    best, best_r = d, float(r[a, b])
            peer_rows.append((c, None if math.isnan(pr) else float(pr), best, best_r, None))
    if texts:
        y = col(target).cast("double")
        cells_t = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), col(c).alias("v"))
                                      for c in texts]))
        meds = (df.select(cells_t.alias("e"), y.alias("y")).select("e.c", "e.v", "y")
                .where(F.col("v").isNotNull() & F.col("y").isNotNull())
                .groupBy("c", "v").agg(F.median("y").alias("m"))
                .groupBy("c").agg(F.max("m").alias("hi"), F.min("m").alias("lo")).collect())
        ratio = {r_["c"]: (None if not r_["lo"] else float(r_["hi"]) / float(r_["lo"]))
                 for r_ in meds}
        for c in texts:
            peer_rows.append((c, None, None, None, ratio.get(c)))
    extra = _rows_to_df(spark, peer_rows,
                        "column_name string, price_r double, peer string, peer_r double, "
                        "median_ratio double")
    names = _rows_to_df(spark, [(i, c) for i, c in enumerate(cols)], "i int, column_name string")
    share = F.col("k") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return (names.join(dom, "i", "left").join(extra, "column_name", "left")
            .select("column_name", "dominant_value",
                    F.coalesce(share, F.lit(0.0)).alias("dominant_share"),
                    (F.coalesce(share, F.lit(0.0)) >= low_variance_share).alias("low_variance"),
                    "price_r", "peer", "peer_r", "median_ratio"))
