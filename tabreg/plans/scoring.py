"""Jobs that clean, feature and price new rows with the saved bundle, and what-if studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.functions.exprs import round_even, round_to_long
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators import reports as R
from tabreg.operators.drift import column_drift
from tabreg.operators.scoring import (PriceBundle, coverage_and_errors, feature_alignment,
                                      feature_drift, score_differences, score_raw)
from tabreg.plans.common import prepare_sales, raw_sales
from tabreg.plans.training import ensure_bundle, ensure_quantile_bundle, fit_price_models
from tabreg.session import work_dir
from tabreg.sources.store import VersionedTable
from tabreg.sources.tables import SALE_FIELDS, read_table, write_table

REPORT_COLUMNS = ["order_no", "pid", "predicted_price", "price_lower", "price_upper",
                  "interval_width", "actual_price", "error", "error_pct"]
DAY_TASKS = 8


def listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """listing_feed rows with missing tokens as null; re-sent identical records once."""
    return C.null_missing_tokens(read_table(spark, sf_dir, "listing_feed").distinct())


def current_listings(feed: DataFrame) -> DataFrame:
    """The latest version of each listing: latest received_at, then largest record_id."""
    return R.latest_per_key(feed, [P.ID_COL], ["received_at", "record_id"])


def clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings cleaned with fill values learned on the sale history, never on the feed."""
    values = C.fit_cleaning(raw_sales(spark, sf_dir))
    feed = C.null_missing_tokens(read_table(spark, sf_dir, "listing_feed"))
    spec = C.CleaningSpec(id_cols=(P.ID_COL, P.PARCEL_COL, "record_id"))
    cleaned = C.apply_cleaning(feed.select("record_id", *SALE_FIELDS), values, spec)
    return cleaned.select("record_id", "order_no", "neighborhood", "lot_frontage", "electrical",
                          "mas_vnr_type", "yr_sold", "sale_price")


def feature_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings encoded with the vocabulary fitted on the sale history."""
    raw = raw_sales(spark, sf_dir)
    values = C.fit_cleaning(raw)
    vocab = FE.fit_vocabulary(C.apply_cleaning(raw, values))
    feed = C.null_missing_tokens(read_table(spark, sf_dir, "listing_feed"))
    spec = C.CleaningSpec(id_cols=(P.ID_COL, P.PARCEL_COL, "record_id"))
    cleaned = C.apply_cleaning(feed.select("record_id", *SALE_FIELDS), values, spec)
    return FE.build_featured(cleaned, vocab, carry=["record_id"])


def price_report(scored: DataFrame, actual: str = "__actual") -> DataFrame:
    """Scored rows (predicted, lower, upper, known price) -> the prediction table columns."""
    pred = scored.withColumn("actual_price", F.col(actual).cast("long"))
    rep = R.prediction_report(pred, keys=tuple(c for c in scored.columns
                                                if c not in ("predicted", "lower", "upper",
                                                             actual)))
    return rep


def score_rows(bundle: PriceBundle, raw: DataFrame, carry: list[str],
               key: str = P.ID_COL) -> DataFrame:
    """Score raw rows; the known price is the raw sale_price, never an imputed one."""
    scored = score_raw(bundle, raw.withColumn("__actual", F.col(P.TARGET)), carry + ["__actual"], key)
    return price_report(scored)


def store_scores(bundle: PriceBundle, raw: DataFrame, path: str, copies: bool = False) -> DataFrame:
    """Score `raw` into the prediction table at `path`, with a small table of checks beside it.

    With `copies`, records may come more than once and are stored once. They are told apart by id after
    scoring, since a prediction is a tenth of a record to shuffle.

    `<path>_checks` (check, feature, value) names each feature that only the model or only the
    batch has, and gives the priced rows' number, interval coverage, MAE and MAPE.
    """
    report = score_rows(bundle, raw, [P.ID_COL, P.PARCEL_COL])
    report = report.select(*REPORT_COLUMNS)
    write_table(report.dropDuplicates([P.ID_COL]) if copies else report, path)
    stored = raw.sparkSession.read.parquet(path)
    checks = [(f"{side} feature", name, None) for side, name in feature_drift(bundle, raw)]
    checks += [(name, None, None if value is None else float(value))
               for name, value in coverage_and_errors(stored).items()]
    write_table(raw.sparkSession.createDataFrame(
        checks, "check string, feature string, value double"), f"{path}_checks")
    return stored


def score_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price the current version of every listing; write the prediction table."""
    bundle = ensure_bundle(spark, sf_dir)
    current = current_listings(listings(spark, sf_dir))
    return store_scores(bundle, current.select(*SALE_FIELDS),
                        work_dir(spark, sf_dir, "listing_predictions"))


def score_listings_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price every current listing with the quantile forest: median and 90% bounds together."""
    bundle = ensure_quantile_bundle(spark, sf_dir)
    current = current_listings(listings(spark, sf_dir))
    return store_scores(bundle, current.select(*SALE_FIELDS),
                        work_dir(spark, sf_dir, "listing_quantile_predictions"))


def latest_by_day(feed: DataFrame) -> DataFrame:
    """Each day's last record of each listing; `closed_today` marks its first known price."""
    priced = F.min(F.when(F.col(P.TARGET).isNotNull(), F.col("batch_day")))
    first = priced.over(Window.partitionBy(P.ID_COL))
    days = R.latest_per_key(feed.withColumn("first_priced", first), ["batch_day", P.ID_COL],
                            ["received_at", "record_id"])
    closed = F.col(P.TARGET).isNotNull() & (F.col("batch_day") <= F.col("first_priced"))
    return days.withColumn("closed_today", closed).drop("first_priced")


def score_listings_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price each day's listings as they arrived, and check the estimates as listings close.

    A day's run replaces that day's predictions only. `<table>_checks` holds, per day, number,
    MAE, MAPE and interval coverage of the listings that closed.
    """
    bundle = ensure_bundle(spark, sf_dir)
    carry = ["batch_day", "record_id", P.ID_COL, P.PARCEL_COL, "closed_today"]
    report = score_rows(bundle, latest_by_day(listings(spark, sf_dir)), carry, key="record_id")
    path = work_dir(spark, sf_dir, "daily_listing_predictions")
    columns = ["batch_day", *REPORT_COLUMNS, "closed_today"]
    report = report.select(*columns)
    # A day's rows go to a few tasks, so that a busy day is no burden.
    (report.repartition("batch_day", F.pmod(F.xxhash64(P.ID_COL), F.lit(DAY_TASKS))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_day").parquet(path))
    stored = spark.read.schema(report.schema).parquet(path).select(*columns)
    closed = stored.where("closed_today")
    write_table(R.error_summary(closed, ["batch_day"]).join(
        R.interval_coverage(closed, ["batch_day"]).select("batch_day", "coverage_pct"), "batch_day", "left"),
        f"{path}_checks")
    return stored


def align_listing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features that the listings yield against the saved model's: matched, missing or extra.

    Every listing row's features in the model's own order go to `aligned_listing_features`.
    """
    bundle = ensure_bundle(spark, sf_dir)
    feed = C.null_missing_tokens(read_table(spark, sf_dir, "listing_feed"))
    write_table(bundle.prepare(feed, ["record_id"]), work_dir(spark, sf_dir, "aligned_listing_features"))
    return feature_alignment(bundle, feed)


def listing_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month by month, how far each field of the new listings has moved from the sale history."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("listed_at") / F.lit(86_400_000_000)).cast("int"))
    feed = listings(spark, sf_dir).withColumn("month", F.trunc(day, "month"))
    fields = [c for c in SALE_FIELDS if c not in (P.ID_COL, P.PARCEL_COL, P.TARGET)]
    return column_drift(feed, raw_sales(spark, sf_dir), fields, "month")


def score_sales_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every distinct past sale (training rows included) and check coverage."""
    bundle = ensure_bundle(spark, sf_dir)
    return store_scores(bundle, raw_sales(spark, sf_dir), work_dir(spark, sf_dir, "sales_predictions"), copies=True)


def score_probe_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    bundle = ensure_bundle(spark, sf_dir)
    probes = C.null_missing_tokens(read_table(spark, sf_dir, "probe_houses"))
    carry = ["probe_set", "segment", "pair_no", "role", P.ID_COL, P.PARCEL_COL]
    report = score_rows(bundle, probes, carry)
    return report.select("probe_set", "segment", "pair_no", "role", *REPORT_COLUMNS)


def merge_listing_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the current-listings table: the latest version per listing."""
    feed = read_table(spark, sf_dir, "listing_feed")
    table = VersionedTable(spark, work_dir(spark, sf_dir, "current_listings"))
    merged = table.upsert(feed, [P.ID_COL], ["received_at", "record_id"], R.latest_per_key)
    return merged.select(P.ID_COL, "record_id", "received_at", "batch_day")


def _typed_value(column: str, text: F.Column) -> F.Column:
    """Override text cast to the sale field's type; missing tokens mean absent."""
    from tabreg.sources.tables import SALE_SCHEMA
    dt = SALE_SCHEMA[column].dataType
    t = F.when(text.isin(P.MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)
    return t if dt.typeName() == "string" else t.try_cast(dt)


def what_if_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each scenario's overrides to every sale and report the mean change in price.

    One narrow plan: every sale is scored as it is, then exploded into one copy per
    scenario (a literal array of scenario ids, never a join), the copy's overridden fields
    are set by `when(scenario_id = k, value)` expressions, and the copy is scored again.
    Only the final per-scenario aggregate shuffles.
    """
    bundle = ensure_bundle(spark, sf_dir)
    sales = raw_sales(spark, sf_dir)
    scen = read_table(spark, sf_dir, "scenarios").collect()
    names: dict[int, str] = {}
    overrides: dict[str, list[tuple[int, str]]] = {}
    for r in scen:
        names[r["scenario_id"]] = r["scenario_name"]
        if r["column_name"] in SALE_FIELDS:
            overrides.setdefault(r["column_name"], []).append((r["scenario_id"], r["new_value"]))
    base = score_raw(bundle, sales, list(SALE_FIELDS)).withColumn(
        "b", round_to_long(F.col("predicted"))).drop("predicted", "lower", "upper")
    ids = sorted(names)
    copies = base.withColumn("scenario_id", F.explode(F.array(*[F.lit(i) for i in ids])))
    changed = {}
    for c, pairs in overrides.items():
        e = F.col(c)
        for sid, value in pairs:
            e = F.when(F.col("scenario_id") == sid, _typed_value(c, F.lit(value))).otherwise(e)
        changed[c] = e
    copies = copies.withColumns(changed)
    scored = score_raw(bundle, copies, ["scenario_id", "b"]).withColumn(
        "s", round_to_long(F.col("predicted")))
    label = F.create_map(*[x for i in ids for x in (F.lit(i), F.lit(names[i]))])
    return scored.groupBy("scenario_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("b").alias("mean_base"),
        F.avg("s").alias("mean_scenario"), F.avg(F.col("s") - F.col("b")).alias("mean_change"),
        F.median(F.col("s") - F.col("b")).alias("median_change")).select(
        F.col("scenario_id").cast("int"), label[F.col("scenario_id")].alias("scenario_name"),
        "n", "mean_base", "mean_scenario", "mean_change", "median_change")


def response_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move each sweep's columns together from low to high; mean rounded price per step.

    Every sale becomes one copy per (sweep, step) by exploding a literal array, never a
    join; integer fields take the interpolated value rounded half to even, and the first
    and last steps use exactly the low and high values.
    """
    from tabreg.sources.tables import SALE_SCHEMA
    bundle = ensure_bundle(spark, sf_dir)
    sales = raw_sales(spark, sf_dir)
    sweeps = read_table(spark, sf_dir, "sweeps").collect()
    by_id: dict[int, list] = {}
    for r in sweeps:
        by_id.setdefault(r["sweep_id"], []).append(r)
    grid = [(sid, i, rows[0]["steps"]) for sid, rows in sorted(by_id.items())
            for i in range(rows[0]["steps"])]
    point = F.explode(F.array(*[F.struct(F.lit(sid).alias("sweep_id"), F.lit(i).alias("step"),
                                         F.lit(i / (n - 1) if n > 1 else 0.0).alias("t"),
                                         F.lit(1 < n == i + 1).alias("last"))
                                for sid, i, n in grid]))
    copies = sales.select("*", point.alias("g")).select("*", "g.sweep_id", "g.step", "g.t",
                                                        "g.last").drop("g")
    changed: dict[str, F.Column] = {}
    for sid, rows in by_id.items():
        for r in rows:
            c = r["column_name"]
            lo, hi = float(r["low_value"]), float(r["high_value"])
            v = F.when(F.col("last"), F.lit(hi)).otherwise(F.lit(lo) + F.col("t") * F.lit(hi - lo))
            dt = SALE_SCHEMA[c].dataType
            v = round_even(v).cast(dt) if dt.typeName() in ("integer", "long") else v.cast(dt)
            changed[c] = F.when(F.col("sweep_id") == sid, v).otherwise(changed.get(c, F.col(c)))
    copies = copies.withColumns(changed)
    scored = score_raw(bundle, copies, ["sweep_id", "step", "t"])
    return scored.groupBy("sweep_id", "step", "t").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(round_to_long(F.col("predicted"))).alias("mean_predicted")).select(
        F.col("sweep_id").cast("int"), F.col("step").cast("int"), "t", "n", "mean_predicted")


def bundle_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model, save and reload it, and count the past sales that the two price apart."""
    fitted = fit_price_models(prepare_sales(spark, sf_dir))[1]
    path = work_dir(spark, sf_dir, "roundtrip_bundle")
    fitted.save(path)
    return score_differences(fitted, PriceBundle.load(spark, path), raw_sales(spark, sf_dir)).select(
        "rows", "mismatches", F.lit(fitted.model_name).alias("model_name"),
        F.lit(fitted.interval_kind).alias("interval_kind"))

