"""Jobs that profile the raw sale records and the cleaning and feature stages.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.functions.exprs import col, pearson
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators import profile as PR
from tabreg.operators.association import text_association
from tabreg.plans.common import prepare_sales, raw_sales
from tabreg.session import work_dir
from tabreg.sources.tables import (SALE_FIELDS, TEXT_FIELDS, conform_schema, read_table, schema_drift,
                                   write_table)

log = logging.getLogger(__name__)

# Reference SQL (DuckDB dialect) for reports over numeric raw fields, on a view home_sales.
TARGET_SKEW_SQL = """
SELECT count(sale_price) AS n,
       CASE WHEN count(sale_price) >= 3 AND var_pop(sale_price) > 0
            THEN skewness(sale_price) END AS skew_raw,
       CASE WHEN count(sale_price) >= 3 AND var_pop(ln(1 + sale_price)) > 0
            THEN skewness(ln(1 + sale_price)) END AS skew_log
FROM home_sales
"""

NEIGHBORHOOD_PRICE_RANK_SQL = """
WITH b AS (SELECT neighborhood, CAST(sale_price AS DOUBLE) AS v FROM home_sales
           WHERE neighborhood IS NOT NULL AND sale_price IS NOT NULL
             AND neighborhood NOT IN ('NA', 'None', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                 '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN',
                 '-1.#IND', '-1.#QNAN', '')),
m AS (SELECT neighborhood, count(*) AS n, median(v) AS median_price FROM b
      GROUP BY neighborhood)
SELECT neighborhood, n, median_price,
       CAST(row_number() OVER (ORDER BY median_price, neighborhood) AS INTEGER) AS rank,
       max(median_price) OVER () / NULLIF(min(median_price) OVER (), 0) AS spread_ratio
FROM m
"""

PRICE_BOX_STATS_SQL = """
WITH b AS (SELECT overall_qual, CAST(sale_price AS DOUBLE) AS v FROM home_sales
           WHERE overall_qual IS NOT NULL AND sale_price IS NOT NULL),
q AS (SELECT overall_qual, count(*) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM b GROUP BY overall_qual)
SELECT q.overall_qual, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       sum(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END)
           AS outliers
FROM q JOIN b USING (overall_qual)
GROUP BY q.overall_qual, q.n, q1, median, q3
"""


def read_raw_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw sale records with missing tokens as null; per row, the names of null fields."""
    raw = raw_sales(spark, sf_dir)
    return raw.select(P.ID_COL, P.PARCEL_COL, C.null_fields(SALE_FIELDS).alias("null_fields"))


def conform_listing_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings projected onto the sale table's columns, order and types."""
    listings = read_table(spark, sf_dir, "listing_feed")
    training = read_table(spark, sf_dir, "home_sales").schema
    conformed = conform_schema(listings, training)
    return conformed.select(P.ID_COL, P.PARCEL_COL,
                            C.null_fields(conformed.columns).alias("null_fields"))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns a scoring batch lacks ('missing') or adds ('extra') against the sale table."""
    batch = spark.read.parquet(f"{sf_dir}/listing_feed.parquet").schema
    reference = spark.read.parquet(f"{sf_dir}/home_sales.parquet").schema
    return spark.createDataFrame(schema_drift(batch, reference),
                                 "column_name string, status string, data_type string")


def cleaning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_sales(spark, sf_dir)
    report = C.cleaning_report(C.apply_cleaning(raw, C.fit_cleaning(raw)))
    rows = report.collect()
    C.warn_on_nulls(rows)
    return spark.createDataFrame(rows, report.schema)


def clean_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean every sale record, report nulls, and write the whole cleaned table."""
    raw = raw_sales(spark, sf_dir)
    path = work_dir(spark, sf_dir, "cleaned_sales")
    write_table(C.apply_cleaning(raw, C.fit_cleaning(raw)), path)
    stored = spark.read.parquet(path)
    C.warn_on_nulls(C.cleaning_report(stored).collect())
    return stored.select("order_no", "pid", "ms_subclass", "lot_frontage", "mas_vnr_type",
                         "garage_yr_blt", "electrical", "mo_sold", "yr_sold", "sale_price")


def _imputation_rows(values: C.CleaningValues) -> list[tuple]:
    rows = [(values.group_col, k, float(v), None) for k, v in values.group_medians.items()]
    rows += [(c, None, v, None) for c, v in values.global_medians.items()]
    rows += [(c, None, None, v) for c, v in values.modes.items()]
    return rows


def _imputation_table(spark: SparkSession, sf_dir: str, spec: C.CleaningSpec) -> DataFrame:
    """Fill values learned on the raw sale rows, with the global median of every raw numeric
    field (ids excepted), fields that cleaning later drops included."""
    raw = raw_sales(spark, sf_dir)
    values = C.fit_cleaning(raw, spec)
    filled = C.fill_absences(raw, spec.fill_none, spec.fill_zero)
    extra = [c for c in C.numeric_columns(filled, spec.id_cols)
             if c not in values.global_medians]
    if extra:
        row = filled.agg(*[C.median_of(col(c).cast("double"), spec.approx_error).alias(c)
                           for c in extra]).first()
        for c in extra:
            values.global_medians[c] = None if row[c] is None else float(row[c])
    order = [c for c in C.numeric_columns(filled, spec.id_cols)]
    values.global_medians = {c: values.global_medians[c] for c in order}
    return spark.createDataFrame(_imputation_rows(values), "column_name string, "
                                 "neighborhood string, fill_number double, fill_text string")


def imputation_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fill values cleaning learns from the sale history."""
    return _imputation_table(spark, sf_dir, C.CleaningSpec())


def approx_imputation_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As imputation_values, with bounded-memory medians within 0.01 x n rank error."""
    return _imputation_table(spark, sf_dir, C.CleaningSpec(approx_error=0.001))


def one_hot_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    prep = prepare_sales(spark, sf_dir)
    return spark.createDataFrame(prep.vocab.rows(), "column_name string, level string, "
                                 "dropped boolean, position int, feature_name string")


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature every cleaned sale, check the featured table, and write it."""
    prep = prepare_sales(spark, sf_dir)
    path = work_dir(spark, sf_dir, "featured_sales")
    write_table(prep.featured, path)
    stored = spark.read.parquet(path)
    expected = read_table(spark, sf_dir, "home_sales").count()
    check = FE.feature_validation_report(stored, expected).first()
    if not check["count_ok"] or check["null_cells"] or check["text_columns"]:
        log.warning("featured table check: %s", check.asDict())
    return stored


def feature_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    prep = prepare_sales(spark, sf_dir)
    expected = read_table(spark, sf_dir, "home_sales").count()
    return FE.feature_validation_report(prep.featured, expected)


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.table_overview(raw_sales(spark, sf_dir))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.describe(raw_sales(spark, sf_dir))


def approx_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-pass approximate quartiles (rank error within 0.001 x count)."""
    return PR.describe(raw_sales(spark, sf_dir), approx_accuracy=10_000).select(
        "column_name", "count", "min", "p25", "p50", "p75", "max")


def target_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.target_skew(raw_sales(spark, sf_dir), P.TARGET)


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_sales(spark, sf_dir).select(col(P.TARGET).cast("double").alias("y")).cache()
    out = PR.histogram(raw, F.col("y"), 40, "raw").unionByName(
        PR.histogram(raw, F.log1p(F.col("y")), 40, "log"))
    return out


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.null_profile(raw_sales(spark, sf_dir))


def target_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_sales(spark, sf_dir)
    cols = [c for c in C.numeric_columns(raw) if c != P.TARGET]
    return PR.target_correlations(raw, P.TARGET, cols)


def price_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.box_stats(raw_sales(spark, sf_dir), "overall_qual", P.TARGET)


def neighborhood_price_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.group_median_rank(raw_sales(spark, sf_dir), "neighborhood", P.TARGET)


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.correlation_matrix_fast(raw_sales(spark, sf_dir), P.CORRELATION_COLUMNS)


def derived_feature_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price correlation of total floor area and age beside the raw columns they replace."""
    raw = raw_sales(spark, sf_dir)
    total_sf = (F.coalesce(col("total_bsmt_sf"), F.lit(0)) + col("first_flr_sf")
                + col("second_flr_sf")).cast("double")
    age = (col("yr_sold") - col("year_built")).cast("double")
    y = col(P.TARGET)
    row = raw.agg(pearson(total_sf, y).alias("total_sf"), pearson(col("gr_liv_area"), y)
                  .alias("gr_liv_area"), pearson(age, y).alias("house_age"),
                  pearson(col("year_built"), y).alias("year_built"))
    kinds = [("total_sf", "derived"), ("gr_liv_area", "raw"), ("house_age", "derived"),
             ("year_built", "raw")]
    e = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(k).alias("kind"),
                                     F.col(f).alias("r")) for f, k in kinds]))
    return row.select(e.alias("e")).select("e.*")


def price_area_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_sales(spark, sf_dir)
    g = PR.grid_counts(raw, col("gr_liv_area"), col(P.TARGET), 20, "area", "price")
    return g.select("area_bin", "price_bin", "count", "area_lower", "area_upper",
                    "price_lower", "price_upper")


def screen_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PR.screen_features(raw_sales(spark, sf_dir), P.TARGET, [P.ID_COL, P.PARCEL_COL])



def text_field_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each pair of text fields of the sale records repeats the other."""
    return text_association(raw_sales(spark, sf_dir), TEXT_FIELDS)
