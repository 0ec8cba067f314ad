"""The residential-sales preset: the column lists, scales and penalty grids that make the
generic operators of this package clean, encode and model a table of house sales.

Every operator takes its column lists as parameters; this module only names the values used
for the `home_sales` family of tables (`home_sales`, `listing_feed`, `probe_houses`).
"""

from __future__ import annotations

import math

# Identity and target.
ID_COL = "order_no"
PARCEL_COL = "pid"
TARGET = "sale_price"
SEED = 42

# Raw-export text values that mean "missing", matched exactly (case and spaces matter).
# These are the default missing-value strings of the pandas CSV reader, plus the empty string.
MISSING_TOKENS = [
    "NA", "None", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "",
]

# Fields removed by cleaning: mostly empty, constant or unused.
CLEAN_DROP = [
    "street", "alley", "utilities", "condition_2", "roof_matl", "low_qual_fin_sf",
    "three_ssn_porch", "pool_area", "pool_qc", "misc_feature", "misc_val",
]

# Text fields where a null means the house has none of the thing.
FILL_NONE = [
    "mas_vnr_type", "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmtfin_type_1",
    "bsmtfin_type_2", "fireplace_qu", "garage_type", "garage_finish", "garage_qual",
    "garage_cond", "fence",
]

# Numeric fields where a null means zero of the thing.
FILL_ZERO = [
    "mas_vnr_area", "bsmtfin_sf_1", "bsmtfin_sf_2", "bsmt_unf_sf", "total_bsmt_sf",
    "bsmt_full_bath", "bsmt_half_bath", "garage_yr_blt", "garage_area", "garage_cars",
]

# Group-median imputation: column and its group key.
GROUP_MEDIAN_COL = "lot_frontage"
GROUP_MEDIAN_KEY = "neighborhood"
# Commonest-value imputation.
MODE_COLS = ["electrical"]
# Integer codes that are labels, not quantities.
CODE_COLS = ["ms_subclass", "mo_sold", "yr_sold"]

# Ordinal scales, lowest first; each value maps to its position.
QUALITY_SCALE = ["None", "Po", "Fa", "TA", "Gd", "Ex"]
EXPOSURE_SCALE = ["None", "No", "Mn", "Av", "Gd"]
FINISH_TYPE_SCALE = ["None", "Unf", "LwQ", "Rec", "BLQ", "ALQ", "GLQ"]
GARAGE_FINISH_SCALE = ["None", "Unf", "RFn", "Fin"]
PAVED_DRIVE_SCALE = ["N", "P", "Y"]
ORDINAL_SCALES = {
    "exter_qual": QUALITY_SCALE,
    "bsmt_qual": QUALITY_SCALE,
    "bsmt_exposure": EXPOSURE_SCALE,
    "bsmtfin_type_1": FINISH_TYPE_SCALE,
    "heating_qc": QUALITY_SCALE,
    "kitchen_qual": QUALITY_SCALE,
    "garage_finish": GARAGE_FINISH_SCALE,
    "paved_drive": PAVED_DRIVE_SCALE,
}

# Nominal columns encoded as 0/1 columns, in this order.
ONE_HOT_COLS = [
    "ms_zoning", "neighborhood", "bldg_type", "house_style", "foundation",
    "exterior_1st", "garage_type", "sale_condition", "lot_config",
]

# Membership flags of the first proximity condition.
NEAR_NEGATIVE = ["Feedr", "Artery", "RRNn", "RRAn", "RRNe", "RRAe"]
NEAR_POSITIVE = ["PosN", "PosA"]

# Numeric columns kept as model features, in table order (the featured table's first block).
BASE_FEATURES = [
    "lot_area", "overall_qual", "mas_vnr_area", "exter_qual", "bsmt_qual", "bsmt_exposure",
    "bsmtfin_type_1", "total_bsmt_sf", "heating_qc", "central_air", "gr_liv_area",
    "bedroom_abvgr", "kitchen_abvgr", "kitchen_qual", "totrms_abvgrd", "fireplaces",
    "garage_finish", "garage_area", "paved_drive", "yr_sold",
]
DERIVED_FEATURES = [
    "total_sf", "bsmt_fin_sf", "total_baths", "total_porch_sf", "house_age", "remod_age",
    "remodelled", "near_negative", "near_positive", "has_deductions",
]
INT_FEATURES = {
    "exter_qual", "bsmt_qual", "bsmt_exposure", "bsmtfin_type_1", "heating_qc", "central_air",
    "kitchen_qual", "garage_finish", "paved_drive", "yr_sold", "remodelled", "near_negative",
    "near_positive", "has_deductions",
}

# Evaluation protocol.
TEST_PERCENT = 20
N_FOLDS = 5


def log_space(lo: float, hi: float, n: int) -> list[float]:
    """n values spaced evenly in log10 between lo and hi, both ends included."""
    a, b = math.log10(lo), math.log10(hi)
    return [10 ** (a + (b - a) * i / (n - 1)) for i in range(n)]


RIDGE_ALPHAS = log_space(0.001, 100.0, 30)
LASSO_ALPHAS = log_space(0.001, 10.0, 30)
LASSO_MAX_ITER = 50_000

# Columns of the raw sale record that a profile treats as the key size and quality measures.
CORRELATION_COLUMNS = [
    "sale_price", "overall_qual", "gr_liv_area", "first_flr_sf", "total_bsmt_sf", "garage_cars",
    "garage_area", "totrms_abvgrd", "year_built", "full_bath",
]

# Quantile regression forest settings (fully grown trees), as MLlib parameters.
QUANTILE_FOREST_PARAMS = {"numTrees": 20, "maxDepth": 20, "minInstancesPerNode": 1,
                          "featureSubsetStrategy": "all", "maxMemoryInMB": 1024}

# Default pair of stored models compared head to head.
FIRST_MODEL = "gbt_log"
SECOND_MODEL = "qforest_log"
