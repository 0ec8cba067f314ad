"""Hand-made sale records for tests (made up for the tests, not real sales)."""

from tabreg.sources.tables import SALE_SCHEMA

# A plain one-storey house; every other test row changes a few fields of it.
BASE = {
    "order_no": 1, "pid": 900000000, "ms_subclass": 20, "ms_zoning": "RL", "lot_frontage": 70,
    "lot_area": 9000, "street": "Pave", "alley": None, "lot_shape": "Reg",
    "land_contour": "Lvl", "utilities": "AllPub", "lot_config": "Inside", "land_slope": "Gtl",
    "neighborhood": "NAmes", "condition_1": "Norm", "condition_2": "Norm", "bldg_type": "1Fam",
    "house_style": "1Story", "overall_qual": 5, "overall_cond": 5, "year_built": 1975,
    "year_remod_add": 1975, "roof_style": "Gable", "roof_matl": "CompShg",
    "exterior_1st": "VinylSd", "exterior_2nd": "VinylSd", "mas_vnr_type": "None",
    "mas_vnr_area": 0, "exter_qual": "TA", "exter_cond": "TA", "foundation": "CBlock",
    "bsmt_qual": "TA", "bsmt_cond": "TA", "bsmt_exposure": "No", "bsmtfin_type_1": "Unf",
    "bsmtfin_sf_1": 0, "bsmtfin_type_2": "Unf", "bsmtfin_sf_2": 0, "bsmt_unf_sf": 800,
    "total_bsmt_sf": 800, "heating": "GasA", "heating_qc": "TA", "central_air": "Y",
    "electrical": "SBrkr", "first_flr_sf": 1100, "second_flr_sf": 0, "low_qual_fin_sf": 0,
    "gr_liv_area": 1100, "bsmt_full_bath": 0, "bsmt_half_bath": 0, "full_bath": 1,
    "half_bath": 0, "bedroom_abvgr": 3, "kitchen_abvgr": 1, "kitchen_qual": "TA",
    "totrms_abvgrd": 6, "functional": "Typ", "fireplaces": 0, "fireplace_qu": None,
    "garage_type": "Attchd", "garage_yr_blt": 1975, "garage_finish": "Unf", "garage_cars": 1,
    "garage_area": 300, "garage_qual": "TA", "garage_cond": "TA", "paved_drive": "Y",
    "wood_deck_sf": 0, "open_porch_sf": 0, "enclosed_porch": 0, "three_ssn_porch": 0,
    "screen_porch": 0, "pool_area": 0, "pool_qc": None, "fence": None, "misc_feature": None,
    "misc_val": 0, "mo_sold": 6, "yr_sold": 2009, "sale_type": "WD ",
    "sale_condition": "Normal", "sale_price": 150000,
}


def row(order_no, **changes):
    r = dict(BASE, order_no=order_no, **changes)
    return tuple(r[f.name] for f in SALE_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, SALE_SCHEMA)
