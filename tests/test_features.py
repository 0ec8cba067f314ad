from pyspark.sql import functions as F

from sale_rows import frame, row
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE


def featured(spark, rows):
    raw = C.null_missing_tokens(frame(spark, rows))
    values = C.fit_cleaning(raw)
    cleaned = C.apply_cleaning(raw, values)
    vocab = FE.fit_vocabulary(cleaned)
    return {r["order_no"]: r for r in FE.build_featured(cleaned, vocab).collect()}, vocab


def test_preset_rows(spark):
    rows = [
        row(1),
        row(2, first_flr_sf=3800, total_bsmt_sf=2400, bsmtfin_sf_1=2200,
            bsmtfin_type_1="GLQ", full_bath=3, year_built=2010, year_remod_add=2010),
        row(3, first_flr_sf=750, total_bsmt_sf=400, year_built=1900, year_remod_add=1900,
            garage_type=None, garage_yr_blt=None, garage_finish=None, central_air="N",
            functional="Maj1", condition_1="RRAn", heating_qc="Fa"),
        row(4, year_built=2010, year_remod_add=2010, yr_sold=2010),
        row(5, year_built=1925, year_remod_add=2008, first_flr_sf=900, second_flr_sf=900),
        row(6, ms_zoning="C (all)", condition_1="Feedr"),
    ]
    f, vocab = featured(spark, rows)
    b = f[1]
    assert (b.total_sf, b.bsmt_fin_sf, b.total_baths, b.total_porch_sf) == (1900, 0, 1.0, 0)
    assert (b.house_age, b.remod_age, b.remodelled) == (34, 34, 0)
    assert (b.near_negative, b.near_positive, b.has_deductions, b.central_air) == (0, 0, 0, 1)
    assert (b.exter_qual, b.bsmt_qual, b.heating_qc, b.kitchen_qual) == (3, 3, 3, 3)
    assert (b.bsmt_exposure, b.bsmtfin_type_1, b.garage_finish, b.paved_drive) == (1, 1, 1, 2)
    big = f[2]
    assert (big.total_sf, big.bsmt_fin_sf, big.bsmtfin_type_1, big.total_baths) == (6200, 2200, 6, 3.0)
    assert (big.house_age, big.remod_age) == (-1, -1)
    dmg = f[3]
    assert (dmg.total_sf, dmg.house_age, dmg.garage_finish, dmg.central_air) == (1150, 109, 0, 0)
    assert (dmg.has_deductions, dmg.near_negative, dmg.heating_qc) == (1, 1, 2)
    new = f[4]
    assert (new.house_age, new.remod_age, new.remodelled) == (0, 0, 0)
    old = f[5]
    assert (old.total_sf, old.house_age, old.remod_age, old.remodelled) == (2600, 84, 1, 1)
    assert f[6].near_negative == 1
    assert vocab.levels["ms_zoning"][0] == "C (all)"  # code-point order: it is the dropped level


def test_unseen_and_null_levels_encode_as_zeros(spark):
    raw = C.null_missing_tokens(frame(spark, [row(1), row(2, neighborhood="Gilbert")]))
    values = C.fit_cleaning(raw)
    vocab = FE.fit_vocabulary(C.apply_cleaning(raw, values))
    batch = C.null_missing_tokens(frame(spark, [row(3, neighborhood="Unseen"),
                                                row(4, neighborhood=None)]))
    out = FE.build_featured(C.apply_cleaning(batch, values), vocab).collect()
    idx = [i for i, (c, _) in enumerate(vocab.kept()) if c == "neighborhood"]
    for r in out:
        assert all(r.dummies[i] == 0 for i in idx)
        assert len(r.dummies) == len(vocab.kept())


def test_one_row_batch_encodes_like_full_batch(spark):
    rows = [row(1), row(2, neighborhood="Gilbert", house_style="2Story")]
    raw = C.null_missing_tokens(frame(spark, rows))
    values = C.fit_cleaning(raw)
    vocab = FE.fit_vocabulary(C.apply_cleaning(raw, values))
    full = {r.order_no: r for r in FE.build_featured(C.apply_cleaning(raw, values), vocab).collect()}
    alone = FE.build_featured(C.apply_cleaning(raw.where(F.col("order_no") == 2), values),
                              vocab).collect()[0]
    assert alone == full[2]


def test_missing_tokens_are_exact(spark):
    raw = C.null_missing_tokens(frame(spark, [row(1, exter_qual=" TA", kitchen_qual="NA",
                                                  sale_type="WD ", fence="")]))
    r = raw.collect()[0]
    assert r.exter_qual == " TA" and r.kitchen_qual is None and r.sale_type == "WD "
    assert r.fence is None


def test_cleaning_fills_and_group_median(spark):
    rows = [row(1, lot_frontage=60), row(2, lot_frontage=80), row(3, lot_frontage=None),
            row(4, neighborhood="Other", lot_frontage=None), row(5, neighborhood=None,
                                                                 lot_frontage=None),
            row(6, electrical=None), row(7, electrical="FuseA"), row(8, electrical="FuseA")]
    raw = C.null_missing_tokens(frame(spark, rows))
    values = C.fit_cleaning(raw)
    cleaned = {r.order_no: r for r in C.apply_cleaning(raw, values).collect()}
    assert cleaned[3].lot_frontage == 70.0  # NAmes median of 60, 70 (defaults), 80
    assert cleaned[4].lot_frontage == values.global_medians["lot_frontage"]
    assert cleaned[5].lot_frontage == values.global_medians["lot_frontage"]
    assert cleaned[6].electrical == "SBrkr"
    assert cleaned[1].ms_subclass == "20" and cleaned[1].yr_sold == "2009"
    assert cleaned[1].fireplace_qu == "None"


def test_raw_csv_round_trip_keeps_text_and_tokens(spark, tmp_path):
    from tabreg import presets as P
    from tabreg.sources.tables import SALE_SCHEMA, read_csv_declared, write_table
    raw = frame(spark, [row(1, sale_type="WD ", alley=None, kitchen_qual="NA"), row(2)])
    path = str(tmp_path / "sales_csv")
    write_table(raw, path, fmt="csv")
    back = {r.order_no: r for r in read_csv_declared(spark, path, SALE_SCHEMA,
                                                     P.MISSING_TOKENS).collect()}
    assert back[1].sale_type == "WD " and back[1].alley is None
    assert back[1].kitchen_qual is None and back[1].sale_price == 150000
