"""Feature derivation and encoding of cleaned sale rows.

Derivations, ordinal codes and 0/1 indicators are one `select` over the cleaned rows. The
level vocabulary of the indicator columns is fitted once on the training table and stored,
so a scoring batch never changes which columns exist or what they mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.functions.exprs import col
from tabreg.session import compile_wide_rows

# Featured-table columns, in order, with their Spark types.
FEATURED_COLUMNS: list[tuple[str, str]] = (
    [(P.ID_COL, "bigint"), (P.PARCEL_COL, "bigint")]
    + [(c, "int" if c in P.INT_FEATURES else "double") for c in P.BASE_FEATURES]
    + [(P.TARGET, "double")]
    + [(c, "int" if c in P.INT_FEATURES else "double") for c in P.DERIVED_FEATURES]
    + [("dummies", "array<int>")]
)


@dataclass
class Vocabulary:
    """Sorted levels per nominal column; the first level of each is the dropped baseline."""

    columns: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def kept(self) -> list[tuple[str, str]]:
        return [(c, lv) for c in self.columns for lv in self.levels.get(c, [])[1:]]

    def feature_names(self) -> list[str]:
        return [f"{c}_{lv}" for c, lv in self.kept()]

    def rows(self) -> list[tuple]:
        out, pos = [], 0
        for c in self.columns:
            for i, lv in enumerate(self.levels.get(c, [])):
                if i == 0:
                    out.append((c, lv, True, None, f"{c}_{lv}"))
                else:
                    pos += 1
                    out.append((c, lv, False, pos, f"{c}_{lv}"))
        return out

    def to_json(self) -> dict:
        return {"columns": self.columns, "levels": self.levels}

    @classmethod
    def from_json(cls, d: dict) -> "Vocabulary":
        return cls(columns=list(d["columns"]), levels={k: list(v) for k, v in d["levels"].items()})


def fit_vocabulary(df: DataFrame, columns: list[str] = P.ONE_HOT_COLS,
                   max_levels: int = 100_000) -> Vocabulary:
    """Distinct non-null levels of each column, sorted by code point.

    One `explode` + `distinct` over all columns together; only the distinct levels reach
    the driver, and a column with more than `max_levels` levels is refused rather than
    turned into an unbounded number of feature columns.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), col(c).cast("string").alias("v"))
                                for i, c in enumerate(columns)]))
    rows = (df.select(pairs.alias("p")).select("p.c", "p.v")
            .where(F.col("v").isNotNull()).distinct().collect())
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[columns[r["c"]]].append(r["v"])
    for c in columns:
        if len(levels[c]) > max_levels:
            raise ValueError(f"{c} has {len(levels[c])} levels, more than {max_levels}")
        levels[c].sort()  # Python orders text by code point, as Spark's binary order does
    return Vocabulary(columns=list(columns), levels=levels)


def ordinal(c: str, scale: list[str]) -> F.Column:
    """Position of the value in its scale; text outside the scale gives null."""
    kv = []
    for i, v in enumerate(scale):
        kv += [F.lit(v), F.lit(i)]
    return F.try_element_at(F.create_map(*kv), col(c)).cast("int")


def indicator_array(vocab: Vocabulary) -> F.Column:
    """0/1 per kept level, 1 on exact match; null, dropped or unseen levels give all zeros."""
    return F.array(*[F.coalesce((col(c) == F.lit(lv)).cast("int"), F.lit(0))
                     for c, lv in vocab.kept()]).cast("array<int>")


def derived_columns() -> dict[str, F.Column]:
    d = {c: col(c).cast("double") for c in (
        "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "bsmtfin_sf_1", "bsmtfin_sf_2",
        "full_bath", "bsmt_full_bath", "half_bath", "bsmt_half_bath", "wood_deck_sf",
        "open_porch_sf", "enclosed_porch", "screen_porch", "year_built", "year_remod_add")}
    yr = col("yr_sold").cast("string").try_cast("double")
    return {
        "total_sf": d["total_bsmt_sf"] + d["first_flr_sf"] + d["second_flr_sf"],
        "bsmt_fin_sf": d["bsmtfin_sf_1"] + d["bsmtfin_sf_2"],
        "total_baths": d["full_bath"] + d["bsmt_full_bath"]
        + F.lit(0.5) * (d["half_bath"] + d["bsmt_half_bath"]),
        "total_porch_sf": d["wood_deck_sf"] + d["open_porch_sf"] + d["enclosed_porch"]
        + d["screen_porch"],
        "house_age": F.floor(yr) - d["year_built"],
        "remod_age": F.floor(yr) - d["year_remod_add"],
        "remodelled": (d["year_built"] != d["year_remod_add"]).cast("int"),
        "near_negative": F.coalesce(col("condition_1").isin(P.NEAR_NEGATIVE), F.lit(False))
        .cast("int"),
        "near_positive": F.coalesce(col("condition_1").isin(P.NEAR_POSITIVE), F.lit(False))
        .cast("int"),
        "has_deductions": (~col("functional").eqNullSafe(F.lit("Typ"))).cast("int"),
    }


def build_featured(cleaned: DataFrame, vocab: Vocabulary,
                   carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows → featured rows, one output row per input row, in one projection."""
    compile_wide_rows(cleaned.sparkSession)
    derived = derived_columns()
    exprs = [col(c) for c in carry]
    for name, typ in FEATURED_COLUMNS:
        if name == "dummies":
            e = indicator_array(vocab)
        elif name in derived:
            e = derived[name]
        elif name in P.ORDINAL_SCALES:
            e = ordinal(name, P.ORDINAL_SCALES[name])
        elif name == "central_air":
            e = col(name).eqNullSafe(F.lit("Y")).cast("int")
        elif name == "yr_sold":
            e = F.floor(col(name).cast("string").try_cast("double"))
        elif name == P.TARGET and name not in cleaned.columns:
            e = F.lit(None)
        else:
            e = col(name)
        exprs.append(e.cast(typ).alias(name))
    return cleaned.select(*exprs)


def model_feature_names(vocab: Vocabulary) -> list[str]:
    """Model features: featured columns except ids and target, then one per kept level."""
    return list(P.BASE_FEATURES) + list(P.DERIVED_FEATURES) + vocab.feature_names()


def feature_vector(featured: DataFrame) -> F.Column:
    """All model features of a featured row as one array<double>, in model order."""
    base = F.array(*[col(c).cast("double") for c in P.BASE_FEATURES + P.DERIVED_FEATURES])
    return F.concat(base, F.transform(F.col("dummies"), lambda v: v.cast("double")))


def feature_validation_report(featured: DataFrame, expected_rows: int | None,
                              target: str = P.TARGET) -> DataFrame:
    """Nulls, text columns, target presence and row count of a featured table: one row."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    null_terms = []
    for f in featured.schema.fields:
        if f.dataType.typeName() == "array":
            null_terms.append(F.sum(F.coalesce(
                F.size(F.filter(col(f.name), lambda v: v.isNull())), F.lit(0))
                + F.when(col(f.name).isNull(), 1).otherwise(0)))
        else:
            null_terms.append(F.count_if(col(f.name).isNull()))
    total = null_terms[0]
    for t in null_terms[1:]:
        total = total + t
    aggs.append(total.cast("long").alias("null_cells"))
    text_cols = [f.name for f in featured.schema.fields if f.dataType.typeName() == "string"]
    row = featured.agg(*aggs)
    return row.select(
        F.col("row_count").cast("long"),
        F.lit(expected_rows).cast("long").alias("expected_rows"),
        (F.col("row_count") == F.lit(expected_rows)).alias("count_ok"),
        F.col("null_cells"),
        F.array(*[F.lit(t) for t in text_cols]).cast("array<string>").alias("text_columns"),
        F.lit(target in featured.columns).alias("target_present"),
    )
