"""Cleaning: missing-token nulls, drops, absence fills, learned imputation and code casts.

Imputation is learned once (`fit_cleaning`) and stored as plain values, so cleaning a row
never depends on the batch it arrives in: the same fitted values clean the training table,
each new listing and a one-row batch alike.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg import presets as P
from tabreg.functions.exprs import col, null_tokens, text_of_number

log = logging.getLogger(__name__)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_missing_tokens(df: DataFrame, tokens: list[str] = P.MISSING_TOKENS) -> DataFrame:
    """Text equal to a missing-value token becomes null; exact match, no trimming."""
    strings = set(string_columns(df))
    return df.select(*[null_tokens(col(c), tokens).alias(c) if c in strings else col(c)
                       for c in df.columns])


def null_fields(columns: list[str]) -> F.Column:
    """Names of the null fields of a row, in column order (empty array when none)."""
    names = F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in columns])
    return F.filter(names, lambda x: x.isNotNull())


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the listed columns, ignoring any that are absent."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def fill_absences(df: DataFrame, none_cols: list[str], zero_cols: list[str],
                  none_text: str = "None") -> DataFrame:
    """Null means 'has none': text columns take `none_text`, numeric columns 0."""
    nc = {c for c in none_cols if c in df.columns}
    zc = {c for c in zero_cols if c in df.columns}
    out = []
    for c in df.columns:
        if c in nc:
            out.append(F.coalesce(col(c), F.lit(none_text)).alias(c))
        elif c in zc:
            out.append(F.coalesce(col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def numbers_to_double(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Cast numeric columns to double, except the listed ones (ids keep their type)."""
    return df.select(*[col(c).cast("double").alias(c)
                       if is_numeric(df.schema[c].dataType) and c not in keep else col(c)
                       for c in df.columns])


@dataclass
class CleaningValues:
    """Fill values learned from a training table."""

    group_col: str
    key_col: str
    group_medians: dict[str, float] = field(default_factory=dict)
    global_medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, d: dict) -> "CleaningValues":
        return cls(**d)


@dataclass
class CleaningSpec:
    """What the cleaning stage does to a raw sale record table."""

    id_cols: tuple[str, ...] = (P.ID_COL, P.PARCEL_COL)
    tokens: list[str] = field(default_factory=lambda: list(P.MISSING_TOKENS))
    drop: list[str] = field(default_factory=lambda: list(P.CLEAN_DROP))
    fill_none: list[str] = field(default_factory=lambda: list(P.FILL_NONE))
    fill_zero: list[str] = field(default_factory=lambda: list(P.FILL_ZERO))
    group_col: str = P.GROUP_MEDIAN_COL
    key_col: str = P.GROUP_MEDIAN_KEY
    mode_cols: list[str] = field(default_factory=lambda: list(P.MODE_COLS))
    code_cols: list[str] = field(default_factory=lambda: list(P.CODE_COLS))
    approx_error: float | None = None


def prepare_for_imputation(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Drop, fill absences and widen numbers: the state that imputation is fitted on."""
    df = drop_columns(raw, spec.drop)
    df = fill_absences(df, spec.fill_none, spec.fill_zero)
    return numbers_to_double(df, spec.id_cols)


def median_of(c: F.Column, approx_error: float | None) -> F.Column:
    """Exact median (two middle values averaged), or approximate within the rank error."""
    if approx_error is None:
        return F.median(c)
    accuracy = max(1, int(round(1.0 / approx_error)))
    return F.percentile_approx(c, 0.5, accuracy).cast("double")


def fit_imputation(prepared: DataFrame, spec: CleaningSpec) -> CleaningValues:
    """Learn group medians, then global medians after the group fill, and modes.

    Each is one aggregate job; the exact median buffers a group's distinct values with
    their counts (partial aggregation merges them), so memory follows distinct values, not
    rows. `spec.approx_error` switches to bounded-memory approximate medians.
    """
    g, k = spec.group_col, spec.key_col
    groups = (prepared.where(col(k).isNotNull() & col(g).isNotNull())
              .groupBy(col(k).alias("key"))
              .agg(median_of(col(g), spec.approx_error).alias("m"))
              .collect())
    group_medians = {r["key"]: float(r["m"]) for r in groups}
    filled = apply_group_median(prepared, g, k, group_medians, None)
    nums = numeric_columns(filled, spec.id_cols)
    meds = filled.agg(*[median_of(col(c), spec.approx_error).alias(c) for c in nums]).first()
    global_medians = {c: (None if meds[c] is None else float(meds[c])) for c in nums}
    modes = {}
    for m in spec.mode_cols:
        top = (prepared.where(col(m).isNotNull()).groupBy(col(m).alias("v")).count()
               .orderBy(F.desc("count"), F.asc("v")).first())
        modes[m] = None if top is None else top["v"]
    return CleaningValues(group_col=g, key_col=k, group_medians=group_medians,
                          global_medians=global_medians, modes=modes)


def _lookup(mapping: dict, key: F.Column) -> F.Column:
    if not mapping:
        return F.lit(None).cast("double")
    kv = []
    for a, b in sorted(mapping.items()):
        kv += [F.lit(a), F.lit(float(b))]
    return F.try_element_at(F.create_map(*kv), key)


def apply_group_median(df: DataFrame, g: str, k: str, medians: dict[str, float],
                       fallback: float | None) -> DataFrame:
    """Fill `g` from its group's stored median; unseen or null keys use `fallback`."""
    filled = F.coalesce(col(g), _lookup(medians, col(k)),
                        F.lit(fallback).cast("double"))
    return df.select(*[filled.alias(c) if c == g else col(c) for c in df.columns])


def apply_imputation(df: DataFrame, values: CleaningValues) -> DataFrame:
    g = values.group_col
    group_fill = F.coalesce(col(g), _lookup(values.group_medians, col(values.key_col)),
                            F.lit(values.global_medians.get(g)).cast("double"))
    out = []
    for c in df.columns:
        if c == g:
            out.append(group_fill.alias(c))
        elif c in values.modes:
            out.append(F.coalesce(col(c), F.lit(values.modes[c])).alias(c))
        elif c in values.global_medians and values.global_medians[c] is not None:
            out.append(F.coalesce(col(c), F.lit(values.global_medians[c])).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def cast_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Integer codes that are labels become text ('20', never '20.0')."""
    cs = set(cols)
    return df.select(*[text_of_number(col(c)).alias(c) if c in cs else col(c)
                       for c in df.columns])


def fit_cleaning(raw: DataFrame, spec: CleaningSpec | None = None) -> CleaningValues:
    """Fit the cleaning stage on raw rows whose missing tokens are already null."""
    spec = spec or CleaningSpec()
    return fit_imputation(prepare_for_imputation(raw, spec), spec)


def apply_cleaning(raw: DataFrame, values: CleaningValues,
                   spec: CleaningSpec | None = None) -> DataFrame:
    """Clean raw rows (missing tokens already null) with stored values; no row is lost."""
    spec = spec or CleaningSpec()
    df = prepare_for_imputation(raw, spec)
    df = apply_imputation(df, values)
    return cast_codes(df, spec.code_cols)


def cleaning_report(df: DataFrame) -> DataFrame:
    """Null count per column, with the table's shape on every row. One aggregate job."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(col(c).isNull()).alias(f"n{i}")
                      for i, c in enumerate(df.columns)])
    ncols = len(df.columns)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return (counts.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows"))
            .select(F.col("e.column_name").alias("column_name"),
                    F.col("e.position").cast("int").alias("position"),
                    F.col("e.null_count").cast("long").alias("null_count"),
                    F.col("__rows").cast("long").alias("row_count"),
                    F.lit(ncols).cast("int").alias("column_count")))


def warn_on_nulls(report_rows: list) -> None:
    """Log the cleaning check: warns, never fails."""
    total = sum(r["null_count"] for r in report_rows)
    if report_rows:
        shape = (report_rows[0]["row_count"], report_rows[0]["column_count"])
        if total:
            bad = [r["column_name"] for r in report_rows if r["null_count"]]
            log.warning("cleaned table %s still has %d nulls in %s", shape, total, bad)
        else:
            log.info("cleaned table %s has no nulls", shape)
