"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference safe for any name (names may hold spaces or punctuation)."""
    return F.col("`" + name.replace("`", "``") + "`")


def round_even(c: Column, digits: int = 0) -> Column:
    """Round half to even, as NumPy does: 2.5 -> 2, 3.5 -> 4.

    Spark's `bround` works in decimal and so differs from binary rounding on values such as
    1.015; `rint` of the scaled value matches NumPy exactly.
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def round_to_long(c: Column) -> Column:
    return F.rint(c).cast("long")


def hash_bucket(id_col: Column, salt: str, modulus: int) -> Column:
    """Integer of the first 8 hex digits of md5('<salt>:<id>'), modulo `modulus`.

    It depends only on the id and the salt, never on row order or partitioning.
    """
    text = F.concat(F.lit(salt + ":"), id_col.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (h % F.lit(modulus)).cast("int")


def split_label(id_col: Column, seed: int = 42, test_percent: int = 20) -> Column:
    return F.when(hash_bucket(id_col, str(seed), 100) < test_percent, F.lit("test")) \
        .otherwise(F.lit("train"))


def fold_number(id_col: Column, seed: int = 42, folds: int = 5) -> Column:
    return hash_bucket(id_col, f"{seed}-fold", folds)


def is_missing_token(c: Column, tokens: list[str]) -> Column:
    return c.isin(tokens)


def null_tokens(c: Column, tokens: list[str]) -> Column:
    """Null when the text equals a missing-value token exactly; the value otherwise."""
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null with < 2 pairs or zero variance.

    Spark's `corr` raises on zero variance under ANSI mode, so r is built from its parts.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    cov = F.covar_samp(xs, ys)
    sx = F.stddev_samp(xs)
    sy = F.stddev_samp(ys)
    denom = sx * sy
    r = F.try_divide(cov, F.when(denom > 0, denom))
    # Clamp the rounding noise that can push |r| a hair past 1; `least` would turn a null into 1.
    return F.when((F.count(xs) >= 2) & r.isNotNull(),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pairs(x: Column, y: Column) -> Column:
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of [lo, hi], the last bin closed; lo == hi puts all in bin 1."""
    raw = F.floor(F.try_divide((value - lo) * F.lit(float(bins)), hi - lo)).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def text_of_number(c: Column) -> Column:
    """Number as text without a trailing '.0' when it is whole."""
    d = c.cast("double")
    return F.when(d.isNull(), F.lit(None).cast("string")) \
        .when(d == F.floor(d), d.cast("long").cast("string")) \
        .otherwise(d.cast("string"))
