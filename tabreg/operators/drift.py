"""Drift of a table's columns against a reference table, by total variation distance.

A value's class is its exact text, its place among the reference deciles if it is a number, or
null. Drift is half the summed difference of class shares: 0 for equal shares, 1 for none shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import col
from tabreg.operators.cleaning import is_numeric

NULL_CLASS = "null"


def decile_cuts(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Distinct deciles of each column, each an actual value: the first to reach k tenths."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), col(c).cast("double").alias("v"))
                                for c in columns]))
    counts = (df.select(cells.alias("e")).select("e.*").where("v is not null")
              .groupBy("name", "v").agg(F.count(F.lit(1)).alias("k")))
    upto = F.sum("k").over(Window.partitionBy("name").orderBy("v"))
    total = F.sum("k").over(Window.partitionBy("name"))
    ranked = counts.select("name", "v", upto.alias("upto"), total.alias("total"))
    cuts = ranked.groupBy("name").agg(F.array(*[
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * k, F.col("v"))) for k in range(1, 10)]).alias("cuts"))
    found = {r["name"]: sorted(set(r["cuts"])) for r in cuts.collect()}
    return {c: found.get(c, []) for c in columns}


def value_classes(df: DataFrame, columns: list[str], cuts: dict[str, list[float]]) -> F.Column:
    """One struct (column_name, class) per column of a row."""
    def label(c: str) -> F.Column:
        if c not in cuts:
            text = F.concat(F.lit("="), col(c).cast("string"))
        else:
            below = sum((F.when(col(c) > cut, 1).otherwise(0) for cut in cuts[c]), F.lit(0))
            text = F.when(col(c).isNotNull(), below.cast("string"))
        return F.coalesce(text, F.lit(NULL_CLASS))

    return F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), label(c).alias("class")) for c in columns]))


def column_drift(batch: DataFrame, reference: DataFrame, columns: list[str], period: str) -> DataFrame:
    """Per period of `batch` and column: n, drift from `reference`, and share of unseen texts.

    Classes that only the reference has need no rows: their shares are what the shared classes
    leave of 1.
    """
    numbers = [c for c in columns if is_numeric(reference.schema[c].dataType)]
    cuts = decile_cuts(reference, numbers) if numbers else {}
    rows = reference.count()
    usual = (reference.select(value_classes(reference, columns, cuts).alias("e")).select("e.*")
             .groupBy("column_name", "class").agg((F.count(F.lit(1)) / F.lit(float(max(rows, 1)))).alias("usual")))
    counts = (batch.select(period, value_classes(batch, columns, cuts).alias("e")).select(period, "e.*")
              .groupBy(period, "column_name", "class").agg(F.count(F.lit(1)).alias("k")))
    sizes = batch.groupBy(period).agg(F.count(F.lit(1)).alias("n"))
    share, before = F.col("k") / F.col("n"), F.coalesce("usual", F.lit(0.0))
    unseen = F.when(F.col("usual").isNull() & (F.col("class") != NULL_CLASS), share).otherwise(0.0)
    known = F.lit(1.0 if rows else 0.0)
    return (counts.join(F.broadcast(sizes), period).join(usual, ["column_name", "class"], "left")
            .groupBy(period, "column_name", "n")
            .agg(((known + F.sum(F.abs(share - before) - before)) / 2).alias("drift"), F.sum(unseen).alias("unseen"))
            .select(period, "column_name", F.col("n").cast("long"), F.greatest("drift", F.lit(0.0)).alias("drift"),
                    F.when(~F.col("column_name").isin(numbers), F.col("unseen")).alias("unseen_share")))
