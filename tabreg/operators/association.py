"""How closely text columns are tied: counts of value pairs for all column pairs in one pass."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tabreg.functions.exprs import col
from tabreg.functions.shipping import ship_by_value


def pair_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """a, b, value_a, value_b, n: rows that hold both values, for each pair a < b of column places.

    Tasks count their batches on dictionary codes and send distinct value pairs only.
    """
    def run(batches):
        for batch in batches:
            coded = [c.dictionary_encode() for c in batch.columns]
            codes = [c.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for c in coded]
            for a, b in itertools.combinations(range(len(columns)), 2):
                both = (codes[a] >= 0) & (codes[b] >= 0)
                width = max(len(coded[b].dictionary), 1)
                cells, n = np.unique(codes[a][both] * width + codes[b][both], return_counts=True)
                if len(cells):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cells), a, np.int32)), pa.array(np.full(len(cells), b, np.int32)),
                         coded[a].dictionary.take(pa.array(cells // width)), coded[b].dictionary.take(pa.array(cells % width)),
                         pa.array(n)], ["a", "b", "value_a", "value_b", "n"])

    counted = df.select(*map(col, columns)).mapInArrow(run, "a int, b int, value_a string, value_b string, n long")
    return counted.groupBy("a", "b", "value_a", "value_b").agg(F.sum("n").alias("n"))


def text_association(df: DataFrame, columns: list[str]) -> DataFrame:
    """field_a, field_b, n, same_share, cramers_v for each pair of text columns, in their order.

    Only rows with both values count: n of them, the share in which the texts are equal, and
    Cramer's V of the table of counts. The shares are null without such rows, V also if a column
    has a single value there.
    """
    cells = pair_counts(df, columns)
    of_a, of_b = (F.sum("n").over(Window.partitionBy("a", "b", v)) for v in ("value_a", "value_b"))
    cells = cells.select("*", of_a.alias("of_a"), of_b.alias("of_b"))
    share = F.col("n") / F.col("of_a") * (F.col("n") / F.col("of_b"))
    found = cells.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("value_a") == F.col("value_b"), F.col("n")).otherwise(0)).alias("same"),
        F.sum(share).alias("squares"), F.sum(F.col("n") / F.col("of_a")).alias("levels_a"), F.sum(F.col("n") / F.col("of_b")).alias("levels_b"))
    fewer = F.rint(F.least("levels_a", "levels_b")) - 1
    v = F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("squares") - 1) / fewer)))
    pairs = df.sparkSession.createDataFrame(
        [(a, b, columns[a], columns[b]) for a, b in itertools.combinations(range(len(columns)), 2)],
        "a int, b int, field_a string, field_b string")
    return pairs.join(found, ["a", "b"], "left").select(
        "field_a", "field_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.col("same") / F.col("n")).alias("same_share"), F.when(fewer > 0, v).alias("cramers_v"))


ship_by_value(__name__)
