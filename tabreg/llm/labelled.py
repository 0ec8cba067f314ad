"""A bounded, reproducible sample of labelled texts, and training on it in a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tabreg.functions.shipping import ship_by_value


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    max_rows: int) -> DataFrame:
    """doc_id, text, label of at most `max_rows` labelled documents: those of smallest id hash.

    `learn` is a condition on `doc_id`. Null labels are left out; a document labelled twice
    counts with its smallest label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn)
              .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_in_one_task(sample: DataFrame, train: Callable, schema: str):
    """The one row that `train(batches)` makes of the whole (bounded) sample, brought here."""
    rows = sample.repartition(1).mapInArrow(train, schema).collect()
    return rows[0] if rows else None


ship_by_value(__name__)
