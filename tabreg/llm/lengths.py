"""Exact histogram of encoded document lengths, with suffix sums for every context limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.tokenizer import WordEncoder, tokenizer_json
from tabreg.llm.words import WordTable, text_slices

BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """length, documents: how many documents have each number of tokens.

    A null or empty text has length 0; each row counts once, repeated rows included.
    """
    def count(batches):
        encoder = WordEncoder(tokenizer)
        sizes = WordTable(lambda word: len(encoder.encode_word(word)) // 4)
        for _, texts in text_slices(batches):
            lengths = [sum(map(sizes.__getitem__, text.split())) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(lengths, np.int64))], ["length"])

    return (docs.select("text").mapInArrow(count, "length long")
            .groupBy("length").agg(F.count("*").alias("documents")))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add documents_longer, tokens_longer, share_within and truncated_tokens to each length.

    With a context limit of `length`: documents_longer are cut, share_within is the share of
    documents that fit (the quantile of that length), and truncated_tokens is what remains of
    the corpus, the sum of min(document length, limit). Lengths are summed in blocks, so no
    task sees more than one block's lengths or the list of blocks.
    """
    tokens = F.col("length") * F.col("documents")
    rows = histogram.withColumns({"tokens": tokens, "block": F.floor(F.col("length") / BLOCK)})
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    blocks = (rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
                      F.sum("d").over(every).alias("all_d"), F.sum("t").over(every).alias("all_t")))
    inside = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    longer_d = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("later_d")
    longer_t = F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("later_t")
    return (rows.join(blocks, "block")
            .withColumns({"documents_longer": longer_d, "tokens_longer": longer_t})
            .select("length", "documents", "tokens", "documents_longer", "tokens_longer",
                    (1 - F.col("documents_longer") / F.col("all_d")).alias("share_within"),
                    (F.col("all_t") - F.col("tokens_longer")
                     + F.col("length") * F.col("documents_longer")).alias("truncated_tokens")))


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Every length that documents have, with totals and truncated totals at that limit."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return with_suffix_sums(length_histogram(docs, tokenizer_json()))


ship_by_value(__name__)
