"""Rendezvous hashing: records choose the shard that scores highest for their key.

Key and shard number alone decide a shard's score, so adding a shard moves only the records
that the new shard wins, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BUCKETS = 1024
COPIES_AT_ONCE = 65_536


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of a key; null keys are one key like any other.

    A shard's draw is exponential with its weight as the rate, and the smallest draw wins. The
    key is hashed as text, so integer widths do not matter.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    key = F.col(key) if isinstance(key, str) else key
    seed = F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), key.isNull())

    def draw(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(seed, F.lit(shard)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weights[shard]))

    if len(weights) == 1:
        return F.lit(0)
    best = F.least(*[F.struct(draw(s).alias("draw"), F.lit(s).alias("shard"))
                     for s in range(len(weights))])
    return best["shard"]


def number_in_groups(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order fixed by their content.

    Equal rows are counted before they move and written out again afterwards, so a key that
    holds a large share of the rows is no burden. Groups are cut into buckets by key hash;
    the table of bucket offsets has at most groups x 1024 rows.
    """
    columns = rows.columns
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(BUCKETS)))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    before = (Window.partitionBy(group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(group, "_bucket",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    counted = (bucketed.groupBy(*columns, "_bucket").agg(F.count("*").alias("_copies"))
               .withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
               .join(F.broadcast(offsets), [group, "_bucket"]))
    last = F.col("_copies") - 1
    chunk_last = F.least(F.col("_chunk") + COPIES_AT_ONCE - 1, last)
    return (counted
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last,
                                                       F.lit(COPIES_AT_ONCE).cast("long"))))
            .withColumn("_copy", F.explode(F.sequence("_chunk", chunk_last)))
            .select(*columns, (F.col("_offset") + F.col("_before") + F.col("_copy")).alias(name)))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place among 16 equal shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * 16).alias("shard"),
        rendezvous_shard("doc_id", [1.0] * 17).alias("grown_shard"))
    return number_in_groups(rows, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
