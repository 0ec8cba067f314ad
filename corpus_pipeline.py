"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables) and works on all that the stage before it
kept. Between stages the documents are written as Parquet to the cluster's shared folder and
read again, so a lost executor never costs more than the current stage. The packed sequences are
stored in buckets of equal length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabreg.llm import contamination, packing, quality, simhash, toxicity
from tabreg.llm.tokenizer import tokenizer_json
from tabreg.session import checkpoint_root


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality.fit_quality(spark.read.parquet(f"{tables}/documents.parquet"),
                                  spark.read.parquet(f"{tables}/labels.parquet"),
                                  quality.training_side())
    return quality.keep_good(docs, weights)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without toxic sentences."""
    weights = toxicity.fit_toxicity(spark.read.parquet(f"{tables}/documents.parquet"),
                                    spark.read.parquet(f"{tables}/labels.parquet"),
                                    toxicity.training_side())
    return toxicity.drop_toxic(docs, weights)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: 3-word shingles, at most 2 bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining documents as token sequences of power-of-two lengths up to 4096."""
    return packing.pack_documents(docs, tokenizer_json(), max_length=4096)


STAGES = [
    ("quality", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder; returns the packed sequences."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    *selecting, (_, packing_stage) = STAGES
    for number, (_, stage) in enumerate(selecting):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    sequences = packing_stage(spark, docs, tables)
    packing.write_buckets(sequences, f"{folder}/buckets")
    return packing.read_buckets(spark, f"{folder}/buckets", sequences.schema)
