"""Packing by powers of two: documents cut into pieces whose lengths are binary digits.

A document of n tokens becomes n // max_length pieces of max_length, then one piece for each
binary digit of the rest, longest first. Every piece is a sequence of its own, so no sequence
crosses documents and none needs padding; sequences of equal length form the buckets from
which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.tokenizer import WordEncoder, tokenizer_json
from tabreg.llm.words import text_slices


def binary_pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of n tokens; `longest` is a power of two."""
    start = 0
    while start < n:
        length = min(longest, 1 << ((n - start).bit_length() - 1))
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer: str, max_length: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, ids, sequence_id.

    `ids` holds the tokens as little-endian unsigned 32-bit numbers; `end_id` closes each
    document. A null or empty text gives the end alone. Rows are packed one by one, so
    repeated or null ids need no care, and only `doc_id` and `text` are read. The plan is
    narrow: no shuffle, and a lost task is redone alone.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = end_id.to_bytes(4, "little")
    key = docs.schema["doc_id"]
    schema = T.StructType([key, T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()),
                           T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches):
        encoder = WordEncoder(tokenizer)
        for part, texts in text_slices(batches):
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(texts):
                tokens = encoder.encode(text) + end
                total = len(tokens) // 4
                for start, length in binary_pieces(total, max_length):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(tokens[4 * start:4 * (start + length)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, ready to be read in batches of equal length."""
    sequences.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored sequences; a filter on `length` reads that bucket alone."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and where they lie, with a checksum of their ids."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_json())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


ship_by_value(__name__)
