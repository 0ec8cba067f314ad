"""Token sequences written in training order: shards of fixed stride that can be resumed anywhere.

Token streams are cut into sequences of equal length and numbered. A keyed Feistel network
with cycle-walking permutes the numbers 0 to n - 1, which gives every sequence its slot in
the training order without sorting random keys. Shard s holds slots s * rows to
(s + 1) * rows - 1 in order, so a reader finds any slot by division.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.tokenizer import WordEncoder, tokenizer_json
from tabreg.llm.words import text_slices
from tabreg.session import checkpoint_root

ROUNDS = 4
LARGEST_ID = 0xFFFF


@dataclass(frozen=True)
class Layout:
    """Tokens per sequence, sequences per shard, end-of-document id and permutation key."""
    length: int = 2048
    shard_rows: int = 8192
    end_id: int = 2
    key: int = 20_240_229


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A one-to-one shuffle of 0 to size - 1, fixed by the key."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key * 2 + 1) * (r + 1) % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33)) & mask
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def sequence_schema(key: T.DataType) -> T.StructType:
    """Columns of the cut sequences; `documents` holds ids of the documents' own type."""
    return (T.StructType().add("part", "integer").add("place", "long").add("tokens", "integer")
            .add("documents", T.ArrayType(key)).add("ids", "binary"))


def token_sequences(docs: DataFrame, tokenizer: str, layout: Layout) -> DataFrame:
    """Each partition's documents, end to end, cut into sequences of 16-bit token ids.

    The last sequence of a partition is padded with the end id; `tokens` tells how many are
    real. Null and empty texts add their end id. `documents` lists the ids found in a sequence.
    A text of any length is encoded whole; a tokenizer with ids above 16 bits is refused.
    """
    if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, layout.end_id) > LARGEST_ID:
        raise ValueError("sequences store 16-bit token ids; this tokenizer has larger ones")
    width, end = 2 * layout.length, layout.end_id.to_bytes(2, "little")
    schema = sequence_schema(docs.schema["doc_id"].dataType)
    arrow = to_arrow_schema(schema)

    def cut(batches):
        encoder, part_id, place = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        rest, owners = b"", []

        def batch(rows):
            nonlocal place
            numbers = range(place, place + len(rows))
            place += len(rows)
            columns = [[part_id] * len(rows), numbers, *zip(*rows)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for part, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), texts):
                stream = rest + np.frombuffer(encoder.encode(text), "<u4").astype("<u2").tobytes() + end
                owners.append(doc_id)
                cuts = range(width, len(stream) + 1, width)
                for stop in cuts:
                    rows.append((layout.length, owners, stream[stop - width:stop]))
                    owners = [doc_id]
                rest = stream[len(cuts) * width:]
                if not rest:
                    owners = []
            if rows:
                yield batch(rows)
        if rest:
            padded = rest + end * (layout.length - len(rest) // 2)
            yield batch([(len(rest) // 2, owners, padded)])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def write_training_order(docs: DataFrame, tokenizer: str, path: str, layout: Layout = Layout()) -> None:
    """Write every sequence to its slot under `path`: folders shard=0, 1, ... of `shard_rows` rows.

    Sequences are stored before they are counted, so that a task redone later cannot number
    them otherwise. An empty table gives no shard.
    """
    spark = docs.sparkSession
    sequences = token_sequences(docs, tokenizer, layout)
    sequences.write.option("compression", "zstd").parquet(f"{path}/sequences")
    stored = spark.read.schema(sequences.schema).parquet(f"{path}/sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    total = stored.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, layout.key))

    (stored.join(F.broadcast(parts), "part")
     .withColumn("slot", slot(F.col("first") + F.col("place")))
     .withColumn("shard", F.floor(F.col("slot") / layout.shard_rows).cast("int"))
     .select("shard", "slot", "tokens", "documents", "ids")
     .repartitionById(max(1, -(-total // layout.shard_rows)), "shard")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(f"{path}/shards"))


def read_from(spark: SparkSession, path: str, slot: int = 0, layout: Layout = Layout(),
              key: T.DataType = T.LongType()) -> DataFrame:
    """The sequences from `slot` on; earlier shards are not opened. `key` is the type of the ids."""
    schema = T.StructType([*T.StructType().add("slot", "long"), *sequence_schema(key)[2:]]).add("shard", "integer")
    shards = spark.read.schema(schema).parquet(f"{path}/shards")
    return shards.where((F.col("shard") >= slot // layout.shard_rows) & (F.col("slot") >= slot))


def ordered_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents in training order and reports what each slot holds."""
    path = f"{checkpoint_root(spark)}/training-order-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_training_order(docs, tokenizer_json(), path)
    return read_from(spark, path, key=docs.schema["doc_id"].dataType).select(
        "slot", "shard", F.pmod("slot", F.lit(Layout().shard_rows)).alias("row"), "tokens", "documents",
        F.crc32("ids").alias("ids_crc32"))


ship_by_value(__name__)
