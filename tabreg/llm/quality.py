"""Text quality: logistic regression on hashed word 1- and 2-grams, trained online (FTRL).

Follow-the-regularised-leader keeps two numbers per weight and leaves rare features at zero.
A text's features are the counts of its n-grams over the square root of their number, so a
score is one sparse dot product and long texts weigh as much as short ones.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.labelled import labelled_sample, train_in_one_task
from tabreg.llm.words import WordTable, text_slices

MAX_TRAINING_DOCUMENTS = 12_000


@dataclass(frozen=True)
class FtrlSettings:
    bits: int = 18
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 4


def word_and_marks(word: bytes) -> int:
    """Hashes of a word and of the marks behind it (0 if none), packed into 64 bits.

    Case is kept: a shouted word is another word.
    """
    core = word.rstrip(b".,;:!?%$&*#|\"')(")
    marks = word[len(core):]
    return (zlib.crc32(core) | 1 if core else 0) << 32 | (zlib.crc32(marks) | 1 if marks else 0)


class NgramHasher:
    """Slots of a text's word 1- and 2-grams in a table of 2**bits weights; slot 0 is the bias.

    A word straight after itself is one and the same 2-gram whatever the word, in slot 1.
    """

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.table = WordTable(word_and_marks)

    def slots(self, text: bytes) -> np.ndarray:
        pairs = self.table.array(text.split(), np.uint64)
        tokens = np.empty(2 * len(pairs), np.uint64)
        tokens[0::2], tokens[1::2] = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        tokens = tokens[tokens > 0]
        grams = np.concatenate([tokens, tokens[:-1] * np.uint64(0x9E3779B1) + tokens[1:]])
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        repeats = np.count_nonzero(pairs[1:] == pairs[:-1])
        return np.append(np.maximum(slots, np.uint64(2)).astype(np.int64), np.ones(repeats, np.int64))


def train_ftrl(examples: list[tuple[np.ndarray, int]], settings: FtrlSettings) -> np.ndarray:
    """Weights learned from (slots, label) pairs taken in order, several times over."""
    size = 1 << settings.bits
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = []
    for slots, label in examples:
        at, counts = np.unique(slots, return_counts=True)
        values = counts / np.sqrt(max(len(slots), 1))
        rows.append((np.append(at, 0), np.append(values, 1.0), label))
    for _ in range(settings.epochs):
        for at, x, label in rows:
            z_at, n_at = z[at], n[at]
            w_at = np.where(np.abs(z_at) <= settings.l1 * (at > 0), 0.0,
                            -(z_at - np.sign(z_at) * settings.l1 * (at > 0))
                            / ((settings.beta + np.sqrt(n_at)) / settings.alpha
                               + settings.l2 * (at > 0)))
            g = (1 / (1 + np.exp(-np.clip(w_at @ x, -35, 35))) - label) * x
            z[at] = z_at + g - (np.sqrt(n_at + g * g) - np.sqrt(n_at)) / settings.alpha * w_at
            n[at] = n_at + g * g
    shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    shrunk[0] = z[0]
    penalty = np.full(size, settings.l2)
    penalty[0] = 0
    w = -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + penalty)
    return w.astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column,
                max_documents: int = MAX_TRAINING_DOCUMENTS,
                settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Weights fitted to `labels.quality` on at most `max_documents` texts.

    Without any labelled text all weights are 0 and every score is one half.
    """
    def train(batches):
        hasher, examples = NgramHasher(settings.bits), []
        for part, texts in text_slices(batches):
            examples += zip(part.column(0).to_pylist(), map(hasher.slots, texts),
                            part.column(2).to_pylist())
        examples.sort(key=lambda e: (zlib.crc32(str(e[0]).encode()), e[0]))
        weights = train_ftrl([e[1:] for e in examples], settings)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    row = train_in_one_task(labelled_sample(docs, labels, "quality", learn, max_documents),
                            train, "weights binary")
    if row is None:
        return np.zeros(1 << settings.bits, np.float32)
    return np.frombuffer(row["weights"], np.float32)


def with_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """All rows and columns of `docs` with the probability of good quality.

    Scores whole texts; null and empty texts get the bias alone. `name` replaces a column of
    the same name.
    """
    docs = docs.drop(name)
    bits = len(weights).bit_length() - 1

    def score(batches):
        hasher = NgramHasher(bits)
        for part, texts in text_slices(batches):
            logits = [weights[0] + weights[s].sum(dtype=np.float64) / np.sqrt(max(len(s), 1))
                      for s in map(hasher.slots, texts)]
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                             [*part.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose text scores at least `threshold`, with their columns as they are."""
    return (with_quality(docs, weights, "_quality").where(F.col("_quality") >= threshold)
            .select(docs.columns))


def training_side() -> Column:
    """Documents whose labels may be learned; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def scored_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of the ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    weights = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"), training_side())
    return with_quality(docs, weights).select(
        "doc_id", F.coalesce(~training_side(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


ship_by_value(__name__)
