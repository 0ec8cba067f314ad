"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A document is a bag of sentences and is toxic if at least one of them is. A sentence's
probability is a logistic function of its words; a document's is their noisy-or. The base
probability, that of a sentence without telling words, enters it once a document, so a long
harmless text scores like a short one. Training needs document labels only, and the sentence scores then tell
where the offence lies. Word weights are kept at 0 or above: a word can speak for toxicity,
and harmless words around an insult do not excuse it.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.labelled import labelled_sample, train_in_one_task
from tabreg.llm.words import WordTable, text_slices

MAX_TRAINING_DOCUMENTS = 12_000
#: Each of these ends a sentence.
STOPS = bytes.maketrans(b"!?\n", b"...")
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*|[.!?\n]+")


@dataclass(frozen=True)
class BagSettings:
    bits: int = 18
    steps: int = 400
    rate: float = 0.05
    l1: float = 2e-5
    base: float = -10.0
    lift: float = 4.0
    dropout: float = 0.5


def word_slots(word: bytes, bits: int) -> tuple[int, int]:
    """Slots of a word and of its first five letters (0: none); case and outer marks are ignored.

    The shared beginning lets inflected forms of an insult speak for one another.
    """
    bare = word.strip(b".,;:%$&*#|\"'()[]-_").lower()
    text = bare.decode("utf-8", "replace").lower()
    size = (1 << bits) - 1
    return (1 + zlib.crc32(text.encode()) % size if text else 0,
            1 + zlib.crc32(b"^" + text[:5].encode()) % size if len(text) > 5 else 0)


def sentence_words(text: bytes) -> list[bytes]:
    """The words with a b"." before the first and at the end of each sentence."""
    return [b".", *text.translate(STOPS).replace(b".", b" . ").split()]


def telling_slots(examples: list[tuple[bytes, int]], table: WordTable, settings: BagSettings) -> np.ndarray:
    """True for each slot whose words can speak for toxicity.

    Slots found in fewer than two toxic texts, or no more than `lift` times as often there as in
    the others, could only get a weight of 0. Texts are counted one by one, so memory stays at
    two counters per slot.
    """
    size = 1 << settings.bits
    found = {0: np.zeros(size), 1: np.zeros(size)}
    texts = {0: 0, 1: 0}
    for text, label in examples:
        slots = np.unique(table.slots(text))
        found[int(label > 0)][slots[slots < size]] += 1
        texts[int(label > 0)] += 1
    keep = (found[1] >= 2) & (found[1] * max(texts[0], 1) > settings.lift * found[0] * max(texts[1], 1))
    keep[0] = False
    return keep


def train_bags(words: np.ndarray, sentences: np.ndarray, bags: np.ndarray, labels: np.ndarray,
               settings: BagSettings) -> np.ndarray:
    """Word weights (slot 0: the base) that maximise the bags' likelihood, by RMSprop.

    words: slot of each word; sentences: sentence of each word, numbered without gaps; bags: bag
    of each sentence; labels: 1 for toxic bags. Each step hears a random half of the words, so
    that words which always come together all get weight. The base is fixed, so that words have
    to tell toxic bags apart; it counts once a bag, however many sentences it has.
    """
    size, toxic = 1 << settings.bits, labels > 0
    weights, squares = np.zeros(size), np.zeros(size)
    weights[0] = settings.base
    base = np.logaddexp(0, settings.base)
    random = np.random.default_rng(0)
    for _ in range(settings.steps):
        heard = random.random(len(words)) >= settings.dropout
        logits = np.bincount(sentences[heard], weights[words[heard]], len(bags)) + weights[0]
        rest = np.minimum(np.bincount(bags, base - np.logaddexp(0, logits), len(labels)) - base, -1e-9)
        pull = np.where(toxic, np.exp(rest) / np.expm1(rest), 1.0) / len(labels)
        slope = np.exp(-np.logaddexp(0, -logits)) * pull[bags]
        gradient = np.bincount(words[heard], slope[sentences[heard]], size)
        gradient[1:] += settings.l1 * (weights[1:] > 0)
        squares = 0.9 * squares + 0.1 * gradient * gradient
        weights -= settings.rate * gradient / np.sqrt(squares + 1e-12)
        weights[1:] = np.maximum(weights[1:], 0)
    return weights.astype(np.float32)


class SlotTable(WordTable):
    """The slots of each word of a text; sentence ends are marked by `END`."""
    END = 0xFFFFFFFF

    def __init__(self, bits: int):
        super().__init__(lambda word: np.array(word_slots(word, bits), "<u4").tobytes())
        self[b"."] = np.full(2, self.END, "<u4").tobytes()

    def slots(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, sentence_words(text))), "<u4")


def train_on_texts(examples: list[tuple[bytes, int]], settings: BagSettings) -> np.ndarray:
    """Weights from (text, label) pairs, read twice: to choose the telling words, then to keep them."""
    table = SlotTable(settings.bits)
    keep = telling_slots(examples, table, settings)
    words, sentences, bags, before = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
    for bag, (text, _) in enumerate(examples):
        slots = table.slots(text)
        told = np.flatnonzero((slots != table.END) & keep[np.where(slots == table.END, 0, slots)])
        if len(told):
            used, number = np.unique(np.cumsum(slots == table.END)[told], return_inverse=True)
            words.append(slots[told].astype(np.int64))
            sentences.append(number + before)
            bags += [bag] * len(used)
            before += len(used)
    return train_bags(np.concatenate(words), np.concatenate(sentences), np.array(bags, np.int64),
                      np.array([label for _, label in examples]), settings)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column,
                 max_documents: int = MAX_TRAINING_DOCUMENTS,
                 settings: BagSettings = BagSettings()) -> np.ndarray:
    """Weights fitted to `labels.toxic` on at most `max_documents` texts.

    Without any labelled text only the low base remains and no word counts.
    """
    def train(batches):
        found = []
        for part, texts in text_slices(batches):
            found += zip(part.column(0).to_pylist(), texts, part.column(2).to_pylist())
        found.sort()
        weights = train_on_texts([(text, label) for _, text, label in found], settings)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    row = train_in_one_task(labelled_sample(docs, labels, "toxic", learn, max_documents),
                            train, "weights binary")
    if row is None:
        untaught = np.zeros(1 << settings.bits, np.float32)
        untaught[0] = settings.base
        return untaught
    return np.frombuffer(row["weights"], np.float32)


class ToxicityScorer:
    """Scores texts; each distinct word's weight is looked up once."""

    def __init__(self, weights: np.ndarray):
        self.bias = float(weights[0])
        self.weights = weights
        self.bits = len(weights).bit_length() - 1
        self.table = WordTable(self.weight)

    def weight(self, word: bytes) -> float:
        if word == b".":
            return np.nan
        return float(sum(self.weights[slot] for slot in word_slots(word, self.bits) if slot))

    def sentence_logits(self, text: bytes) -> np.ndarray:
        weights = self.table.array(sentence_words(text), np.float64)
        stops = np.isnan(weights)
        starts = np.flatnonzero(stops & ~np.append(stops[1:], True))
        if not len(starts):
            return np.array([self.bias])
        return np.add.reduceat(np.where(stops, 0, weights), starts) + self.bias

    def score(self, text: bytes) -> float:
        """Noisy-or of the sentences; the base probability counts once, whatever their number."""
        base = np.logaddexp(0, self.bias)
        return float(-np.expm1((base - np.logaddexp(0, self.sentence_logits(text))).sum() - base))


def with_toxicity(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """All rows and columns of `docs` with the probability that the whole text is toxic.

    Null and empty texts score as one sentence without words, and so do texts of any length
    without telling words. Texts are read whole, a few at a time. `name` replaces a column of the
    same name.
    """
    docs = docs.drop(name)

    def score(batches):
        scorer = ToxicityScorer(weights)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(list(map(scorer.score, texts)), pa.float64())],
                [*part.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with their columns as they are."""
    return (with_toxicity(docs, weights, "_toxicity").where(F.col("_toxicity") < threshold)
            .select(docs.columns))


def offending_sentences(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """doc_id, start, sentence, score: each sentence at or above the threshold and where it starts.

    `start` counts characters from 0. Documents without such a sentence give no row.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("start", T.LongType()),
                           T.StructField("sentence", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def locate(batches):
        scorer = ToxicityScorer(weights)
        for part, texts in text_slices(batches):
            found = [(row, m.start(), m[0], scorer.score(m[0].encode()))
                     for row, text in enumerate(texts) for m in SENTENCE.finditer(text.decode())]
            found = [f for f in found if f[3] >= threshold]
            rows, starts, sentences, scores = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(sentences, pa.string()), pa.array(scores, pa.float64())],
                schema.names)

    return docs.select("doc_id", "text").mapInArrow(locate, schema)


def training_side() -> Column:
    """Documents whose labels may be learned; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def scored_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    weights = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"), training_side())
    return with_toxicity(docs, weights).select(
        "doc_id", F.coalesce(~training_side(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


ship_by_value(__name__)
