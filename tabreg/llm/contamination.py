"""Benchmark passages in documents, found by templates even when their values were changed.

Texts become templates: numbers, units and names turn into typed placeholders. Windows of
template words are joined by hash, and the values behind the placeholders are then compared:
within one passage each benchmark value must always stand for the same document value.
A sentence's first word may be a name or not: unchanged it counts as text, and changed it counts
as a name if it changed in the same way throughout the passage.

Items shorter than a window are too short to tell a template from chance. They are searched as
a whole, word for word, so that copies of them are found too.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.words import WordTable, text_slices

WINDOW = 8
#: Share of a benchmark item's windows that a document must hold.
COVERAGE = 0.6
#: The filter of benchmark windows has this many bits, however large the benchmark is.
FILTER_BITS = 24
#: Common units of measure and money, in lower case.
UNITS = frozenset(b"mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr day days week weeks "
                  b"month months year years hours minutes seconds meters metres kilometers "
                  b"kilometres miles feet inches grams kilograms pounds liters litres dollars "
                  b"euros cents percent degrees mph kmh usd eur gbp hour minute second meter metre "
                  b"kilometer kilometre mile foot inch gram kilogram pound liter litre dollar euro "
                  b"cent degree".split())
NUMBER = re.compile(rb"[^A-Za-z\x80-\xff]*[0-9][^A-Za-z\x80-\xff]*")
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3
CAPITAL, STOP = 1 << 32, 1 << 33
#: So many bytes of text and so many windows are worked on together.
TEXT_AT_ONCE, WINDOWS_AT_ONCE = 1 << 20, 1 << 14


def template_word(word: bytes) -> int:
    """Hash of the bare lower-case word, or its placeholder, with flags for capital and full stop."""
    bare = word.strip(b".,;:!?%$&*#|\"'()[]")
    text = bare.decode("utf-8", "replace")
    flags = STOP if word.rstrip(b"\"')")[-1:] in (b".", b"!", b"?") else 0
    if NUMBER.fullmatch(bare):
        return NUMBER_SLOT | flags
    if text.lower().encode() in UNITS:
        return UNIT_SLOT | flags
    return max(zlib.crc32(text.lower().encode()), 4) | flags | (CAPITAL if text[:1].isupper() else 0)


def literal_word(word: bytes) -> int:
    """Hash of the lower-case word without punctuation; a word of punctuation only stays as it is."""
    bare = word.strip(b".,;:!?%$&*#|\"'()[]") or word
    return xxhash.xxh64_intdigest(bare.decode("utf-8", "replace").lower())


class TemplateReader:
    """Hashes of all windows of some texts. A capital marks a name, and its word becomes a placeholder.

    Whether the word that opens a sentence is a name cannot be told from its capital, so each
    window is hashed with such words as placeholders and as themselves, in every combination.
    """

    def __init__(self, window: int):
        self.window = window
        self.table = WordTable(template_word)
        self.literals = WordTable(literal_word)
        self.factors = np.random.default_rng(1).integers(0, 1 << 63, window, np.uint64) * np.uint64(2) + np.uint64(1)

    def read(self, texts: list[bytes]) -> None:
        parts = [text.split() for text in texts]
        self.words = list(itertools.chain.from_iterable(parts))
        self.sizes = sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.rows = np.repeat(np.arange(len(parts)), sizes)
        self.starts = np.cumsum(sizes) - sizes
        codes = self.table.array(self.words, np.uint64)
        capital = codes & np.uint64(CAPITAL) > 0
        after_stop = np.append(np.uint64(1), codes[:-1] >> np.uint64(33))[:len(codes)] > 0
        after_stop[self.starts[sizes > 0]] = True
        self.opens = capital & after_stop
        literal = codes & np.uint64(0xFFFFFFFF)
        self.template = np.where(capital, np.uint64(NAME_SLOT), literal)
        self.as_itself = literal - self.template

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first word, hash, bits of the sentence openers read as themselves) of each window."""
        for start in range(0, len(self.words) - self.window + 1, WINDOWS_AT_ONCE):
            at = np.arange(start, min(start + WINDOWS_AT_ONCE, len(self.words) - self.window + 1))
            at = at[self.rows[at] == self.rows[at + self.window - 1]]
            hashes, plain = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64)
            for j, factor in enumerate(self.factors):
                hashes += self.template[at + j] * factor
            for j, factor in enumerate(self.factors):
                both = np.flatnonzero(self.opens[at + j])
                hashes = np.append(hashes, hashes[both] + self.as_itself[at[both] + j] * factor)
                plain = np.append(plain, plain[both] | 1 << j)
                at = np.append(at, at[both])
            yield at, hashes, plain

    def literal_windows(self, lengths: list[int] | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Like `windows`, without placeholders: all of these lengths, or else each text shorter than a window."""
        if lengths is None:
            lengths = np.unique(self.sizes[(self.sizes > 0) & (self.sizes < self.window)]).tolist()
            firsts = {length: self.starts[self.sizes == length] for length in lengths}
        else:
            at = np.arange(len(self.words))
            firsts = {length: at[:len(at) - length + 1] for length in lengths if length <= len(at)}
            firsts = {length: at[self.rows[at] == self.rows[at + length - 1]] for length, at in firsts.items()}
        codes = self.literals.array(self.words, np.uint64) if firsts else None
        for length, at in firsts.items():
            hashes = np.full(len(at), length, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            for j in range(length):
                hashes += codes[at + j] * self.factors[j]
            yield at, hashes, np.full(len(at), -1)

    def slots(self, at: int, plain: int) -> list[int]:
        """Places of a window's placeholders among all words."""
        return [at + j for j in range(self.window) if not plain >> j & 1 and self.template[at + j] <= NAME_SLOT]


def small_groups(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) of neighbouring texts, about TEXT_AT_ONCE bytes together."""
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= TEXT_AT_ONCE or row == len(texts) - 1:
            yield first, texts[first:row + 1]
            first, size = row + 1, 0


def template_windows(texts: DataFrame, key: str, window: int, known: np.ndarray | None = None,
                     lengths: list[int] | None = None) -> DataFrame:
    """key, at, template, slots, opens: each window's hash, its placeholders' values, and which open a sentence.

    A text shorter than a window is one window without placeholders. With `known`, a bit filter,
    only windows whose bit is set are given, and literal windows of the given lengths among them.
    """
    schema = T.StructType([texts.schema[key], T.StructField("at", T.LongType()),
                           T.StructField("template", T.LongType()),
                           T.StructField("slots", T.ArrayType(T.StringType())),
                           T.StructField("opens", T.ArrayType(T.BooleanType()))])

    def cut(batches):
        reader = TemplateReader(window)
        for part, bodies in text_slices(batches):
            for first, group in small_groups(bodies):
                reader.read(group)
                for at, hashes, plain in itertools.chain(reader.windows(), reader.literal_windows(lengths)):
                    if known is not None:
                        bits = hashes >> np.uint64(64 - FILTER_BITS)
                        hits = np.flatnonzero(known[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                        at, hashes, plain = at[hits], hashes[hits], plain[hits]
                    if not len(at):
                        continue
                    rows = reader.rows[at]
                    slots = [reader.slots(*found) for found in zip(at.tolist(), plain.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(first + rows)), pa.array(at - reader.starts[rows]),
                         pa.array(hashes.view(np.int64)),
                         pa.array([[slot_value(reader.words[i]) for i in found] for found in slots], pa.list_(pa.string())),
                         pa.array([reader.opens[found].tolist() if found else [] for found in slots], pa.list_(pa.bool_()))],
                        [key, "at", "template", "slots", "opens"])

    return texts.select(key, "text").mapInArrow(cut, schema)


def slot_value(word: bytes) -> str:
    return word.strip(b".,;:!?\"'()").decode("utf-8", "replace")


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each benchmark window's hash: at most 2**FILTER_BITS numbers come here."""
    bit = F.shiftrightunsigned("template", 64 - FILTER_BITS).alias("bit")
    bits = windows.select(bit).distinct().toArrow().column(0).to_numpy()
    flags = np.zeros(1 << FILTER_BITS, np.uint8)
    flags[bits] = 1
    return np.packbits(flags, bitorder="little")


def slot_pair(slot: Column) -> Column:
    """item, doc, opens: a placeholder's two values; in a sentence's first word, case is no change."""
    opens = slot["item_opens"] | slot["opens"]
    same = opens & (F.lower(slot["item_slots"]) == F.lower(slot["slots"]))
    return F.struct(slot["item_slots"].alias("item"),
                    F.when(same, slot["item_slots"]).otherwise(slot["slots"]).alias("doc"), opens.alias("opens"))


def ambiguous(values: Column) -> Column:
    """Benchmark values that stand for more than one document value."""
    pairs = F.array_distinct(F.transform(values, lambda v: F.struct(v["item"].alias("item"), v["doc"].alias("doc"))))
    ordered = F.array_sort(F.transform(pairs, lambda v: v["item"]))
    return F.filter(ordered, lambda v, i: (i > 0) & (v == F.get(ordered, i - 1)))


def short_lengths(texts: DataFrame, window: int) -> list[int]:
    """Numbers of words, fewer than a window's, that texts have."""
    def count(batches):
        for _, bodies in text_slices(batches):
            found = {len(body.split()) for body in bodies}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found & set(range(1, window))), pa.int64())], ["length"])

    return [row["length"] for row in texts.select("text").mapInArrow(count, "length long").distinct().collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                 window: int = WINDOW) -> DataFrame:
    """doc_id, item_id, coverage, changed: the documents that hold a benchmark item.

    coverage is the share of the item's windows found with consistent values; changed counts
    placeholders whose value differs from the benchmark's. Items shorter than a window are found
    where a document holds all their words in order; null and empty ones match nothing. Rows that
    share an id, or have none, are searched as one document.
    """
    items = template_windows(benchmark, "item_id", window).withColumnRenamed("at", "item_at")
    totals = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    found = template_windows(docs, "doc_id", window, window_filter(items), short_lengths(benchmark, window))
    matches = (found.join(items.withColumnsRenamed({"slots": "item_slots", "opens": "item_opens"}), "template")
               .withColumn("shift", F.col("at") - F.col("item_at")))
    values = F.transform(F.arrays_zip("item_slots", "slots", "item_opens", "opens"), slot_pair)
    passages = (matches.groupBy("doc_id", "item_id", "shift")
                .agg(F.collect_set(F.struct("item_at", values.alias("values"))).alias("held"))
                .withColumn("values", F.array_distinct(F.flatten("held.values")))
                .where(F.size(ambiguous(F.filter("values", lambda v: ~v["opens"]))) == 0)
                .withColumn("unclear", ambiguous(F.col("values")))
                .withColumn("held", F.filter("held", lambda w: F.forall(w["values"], lambda v: (
                    ~v["opens"] | (v["item"] == v["doc"]) | ~F.array_contains("unclear", v["item"]))))))
    changed = F.size(F.array_distinct(F.transform(
        F.filter(F.flatten("held.values"), lambda v: v["item"] != v["doc"]), lambda v: F.struct(v["item"], v["doc"]))))
    return (passages.withColumn("changed", changed)
            .select("doc_id", "item_id", "changed", F.explode("held.item_at").alias("item_at"))
            .groupBy("doc_id", "item_id")
            .agg(F.countDistinct("item_at").alias("held"), F.min("changed").alias("changed"))
            .join(totals, "item_id").withColumn("coverage", F.col("held") / F.col("windows"))
            .where(F.col("coverage") >= coverage).select("doc_id", "item_id", "coverage", "changed"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; rows without an id stay."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"),
                        spark.read.parquet(f"{tables}/benchmark.parquet"))


ship_by_value(__name__)
