"""Phrases whose words keep company: n-gram counts in counting quotient filters, and their scores.

Words get dense numbers within their language, so that a phrase packs into a few bits. A keyed
permutation spreads the packed phrases evenly. Its leading bits, the quotient, say where in the
filter a phrase lies, and the other bits, the remainder, are stored whole: the permutation can be
undone, so the filter loses nothing. Each task counts its texts in such filters; filters of the
same range of quotients are sorted runs, which are then merged across tasks.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.sharding import number_in_groups
from tabreg.llm.words import text_slices
from tabreg.session import checkpoint_root

#: Lower-cases A-Z and turns every mark that ends a piece into a full stop.
PIECES = bytes(46 if c in b".,;:!?\n\r\x0b\x0c" else c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK_WORDS = 1 << 20
COUNT_AT_ONCE = 1 << 21
ENTRIES_A_RANGE = 1 << 21
BROADCAST_ROWS = 10_000
BLOCKS = "lang string, block long, words array<string>, counts array<long>, tokens binary"
FILTERS = "lang string, size int, width int, ranges int, part int, bits int, quotients binary, left binary, right binary, counts binary, more binary"


def word_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Write the texts as numbered words, in blocks: each has its own list of words; 0 ends a piece."""
    def number(batches):
        seen, sizes, made = {}, defaultdict(int), 0

        def block(lang):
            nonlocal made
            table, tokens = seen.pop(lang)
            sizes.pop(lang)
            made += 1
            ids = np.concatenate(tokens)
            counts = np.bincount(ids, minlength=len(table))[1:]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()), pa.array([(TaskContext.get().partitionId() << 32) + made]),
                 pa.array([[w.decode() for w in table][1:]], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(ids.tobytes(), 1)], pa.binary())], ["lang", "block", "words", "counts", "tokens"])

        for part, texts in text_slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), texts):
                if lang not in seen:
                    table = defaultdict()
                    table.default_factory = table.__len__
                    seen[lang] = table, [np.array([table[b"."]], np.int32)]
                table, tokens = seen[lang]
                words = text.translate(PIECES).replace(b".", b" . ").split()
                tokens.append(np.fromiter(map(table.__getitem__, [*words, b"."]), np.int32, len(words) + 1))
                sizes[lang] += len(words) + 1
                if sizes[lang] >= BLOCK_WORDS:
                    yield block(lang)
        for lang in list(seen):
            yield block(lang)

    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(number, BLOCKS)
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


def shuffled(left: np.ndarray, right: np.ndarray, half: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A fixed permutation of pairs of `half`-bit numbers (a Feistel network), or its inverse."""
    mask = np.uint64((1 << half) - 1)

    def mixed(x, turn):
        x = (x + np.uint64(turn * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - half)

    for turn in (4, 3, 2, 1) if back else (1, 2, 3, 4):
        if back:
            left, right = right ^ mixed(left, turn) & mask, left
        else:
            left, right = right, left ^ mixed(right, turn) & mask
    return left, right


def pack(ids: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Halves of the number made of word numbers of `bits` bits each; `bits` is even."""
    ids, wide, part = [i.astype(np.uint64) for i in ids], np.uint64(bits), np.uint64(bits // 2)
    if len(ids) == 2:
        return ids[0], ids[1]
    if len(ids) == 3:
        return ids[0] << part | ids[1] >> part, (ids[1] & (np.uint64(1) << part) - np.uint64(1)) << wide | ids[2]
    return ids[0] << wide | ids[1], ids[2] << wide | ids[3]


def unpack(left: np.ndarray, right: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The word numbers of each packed phrase, one phrase a row."""
    wide, part, mask = np.uint64(bits), np.uint64(bits // 2), np.uint64((1 << bits) - 1)
    if size == 2:
        ids = [left, right]
    elif size == 3:
        ids = [left >> part, (left << part | right >> wide) & mask, right & mask]
    else:
        ids = [left >> wide, left & mask, right >> wide, right & mask]
    return np.column_stack(ids).astype(np.int64)


def tallied(left: np.ndarray, right: np.ndarray, half: int, counts: np.ndarray | None = None):
    """Distinct pairs in order, with the sum of their counts (1 each by default)."""
    if 2 * half <= 64:
        joined = left << np.uint64(half) | right
        order = np.argsort(joined) if counts is not None else None
        joined = np.sort(joined) if order is None else joined[order]
        first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])[:len(joined)])
        left, right = joined[first] >> np.uint64(half), joined[first] & np.uint64((1 << half) - 1)
        total = len(joined)
    else:
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(left)])
        total, left, right = len(left), left[first], right[first]
    if counts is None:
        return left, right, np.diff(np.append(first, total))
    return left, right, np.add.reduceat(counts[order], first) if len(first) else counts


def narrow(values: np.ndarray, bits: int) -> bytes:
    """Values below 2 ** bits in as few whole bytes each as hold them."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]).tobytes()


def widen(data: bytes, bits: int, rows: int) -> np.ndarray:
    wide = np.zeros((rows, 8), np.uint8)
    if bits:
        wide[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(rows, -1)
    return wide.view("<u8").ravel()


def filter_of(left: np.ndarray, right: np.ndarray, counts: np.ndarray, half: int, part_bits: int) -> tuple:
    """(bits, quotients, left, right, counts, more): one range of sorted phrases as a quotient filter.

    About one phrase falls to each quotient, of which only the number of phrases is stored.
    Counts take a byte; 255 stands for a larger one, listed in `more`.
    """
    inside = half - part_bits
    bits = min(inside, max(len(left) - 1, 0).bit_length())
    rest = inside - bits
    left = left & np.uint64((1 << inside) - 1)
    fill = np.bincount((left >> np.uint64(rest)).astype(np.int64), minlength=1 << bits)
    return (bits, fill.astype("u1" if fill.max(initial=0) < 256 else "<u4").tobytes(),
            narrow(left & np.uint64((1 << rest) - 1), rest), narrow(right, half),
            np.minimum(counts, 255).astype("u1").tobytes(), counts[counts >= 255].astype("<i8").tobytes())


def entries_of(row: dict, half: int, part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted phrases and counts that `filter_of` stored."""
    slots = 1 << row["bits"]
    fill = np.frombuffer(row["quotients"], "u1" if len(row["quotients"]) == slots else "<u4")
    quotient = np.repeat(np.arange(slots, dtype=np.uint64), fill)
    rest = half - part_bits - row["bits"]
    left = (np.uint64(row["part"]) << np.uint64(half - part_bits) | quotient << np.uint64(rest)
            | widen(row["left"], rest, len(quotient)))
    counts = np.frombuffer(row["counts"], "u1").astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["more"], "<i8")
    return left, widen(row["right"], half, len(quotient)), counts


def count_phrases(blocks: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, ids, a: phrases of 2 to `longest` numbered words found at least `least` times.

    blocks: lang, tokens, places and ids (which of the block's words have which number), width
    (even number of bits of a word) and ranges (bits that tell the filter ranges apart).
    """
    def count(batches):
        held, sizes, layout = defaultdict(list), defaultdict(int), {}

        def filters(lang):
            width, range_bits = layout[lang]
            words = np.concatenate(held.pop(lang))
            sizes.pop(lang)
            rows = []
            for size in range(2, longest + 1):
                runs = [words[k:len(words) - size + 1 + k] for k in range(size)]
                whole = np.flatnonzero(np.logical_and.reduce([r > 0 for r in runs]))
                half = size * width // 2
                left, right, counts = tallied(*shuffled(*pack([r[whole] for r in runs], width), half), half)
                bounds = np.searchsorted(left >> np.uint64(half - range_bits), np.arange((1 << range_bits) + 1))
                rows += [(lang, size, width, range_bits, part, *filter_of(left[a:b], right[a:b], counts[a:b], half, range_bits))
                         for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            if rows:
                names = ["lang", "size", "width", "ranges", "part", "bits", "quotients", "left", "right", "counts", "more"]
                types = [pa.string(), *[pa.int32()] * 5, *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for row in range(batch.num_rows):
                lang, width, range_bits = (batch.column(c)[row].as_py() for c in ("lang", "width", "ranges"))
                known = batch.column("known")[row].values.flatten()
                places, ids = (c.to_numpy() for c in known)
                tokens = np.frombuffer(zstandard.decompress(batch.column("tokens")[row].as_py()), np.int32)
                numbers = np.zeros(max(tokens.max(initial=0), places.max(initial=0)) + 1, np.int64)
                numbers[places] = ids
                held[lang].append(numbers[tokens])
                layout[lang] = width, range_bits
                sizes[lang] += len(tokens)
                if sizes[lang] >= COUNT_AT_ONCE:
                    yield from filters(lang)
        for lang in list(held):
            yield from filters(lang)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        size, width, range_bits = (rows[0][c] for c in ("size", "width", "ranges"))
        half = size * width // 2
        left, right, counts = map(np.concatenate, zip(*(entries_of(row, half, range_bits) for row in rows)))
        left, right, counts = tallied(left, right, half, counts)
        often = counts >= least
        ids = unpack(*shuffled(left[often], right[often], half, back=True), size, width)
        return pa.table({"lang": pa.array([rows[0]["lang"]] * len(ids), pa.string()),
                         "ids": pa.array(list(ids), pa.list_(pa.int64())), "a": pa.array(counts[often], pa.int64())})

    return (blocks.select("lang", "width", "ranges", "tokens", "known").mapInArrow(count, FILTERS)
            .groupBy("lang", "size", "part").applyInArrow(merge, "lang string, ids array<long>, a long"))


def scored_phrases(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """lang, ids, a, l, r, score of each phrase at its weakest cut, without those that a longer one explains.

    phrases: lang, ids, a; words: the same for single words. Parts of frequent phrases are frequent,
    so all their counts are at hand.
    """
    size, known = F.size("ids"), phrases.unionByName(words)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", 1, F.col("k")).alias("head"),
                       F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("ids").alias(part), F.col("a").alias(name)), ["lang", part])
    # Decimals keep the product exact beyond 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r) as long)")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "ids", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "ids", "a", "cut.*"))
    starts = F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("start")
    inner = (phrases.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
             .select("lang", "a", "ids", "m", starts).select("lang", F.slice("ids", F.col("start"), F.col("m")).alias("ids"), "a")
             .groupBy("lang", "ids").agg(F.max("a").alias("longer")))
    part_of_longer = F.coalesce(F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * 80, F.lit(False))
    return weakest.join(inner, ["lang", "ids"], "left").where(~part_of_longer).drop("longer", "k")


def collocations(docs: DataFrame, path: str, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the `top` phrases of each language, best first.

    A phrase has 2 to `longest` (4 at most) words of one piece of text and is found at least `least`
    times. Null languages are `und`, null texts empty; languages without such a phrase and empty
    tables give no row. Only `lang` and `text` are read. Intermediate tables are written under `path`.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words")
    spark = docs.sparkSession
    blocks = word_blocks(docs, f"{path}/blocks")
    listed = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "lang", "block", (F.col("place") + 1).alias("place"), F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c)).alias("n"))
    everywhere = F.sum("count").over(Window.partitionBy("lang", "word"))
    (listed.withColumn("a", everywhere).where(F.col("a") >= least).select("lang", "word", "a", "block", "place")
     .write.parquet(f"{path}/listed"))
    frequent = spark.read.schema("lang string, word string, a long, block long, place int").parquet(f"{path}/listed")
    number_in_groups(frequent.select("lang", "word", "a").distinct(), "lang", "word", "id").write.parquet(f"{path}/words")
    words = spark.read.schema("lang string, word string, a long, id long").parquet(f"{path}/words").withColumn("id", F.col("id") + 1)
    bits = F.length(F.bin("id"))
    ranges = F.length(F.bin(F.floor(F.col("n") / ENTRIES_A_RANGE).cast("long"))) - 1
    width = F.greatest(bits + bits % 2, F.lit(2))
    layout = (words.groupBy("lang").agg(F.max("id").alias("id")).join(totals, "lang")
              .select("lang", width.cast("int").alias("width"), F.least(ranges, width).cast("int").alias("ranges")))
    layout.write.parquet(f"{path}/layout")
    layout = spark.read.schema("lang string, width int, ranges int").parquet(f"{path}/layout")
    # A row a language: a shuffle by language would bring a common one to a single task.
    layout = F.broadcast(layout) if layout.count() <= BROADCAST_ROWS else layout
    known = (frequent.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block", "lang")
             .agg(F.collect_list(F.struct("place", "id")).alias("known")))
    numbered = blocks.select("lang", "block", "tokens").join(known, ["block", "lang"]).join(layout, "lang")
    count_phrases(numbered, least, longest).write.parquet(f"{path}/phrases")
    phrases = spark.read.schema("lang string, ids array<long>, a long").parquet(f"{path}/phrases")
    scored = scored_phrases(phrases, words.select("lang", F.array("id").alias("ids"), "a"), longest)

    spelled = (scored.select("*", F.posexplode("ids").alias("place", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("w"))
               .select("lang", "a", "l", "r", "score", F.array_join("w.word", " ").alias("phrase")))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    few = (spelled.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top))
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"), f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}")


ship_by_value(__name__)
