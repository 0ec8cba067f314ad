"""Removal of passages that an earlier document already holds, found with suffix arrays.

A passage is any run of `length` bytes. Documents are stored in blocks of bounded size, and the
work has three steps:

1. Every passage names an anchor: of the short runs inside it, the one of smallest hash. Equal
   passages have equal anchors, so only blocks that share an anchor can share a passage. Anchor
   hashes are compared across blocks; everything else is left out of the later steps.
2. Each block sorts what is left into a suffix array (Larsson and Sadakane's refinement of groups
   by ranks), measures the common prefixes of neighbours (Kasai's reuse of the previous one)
   and so finds each passage's smallest document in the block.
3. What no document of its own block repeats meets the other blocks' shares of the same anchor. An
   anchor stands for its text there by a 64-bit hash, and only the bytes around it are sent. A hash of
   those, of their place and of the anchor tells passages apart and finds the smallest document of all.

Blocks exchange numbers and text in packed, compressed form.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value
from tabreg.llm.words import text_slices
from tabreg.session import checkpoint_root

BLOCK_BYTES = 1 << 21
SLICE = 1 << 20
#: Blocks first compare 40 bits of each anchor's hash; a chance match there only costs time.
CODE_BITS = 40
CODES_AT_ONCE = 1 << 21
#: Strips of text that are merged at once.
ROWS_AT_ONCE = 1 << 15
#: Ends each document in a block; no UTF-8 text has this byte.
END = b"\xff"
LAST = np.iinfo(np.int64).max


def squeeze(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)


def pack(*columns: np.ndarray, text: bytes = b"") -> bytes:
    """Columns of whole numbers, and text after them, compressed; bytes of equal weight lie together."""
    return squeeze(b"".join([*(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns), text]))


def unpack(data: bytes, rows: int, *types: type, size: int = 0) -> list[np.ndarray]:
    """The columns of `rows` numbers that `pack` took, and its `size` bytes of text."""
    widths = [np.dtype(t).itemsize for t in types]
    raw = np.frombuffer(pa.decompress(data, rows * sum(widths) + size, "zstd", asbytes=True), np.uint8)
    *planes, text = np.split(raw, np.cumsum(widths) * rows)
    return [*(np.ascontiguousarray(p.reshape(w, rows).T).view(t).ravel() for p, w, t in zip(planes, widths, types)), text]


def steps(numbers: np.ndarray, dtype: type) -> np.ndarray:
    """Each number less the one before it; `np.cumsum` undoes it."""
    return np.diff(numbers, prepend=numbers.dtype.type(0)).astype(dtype)


def stored_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Write documents end to end in blocks: block, ids, order (for comparisons), sizes, text (compressed)."""
    key = docs.schema["doc_id"].dataType

    def gather(batches):
        number, ids, order, texts = TaskContext.get().partitionId() << 32, [], [], []

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(key_type)), pa.array([order], pa.list_(pa.int64())),
                 pa.array([list(map(len, texts))], pa.list_(pa.int64())), pa.array([squeeze(END.join([*texts, b""]))], pa.binary())],
                ["block", "ids", "order", "sizes", "text"])

        size, key_type = 0, None
        for part, found in text_slices(batches):
            key_type = part.schema.field(0).type
            for doc_id, place, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), found):
                ids.append(doc_id)
                order.append(place)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    number, ids, order, texts, size = number + 1, [], [], [], 0
        if ids:
            yield block()

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(key)),
                           T.StructField("order", T.ArrayType(T.LongType())),
                           T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("text", T.BinaryType())])
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST)))
    (docs.select("doc_id", place.alias("place"), "text").mapInArrow(gather, schema)
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def block_text(packed: bytes, sizes: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, int(sizes.sum()) + len(sizes), "zstd", asbytes=True), np.uint8)


def anchor_width(length: int) -> int:
    """An anchor spans the largest power of two within three quarters of the passage."""
    return 1 << ((3 * length // 4).bit_length() - 1)


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` bytes, a power of two."""
    part = text.astype(np.uint64) + np.uint64(1)
    size, factor = 1, 0x9E3779B97F4A7C15
    while size < width:
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return part


def mixed(hashes: np.ndarray, factor: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """Other hashes, one for one, whose high bits depend on all bits."""
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(factor)


def anchored_strips(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, stop, place, anchor): runs of passage starts that share one anchor, its place and its hash."""
    width = anchor_width(length)
    choices = length - width + 1
    found = []
    for begin in range(0, len(text) - length + 1, SLICE):
        hashes = mixed(window_hashes(text[begin:begin + SLICE + length - 1], width))
        # Hash above, place below: the minimum is the smallest hash, the first one on ties.
        part = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= choices:
            part, size = np.minimum(part[:-size], part[size:]), 2 * size
        if size < choices:
            part = np.minimum(part[:size - choices], part[choices - size:])
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        place = (part[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
        # The smallest of many hashes is a small one; mixed again, anchors fill their range evenly.
        found.append((first + begin, np.append(first[1:], len(part)) + begin, place + begin,
                      mixed(hashes[place], 0x94D049BB133111EB)))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found)))


class Block:
    """A stored block's text and its strips, without the passages that cross a document's end.

    owner: the document of each strip; no strip has passages in two documents.
    """

    def __init__(self, packed: bytes, sizes: np.ndarray, length: int):
        self.text = block_text(packed, sizes)
        self.ends = np.cumsum(sizes + 1) - 1
        strips = anchored_strips(self.text, length)
        whole = np.flatnonzero(sizes >= length)
        last = self.ends[whole] - length
        follows = np.searchsorted(last, strips[0])
        first, stop, place, anchor, follows = (a[follows < len(whole)] for a in (*strips, follows))
        first = np.maximum(first, (self.ends - sizes)[whole][follows])
        stop = np.minimum(stop, last[follows] + 1)
        some = first < stop
        self.first, self.stop, self.place, self.anchor = first[some], stop[some], place[some], anchor[some]
        self.code, self.owner = self.anchor >> np.uint64(64 - CODE_BITS), whole[follows[some]]


def covered(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """True for each of `size` places that a range [first, stop) covers."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first `depth` bytes at least, and each suffix's first 8 bytes."""
    n = len(text)
    padded, head = np.append(text, np.zeros(8, np.uint8)), np.zeros(n, np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[k:n + k]
    order = np.argsort(head, kind="stable")
    opens = np.append(True, head[order[1:]] != head[order[:-1]])[:n]
    places, known = np.arange(n), 8
    rank = np.zeros(n, np.int64)
    while True:
        start = np.maximum.accumulate(np.where(opens, places, 0))
        rank[order] = start
        todo = np.flatnonzero(~(opens & np.append(opens[1:], True)))
        if known >= depth or not len(todo):
            return order, head
        suffix = order[todo]
        after = suffix + known
        key = start[todo] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        turn = np.argsort(key, kind="stable")
        order[todo], key = suffix[turn], key[turn]
        opens[todo[1:]] |= key[1:] != key[:-1]
        known *= 2


def common_prefixes(order: np.ndarray, head: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in `order`, exact up to `length`.

    If the neighbours of text places i - 1 and i are next to each other too, place i shares one byte
    less than place i - 1. Only the others, and every 64th place, are compared byte by byte.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = np.append(True, before[1:] != before[:-1] + 1)[:n] | (np.arange(n) % 64 == 0) | (before <= 0)
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(fresh & (before >= 0))
    for step in range(0, length + 64, 8):
        active = active[np.maximum(active, before[active]) + step < n]
        apart = head[active + step] ^ head[before[active] + step]
        shared[active] += sum((apart >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
        active = active[apart == 0]
    chain = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.maximum(shared[chain] - (np.arange(n) - chain), 0)[order]


def smallest_in_text(text: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """For each place, the smallest document whose passage equals the one that starts there.

    documents: the document of each passage start, `LAST` where no passage of interest starts.
    """
    order, head = suffix_array(text, length)
    opens = common_prefixes(order, head, length) < length
    opens[:1] = True
    smallest = np.minimum.reduceat(documents[order], np.flatnonzero(opens)) if len(order) else documents
    found = np.empty_like(documents)
    found[order] = smallest[np.cumsum(opens) - 1]
    return found


def ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def blocks_of(batches, length: int):
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            sizes = part.column("sizes")[0].values.to_numpy()
            yield part, Block(part.column("text")[0].as_py(), sizes, length)


def shared_anchors(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """block, shared: for each block's distinct anchors, by hash, a bit that tells if others have it."""
    def list_codes(batches):
        for part, block in blocks_of(batches, length):
            codes = np.unique(block.code)
            bounds = np.searchsorted(codes, [(p << CODE_BITS) // parts for p in range(parts)] + [1 << CODE_BITS])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([part.column("block")[0].as_py()] * parts),
                 pa.array(np.diff(bounds)), pa.array([pack(steps(codes[a:b], np.uint64)) if a < b else None
                                              for a, b in zip(bounds, bounds[1:])], pa.binary())], ["part", "block", "size", "codes"])

    def compare(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpack(data, size, np.uint64)[0]) if size else np.zeros(0, np.uint64)
                 for size, data in zip(table.column("size").to_pylist(), table.column("codes").to_pylist())]
        codes = np.sort(np.concatenate(lists))
        common = np.unique(codes[1:][codes[1:] == codes[:-1]])
        common = np.append(common, np.uint64(LAST))
        bits = [np.packbits(common[np.searchsorted(common, mine)] == mine).tobytes() for mine in lists]
        return pa.table({"block": table.column("block"), "part": table.column("part"),
                         "size": pa.array(map(len, lists), pa.int64()), "bits": pa.array(bits, pa.binary())})

    found = (blocks.select("block", "sizes", "text").mapInArrow(list_codes, "part int, block long, size long, codes binary")
             .groupBy("part").applyInArrow(compare, "block long, part int, size long, bits binary"))
    return found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "size", "bits"))).alias("shared"))


def repeats_in_blocks(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """part, block, rows, size, data: what each block repeats, and strips that other blocks must see.

    Without a size, `data` holds `rows` runs of passage starts repeated within the block. Otherwise
    it holds strips of one part of the anchors, and `size` bytes of text from around their anchors.
    """
    width = anchor_width(length)

    def search(batches):
        for part, block in blocks_of(batches, length):
            bits = [np.unpackbits(np.frombuffer(s["bits"], np.uint8), count=s["size"]) for s in part.column("shared")[0].as_py()]
            codes, index = np.unique(block.code, return_inverse=True)
            elsewhere = np.concatenate(bits).astype(bool)[index]
            low, high = np.full(len(codes), len(block.ends)), np.full(len(codes), -1)
            np.minimum.at(low, index, block.owner)
            np.maximum.at(high, index, block.owner)
            chosen = np.flatnonzero(elsewhere | (low < high)[index])
            if not len(chosen):
                continue
            first, stop, n = block.first[chosen], block.stop[chosen], len(block.text)
            starts = covered(first, stop, n)
            needed = covered(first, stop + length - 1, n)
            order = part.column("order")[0].values.to_numpy()
            documents = np.full(n, LAST)
            at = np.flatnonzero(starts)
            documents[at] = order[np.searchsorted(block.ends, at)]
            smallest = np.full(n, LAST)
            smallest[needed] = smallest_in_text(block.text[needed], documents[needed], length)
            repeated = starts & (smallest < documents)
            begin, end = ranges(repeated)
            number = part.column("block")[0].as_py()
            rows = [(number % parts, len(begin), None, pack_runs(begin, end - begin))] if len(begin) else []
            fresh = np.append(0, np.cumsum(starts & ~repeated))
            sent = chosen[elsewhere[chosen] & (fresh[stop] > fresh[first])]
            goes_to = (block.code[sent] * np.uint64(parts) >> np.uint64(CODE_BITS)).astype(np.int64)
            turn = np.argsort(goes_to, kind="stable")
            for strips in np.split(sent[turn], np.flatnonzero(np.diff(goes_to[turn])) + 1) if len(sent) else []:
                first, size, place = block.first[strips], (block.stop - block.first)[strips], block.place[strips]
                row, inside = spread_out(size + length - width - 1)
                around = first[row] + inside
                text = block.text[around + width * (around >= place[row])].tobytes()
                rows.append((int(block.code[strips[0]]) * parts >> CODE_BITS, len(strips), len(text), pack(
                    block.anchor[strips], steps(order[block.owner[strips]], np.int64), steps(first, np.int32),
                    size.astype(np.int32), (place - first).astype(np.int32), text=text)))
            if rows:
                part, count, size, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array([number] * len(rows), pa.int64()), pa.array(count, pa.int32()),
                     pa.array(size, pa.int32()), pa.array(data, pa.binary())], ["part", "block", "rows", "size", "data"])

    return (blocks.select("block", "order", "sizes", "text", "shared")
            .mapInArrow(search, "part int, block long, rows int, size int, data binary"))


def pack_runs(first: np.ndarray, size: np.ndarray) -> bytes:
    return pack(steps(first, np.int32), size.astype(np.int32))


def spread_out(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, inside): each row as often as its size says, and 0, 1, 2... within it."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]


def repeated_runs(anchor, order, first, size, lead, text, around: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, size): runs of passage starts that another strip has with a smaller document.

    lead: how far the anchor lies behind the strip's first passage start. text: each strip without its
    anchor, end to end, so that every passage has `around` bytes in a row.
    """
    row, inside = spread_out(size)
    extent = size + around - 1
    at = (np.cumsum(extent) - extent)[row] + inside
    width = 1 << around.bit_length() - 1
    hashes = window_hashes(text, width)
    key = mixed(mixed(hashes[at]) + hashes[at + around - width])
    key = mixed(key + anchor[row]) + (lead[row] - inside).astype(np.uint64)
    turn = np.argsort(key)
    key = key[turn]
    opens = np.append(True, key[1:] != key[:-1])
    smallest = np.empty(len(row), np.int64)
    smallest[turn] = np.minimum.reduceat(order[row[turn]], np.flatnonzero(opens))[np.cumsum(opens) - 1]
    repeated = smallest < order[row]
    changes = np.flatnonzero(np.append(True, (repeated[1:] != repeated[:-1]) | (row[1:] != row[:-1])))
    stops = np.append(changes[1:], len(row))
    begin, end = changes[repeated[changes]], stops[repeated[changes]]
    return row[begin], first[row[begin]] + inside[begin], end - begin


def repeats_of_all(found: DataFrame, length: int) -> DataFrame:
    """block, rows, data: all runs of passage starts that a smaller document has too."""
    around = length - anchor_width(length)

    def strips_of(row: dict) -> list[np.ndarray]:
        anchor, order, first, size, lead, text = unpack(
            row["data"], row["rows"], np.uint64, np.int64, np.int32, np.int32, np.int32, size=row["size"])
        return [anchor, np.cumsum(order), np.cumsum(first, dtype=np.int64), size.astype(np.int64), lead, text]

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [(r["block"], r["rows"], r["data"]) for r in rows if r["size"] is None]
        sent = [r for r in rows if r["size"] is not None]
        if sent:
            anchor, order, first, size, lead, text = map(np.concatenate, zip(*map(strips_of, sent)))
            source = np.repeat(np.arange(len(sent)), [r["rows"] for r in sent])
            offset = np.cumsum(size + around - 1) - (size + around - 1)
            turn = np.argsort(anchor)
            opens = np.flatnonzero(np.append(True, np.diff(anchor[turn]) != 0))
            # No anchor is cut in two.
            cuts = np.append(opens, len(turn))[np.searchsorted(opens, np.arange(0, len(turn), ROWS_AT_ONCE))]
            merged = []
            for strips in np.split(turn, np.unique(cuts)):
                if len(strips):
                    row, inside = spread_out(size[strips] + around - 1)
                    row, begin, count = repeated_runs(*(c[strips] for c in (anchor, order, first, size, lead)),
                                                      text[offset[strips][row] + inside], around)
                    merged.append((source[strips[row]], begin, count))
            of, begin, count = map(np.concatenate, zip(*merged))
            turn = np.lexsort((begin, of))
            for part in np.split(turn, np.flatnonzero(np.diff(of[turn])) + 1) if len(turn) else []:
                runs.append((sent[of[part[0]]]["block"], len(part), pack_runs(begin[part], count[part])))
        block, count, data = zip(*runs) if runs else ((), (), ())
        return pa.table({"block": pa.array(block, pa.int64()), "rows": pa.array(count, pa.int32()), "data": pa.array(data, pa.binary())})

    return found.groupBy("part").applyInArrow(merge, "block long, rows int, data binary")


def without_repeats(docs: DataFrame, path: str, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept: each text without what smaller documents hold.

    `kept` holds the remaining bytes of the UTF-8 text; a removed span can cut a character. A
    null text is empty. Ids must be whole numbers; rows of equal id take nothing from one another,
    and rows without an id lose what others hold and take nothing. Texts are searched whole; a
    long one fills a block of its own. Intermediate tables are written under `path`.
    """
    spark = docs.sparkSession
    blocks = stored_blocks(docs, f"{path}/blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n + 1))).first()[0] or 0
    parts = 1 + size // (8 * CODES_AT_ONCE)
    marked = blocks.join(shared_anchors(blocks, parts, length), "block")
    spans = (repeats_of_all(repeats_in_blocks(marked, parts, length), length)
             .groupBy("block").agg(F.collect_list(F.struct("rows", "data")).alias("spans")))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("sizes")[row].values.to_numpy()
                text = block_text(batch.column("text")[row].as_py(), sizes)
                runs = [unpack(r["data"], r["rows"], np.int32, np.int32) for r in batch.column("spans")[row].as_py() or []]
                removed = np.zeros(len(text), bool)
                if runs:
                    first = np.concatenate([np.cumsum(r[0], dtype=np.int64) for r in runs])
                    removed = covered(first, first + np.concatenate([r[1] for r in runs]) + length - 1, len(text))
                starts = np.cumsum(sizes + 1) - sizes - 1
                gone = np.append(0, np.cumsum(removed))
                opened = np.append(0, np.cumsum(removed & ~np.append(False, removed[:-1])))
                lost, spans = (sums[starts + sizes] - sums[starts] for sums in (gone, opened))
                kept = [text[a:a + n][~removed[a:a + n]].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(sizes), pa.array(lost), pa.array(spans), pa.array(kept, pa.binary())],
                    schema.names)

    return (blocks.join(spans, "block", "left").select("ids", "sizes", "text", "spans").mapInArrow(cut, schema))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of documents before it."""
    left = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"), f"{checkpoint_root(spark)}/repeats-{uuid.uuid4().hex}")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
