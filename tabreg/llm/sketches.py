"""Bottom-k sketches: the k smallest hashes of a text's word shingles.

A sketch stands for the whole set of shingles: two sketches estimate resemblance, containment
and, alone, the number of distinct shingles; the sketch of several parts together is the
bottom k of their sketches. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE = 5
K = 128


def with_sketch(docs: DataFrame, text: str, name: str, k: int = K, shingle: int = SHINGLE) -> DataFrame:
    """Add the sketch of column `text` as an ascending array of at most k longs.

    Words are parted by ASCII white space. A text of fewer words than a shingle has one
    shingle, all of it; a null or wordless text has none and an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+"), "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    at = F.col("_hashes")
    last = F.size(at) - shingle
    windows = F.transform(F.sequence(F.lit(0), last),
                          lambda i: F.xxhash64(*[F.get(at, i + j) for j in range(shingle)]))
    shingles = (F.when(F.size(at) == 0, F.array().cast("array<bigint>"))
                .when(last < 0, F.array(F.xxhash64(at))).otherwise(windows))
    return (docs.withColumn("_hashes", hashes).withColumn("_hashes", shingles)
            .withColumn(name, F.slice(F.array_distinct(F.sort_array("_hashes")), 1, k))
            .drop("_hashes"))


def merge_sketches(a: Column | str, b: Column | str, k: int = K) -> Column:
    """The sketch of both parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated share of all shingles that both texts have; two empty texts are alike."""
    merged = merge_sketches(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(merged, a), b))
    return F.when(F.size(merged) == 0, 1.0).otherwise(common / F.size(merged))


def distinct_shingles(a: Column | str, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; an empty text is contained in any."""
    shared = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def sketch_text(sketch: Column | str) -> Column:
    """A sketch as one string."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.array_join(sketch.cast("array<string>"), ",")
