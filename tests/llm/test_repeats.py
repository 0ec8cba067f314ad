"""Removal of repeated passages against brute force. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from tabreg.llm import repeats


def brute_force(rows, length):
    """doc_id, n_bytes, n_removed, n_spans and hash of what stays, straight from the definition."""
    texts = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    smallest = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            smallest[t[p:p + length]] = min(i, smallest.get(t[p:p + length], LAST))
    for (key, _), (i, t) in zip(rows, texts):
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if smallest[t[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield key, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


LAST = repeats.LAST


def test_suffix_array_and_common_prefixes():
    draw = random.Random(4)
    for alphabet in ("a", "ab", "abcdefgh"):
        text = "".join(draw.choices(alphabet, k=300)).encode() * 2
        data = np.frombuffer(text, np.uint8)
        order, head = repeats.suffix_array(data, 50)
        heads = [text[i:i + 50] for i in order]
        assert sorted(order) == list(range(len(text))) and heads == sorted(heads)
        shared = repeats.common_prefixes(order, head, 50)
        for a, b, n in zip(heads, heads[1:], shared[1:]):
            assert min(n, 50) == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_anchors_fill_their_range_evenly():
    text = np.frombuffer(random.Random(1).randbytes(40_000), np.uint8)
    anchors = repeats.anchored_strips(text, 50)[-1]
    # Equal shares of the range go to different tasks, so none may hold most anchors.
    assert np.bincount((anchors >> np.uint64(62)).astype(int), minlength=4).max() < 0.3 * len(anchors)


@pytest.mark.parametrize("block,rows_at_once", [(1 << 21, 1 << 16), (400, 7)])
def test_equals_brute_force(spark, tmp_path, monkeypatch, block, rows_at_once):
    monkeypatch.setattr(repeats, "SLICE", 300)
    monkeypatch.setattr(repeats, "CODES_AT_ONCE", block >> 8)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "ROWS_AT_ONCE", rows_at_once)
    draw = random.Random(block)
    passages = ["".join(draw.choices("abcdé ü", k=draw.randint(20, 160))) for _ in range(12)] + ["a" * 120, "xy" * 70]
    rows = [(i, "".join(draw.choice(passages) if draw.random() < 0.5 else "".join(draw.choices("abcdefg ", k=40))
                        for _ in range(draw.randint(0, 8)))) for i in range(60)]
    rows += [(70, None), (71, ""), (-3, passages[0] * 2), (None, passages[0] + "!"), (None, "only here " * 9), rows[5], (72, rows[7][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = repeats.unrepeated_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(rows, 50), key=str)


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, block string")
    assert repeats.without_repeats(empty, str(tmp_path / "out")).count() == 0
