"""Phrase mining against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabreg.llm import phrases


@pytest.mark.parametrize("size", [2, 3, 4])
@pytest.mark.parametrize("bits", [2, 8, 18, 32])
def test_filters_lose_nothing(size, bits):
    draw = np.random.default_rng(size)
    ids = draw.integers(0, 1 << bits, (3000, size))
    ids[:700] = ids[0]
    half = size * bits // 2
    left, right, counts = phrases.tallied(*phrases.shuffled(*phrases.pack(list(ids.T), bits), half), half)
    found = Counter()
    for part in range(4):
        mine = left >> np.uint64(half - 2) == part
        stored = phrases.filter_of(left[mine], right[mine], counts[mine], half, 2)
        names = ["bits", "quotients", "left", "right", "counts", "more"]
        a, b, n = phrases.entries_of({"part": part, **dict(zip(names, stored))}, half, 2)
        back = phrases.unpack(*phrases.shuffled(a, b, half, back=True), size, bits)
        found.update(dict(zip(map(tuple, back.tolist()), n.tolist())))
    assert found == Counter(map(tuple, ids.tolist()))


def plain_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            count.update((lang, words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = {}
    kept = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    for (lang, p), a in kept.items():
        inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        if any(other == lang and inside(q) and 100 * b >= 80 * a for (other, q), b in kept.items()):
            continue
        cuts = [(2_000_000 * a // (count[lang, p[:k]] + count[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    for lang, entries in found.items():
        for rank, (score, a, p, l, r) in enumerate(sorted(entries)[:top], 1):
            yield lang, rank, p.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("block_words", [1 << 18, 50])
def test_equals_plain_counting(spark, tmp_path, monkeypatch, block_words):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "ENTRIES_A_RANGE", 300)
    draw = random.Random(block_words)
    words = ["New", "York", "city", "élan", "Ünit", "a", "b", "the", "of", "12"]
    joints = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b"]
    rows = [(draw.choice(["en", "en", "fr", None]), "".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randint(0, 60)))
             + " New York city hall" * draw.randint(0, 2)) for _ in range(150)] + [("en", None), ("de", "once only"), ("xx", "")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, block int").repartition(3)
    found = phrases.collocations(frame, str(tmp_path / "out"), least=8, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, 8, 40))


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty, str(tmp_path / "out")).count() == 0
