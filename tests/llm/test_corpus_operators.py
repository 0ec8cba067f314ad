"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabreg.llm import (contamination, lengths, packing, quality, sharding, sketches,
                        toxicity, training_order)
from tabreg.llm.tokenizer import WordEncoder, tokenizer_json

COLUMNS = "doc_id long, text string, score double, component_id string"
ODD = [None, "", "   \n ", "one", "Two words", "It's 3.5 km!! Á Été don't  stop&&& 你好", "a b c d e f g h " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, 0.5, "x") for i, t in enumerate(ODD)] + [(3, "one", 0.5, "x"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_word_encoder_equals_the_tokenizer():
    json = tokenizer_json()
    encoder, full = WordEncoder(json), Tokenizer.from_str(json)
    for text in ODD[1:]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(4000).select("id", sharding.rendezvous_shard("id", [1, 1, 2]).alias("a"),
                                    sharding.rendezvous_shard("id", [1, 1, 2, 1]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in rows)
    share = Counter(r.a for r in rows)
    assert abs(share[2] / 4000 - 0.5) < 0.04 and 0.15 < sum(r.b == 3 for r in rows) / 4000 < 0.25


def test_slots_have_no_gaps_with_a_hot_key(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("k"), (F.col("id") % 2 * 0).alias("g"))
    assert sorted(r.s for r in sharding.number_in_groups(rows, "g", "k", "s").collect()) == list(range(3000))


def test_packing_round_trip(docs, empty):
    encoder = WordEncoder(tokenizer_json())
    rows = packing.pack_documents(docs, tokenizer_json(), 256).where("doc_id <> 3").orderBy("doc_id", "start").collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and len(r.ids) == 4 * r.length for r in rows)
    for doc_id, pieces in itertools.groupby(rows, lambda r: r.doc_id):
        assert b"".join(p.ids for p in pieces) == encoder.encode((ODD[doc_id] or "").encode()) + b"\2\0\0\0"
    assert packing.pack_documents(empty, tokenizer_json()).count() == 0


def test_pipeline_stores_sequences_in_buckets_of_one_length(spark, docs, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    for name, texts in (("some", docs), ("none", empty)):
        monkeypatch.setattr(corpus_pipeline, "checkpoint_root", lambda _, name=name: str(tmp_path / name))
        texts.write.parquet(str(tmp_path / f"{name}-tables/documents.parquet"))
        rows = corpus_pipeline.run(spark, str(tmp_path / f"{name}-tables"))
        packed = packing.pack_documents(texts, tokenizer_json())
        assert rows.dtypes == packed.dtypes and rows.count() == packed.count()
        buckets = list((tmp_path / name).glob("corpus-*/*/length=*"))
        assert len(buckets) == packed.select("length").distinct().count()
        for bucket in buckets:
            sizes = {len(r.ids) // 4 for r in spark.read.parquet(str(bucket)).collect()}
            assert sizes == {int(bucket.name.partition("=")[2])}


def test_length_suffix_sums(docs, empty):
    encoder = WordEncoder(tokenizer_json())
    sizes = [len(encoder.encode((r.text or "").encode())) // 4 for r in docs.collect()]
    for r in lengths.with_suffix_sums(lengths.length_histogram(docs, tokenizer_json())).collect():
        assert r.documents == sizes.count(r.length) and r.documents_longer == sum(s > r.length for s in sizes)
        assert r.truncated_tokens == sum(min(s, r.length) for s in sizes)
    assert lengths.with_suffix_sums(lengths.length_histogram(empty, tokenizer_json())).count() == 0


def near(a, b):
    return (a ^ b).bit_count()


def labelled(spark, bad, good, label):
    draw = random.Random(1)
    filler = ["w%d" % i for i in range(200)]
    rows = [(i, " ".join(draw.sample(filler, 12)) + ". " + (bad if i % 4 == 0 else good) + " " + " ".join(draw.sample(filler, 8)), int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    return frame.select("doc_id", "text"), frame.select("doc_id", label)


def test_toxicity_learns_and_locates(spark, docs, empty):
    texts, labels = labelled(spark, "you grumblefink", "you friend", "toxic")
    weights = toxicity.fit_toxicity(texts, labels, F.col("doc_id") < 400)
    held = toxicity.with_toxicity(texts, weights).where("doc_id >= 400").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in held)
    found = toxicity.offending_sentences(texts, weights).collect()
    assert {r.doc_id for r in found} == set(range(0, 600, 4)) and all("grumblefink" in r.sentence for r in found)
    assert toxicity.drop_toxic(docs, weights).count() == docs.count()
    assert toxicity.drop_toxic(docs, weights).columns == docs.columns
    untaught = toxicity.fit_toxicity(texts, labels.where("false"), F.lit(True))
    assert toxicity.with_toxicity(empty, untaught).count() == 0


def test_long_harmless_texts_score_like_short_ones(spark):
    texts, labels = labelled(spark, "you grumblefink", "you friend", "toxic")
    scorer = toxicity.ToxicityScorer(toxicity.fit_toxicity(texts, labels, F.lit(True)))
    sentence = b"the old clock stands still. "
    assert scorer.score(sentence * 100_000) == pytest.approx(scorer.score(sentence)) and scorer.score(sentence) < 0.1
    assert scorer.score(sentence * 100_000 + b"you grumblefink.") > 0.9


def test_quality_learns(spark, docs):
    texts, labels = labelled(spark, "fine prose here", "$$$ @@ $$$", "quality")
    weights = quality.fit_quality(texts, labels, F.col("doc_id") < 400)
    held = quality.with_quality(texts, weights).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert quality.keep_good(docs, weights, 0.0).count() == docs.count()


def test_sketches(spark):
    draw = random.Random(3)
    words = [str(draw.random()) for _ in range(3000)]
    rows = [(" ".join(words[:2000]), " ".join(words[1000:])), ("", None), ("a", "a b"), ("a  b", "a b")]
    frame = sketches.with_sketch(sketches.with_sketch(spark.createDataFrame(rows, "x string, y string"), "x", "a"), "y", "b")
    big, none, short, same = frame.select(sketches.resemblance("a", "b").alias("r"), sketches.containment("a", "b").alias("c"),
                                          sketches.distinct_shingles("a").alias("d")).collect()
    assert abs(big.r - 1 / 3) < 0.15 and abs(big.c - 0.5) < 0.2 and abs(big.d / 1996 - 1) < 0.3
    assert (none.r, none.d, short.r, same.r) == (1.0, 0.0, 0.0, 1.0)


def test_benchmark_items_with_changed_values(spark, docs):
    item = "A train with {} wagons leaves for the city at noon and {} guests ask {} how many wagons of {} are full today"
    bench = spark.createDataFrame([(1, item.format(12, 30, "Ann", 12)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, "So. " + item.format(12, 30, "Ann", 12) + " end", 1.0), (2, item.format(7, 55, "Bob", 7), 1.0),
            (3, item.format(7, 55, "Bob", 9), 1.0), (4, "nothing of the kind is in this text at all, not one bit", 1.0), (5, None, 1.0)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, coverage double")
    found = {r.doc_id: r.changed for r in contamination.contaminated(texts, bench).collect()}
    assert found[1] == 0 and found[2] == 3 and set(found) == {1, 2}
    assert {r.doc_id for r in contamination.decontaminate(texts, bench).collect()} == {3, 4, 5}
    assert contamination.decontaminate(docs, bench).count() == docs.count()


def test_changed_values_may_coincide(spark):
    item = "a shop sells {} red pens and {} blue pens within one {} and is open for two more {} after that"
    bench = spark.createDataFrame([(1, item.format(3, 4, "hour", "hours"))], "item_id long, text string")
    texts = spark.createDataFrame([(1, item.format(5, 5, "minutes", "minutes"))], "doc_id long, text string")
    assert [(r.doc_id, r.coverage, r.changed) for r in contamination.contaminated(texts, bench).collect()] == [(1, 1.0, 4)]


def test_names_that_open_sentences_may_change(spark):
    item = "{} has 3 red apples in a basket. {} gives her 4 more apples after lunch today."
    lines = "The old clock stands in the hall. The new clock stands by the door of the house. The cat sleeps on the mat all day"
    bench = spark.createDataFrame([(1, item.format("Alice", "Bob")), (2, lines)], "item_id long, text string")
    rows = [(1, item.format("Carol", "Dan")), (2, "So " + item.format("Carol", "Dan")), (3, item.format("Alice", "Bob").replace(". B", ", B")),
            (4, lines.replace("The old", "An old")), (5, lines.replace(". The", ", the")), (6, "Alice has no apples. Bob gives her none. They go home after lunch today.")]
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, 2), (2, 1, 2), (3, 1, 0), (4, 2, 0), (5, 2, 0)}
    assert {r.doc_id for r in found if r.coverage < 1} == {4}


def test_copies_of_short_items_are_found(spark):
    items = ["What is the capital of France?", "Yes", "Which of these 3 rivers is the longest?", "Who wrote the first book about the sea journey?", "What is 3 + 4?"]
    bench = spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string")
    texts = [*(f"Question: {item} Answer below" for item in items), *items, "What is the capital of Spain? What is 3 + 5? Of France", "What is", ""]
    found = contamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.changed) for r in found} == {(i, i % 5, 1.0, 0) for i in range(10)}


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(training_order.permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_training_order_holds_every_token_once(spark, docs, tmp_path):
    layout = training_order.Layout(length=64, shard_rows=10)
    training_order.write_training_order(docs, tokenizer_json(), str(tmp_path / "out"), layout)
    rows = training_order.read_from(spark, str(tmp_path / "out"), 0, layout).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and all(r.shard == r.slot // 10 and len(r.ids) == 128 for r in rows)
    encoder = WordEncoder(tokenizer_json())
    expected = Counter(itertools.chain.from_iterable(np.frombuffer(encoder.encode((r.text or "").encode()), "<u4").tolist() + [2] for r in docs.collect()))
    assert Counter(itertools.chain.from_iterable(np.frombuffer(r.ids, "<u2")[:r.tokens].tolist() for r in rows)) == expected
    rest = training_order.read_from(spark, str(tmp_path / "out"), 15, layout)
    assert sorted(r.slot for r in rest.collect()) == list(range(15, len(rows)))


def test_training_order_of_odd_tables(spark, empty, tmp_path):
    layout = training_order.Layout(length=8, shard_rows=4)
    training_order.write_training_order(empty, tokenizer_json(), str(tmp_path / "none"), layout)
    assert training_order.read_from(spark, str(tmp_path / "none"), 0, layout).count() == 0
    named = spark.createDataFrame([("first", "a b " * 40), ("second", None)], "doc_id string, text string").coalesce(1)
    training_order.write_training_order(named, tokenizer_json(), str(tmp_path / "text"), layout)
    rows = training_order.read_from(spark, str(tmp_path / "text"), 0, layout, named.schema["doc_id"].dataType).collect()
    assert len(rows) == 11 and sorted({d for r in rows for d in r.documents}) == ["first", "second"]
    with pytest.raises(ValueError):
        training_order.token_sequences(named, tokenizer_json(), training_order.Layout(end_id=70_000))


def conditional(spark, model, pairs):
    """log10 P(word | history), looked up from the model's tables one pair at a time."""
    import xxhash
    code = lambda w: int(np.array(xxhash.xxh64_intdigest(w.encode()), np.uint64).view(np.int64))
    words = {r.word: r.mass for r in model.words.collect()}
    seen = {(r.history, r.word): r.log_p for r in model.pairs.collect()}
    backoff = {r.history: r.backoff for r in model.histories.collect()}
    for history, word in pairs:
        h, w = code(history), code(word)
        lower = math.log10(words[w] / model.mass) if w in words else model.unknown
        yield seen.get((h, w), backoff.get(h, 0.0) + lower)


def katz_ends(spark, model, words):
    return list(conditional(spark, model, [(w, "") for w in words]))


def first_word(spark, model, word):
    return next(conditional(spark, model, [("", word)]))
