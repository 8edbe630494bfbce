import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm import class_model as model

SCHEMA = "doc_id long, text string, word string, count int"


def sentences(n, seed=1):
    """Made-up sentences in which three kinds of words alternate."""
    rng = random.Random(seed)
    kinds = [["the", "a", "one"], ["cat", "Dog", "bird", "fish"], ["runs", "eats", "sleeps"]]
    return [" ".join(rng.choice(k) for _ in range(rng.randint(1, 4)) for k in kinds) for _ in range(n)]


@pytest.mark.parametrize("known_words", [2, 200_000])
def test_scores_match_counts_and_beat_single_words(spark, monkeypatch, known_words):
    monkeypatch.setattr(model, "KNOWN_WORDS", known_words)
    texts = sentences(400) + [None, "", "unseen words here", "the\x0bcat\x1f é"]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: r for r in model.score_texts(table, F.col("doc_id") % 4 == 2, classes=5).collect()}
    split = [model.tokens(t) for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 4 != 2 for w in t)
    total = sum(counts.values())
    for i, own in enumerate(split):
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), total)
        assert got[i].n_known == sum(w in counts for w in own)
        assert got[i].base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
    held_out = [got[i] for i in range(2, 400, 4)]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_probabilities_of_what_may_follow_sum_to_one(spark):
    # All texts of up to one word, known or not: none, each known word, and an unseen word per class.
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(["x", "y", "z", "x", ""])], SCHEMA)
    asked = table.unionByName(table.select(F.lit(None).cast("long").alias("doc_id"), "text", "word", "count"))
    got = model.score_texts(asked, F.col("doc_id").isNull(), classes=3).collect()
    assert sum(10 ** s for s in {round(r.score, 12) for r in got}) < 1


@pytest.mark.parametrize("known_words", [1000, 200_000])
def test_rare_words_have_classes_of_their_own_contexts(spark, monkeypatch, known_words):
    # Made-up words of two kinds that alternate. All end alike; the last 150 of each kind are rare.
    monkeypatch.setattr(model, "KNOWN_WORDS", known_words)
    rng = random.Random(3)
    pick = lambda kind: f"{kind}{rng.choice([rng.randrange(450), rng.randrange(450), rng.randrange(600)])}ing"
    texts = [" ".join(pick(k) for _ in range(6) for k in "ab") for _ in range(3000)]
    right = [" ".join(f"{k}{rng.randrange(450, 600)}ing" for _ in range(6) for k in "ab") for _ in range(20)]
    wrong = [" ".join(t.split()[i] for i in (0, 2, 4, 6, 8, 10, 1, 3, 5, 7, 9, 11)) for t in right]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts + right + wrong)], SCHEMA)
    got = {r.doc_id: r.score for r in model.score_texts(table, F.col("doc_id") >= len(texts), classes=4).collect()}
    for i in range(len(texts), len(texts) + 20):
        assert got[i] > got[i + 20] + 5


def test_exchange_finds_the_best_classes():
    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 3, (7, 7))
    pairs[np.ix_([1, 2, 3], [4, 5, 6])] += 50
    pairs[np.ix_([4, 5, 6], [1, 2, 3])] += 50

    def likelihood(group):
        member = np.eye(3)[list(group)]
        n = member.T @ pairs @ member
        return (n * np.log(n / n.sum(1, keepdims=True) / n.sum(0) + 1e-300)).sum()

    best = max(([*g] for g in itertools.product([0, 1], repeat=6) if 0 < sum(g) < 6), key=lambda g: likelihood([2, *g]))
    assert likelihood(model.exchange_clustering(pairs, 3)) == pytest.approx(likelihood([2, *best]))


@pytest.mark.parametrize("held_words", [3, 500_000])
def test_contexts_are_counted_once_per_word(spark, monkeypatch, held_words):
    monkeypatch.setattr(model, "HELD_WORDS", held_words)
    known, classes = [model.END, b"the"], 4
    group = np.random.default_rng(0).integers(0, classes, len(known) + model.ENDINGS)
    texts, places = sentences(300), model.Places(known)
    want = Counter()
    for text in texts:
        words = [model.END, *model.tokens(text)]
        for before, word in zip(words, words[1:]):
            want[word, classes + group[places[before]]] += 1
            want[before, group[places[word]]] += 1
    schema = "word binary, place long, codes array<long>"
    broadcast = spark.sparkContext.broadcast((known, group))
    table = spark.createDataFrame([(0, t, True) for t in texts], "doc_id long, text string, learned boolean").repartition(7)
    encode = model._encode(spark.sparkContext.broadcast(known))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = (table.mapInArrow(encode, model.ENCODED).mapInArrow(model._contexts(broadcast, classes), schema).repartition("word")
               .sortWithinPartitions("word").mapInArrow(model._one_row_per_word(classes), schema).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len({bytes(r.word) for r in got}) == len({w for w, _ in want})
    found = Counter()
    for r in got:
        assert r.place == places[bytes(r.word)]
        for code in r.codes:
            found[bytes(r.word), code % (2 * classes)] += code // (2 * classes)
    assert found == want


def test_nothing_to_learn_from(spark):
    got = model.score_texts(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), F.lit(True)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (3, 0, 0)


def test_empty_table(spark):
    assert model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []
