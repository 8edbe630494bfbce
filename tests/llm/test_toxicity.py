import random

import numpy as np
from pyspark.sql import functions as F

from gridtally.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"


def texts(n, seed):
    """Made-up prose; every fourth text holds one of a few made-up insults somewhere."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "ro", "lu", "sam"]) for _ in range(rng.randint(1, 4)))
    out = []
    for i in range(n):
        own = [word() for _ in range(rng.randint(5, 120))]
        if i % 4 == 0:
            own[rng.randrange(len(own))] = rng.choice(["grumf!", "Zorkwit", "zork" + word()])
        out.append(" ".join(own))
    return out


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 32, 33, 57, 200])
    place, text = toxicity.windows(lengths)
    assert sorted(set(place.ravel()) - {-1}) == list(range(lengths.sum()))
    assert set(text) == set(range(6)) and (place[text == 0] == -1).all()


def test_network_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights, _ = toxicity.train(texts(40, 2), np.arange(40) % 4 == 0, epochs=1)
    weights = {k: w.astype(float) for k, w in weights.items()}
    x = rng.normal(size=(3, 6, 5))
    x[0, 4:] = 0
    d = rng.normal(size=3)
    grown = toxicity.gradients(weights, d, toxicity.forward(weights, x, keep=True)[1])
    for name, w in weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        sides = []
        for step in (1e-4, -1e-4):
            w[at] += step
            sides.append(d @ toxicity.forward(weights, x)[0])
            w[at] -= step
        assert abs((sides[0] - sides[1]) / 2e-4 - grown[name][at]) < 1e-3 * (1 + abs(grown[name][at]))


def test_held_out_accuracy(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts(1200, 3))]
    rows += [(5000, None, "", None), (5001, "", "", None), (5002, "ba " * 50_000 + "grumf", "", None), (None, "ba", "", None), (1, rows[1][1], "", None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "clash") for i in range(1200)] + [(7, None, ""), (None, 1, "")],
                                   "doc_id long, toxic int, text string")
    table = spark.createDataFrame(rows, SCHEMA)
    got = toxicity.score_toxicity(table, labels, F.col("doc_id") % 5 != 2).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 1200 and r.doc_id % 5 == 2]
    right = sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held_out)
    assert right / len(held_out) > 0.95
    score = {r.doc_id: r.score for r in got}
    assert score[5002] > 0.3 > max(score[5000], score[5001])
    assert toxicity.score_toxicity(table.limit(0), labels, F.lit(True)).collect() == []
    assert {r.score for r in toxicity.score_toxicity(table, labels.limit(0), F.lit(True)).collect()} == {0.0}
