import random
import re

import pytest
from pyspark.sql import functions as F

from gridtally.llm import spot_signatures as spots

SCHEMA = "doc_id long, text string, doc string, fingerprint string, third string"


def signatures(text):
    """The same signatures, as tuples of words instead of hashes."""
    words = re.split(r"[^a-zéü0-9日本]+", text.lower())
    common = lambda w: len(w) < 3 or w in spots.SPOTS
    found = {("start", *words[:3])} if "".join(words) else set()
    for i, word in enumerate(words[:-1]):
        if common(word) and not common(words[i + 1]):
            found.add((word, *[w for w in words[i + 1:i + 7] if not common(w)][:3]))
    return found


def test_edits_and_likeness(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(spots.SPOTS if rng.random() < 0.5 else ["red", "Tree", "café", "über", "to", "日本"])
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "...", texts[3], texts[3], "the", "🙂é" * 10]
    rows = [(7 * i - 20, t, "clash", None, "") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.doc_id: r for r in spots.fingerprint_with_edits(table).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True)
    for (doc_id, text, *_), (next_id, after, *_) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[doc_id]
        third = len(text) // 3
        assert r.n_chars == len(text)
        assert r.edited_text == text[:len(text) - third] + after[:third]
        a, b = set(r.fingerprint), set(got[next_id].fingerprint)
        assert r.near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert r.near_edited == pytest.approx(
            len(a & set(r.edited_fingerprint)) / len(a | set(r.edited_fingerprint)) if a else 1.0)
        assert len(a) == len(signatures(text))
    assert got[7 * 63 - 20].fingerprint == got[7 * 64 - 20].fingerprint


def test_search_matches_all_pairs(spark):
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(1000), rng.choice([1, 3, 10, 40]))) for _ in range(40)] + [[]]
    for s in sets[:40]:
        sets.append(sorted(set(s) - {s[0]} | {rng.randrange(1000)}))
    table = spark.createDataFrame(list(enumerate(sets)), "id long, fingerprint array<int>")
    queries = table.where(F.col("id") % 2 == 0)
    got = {(r.query_id, r.id) for r in spots.search(queries, table, 0.7).collect()}
    similar = lambda a, b: len(set(a) & set(b)) >= 0.7 * len(set(a) | set(b)) if a and b else False
    assert got == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i % 2 == 0 and similar(a, b)}


def test_empty_and_repeated_rows(spark):
    assert spots.fingerprint_with_edits(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "abcdef", "", "", ""), (1, "abcdef", "", "", ""), (None, "xyz", "", "", "")]
    got = spots.fingerprint_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.edited_text for r in got) == ["abcdxy", "abcdxy", "xya"]
