import re

import numpy as np

from gridtally.llm import private_data as private

# All addresses and numbers here are made up for the tests.
TEXTS = [
    "mail a.b+c@x-y.example.com, or q@z and @h.com", "a@b.c_d@e.f@g.h x@y..z", "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 01.2.3.4",
    "4570364245126885 4570 3642 4512 6885 4570364245126886 4570-3642-4512-6885-1", "+1 (716) 555-7026. +12 34 +9",
    None, "", "é🙂 z@q.org", "+1 +22 3333 4444 5", "1" * 3000 + "." + "a" * 3000 + "@",
]


def plain(text):
    """The patterns as they are stated, without shortcuts."""
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    return [(k, m.start(), m.end()) for k, p in patterns for m in re.finditer(p, text) if private.is_valid(k, m[0])]


def test_pattern_spans_match_plain_patterns():
    for text in TEXTS:
        assert private.pattern_spans(text or "") == plain(text or "")
    assert not private.luhn("4570364245126886") and private.luhn("4570364245126885")


def test_crf_gradients_match_differences():
    rng = np.random.default_rng(2)
    scores, follow = rng.normal(size=(5, 2, 5)), rng.normal(size=(5, 5))
    tags = rng.integers(0, 5, (5, 2))

    def loss():
        alpha, path = scores[0], np.take_along_axis(scores, tags[:, :, None], 2).sum() + follow[tags[:-1], tags[1:]].sum()
        for now in scores[1:]:
            alpha = now + np.log(np.exp(alpha[:, :, None] + follow).sum(1))
        return np.log(np.exp(alpha).sum(1)).sum() - path

    d_scores, d_follow = private._crf_gradients(scores, follow, tags)
    for table, grown in ((scores, d_scores), (follow, d_follow)):
        at = tuple(rng.integers(0, n) for n in table.shape)
        table[at] += 1e-5
        more = loss()
        table[at] -= 2e-5
        assert abs((more - loss()) / 2e-5 - grown[at]) < 1e-4
        table[at] += 1e-5


def test_network_adds_spellings_and_keeps_pattern_spans(spark):
    filler = "some plain words with 12 and 2024 in them, over and over. "
    rows = [(i, t, "clash", 0) for i, t in enumerate(TEXTS)]
    rows += [(50 + i, filler * i + "call (716) 555-70" + str(10 + i) + " today", "", 0) for i in range(40)]
    got = {r.doc_id: r for r in private.find_private_data(
        spark.createDataFrame(rows, "doc_id long, text string, base string, spans int")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert got[doc_id].base == [f"{k}:{a}:{b}" for k, a, b in plain(text or "")]
        assert set(got[doc_id].base) <= set(got[doc_id].spans)
    found = [f"phone:{len(filler) * i + 5}:{len(filler) * i + 19}" in got[50 + i].spans for i in range(40)]
    assert sum(found) >= 36
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert private.find_private_data(empty).collect() == []
