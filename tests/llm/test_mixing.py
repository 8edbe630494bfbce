import re
from collections import defaultdict

import pytest

from gridtally.llm.mixing import mix_sources, mixed_documents, taken_words

SCHEMA = "doc_id long, source string, text string, size long, slot string"


def shared(sizes):
    """Targets by resharing the excess step by step. sizes: source -> words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full, rest = dict.fromkeys(order, 0.0), set(), float(sum(sizes.values()))
    while rest > 1e-9:
        free = [s for s in order if s not in full]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = 0.0
        for s in free:
            if target[s] >= 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                full.add(s)
    return target


def rows():
    out = []
    for i in range(300):
        source = ("a", "b", "c", "d", None, "e")[min(i % 17, 5)]
        out.append((i, source, "w " * (i * i % 97), 0, "clash"))
    return out + [(300, "tiny", "one", 0, ""), (301, "void", None, 0, ""), (302, "void", " \t", 0, ""),
                  (5, "b", "again again", 0, ""), (None, "a", "no id here", 0, ""), (303, "e", "word " * 5000, 0, "")]


@pytest.mark.parametrize("block_words", [7, 2000])
def test_each_source_reaches_its_target(spark, block_words):
    data = rows()
    got = taken_words(spark.createDataFrame(data, SCHEMA), block_words=block_words).collect()
    assert len(got) == len(data)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text, *_ in data:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[r.source]
    target = shared(sizes)
    for r in got:
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_every_stretch_of_slots_holds_the_shares(spark):
    data = [(i, "abc"[i % 3], "w " * 40, 0, "") for i in range(3000)]
    about, mix = mix_sources(spark.createDataFrame(data, SCHEMA), block_words=40)
    source = {r.row: r.source for r in about.collect()}
    mixed = sorted((r.slot, source[r.row], r.words) for r in mix.collect())
    for begin in range(0, 2700, 300):
        part = [m for m in mixed if begin <= m[0] < begin + 300]
        for name, share in (("a", 5 / 8), ("b", 2 / 8), ("c", 1 / 8)):
            words = sum(m[2] for m in part if m[1] == name)
            assert words / sum(m[2] for m in part) == pytest.approx(share, abs=0.03)


def test_empty_table(spark):
    assert taken_words(spark.createDataFrame([], SCHEMA)).collect() == []
    only_null = spark.createDataFrame([(1, None, None, 0, "")], SCHEMA)
    assert [(r.size, r.target, r.taken) for r in taken_words(only_null).collect()] == [(0, 0.0, 0)]


def test_mixed_documents_hold_the_taken_words(spark):
    data = [r for r in rows() if r[0] != 5]
    table = spark.createDataFrame(data, SCHEMA)
    count = lambda text: len((text or "").split())
    mixed = mixed_documents(table, block_words=50).collect()
    words = defaultdict(int)
    for r in mixed:
        assert r.text.startswith("w ") or count(r.text)
        words[r.doc_id] += count(r.text)
    taken = {r.doc_id: r.taken for r in taken_words(table, block_words=50).collect()}
    assert sum(words.values()) == sum(taken.values())
    assert mixed[0].asDict().keys() == set(table.columns)
