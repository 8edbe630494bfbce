import random

import numpy as np
import pytest

from gridtally.llm import near_copies

SCHEMA = "doc_id long, text string, node string, size int"


def shingles(text):
    own = (text or "").lower().split()
    return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def expected(rows, percent=85):
    """Brute force: every pair of sets, then the groups that links connect."""
    sets = {shingles(r[1]) for r in rows} - {frozenset()}
    ids = {s: [r[0] for r in rows if shingles(r[1]) == s and r[0] is not None] for s in sets}
    links = {s: [t for t in sets if 100 * len(s & t) >= percent * len(s | t)] for s in sets}
    component = {}
    for s in sets:
        if s not in component:
            found, todo = {s}, [s]
            while todo:
                new = set(links[todo.pop()]) - found
                found |= new
                todo += new
            component.update(dict.fromkeys(found, min((i for t in found for i in ids[t]), default=None)))
    out = []
    for doc_id, text, *_ in rows:
        least = component.get(shingles(text), doc_id)
        out.append((doc_id, len(shingles(text)), least, doc_id == least))
    return sorted(out, key=str)


def corpus(groups, members, seed=4):
    """Invented words. A group's texts are edits of one text, and every other group shares a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    common = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "one", "ONE", "two words", "Two  Words", "a b c d e", "a b c d e f"]
    for g in range(groups):
        own = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(members(g)):
            edited = list(own)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(own))] = word()
            texts.append(" ".join(edited) + (" " + common if g % 2 else ""))
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    return rows + [rows[-1], (9000, texts[-1], "", 0), (None, texts[-2], "", 0), (None, "no one else", "", 0)]


def test_matches_all_pairs(spark):
    rows = corpus(40, lambda g: 1 + g % 4)
    found = near_copies.mark_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_a_large_group_is_dealt_over_blocks_and_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_TEXTS", 20)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "CENTRES", 4)
    rows = corpus(8, lambda g: 90 if g < 2 else 3)
    found = near_copies.mark_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.85])
def test_likeness_is_corrected_for_chance(similarity):
    rng = np.random.default_rng(2)
    count = near_copies.BANDS * near_copies.ROWS
    one = rng.integers(0, 16, (4000, count), dtype=np.uint8)
    two = np.where(rng.random(one.shape) < similarity, one, rng.integers(0, 16, one.shape, dtype=np.uint8))
    pack = lambda v: np.pad(v[:, ::2] | (v[:, 1::2] << 4), ((0, 0), (0, 1))).copy().view(np.uint64)
    assert near_copies.likeness(pack(one), pack(two)).mean() == pytest.approx(similarity, abs=0.01)


def test_empty_table(spark):
    assert near_copies.mark_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_buckets_lose_no_pair(spark, monkeypatch):
    """Texts of one bucket that are only like one other text of it."""
    monkeypatch.setattr(near_copies, "BUCKET_TEXTS", 4)
    rng = random.Random(3)
    signatures = [rng.randbytes(64) for _ in range(20)]
    sets = spark.createDataFrame([(i, [1], bytearray(signatures[i // 2])) for i in range(40)],
                                 "node long, bands array<long>, signature binary")
    component = {r.node: r.component for r in near_copies._groups(sets, 0.85).collect()}
    assert all(component.get(i, i) == component.get(i + 1, i + 1) for i in range(0, 40, 2))


def pairs_apart(spark, pairs, seed=6):
    """One group of invented texts: each is like one other text, and too far from the rest."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    common = [word() for _ in range(100)]
    rows = []
    for i in range(pairs):
        one = list(common)
        for at in rng.sample(range(99), 8):
            one[at] = word()
        rows += [(2 * i, 0, 2 * pairs, 1, " ".join(one)), (2 * i + 1, 0, 2 * pairs, 1, " ".join(one[:-1] + [word()]))]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "node long, component long, size long, central long, text string")


def test_texts_apart_from_the_largest_class_meet_their_group_at_once(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "CENTRES", 4)
    monkeypatch.setattr(near_copies, "MOST_ADDED", 32)
    looks, components = [], near_copies.connected_components
    monkeypatch.setattr(near_copies, "connected_components", lambda links: looks.append(1) or components(links))
    found = near_copies._classes(pairs_apart(spark, 60), 0.85)
    assert {r["node"]: r["class"] for r in found.collect()} == {i: i - i % 2 for i in range(120)}
    assert len(looks) == 2


def test_a_group_with_many_texts_apart_takes_turns(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "CENTRES", 4)
    monkeypatch.setattr(near_copies, "MOST_ADDED", 16)
    monkeypatch.setattr(near_copies, "TURN_TEXTS", 40)
    found = near_copies._classes(pairs_apart(spark, 50), 0.85)
    assert {r["node"]: r["class"] for r in found.collect()} == {i: i - i % 2 for i in range(100)}
