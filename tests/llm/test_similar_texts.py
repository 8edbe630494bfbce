import random

from gridtally.llm import similar_texts as similar

SCHEMA = "doc_id long, text string, node string, path long"


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(rows):
    """Brute force: all pairs of distinct texts, then the groups that links connect."""
    texts = sorted({r[1] or "" for r in rows})
    sets = {t: shingles(t) for t in texts}
    links = {t: [u for u in texts if u != t and sets[t] and sets[u]
                 and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])] for t in texts}
    ids = {t: [r[0] for r in rows if (r[1] or "") == t] for t in texts}
    group = {}
    for t in texts:
        if t not in group:
            found, todo = {t}, [t]
            while todo:
                new = set(links[todo.pop()]) - found
                found |= new
                todo += new
            group.update(dict.fromkeys(found, min(i for u in found for i in ids[u])))
    return sorted((r[0], group[r[1] or ""], len(links[r[1] or ""]), len(ids[r[1] or ""])) for r in rows)


def corpus(groups, members):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    common = " ".join(word() for _ in range(30))
    texts = [None, "", "one", "ONE", "two words", "Two Words", "a b c d e", "a b c d e f"]
    for g in range(groups):
        own = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(members(g)):
            edited = list(own)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(own))] = word()
            texts.append(" ".join(edited) + (" " + common if g % 2 else ""))
    return [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(9000, texts[-1], "", 0), (9001, texts[-1], "", 0)]


def test_links_and_classes_match_all_pairs(spark, monkeypatch):
    rows = corpus(40, lambda g: 1 + g % 4)
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, similar.similar_texts(table).collect())) == expected(rows)


def test_a_large_group_is_split_and_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(similar, "SMALL_BUCKET", 20)
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 16)
    rows = corpus(6, lambda g: 70 if g == 1 else 3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, similar.similar_texts(table).collect())) == expected(rows)


def test_empty_table(spark):
    assert similar.similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []
