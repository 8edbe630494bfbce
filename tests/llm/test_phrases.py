import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from gridtally.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count int"


def every_phrase(rows):
    """Occurrences of each (lang, phrase) of up to 5 words, and of all words of each lang."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts.update((lang, " ".join(own[i:i + length])) for length in range(1, 6)
                          for i in range(len(own) - length + 1))
    return counts, totals


def expected(rows, least, top):
    counts, totals = every_phrase(rows)
    found = []
    for lang in totals:
        f = {tuple(p.split(" ")): count for (of, p), count in counts.items() if of == lang}
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in set(candidates) - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def corpus():
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "a", "élan", "zoë", "日本", "x.y", "end!", "new\tyork", "city  hall", "one,", "B", "\n", " "]
    fixed = ["over the hills and far", "once upon a time there", "over the moon", "b b b b b b"]
    texts = [" ".join(rng.choice(vocabulary + fixed) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "  ", "...", texts[0], texts[0], "late phrase " * 40]
    return [(i % 250, t, rng.choice(["en", "en", "de", None]), "clash", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(20, 10 ** 6), (3, 25)])
def test_matches_counting_every_phrase(spark, least, top):
    rows = corpus()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, top)


@pytest.mark.parametrize("slots", [8, 500])
def test_shared_slots_change_nothing(spark, monkeypatch, slots):
    """A phrase in one text only needs a cycle for each of its words, while others fill its slots early."""
    monkeypatch.setattr(phrases, "MOST_SLOTS", slots)
    rows = corpus() + [(900 + i, f"{word} " * 40, "en", "", 0) for i, word in enumerate("cdefghijklmnopqrstuvw")]
    found = phrases.phrase_counts(spark.createDataFrame(rows, SCHEMA), 30)
    found = {(r["lang"], r["phrase"]): r["count"] for r in found.where("words > 0").collect()}
    assert found == {key: count for key, count in every_phrase(rows)[0].items() if count >= 30}


def test_scans_leave_no_files_on_the_driver(spark):
    """Every scan sends its slots to all executors; that file must not stay until the session ends."""
    folder = spark.sparkContext._temp_dir
    before = set(os.listdir(folder))
    phrases.phrase_counts(spark.createDataFrame(corpus(), SCHEMA), 30)
    assert set(os.listdir(folder)) <= before


@pytest.mark.parametrize("most", [1, 10 ** 9])
def test_phrases_are_sent_in_few_bytes(monkeypatch, most):
    monkeypatch.setattr(phrases, "BATCH", 500)
    rng = random.Random(3)
    rows = [(rng.randrange(2), rng.choice(["de", "en"]), f"phrase number {rng.randrange(3000)}".encode(), rng.choice([1, 2, 70000]))
            for _ in range(20000)]
    tables = [pa.table(dict(zip(["part", "lang", "phrase", "count"], zip(*rows[i:i + 300])))) for i in range(0, len(rows), 300)]
    packed = [batch for table in phrases._summed(tables, most) for batch in phrases._packed_phrases(table)]
    assert (len(packed) > 1) == (most == 1)
    found = Counter()
    for table in phrases._unpacked_phrases(pa.Table.from_batches(packed)):
        for row in table.to_pylist():
            found[row["lang"], row["phrase"]] += row["count"]
    wanted = Counter()
    for _, lang, phrase, count in rows:
        wanted[lang, phrase] += count
    assert found == wanted
    assert sum(batch.nbytes for batch in packed) < sum(len(phrase) for _, _, phrase, _ in rows) / 4


def test_products_beyond_64_bits_are_exact(spark):
    """Checks the arithmetic of the score alone, for counts that no test could write out."""
    a, n, l, r = 9_876_543_210_987, 98_765_432_109_876_543, 12_345_678_901_234, 98_765_432_109_871
    found = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(phrases.score().alias("s")).first()
    assert found.s == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
