import random

from gridtally.llm.repeated_passages import strip_repeats

SCHEMA = "doc_id long, text string, start int, window string"


def expected(rows, length):
    """Brute force over all windows in document order."""
    seen, out = set(), []
    for doc_id, text in sorted({r[:2] for r in rows}, key=lambda r: r[0]):
        own = (text or "").encode().split()
        covered = set()
        for i in range(len(own) - length + 1):
            window = tuple(own[i:i + length])
            if window in seen:
                covered.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(own) if i not in covered).decode()
        out.append((doc_id, len(own), len(covered), kept))
    return out


def test_repeats_match_a_scan_of_all_windows(spark):
    rng = random.Random(1)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randint(3, 40))) for _ in range(12)]
    texts = [" ".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(150)]
    texts += [None, "", " \n ", "a " * 60, "a " * 19, "a " * 20, "é\x0bb\x1fc " * 30, texts[0], "x " + texts[0]]
    rows = [(3 * i - 5, t, 1, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(5)
    # A tiny sketch counts nearly every window as possibly repeated; results are the same.
    for length, cells in ((20, 1 << 20), (20, 1 << 13), (3, 1 << 16)):
        got = sorted(map(tuple, strip_repeats(table, length, cells).collect()))
        want = expected(rows, length)
        assert got == sorted(want + want[:2])


def test_whole_rows_repeated_in_one_partition_keep_the_first_place(spark):
    rows = [(1, "a b c d e f", 0, ""), (1, "a b c d e f", 0, ""), (2, "x a b c d", 0, ""), (None, "p q r s p q r s", 0, ""),
            (None, "p q r s p q r s", 0, "")]
    got = strip_repeats(spark.createDataFrame(rows, SCHEMA).coalesce(1), 4, 1 << 13).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [
        (0, "p q r s"), (0, "p q r s"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "x")]


def test_empty_table_and_missing_ids(spark):
    assert strip_repeats(spark.createDataFrame([], SCHEMA), sketch_cells=1 << 13).collect() == []
    rows = [(None, "a b c d", 0, ""), (1, "a b c d", 0, "")]
    got = strip_repeats(spark.createDataFrame(rows, SCHEMA), 4, 1 << 13).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in got) == [(False, 4), (True, 0)]
