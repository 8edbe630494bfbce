import hashlib

from gridtally.llm.exact_copies import mark_copies

SCHEMA = "doc_id long, text string, row long, identity string"


def expected(rows):
    """Brute force: compare every text with every other."""
    out = []
    for doc_id, text, *_ in rows:
        same = [r for r in rows if (r[1] or "") == (text or "")]
        ids = [r[0] for r in same if r[0] is not None]
        out.append((doc_id, max(ids) if ids else None, len(same),
                    hashlib.sha256((text or "").encode()).hexdigest()))
    return out


def check(spark, rows, block_bytes):
    got = mark_copies(spark.createDataFrame(rows, SCHEMA), block_bytes).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) \
        == sorted(expected(rows), key=key)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_copies_match_pairwise_comparison(spark):
    long = "abcdefgh" * 9
    texts = ["same", "same", None, "", long, long, long + "x", "x" + long, long[:-8],
             "é" * 11, "é" * 11, "Same", "same ", "abcd" * 3, "abcd" * 4, "abcd" * 5]
    # Columns that share names with the operator's own are ignored.
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    rows += [(3, long, 7, "clash"), (3, long, 7, "clash"), (None, "no id", 7, None), (None, "same", 7, None)]
    check(spark, rows, 4)
    check(spark, rows, 4096)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).collect() == []
