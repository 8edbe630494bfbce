import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_toxic_rows_go_whatever_their_ids(spark, tmp_path):
    # Made-up prose with a made-up insult in every other text.
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices(["ba", "ne", "ti", "ro", "lu"], k=5)) for _ in range(30))
    learned = [(i, prose() + (" zorkwit" if i % 2 else "")) for i in range(3000)]
    spark.createDataFrame([(i, i % 2) for i, _ in learned], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, toxic = [(None, prose()), (7000, prose())], [(None, prose() + " zorkwit"), (7000, "zorkwit " + prose())]
    docs = table(spark, learned + clean + toxic)
    got = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert [r for r in kept(got) if r[0] in (None, 7000)] == sorted(clean, key=str)


def test_one_row_of_equal_texts_stays(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (1, "b"), (1, "b"), (1, "c"), (2, "c"), (1, "d"), (None, None), (None, "")]
    got = kept(pipeline.drop_copies(spark, table(spark, rows), ""))
    assert len(got) == 5
    assert {(i, t or "") for i, t in got} == {(None, "a"), (1, "b"), (2, "c"), (1, "d"), (None, "")}


def test_one_row_of_similar_texts_stays(spark):
    one, two, three = (" ".join(f"{k}{i}" for i in range(100)) for k in "xyz")
    rows = [(None, one), (None, one + " end"), (None, two), (5, two + " end"), (5, two + " stop"), (5, three), (5, three)]
    got = kept(pipeline.drop_near_copies(spark, table(spark, rows), ""))
    assert len(got) == 3
    assert [(i, t[0]) for i, t in got] == [(5, "y"), (5, "z"), (None, "x")]
