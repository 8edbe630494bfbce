"""Fingerprints of documents from spot signatures.

A spot is a common word, which natural prose is full of and lists, menus and
markup are not. The chain of content words that follows a spot is a signature,
and the set of all signatures is the document's fingerprint. Two fingerprints are
compared by their Jaccard similarity. Sets whose lengths differ too much can't be
similar, so a search looks only at neighbouring partitions by set length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish. Words of one or two
# letters are common in all of them and need no list.
SPOTS = """
    and are for from that the this was with
    das den der des die ein eine ist mit und von
    les que une
    del las los una
""".split()
CHAIN_WORDS = 3
# How far a chain reaches to find its content words.
REACH_WORDS = 6


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the sorted distinct signature hashes of column ``text``.

    Words are runs of letters and digits in lower case. A common word with a content
    word right after it starts a chain. The start of the text is a signature too, so
    that only a text without any word has an empty fingerprint.
    """
    common = lambda word: (F.length(word) < 3) | word.isin(SPOTS)
    words, start = F.col("_words"), F.slice("_words", 1, CHAIN_WORDS)

    def signature(word: Column, i: Column) -> Column:
        chain = F.filter(F.slice(words, i + 2, F.lit(REACH_WORDS)), lambda w: ~common(w))
        return F.when(common(word) & ~common(F.get(words, i + 1)), F.hash(word, F.slice(chain, 1, CHAIN_WORDS)))

    return (
        texts.withColumn("_words", F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
        .withColumn(name, F.array_sort(F.array_distinct(F.array_compact(F.concat(
            F.array(F.when(F.array_join(words, "") != "", F.hash(start))), F.transform(words, signature))))))
        .drop("_words"))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two fingerprints; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        common / (F.size(a) + F.size(b) - common))


def search(queries: DataFrame, fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """For a stated set of queries, all fingerprints with a likeness of at least ``least``.

    Both tables have id and fingerprint. Returns query_id, id, likeness. Sets are
    partitioned by length, so that similar ones lie in the same or the next
    partition, and meet there on one of the few signatures that at least one of a
    similar pair's must share. Empty fingerprints match nothing.
    """
    part = F.floor(F.log(F.size("fingerprint").cast("double")) / math.log(1 / least))
    # If two sets are that similar, their smallest signatures up to this number overlap.
    few = F.size("fingerprint") - F.ceil(F.size("fingerprint") * least).cast("int") + 1
    some = lambda table: (table.where(F.size("fingerprint") > 0).withColumn("part", part)
                          .withColumn("signature", F.explode(F.slice("fingerprint", F.lit(1), few))))
    asked = (some(queries).withColumn("part", F.explode(F.array(*[F.col("part") + i for i in (-1, 0, 1)])))
             .select(F.col("id").alias("query_id"), F.col("fingerprint").alias("asked"), "part", "signature"))
    return (asked.join(some(fingerprints), ["part", "signature"])
            .where((F.size("asked") >= least * F.size("fingerprint")) & (F.size("fingerprint") >= least * F.size("asked")))
            .dropDuplicates(["query_id", "id"])
            .withColumn("likeness", likeness("asked", "fingerprint"))
            .where(F.col("likeness") >= least).select("query_id", "id", "likeness"))


def next_by_id(ids: DataFrame) -> DataFrame:
    """Pair every distinct ``doc`` with the next smaller one, the smallest with the largest.

    Ids are dealt into ranges and paired within them; only one row per range is
    compared across ranges.
    """
    ranged = (ids.select("doc").distinct().repartitionByRange("doc")
              .select("doc", F.spark_partition_id().alias("range")).checkpoint())
    below = W.orderBy("range")
    edges = (ranged.groupBy("range").agg(F.max("doc").alias("top"))
             .select("range", F.coalesce(F.lag("top").over(below), F.max("top").over(W.partitionBy())).alias("under")))
    inside = F.lead("doc").over(W.partitionBy("range").orderBy(F.desc("doc")))
    return (ranged.withColumn("next", inside).join(edges, "range")
            .select("doc", F.coalesce("next", "under").alias("next")))


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy that is edited with the next document's start.

    In the edited text, the last third of the code points (rounded down) gives way to
    the first as many of the document with the next smaller doc_id (after the last,
    the first). Returns one row per input row: doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next (likeness to the edited
    text's and to the next document's fingerprint). Null texts count as empty. Rows
    without a doc_id come last. If the next doc_id has several rows, the one with
    the greatest text is next. Other columns are ignored.
    """
    no_id = F.lit(-2 ** 63)
    # Read twice below with the same columns, so that Spark shuffles these rows only once.
    texts = with_fingerprint(documents.select(F.coalesce("doc_id", no_id).cast("long").alias("doc"),
                                              F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    lengths = documents.select(F.coalesce("doc_id", no_id).cast("long").alias("doc"),
                               F.floor(F.length("text") / 3).cast("int").alias("third"))
    order = (next_by_id(lengths).join(lengths.groupBy("doc").agg(F.max("third").alias("third")), "doc")
             .select(F.col("doc").alias("receiver"), F.col("next").alias("doc"), F.coalesce("third", F.lit(0)).alias("third")))
    given = (texts.join(order, "doc").groupBy("receiver")
             .agg(F.max(F.struct(F.substring(F.col("text"), F.lit(1), F.col("third")).alias("start"),
                                 F.col("fingerprint").alias("next_fingerprint"))).alias("given"))
             .select(F.col("receiver").alias("doc"), "given.*"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = (texts.join(given, "doc").withColumn("edited_text", F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - third), F.substring(F.col("start"), F.lit(1), third))))
    return with_fingerprint(edited, "edited_text", "edited_fingerprint").select(
        F.nullif("doc", no_id).alias("doc_id"), F.length("text").cast("long").alias("n_chars"), "edited_text", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
