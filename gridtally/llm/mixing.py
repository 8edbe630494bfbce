"""Mixing document sources to target weights.

The mix is a row of slots. Slot i lies at the point frac(i * golden ratio) of
the line from 0 to 1, on which every source owns a stretch as long as its share,
so any run of slots holds the sources in nearly their target shares. The slots
of a source are ranked, and slot r takes the r-th of equally long blocks of words
from the source's shuffled documents; a source whose target exceeds its size is
passed through again. Only sizes are moved, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridtally.llm.hot_keys import join_spread

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 2000
GOLDEN = (math.sqrt(5) - 1) / 2
# Shuffled order is cut into this many ranges, so that no running total needs
# all rows of one source in one task.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take per source: source_key, source_size, target.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words. No target exceeds ``most_passes`` times its source's size; the
    excess is shared by weight among the others. That ends at one level of words
    per weight, which the sources with the least room per weight don't reach.
    There is one row per source here, not per document.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    everything = W.partitionBy()
    sofar = W.orderBy("room", "source_key").rowsBetween(W.unboundedPreceding, W.currentRow)
    return (
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(W.orderBy("source_key")) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_passes))
        .withColumn("room", F.col("most") / F.col("weight"))
        # If this source and all with less room were full, the others would get this level.
        .withColumn("level", (F.sum("source_size").over(everything) - F.sum("most").over(sofar) + F.col("most"))
                    / (F.sum("weight").over(everything) - F.sum("weight").over(sofar) + F.col("weight")))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select("source_key", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def running_start(rows: DataFrame, amount: str, order: list[str], place: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the same source.

    ``place`` (0 to 1) must rise with ``order``. Totals of its ranges are added up
    first, then each range on its own.
    """
    rows = rows.withColumn("range", F.floor(place * RANGES))
    before = W.partitionBy("source_key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = (rows.groupBy("source_key", "range").agg(F.sum(amount).alias("total"))
              .select("source_key", "range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier")))
    inside = W.partitionBy("source_key", "range").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (rows.join(ranges, ["source_key", "range"])
            .withColumn(name, F.col("earlier") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("range", "earlier"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots in order: source_key, slot, rank (within the source).

    Each source's stretch is given as numbered cells, and a point is matched to
    its cell by equality, not by comparing it with every source. A source too
    small for a slot of its own gets one at its stretch's start.
    """
    spark = targets.sparkSession
    targets = targets.where("target > 0")
    total, sources = targets.agg(F.sum("target"), F.count("*")).first()
    if not sources:
        return targets.select("source_key", F.lit(0).cast("long").alias("slot"),
                              F.lit(0).cast("long").alias("rank"))
    slots = max(1, math.ceil(total / block_words))
    cells = 1024
    upto = F.sum("target").over(W.orderBy("source_key").rowsBetween(W.unboundedPreceding, W.currentRow))
    stretches = (targets.withColumn("high", upto / total)
                 .withColumn("low", F.col("high") - F.col("target") / total))
    owned = stretches.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.lit(cells - 1), F.floor(F.col("high") * cells)))))
    points = (spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    drawn = (points.join(owned, "cell")
             .where("point >= low and point < high").select("source_key", "slot"))
    own = stretches.select("source_key", F.floor(F.col("low") * slots).alias("slot"))
    missed = own.join(drawn.select("source_key").distinct(), "source_key", "left_anti")
    scheduled = drawn.unionByName(missed).withColumn("one", F.lit(1))
    return running_start(scheduled, "one", ["slot"], F.col("slot") / slots, "rank").drop("one")


def mix_sources(documents: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES,
                block_words: int = BLOCK_WORDS, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their sizes and targets, and the mix itself.

    The first frame has one row per input row: row, doc_id, source, size,
    source_size, target, and the columns ``keep``. The second has one row per stretch of words that a slot
    takes: slot, row, start (word in the document), words. Null texts have no
    words and are never taken; a null source is a source of its own. Repeated
    rows count each; other columns are ignored.
    """
    sizes = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", *keep,
        F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source"))).alias("source_key"),
        word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most_passes).checkpoint()
    schedule = slot_schedule(targets, block_words).checkpoint()
    # One source may hold most documents, so they don't meet in one task to get its figures.
    documents_each = sizes.groupBy("source_key").agg(F.count("*").alias("documents"))
    targets = targets.join(documents_each, "source_key").checkpoint()
    shares = (schedule.groupBy("source_key").agg(F.count("*").alias("slots")).join(targets, "source_key")
              .withColumn("goal", F.round("target").cast("long")))
    # xxhash64 puts the documents of a source into a fixed random order.
    order = F.xxhash64("doc_id", "size")
    shuffled = running_start(sizes.where("size > 0").withColumn("order", order), "size",
                             ["order", "doc_id", "row"],
                             F.col("order") / F.lit(2.0 ** 64) + 0.5 - 2.0 ** -40, "begin")
    # Block r of a source holds the words from goal*r/slots to goal*(r+1)/slots.
    rank_at = lambda word: F.floor((word.cast("decimal(38,0)") * F.col("slots") + F.col("slots") - 1) / F.col("goal"))
    passes = (
        join_spread(shuffled, shares, ["source_key"], "documents")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
        .withColumn("from", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("goal")))
        .where("from < to"))
    edge = lambda r: F.floor(r.cast("decimal(38,0)") * F.col("goal") / F.col("slots")).cast("long")
    pieces = (
        passes
        .withColumn("rank", F.explode(F.sequence(
            F.greatest(F.lit(0), rank_at(F.col("from")).cast("long") - 1),
            F.least(F.col("slots") - 1, rank_at(F.col("to")).cast("long")))))
        .withColumn("first", F.greatest("from", edge(F.col("rank"))))
        .withColumn("words", F.least("to", edge(F.col("rank") + 1)) - F.col("first"))
        .where("words > 0"))
    mix = pieces.join(schedule, ["source_key", "rank"]).select(
        "slot", "row", (F.col("first") - F.col("from")).alias("start"), "words")
    about = join_spread(sizes, targets, ["source_key"], "documents").select(
        "row", "doc_id", "source", "size", "source_size", "target", *keep)
    return about, mix


def taken_words(documents: DataFrame, **options) -> DataFrame:
    """Per input row, how many of its words the mix takes, repeats counted."""
    about, mix = mix_sources(documents, **options)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (about.join(taken, "row", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("row"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document comes out as often as the mix takes it in full, and once more,
    with its first words joined by single spaces, where a source's share ends inside it.
    Rows that repeat both doc_id and text are merged into one that is taken for all.
    Documents without words are left out: they add nothing to any share.
    """
    # The rows travel whole in one column, so that no name of theirs can clash.
    keyed = documents.select(F.struct("*").alias("document"), "doc_id", "source", "text",
                             F.xxhash64("text").alias("text_hash"))
    taken = (taken_words(keyed, keep=["text_hash"], **options).groupBy("doc_id", "text_hash")
             .agg(F.sum("taken").alias("taken"), F.max("size").alias("size")).where("taken > 0"))
    once = keyed.dropDuplicates(["doc_id", "text_hash"])
    rest = F.col("taken") % F.col("size")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("part").cast("int"))
    return (once.join(taken, once["doc_id"].eqNullSafe(taken["doc_id"]) & (once["text_hash"] == taken["text_hash"]))
            .withColumn("part", F.explode(F.concat(
                F.array_repeat(F.col("size"), F.floor(F.col("taken") / F.col("size")).cast("int")),
                F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))))
            .select(F.col("document").withField("text", F.when(F.col("part") == F.col("size"), F.col("text"))
                                                .otherwise(F.array_join(words, " "))).alias("document"))
            .select("document.*"))
