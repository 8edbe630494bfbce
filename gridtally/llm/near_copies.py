"""Near copies of texts, found by b-bit minwise hashing.

Each text is the set of its five-word shingles, A-Z in lower case. Texts whose
minima agree throughout a band share a bucket. Only the low bits of each minimum
are kept, packed into a signature: within a bucket, counting equal bits and
correcting for chance gives the similarity, and pairs that may reach the threshold
are grouped. Groups are then compared on their full sets.

A large group is never compared as a whole. It is dealt over blocks, and its most
central texts, which most others resemble, are added to every block. Texts that are
still apart from the largest class are then compared with the whole group, block by
block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm import words
from gridtally.llm.components import connected_components
from gridtally.llm.hot_keys import join_spread
from gridtally.llm.similar_texts import shared_shingles, shingle_sets, smallest_linked
from gridtally.session import new_run_dir

# A pair of similarity 0.85 agrees on 6 minima with probability 0.38, so it misses all
# 21 bands once in 20,000 pairs.
BANDS, ROWS = 21, 6
BITS = 4
# Texts of one bucket that are compared by their signatures. Larger buckets are groups as they are.
BUCKET_TEXTS = 1024
# Texts of one group compared in full in one task, and central texts added to each of its blocks.
BLOCK_TEXTS = 256
CENTRES = 32
# Texts that are still apart from the largest class meet the whole group: in blocks of so many,
# and about so many of each group at once, which bounds how often its texts are sent.
MOST_ADDED, TURN_TEXTS = 1024, 8192

_FACTORS = np.random.default_rng(11).integers(0, 2 ** 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_LOW = np.uint64(0x1111111111111111)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, 128 bits that name the set, band values and packed low bits."""
    for batch in batches:
        size = np.zeros(len(batch), np.int64)
        name = np.zeros((len(batch), 2), np.uint64)
        minima = np.zeros((len(batch), BANDS * ROWS), np.uint32)
        for part in words.slices(batch.column(1), lower=True):
            text, shingles = shingle_sets(part)
            if not len(text):
                continue
            first = np.flatnonzero(np.diff(text, prepend=-1))
            rows = part.first + text[first]
            size[rows] = np.diff(np.append(first, len(text)))
            name[rows, 0] = np.add.reduceat(shingles, first)
            name[rows, 1] = np.add.reduceat(words.mix(shingles + np.uint64(1)), first)
            high = (shingles >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(_FACTORS):
                minima[rows, i] = np.minimum.reduceat(_spread(high * factor), first)
        bands = np.zeros((len(batch), BANDS), np.uint64)
        for i in range(ROWS):
            bands = words.mix(bands + minima[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
        low = (minima & np.uint32(2 ** BITS - 1)).astype(np.uint8)
        packed = low[:, ::2] | (low[:, 1::2] << 4)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(2), pa.array(size), pa.array([n.tobytes() for n in name]),
            pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())),
            pa.array([p.tobytes() for p in packed])],
            ["doc_id", "text_key", "n_shingles", "set_name", "bands", "signature"])


def _spread(h: np.ndarray) -> np.ndarray:
    """Let the high bits decide the low ones too, which the signature keeps."""
    return h ^ (h >> np.uint32(15))


def likeness(signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, given as 64-bit words in the last axis."""
    differ = signatures ^ other
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _LOW).sum(-1) / (BANDS * ROWS)
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def least_likeness(similarity: float) -> float:
    """Four standard errors below ``similarity``, so that estimates lose next to nothing."""
    chance = 2.0 ** -BITS
    equal = chance + (1 - chance) * similarity
    return similarity - 4 * math.sqrt(equal * (1 - equal) / (BANDS * ROWS)) / (1 - chance)


def _alike(least: float):
    """Link the texts of each bucket whose signatures are alike, to the first of their chain."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, bucket in rows.groupby("bucket", sort=False):
            node = bucket["node"].to_numpy()
            signature = np.frombuffer(b"".join(bucket["signature"]), np.uint64).reshape(len(node), -1)
            left, right = [], []
            for i in range(len(node) - 1):
                alike = np.flatnonzero(likeness(signature[i + 1:], signature[i]) >= least)
                left.append(np.full(len(alike), i))
                right.append(alike + i + 1)
            if left:
                first = smallest_linked(len(node), np.concatenate(left), np.concatenate(right))
                a.append(node)
                b.append(node[first])
        return pd.DataFrame({"a": np.concatenate(a or [[]]), "b": np.concatenate(b or [[]])}).query("a != b").astype("int64")

    return compare


def _groups(sets: DataFrame, similarity: float) -> DataFrame:
    """Groups of sets that may be similar: node, component, size, central (bucket mates in all bands)."""
    banded = sets.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("least")).where("size > 1")
    placed = join_spread(banded, shared.withColumn("copies", F.col("size")), ["bucket"], "copies").checkpoint()
    central = placed.groupBy("node").agg(F.sum("size").alias("central"))
    # A large bucket is one group, without a look at its signatures: all of it is compared in full later.
    large = F.col("size") > BUCKET_TEXTS
    whole = placed.where(large).select(F.col("node").alias("a"), F.col("least").alias("b")).where("a <> b")
    members = placed.where(~large).select("node", "bucket").join(sets.select("node", "signature"), "node")
    # Small buckets are handed to Python many at a time.
    bundles = max(1, placed.count() // 20_000)
    links = (members.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(bundles)).alias("bundle"))
             .applyInPandas(_alike(least_likeness(similarity)), "a long, b long").unionByName(whole))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").join(central, "node")


def _confirmed(similarity: float):
    """Link the texts of each block that are similar on their full sets."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, block in rows.drop_duplicates(["component", "block", "node"]).groupby(["component", "block"], sort=False):
            node = block["node"].to_numpy()
            texts, shingles = [np.empty(0, int)], [np.empty(0, np.uint64)]
            for part in words.slices(pa.array(block["text"], pa.large_string()), lower=True):
                text, found = shingle_sets(part)
                texts.append(text + part.first)
                shingles.append(found)
            text = np.concatenate(texts)
            common = shared_shingles(text, np.concatenate(shingles), len(node)).astype(np.int64)
            size = np.bincount(text, minlength=len(node))
            # In whole numbers, so that a pair right at the threshold is decided exactly.
            percent = round(100 * similarity)
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            first = smallest_linked(len(node), *np.nonzero(np.triu(linked, 1)))
            a.append(node)
            b.append(node[first])
        found = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
        return found[found["a"] != found["b"]]

    return compare


def _linked(placed: DataFrame, similarity: float, bundles: int) -> DataFrame:
    """Links (a, b) within each block of each group. Small groups are handed to Python many at a time."""
    task = F.when(F.col("size") > BLOCK_TEXTS, F.xxhash64("component", "block")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bundles)))
    return (placed.select("node", "component", "block", "text", task.alias("task"))
            .groupBy("task").applyInPandas(_confirmed(similarity), "a long, b long"))


def _every(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _classes(texts: DataFrame, similarity: float) -> DataFrame:
    """Classes of similar texts: node, class. ``texts`` has node, component, size, central and text."""
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    large = texts.where(blocks > 1)
    # The best of each slice of a group, so that no task ranks a whole group.
    compared = (large.groupBy("component", F.pmod(F.xxhash64("node"), F.lit(CENTRES)).alias("slice"))
                .agg(F.max_by("node", F.struct("central", "node")).alias("node")).select("node"))
    own = texts.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    everywhere = large.join(compared, "node", "left_semi").withColumn("block", _every(blocks))
    found = _linked(own.unionByName(everywhere), similarity, max(1, texts.count() // 2_000))
    classes = connected_components(found).withColumnRenamed("component", "class")
    turn = 0
    while True:
        # Two texts of a group have met, or share a class, once all that have not met the whole group share one.
        rest = (large.select("node", "component").join(compared, "node", "left_anti").join(classes, "node", "left")
                .withColumn("class", F.coalesce("class", "node")))
        largest = (rest.groupBy("component", "class").agg(F.count("*").alias("texts"))
                   .groupBy("component").agg(F.max_by("class", F.struct("texts", "class")).alias("class")))
        apart = rest.join(largest, ["component", "class"], "left_anti").select("node", "component").checkpoint()
        counts = apart.groupBy("component").agg(F.count("*").alias("apart"))
        most = counts.agg(F.max("apart")).first()[0]
        if most is None:
            return classes
        # Blocks of these texts meet blocks of the whole group, each pair in a task of its own.
        turns = F.ceil(F.col("apart") / TURN_TEXTS)
        counts = counts.select("component", turns.alias("turns"), F.ceil(F.col("apart") / turns / MOST_ADDED).alias("rows"))
        added = (apart.join(counts, "component").where(F.pmod(F.xxhash64("node", F.lit(turn)), F.col("turns")) == 0).select("node"))
        group = large.join(counts, "component").withColumn("columns", F.ceil(F.col("size") / MOST_ADDED))
        row, column = F.pmod(F.xxhash64("node", F.lit(-1)), F.col("rows")), F.pmod(F.xxhash64("node"), F.col("columns"))
        placed = (group.withColumn("row", _every(F.col("rows"))).withColumn("column", column)
                  .unionByName(group.join(added, "node", "left_semi").withColumn("row", row).withColumn("column", _every(F.col("columns")))))
        found = _linked(placed.withColumn("block", F.col("row") * F.col("columns") + F.col("column")), similarity, 1)
        # What is linked already counts as one short link per text.
        known = classes.where("node <> class").select(F.col("node").alias("a"), F.col("class").alias("b"))
        classes = connected_components(found.unionByName(known)).withColumnRenamed("component", "class")
        if most <= TURN_TEXTS:
            return classes
        compared, turn = compared.unionByName(added), turn + 1


def mark_near_copies(documents: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Link documents whose sets of shingles have a Jaccard similarity of at least ``similarity``.

    ``similarity`` counts in whole percent. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to, its own included)
    and kept (whether that is its own).

    A text of fewer than five words is one shingle. Null, empty and blank texts have none
    and are linked with nothing. Repeated rows are linked, and all rows with the smallest
    doc_id stay. Rows without a doc_id belong to the component of their text; where none
    of it has a doc_id, component_id is null and the rows stay. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near_copies")
    raw = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), raw.alias("text"), F.unhex(F.md5(raw)).alias("text_key"))
    (keyed.mapInArrow(_signed, "doc_id long, text_key binary, n_shingles long, set_name binary, bands array<long>, signature binary")
     .write.parquet(f"{folder}/signed"))
    signed = spark.read.parquet(f"{folder}/signed")
    filled = signed.where("n_shingles > 0")
    # Equal sets are one node. Any of their texts can stand for them.
    (filled.groupBy("set_name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
                                    F.min(F.struct("text_key", "doc_id", "signature", "bands")).alias("one"))
     .select(F.monotonically_increasing_id().alias("node"), "set_name", "copies", "first_id", F.col("one.text_key").alias("text_key"),
             F.col("one.doc_id").alias("text_id"), "one.signature", "one.bands").write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    wanted = _groups(sets, similarity).join(sets.select("node", "text_key", "text_id"), "node")
    (keyed.join(wanted.withColumnRenamed("text_key", "key"), (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("text_id")))
     .select("node", "component", "size", "central", "text").write.parquet(f"{folder}/texts"))
    classes = _classes(spark.read.parquet(f"{folder}/texts"), similarity)
    described = sets.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    first = described.groupBy("class").agg(F.min("first_id").alias("component_id"))
    described.join(first, "class").select("set_name", "copies", "component_id").write.parquet(f"{folder}/described")
    linked = join_spread(filled.select("doc_id", "n_shingles", "set_name"), spark.read.parquet(f"{folder}/described"), ["set_name"], "copies")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (linked.select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
