"""Exact copies of texts, found by deterministic naming of text blocks.

Every text is cut into blocks of a fixed size. Each distinct block gets an
integer name: the position of its first occurrence. Neighbouring names are then
named in pairs, level by level, until one name stands for the whole text. Names
are given by comparing contents, not hashes, so two texts share an identity only
if they are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096


def _named(parts: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` by ``name``, the first (row, part) at which its value occurs.

    The minimum is combined before the shuffle, and the join back carries one
    small row per distinct value, so a value that fills a third of the table
    can be split over tasks.
    """
    first = parts.groupBy(key).agg(F.min(F.struct("row", "part")).alias("name"))
    return parts.join(first, key).drop(key)


def text_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: row, doc_id, text_sha256, identity.

    ``identity`` is equal for equal texts and differs for different ones. A null
    text counts as empty. Repeated rows and rows without a doc_id stay separate
    rows; other columns are ignored.
    """
    raw = F.coalesce(F.col("text"), F.lit(""))
    parts = (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         raw.cast("binary").alias("raw"))
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.octet_length("raw") / block_bytes)).cast("int"))
        .withColumn("sha", F.unhex(F.sha2("raw", 256)))
        .select("row", "doc_id", "sha", "parts", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda i: F.substring(F.col("raw"), i * block_bytes + 1, F.lit(block_bytes))))
            .alias("part", "block"))
        # Only the first part carries the document's own columns on.
        .withColumn("about", F.when(F.col("part") == 0, F.struct("doc_id", "sha")))
        .drop("doc_id", "sha"))
    level = _named(parts, "block").checkpoint()
    done, depth = [], 0
    while True:
        done.append(level.where("parts = 1").select(
            "row", "about.*", F.struct(F.lit(depth).alias("depth"), "name").alias("identity")))
        level = level.where("parts > 1")
        if level.isEmpty():
            break
        half = F.col("part") % 2
        pairs = (level.groupBy("row", F.floor(F.col("part") / 2).cast("int").alias("half"))
                 .agg(F.min(F.when(half == 0, F.col("name"))).alias("left"),
                      F.min(F.when(half == 1, F.col("name"))).alias("right"),
                      F.max("about").alias("about"),
                      F.ceil(F.max("parts") / 2).cast("int").alias("parts"))
                 .withColumnRenamed("half", "part")
                 # A last name without a neighbour is paired with none.
                 .withColumn("pair", F.struct("left", F.coalesce("right", F.struct(
                     F.lit(-1).cast("long").alias("row"), F.lit(-1).alias("part"))).alias("right")))
                 .drop("left", "right"))
        level, depth = _named(pairs, "pair").checkpoint(), depth + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.withColumn("text_sha256", F.lower(F.hex("sha"))).drop("sha")


def mark_copies(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group equal texts; of each group the row with the largest doc_id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. Of repeated rows with the same doc_id and text exactly one is
    kept. A row without a doc_id stays only if its whole group has none.
    """
    named = text_identities(documents, block_bytes)
    groups = named.groupBy("identity").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, "identity").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
