"""Texts that share most of their word n-grams, by a chosen-path join.

Each text is a set of shingles (runs of five words, A-Z in lower case), held as
64 minimum hashes. A run starts with all texts in one bucket and splits buckets
on a sampled hash: texts that agree on it stay together, and similar texts
mostly do. Buckets that are still large are split again on further hashes, small
ones are compared in full. Runs are repeated until a similar pair has met with
the target probability. What met and looks alike is then compared exactly.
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

SHINGLE_WORDS = 5
HASHES = 64
SMALL_BUCKET = 200
# Texts that agree on one more hash than this go to the exact comparison together.
MAX_DEPTH = 3
# Texts compared with each other in one task; larger candidate groups are split into
# blocks, and each pair of blocks is a task of its own.
BLOCK_TEXTS = 256

_FACTORS = np.random.default_rng(5).integers(0, 2 ** 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(part: words.Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs of a slice, sorted by text.

    A text of fewer than ``length`` words has one shingle, all its words; an empty
    text has none.
    """
    shingles, start = part.windows(length)
    text = np.searchsorted(part.bounds, start, "right") - 1
    counts = np.diff(part.bounds)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = np.zeros(len(short), np.uint64)
    for i in range(length - 1):
        more = counts[short] > i
        whole[more] = whole[more] * np.uint64(31) + part.hash[part.bounds[short[more]] + i]
    text, shingles = np.concatenate([text, short]), np.concatenate([shingles, words.mix(whole)])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros((len(batch), HASHES), np.uint32)
        filled = np.zeros(len(batch), bool)
        for part in words.slices(batch.column(2), lower=True):
            text, shingles = shingle_sets(part)
            if len(text):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                rows = part.first + text[first]
                filled[rows] = True
                low = (shingles >> np.uint64(32)).astype(np.uint32)
                for i, factor in enumerate(_FACTORS):
                    out[rows, i] = np.minimum.reduceat(low * factor, first)
        signature = pa.array([row.tobytes() if ok else None for row, ok in
                              zip((out >> np.uint32(8)).astype("<u2"), filled)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), signature],
                                         ["doc_id", "text_key", "signature"])


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``.

    Counts on two splits per run, each of which such a pair outlives with this probability.
    """
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** 2)))


def _hash_at(place: Column) -> Column:
    return F.substring(F.col("signature"), place * 2 + 1, F.lit(2))


def _buckets(texts: DataFrame, runs: int) -> tuple[DataFrame, DataFrame]:
    """Split all texts into buckets: small ones (path, node, signature), and links
    (a, b) of those that stay together through ``MAX_DEPTH`` splits."""
    level = texts.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    level = level.select("node", "signature", F.xxhash64("run", _hash_at(F.col("run") % HASHES)).alias("path"))
    small = []
    for depth in range(MAX_DEPTH):
        sizes = level.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        level = level.join(sizes, "path").checkpoint()
        small.append(level.where(F.col("size") <= SMALL_BUCKET).drop("size"))
        level = level.where(F.col("size") > SMALL_BUCKET).drop("size")
        if level.isEmpty():
            break
        # The path alone decides which hashes come next: one, and a second in every fourth bucket.
        draw = F.xxhash64("path", F.lit(depth))
        places = F.when(F.pmod(draw, F.lit(4)) == 0, F.array(F.pmod(F.shiftright(draw, 8), F.lit(HASHES)),
                                                             F.pmod(F.shiftright(draw, 24), F.lit(HASHES)))) \
            .otherwise(F.array(F.pmod(F.shiftright(draw, 8), F.lit(HASHES))))
        level = (level.withColumn("place", F.explode(F.array_distinct(places).cast("array<int>")))
                 .select("node", "signature", F.xxhash64("path", "place", _hash_at(F.col("place"))).alias("path")))
    first = level.groupBy("path").agg(F.min("node").alias("b"))
    together = level.join(first, "path").select(F.col("node").alias("a"), "b")
    found = small[0]
    for more in small[1:]:
        found = found.unionByName(more)
    return found, together


def _alike(least_equal: int):
    """Within each bucket, link texts to the first of those that their signatures chain them to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _with_last(batches):
            held = [*held, batch] if batch is not None else held
            table = pa.Table.from_batches(held).combine_chunks() if held else None
            if table is None or not len(table):
                continue
            path = table["path"].to_numpy()
            # The last bucket may go on in the next batch.
            upto = len(path) if batch is None else int(np.flatnonzero(path == path[-1])[0])
            held = table.slice(upto).to_batches()
            if not upto:
                continue
            path, node = path[:upto], table["node"].to_numpy()[:upto]
            signature = np.frombuffer(b"".join(table["signature"].slice(0, upto).to_pylist()), "<u2").reshape(upto, -1)
            left, right = [], []
            for step in range(1, upto):
                at = np.flatnonzero(path[step:] == path[:-step])
                if not len(at):
                    break
                at = at[(signature[at] == signature[at + step]).sum(1) >= least_equal]
                left.append(at)
                right.append(at + step)
            label = smallest_linked(upto, np.concatenate([*left, np.empty(0, int)]).astype(int),
                                    np.concatenate([*right, np.empty(0, int)]).astype(int))
            linked = np.flatnonzero(label != np.arange(upto))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

    return compare


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest place that links (left, right) connect it to."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def shared_shingles(text: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """n x n counts of shingles that two texts share; only shared ones are looked at."""
    _, token, count = np.unique(shingles, return_inverse=True, return_counts=True)
    keep = count[token] > 1
    text, token = text[keep], token[keep]
    _, token = np.unique(token, return_inverse=True)
    order = np.argsort(token, kind="stable")
    text, token = text[order], token[order]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        some = slice(*np.searchsorted(token, [begin, begin + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[text[some], token[some] - begin] = 1
        common += has @ has.T
    return common


def _exact_links(similarity: float):
    """Compare the texts of each candidate group (or pair of its blocks) exactly."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.drop_duplicates(["task", "node"]).groupby("task", sort=False):
            group = group.sort_values("node")
            node, block = group["node"].to_numpy(), group["block"].to_numpy()
            texts, shingles = [np.empty(0, int)], [np.empty(0, np.uint64)]
            for part in words.slices(pa.array(group["text"], pa.large_string()), lower=True):
                text, found = shingle_sets(part)
                texts.append(text + part.first)
                shingles.append(found)
            text = np.concatenate(texts)
            common = shared_shingles(text, np.concatenate(shingles), len(node))
            size = np.bincount(text, minlength=len(node))
            linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
            np.fill_diagonal(linked, False)
            if block.min() != block.max():  # pairs within one block belong to its own task
                linked &= block[:, None] != block[None, :]
            first = smallest_linked(len(node), *np.nonzero(np.triu(linked)))
            out.append(pd.DataFrame({"a": node, "b": node[first], "links": linked.sum(1)}))
        return pd.concat(out)

    return compare


def similar_texts(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents by texts with a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: doc_id, class_id, links, copies. ``class_id`` is
    the smallest doc_id of all texts that chains of links connect, ``links`` the number
    of other distinct texts that are similar to this one, and ``copies`` the number
    of rows with this very text. Null and empty texts are copies of each other and
    similar to no other text. A row without a doc_id belongs to its text's class.
    Other columns are ignored.
    """
    return text_classes(documents, similarity, recall).select("doc_id", "class_id", "links", "copies")


def text_classes(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``similar_texts`` with text_key (the MD5 of the text) and component, which names the
    class even if none of its rows has a doc_id."""
    raw = F.coalesce(F.col("text"), F.lit(""))
    signed = documents.select(F.col("doc_id").cast("long"), F.unhex(F.md5(raw)).alias("text_key"), raw.alias("text")) \
        .mapInArrow(_signatures, "doc_id long, text_key binary, signature binary")
    texts = (signed.groupBy("text_key", "signature")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    buckets, together = _buckets(texts.where("signature is not null").select("node", "signature"),
                                 runs_for(similarity, recall))
    # Four standard errors below the threshold, so that estimates lose nothing.
    least = math.floor(HASHES * (similarity - 4 * math.sqrt(similarity * (1 - similarity) / HASHES)))
    alike = (buckets.repartition("path").sortWithinPartitions("path")
             .mapInArrow(_alike(least), "a long, b long"))
    candidates = connected_components(alike.unionByName(together)).checkpoint()
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    bundles = max(1, candidates.count() // 1000)
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    placed = (candidates.join(sizes, "component").join(texts, "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", F.col("text_key").alias("key"), "first_id", "block", task.alias("task"),
                      # Small groups are handed to Python many at a time.
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles)))
                      .otherwise(task).alias("bundle")))
    keyed = documents.select(F.col("doc_id").cast("long"), F.unhex(F.md5(raw)).alias("text_key"), raw.alias("text"))
    links = (keyed.join(placed, (keyed["text_key"] == placed["key"]) & keyed["doc_id"].eqNullSafe(placed["first_id"]))
             .select("bundle", "task", "block", "node", "text")
             .groupBy("bundle").applyInPandas(_exact_links(similarity), "a long, b long, links long").checkpoint())
    classes = connected_components(links.where("a <> b").select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    described = (texts.join(classes, "node", "left").join(counted, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")).checkpoint())
    first = described.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return (keyed.drop("text").join(described.join(first, "component").drop("first_id"), "text_key")
            .select("doc_id", "text_key", "component", "class_id", F.coalesce("links", F.lit(0).cast("long")).alias("links"), "copies"))
