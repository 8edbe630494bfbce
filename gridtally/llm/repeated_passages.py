"""Passages that repeat within or across documents, removed after their first place.

A count-min sketch goes first. Every window of consecutive words is represented
by its anchor, the piece of half its length with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a sixth of the
positions is enough to count. Partition sketches are added up block by block.
They never count too low: a window whose anchor is estimated to occur once does
not repeat. Only the others are compared by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridtally.llm import words

WINDOW_WORDS = 20
# The sketch has two rows of half these cells. Only one bit per cell (seen more than
# once) is sent to all tasks: 32 MB, whatever the size of the input.
SKETCH_CELLS = 1 << 28
SKETCH_BLOCKS = 512
# Rows that a map task combines at once.
HELD_ROWS = 2_000_000


def anchors(part: words.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, position of its anchor piece, and hashes of pieces by position."""
    piece_words = max(1, length // 2)
    pieces, at = part.windows(piece_words)
    by_position = np.zeros(len(part.hash), np.uint64)
    by_position[at] = pieces
    _, start = part.windows(length)
    if not len(start):
        return start, start, by_position
    # Smallest of the pieces in each window: high bits of the hash, then position.
    bits = np.uint64(max(1, len(part.hash).bit_length()))
    low = (by_position >> bits << bits) | np.arange(len(by_position), dtype=np.uint64)
    width, reach = length - piece_words + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low[:len(low) - step] = np.minimum(low[:len(low) - step], low[step:])
        reach += step
    return start, (low[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), by_position


def _cells(anchor: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    half = np.uint64(cells // 2)
    return (anchor % half).astype(np.int64), (words.mix(anchor + np.uint64(1)) % half + half).astype(np.int64)


def _partition_sketch(length: int, cells: int):
    width = cells // SKETCH_BLOCKS

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        cell, count = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
        block, first = np.unique(cell // width, return_index=True)
        ends = [*first[1:], len(cell)]
        inside, many = (cell % width).astype("<u4"), (count > 1).astype(np.uint8)
        return pa.RecordBatch.from_arrays(
            [pa.array(block, pa.int64()), pa.array([inside[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
             pa.array([many[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["block", "cells", "many"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in words.slices(batch.column(0)):
                _, anchor, pieces = anchors(part, length)
                anchor = anchor[np.flatnonzero(np.diff(anchor, prepend=-1))]
                held += _cells(pieces[anchor], cells)
                count += 2 * len(anchor)
                if count > HELD_ROWS:
                    yield rows(held)
                    held, count = [], 0
        yield rows(held)

    return sketch


def _merge_sketches(width: int):
    """Add up the cells of each block; return a bit per cell, set if it was hit more than once."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, many in zip(*(batch.column(i).to_pylist() for i in range(3))):
                counts = seen.setdefault(block, np.zeros(width, np.uint8))
                at = np.frombuffer(cells, "<u4")
                counts[at] = np.minimum(2, counts[at] + 1 + np.frombuffer(many, np.uint8))
        for block, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["block", "bits"])

    return merge


def repeat_sketch(texts: DataFrame, length: int, cells: int) -> np.ndarray:
    """The merged sketch of the column ``text`` as packed bits: which cells were hit repeatedly."""
    width = cells // SKETCH_BLOCKS
    merged = (texts.select("text").mapInArrow(_partition_sketch(length, cells), "block long, cells binary, many binary")
              .repartition("block").mapInArrow(_merge_sketches(width), "block long, bits binary"))
    bits = np.zeros(cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        bits[row.block * width // 8:(row.block + 1) * width // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _possible_repeats(length: int, cells: int, sketch):
    """Windows that may repeat: the first of each kind in this task, by hash, and the
    rest as runs that are already known to repeat (under a hash that spreads them)."""

    def combine(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        window, doc, copy, start = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((start, copy, doc, window))
        # Rows that repeat as a whole bring the same windows at the same places: one of each counts.
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(c[order]) != 0 for c in (window, doc, copy, start)], axis=0)
        order = order[new]
        first = np.ones(len(order), bool)
        first[1:] = window[order][1:] != window[order][:-1]
        alone, known = order[first], np.sort(order[~first])
        goes_on = np.zeros(len(known), bool)
        goes_on[1:] = ((doc[known][1:] == doc[known][:-1]) & (copy[known][1:] == copy[known][:-1])
                       & (start[known][1:] == start[known][:-1] + 1))
        begin = np.flatnonzero(~goes_on)
        run = np.diff(np.append(begin, len(known)))
        known = known[begin]
        spread = words.mix(doc[known].astype(np.uint64) + start[known].astype(np.uint64))
        rows = np.concatenate([alone, known])
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([window[alone], spread]).view(np.int64)), pa.array(doc[rows]), pa.array(copy[rows]),
            pa.array(start[rows].astype(np.int32)),
            pa.array(np.concatenate([np.zeros(len(alone), np.int32), run.astype(np.int32)]))],
            ["window", "doc", "copy", "start", "run"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, count = sketch.value, [], 0
        repeated = lambda cell: bits[cell >> 3] >> (7 - (cell & 7)) & 1 > 0
        for batch in batches:
            doc, copy = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in words.slices(batch.column(2)):
                start, anchor, pieces = anchors(part, length)
                one, two = _cells(pieces[anchor], cells)
                may = np.flatnonzero(repeated(one) & repeated(two))
                if not len(may):
                    continue
                hashes, _ = part.windows(length)
                text = np.searchsorted(part.bounds, start[may], "right") - 1
                row = part.first + text
                held.append((hashes[may], doc[row], copy[row], start[may] - part.bounds[text]))
                count += len(may)
                if count > HELD_ROWS:
                    yield combine(held)
                    held, count = [], 0
        if held:
            yield combine(held)

    return find


def _strip(length: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = (text or "").encode().split()
                total = len(own)
                if repeats.is_valid and len(repeats.values):
                    start, run = (repeats.values.field(i).to_numpy() for i in range(2))
                    edge = np.zeros(total + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + run + length - 1, -1)
                    own = list(compress(own, (np.cumsum(edge[:-1]) == 0).tolist()))
                out.append((total, total - len(own), b" ".join(own).decode()))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return strip


def strip_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS,
                  sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """Remove every word that a repeated window covers, except at its first place.

    A window of ``window_words`` words repeats if the same words in a row start earlier:
    in a document with a smaller doc_id, or earlier in the same one. Returns one row
    per input row: doc_id, n_words, n_removed, kept (the other words, joined by single
    spaces). Null, empty and short texts lose nothing. Rows without a doc_id come before
    all others, and rows that share a doc_id are ordered by a hash of their text; rows
    that repeat as a whole count once and get equal results. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(-2 ** 63)).cast("long").alias("doc"),
        F.xxhash64("text").alias("copy"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    bits = repeat_sketch(texts, window_words, sketch_cells)
    sketch = documents.sparkSession.sparkContext.broadcast(bits)
    possible = texts.select("doc", "copy", "text").mapInArrow(
        _possible_repeats(window_words, sketch_cells, sketch),
        "window long, doc long, copy long, start int, run int")
    first = F.min(F.when(F.col("run") == 0, F.struct("doc", "copy", "start"))).over(W.partitionBy("window"))
    repeats = (
        possible.withColumn("first", first)
        .where((F.col("run") > 0) | (F.struct("doc", "copy", "start") > F.col("first")))
        .groupBy("doc", "copy")
        .agg(F.collect_list(F.struct("start", F.greatest(F.lit(1), "run").alias("run"))).alias("repeats")))
    return (texts.join(repeats, ["doc", "copy"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_strip(window_words), "doc_id long, n_words long, n_removed long, kept string"))
