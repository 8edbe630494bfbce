"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The texts are dealt over a few shards, which are scanned in turn, over and over.
Words are counted from the first scan on. A longer phrase becomes active once both
phrases that lack its last or its first word have reached the least count, and is
then counted until every shard has been scanned once. So phrases of several lengths
are counted in the same scan.

These scans count in a table of slots of fixed size, where phrases may share a slot,
so a count can be too high, but never too low. One more cycle then counts exactly, and
by their words, only those phrases whose slots have reached the least count. Each task
adds up its phrases and sends them sorted and compressed, as most of what is shuffled
are the same phrases from every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm import words
from gridtally.session import new_run_dir

SHARDS = 3
LONGEST = 5
LEAST_COUNT = 100
# For each number of words. Every executor gets one byte for each slot, and a task holds four.
MOST_SLOTS = 1 << 24
SLOTS_PER_ROW = 1 << 16
MERGE_TASKS = 4
NEVER = 255
NO_LANGUAGE = "und"
TOP = 2000
# Phrases spelled out in one batch of results.
BATCH = 1 << 17
# A task sends off its counts whenever it holds this many phrases.
MOST_HELD = 1 << 20
# The phrases of about so many bytes of text are added up together.
BYTES_PER_GROUP = 1 << 26
LEAST_GROUPS = 32
_PIECE_END = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODE = np.arange(256, dtype=np.uint8)
_CODE[list(b".,;:!?\n\x0b\x0c\r")] = _PIECE_END
_CODE[65:91] += 32


def _in_pieces(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a line feed for every character that ends a piece."""
    texts = texts.cast(pa.large_binary())
    data = texts.buffers()[2]
    changed = _CODE[np.frombuffer(data or b"", np.uint8)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, texts.buffers()[1], pa.py_buffer(changed)],
                                 offset=texts.offset)


def _spelled(part: words.Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that begin at the words ``first``, joined by spaces."""
    word = (first[:, None] + np.arange(length)).ravel()
    size = part.end[word] - part.start[word] + 1
    ends = np.cumsum(size)
    at = np.arange(ends[-1]) - np.repeat(ends - size, size) + np.repeat(part.start[word], size)
    data = part.data[np.minimum(at, len(part.data) - 1)]
    data[ends - 1] = 32
    # Each phrase's last space isn't part of it, so it is cut out with the gap before the next.
    keep = np.ones(len(data), bool)
    keep[ends[length - 1::length] - 1] = False
    offsets = np.concatenate([[0], ends[length - 1::length] - np.arange(1, len(first) + 1)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])]).cast(pa.binary())


def _language_code(name: str) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little")


@dataclass
class Found:
    """The phrases of one length in a slice of texts."""

    length: int
    start: np.ndarray       # of each phrase, its first word
    code: np.ndarray        # 64 bits of its words and language
    slot: np.ndarray
    begun: np.ndarray       # the scan in which all of its shorter phrases had the least count


def _phrases(languages: pa.DictionaryArray, part: words.Words, reached: np.ndarray) -> Iterator[Found]:
    """All phrases of 1 to 5 words within pieces whose shorter phrases have reached the least count."""
    salt = np.array([_language_code(name) for name in languages.dictionary.to_pylist()], np.uint64)
    text = np.repeat(np.arange(part.texts), np.diff(part.bounds))
    piece = np.cumsum(part.data == _PIECE_END)[part.start] + text
    start, spelled = np.arange(len(text)), salt[languages.indices.to_numpy()[part.first + text]]
    begun = np.full(len(text), -1)
    for length in range(1, LONGEST + 1):
        spelled = spelled * _STEP + part.hash[start + length - 1]
        code = words.mix(spelled)
        slot = (code % np.uint64(reached.shape[1])).astype(np.int64)
        yield Found(length, start, code, slot, begun)
        # A phrase goes on to the next word if that makes one of known phrases within the piece.
        since = np.full(len(text) + 1, NEVER, np.uint8)
        # Other phrases may have filled its slot before it was counted itself.
        since[start] = np.maximum(reached[length - 1, slot], np.maximum(begun, 0))
        begun = np.maximum(since[start], since[start + 1]).astype(int)
        goes_on = np.flatnonzero(begun < NEVER)
        goes_on = goes_on[piece[start[goes_on]] == piece[start[goes_on] + length]]
        start, spelled, begun = start[goes_on], spelled[goes_on], begun[goes_on]


def _zipped(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed with their high bytes, mostly 0, apart from the low ones."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def _unzipped(packed: bytes, dtype: np.dtype, length: int) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    data = np.frombuffer(pa.decompress(packed, size * length, "zstd"), np.uint8)
    return np.ascontiguousarray(data.reshape(size, length).T).view(dtype).ravel()


def _packed(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts above 0 and the gaps between them, for each range of slots with any; most counts are 0."""
    rows = []
    for place, slots in enumerate(counts.reshape(-1, min(counts.shape[1], SLOTS_PER_ROW))):
        used = np.flatnonzero(slots)
        if len(used):
            gaps = (np.diff(used, prepend=-1) - 1).astype(np.uint16)
            rows.append((place, len(used), _zipped(gaps), _zipped(slots[used])))
    yield pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int32(), pa.int32(), pa.binary(), pa.binary()])],
        ["place", "used", "gaps", "counts"])


def _add(total: np.ndarray, place: int, used: int, gaps: bytes, counts: bytes, least: int) -> None:
    """Add packed counts to their range of ``total``; no count goes beyond ``least``."""
    slots = total.reshape(-1, min(total.shape[1], SLOTS_PER_ROW))[place]
    at = np.cumsum(_unzipped(gaps, np.uint16, used) + np.int64(1)) - 1
    slots[at] = np.minimum(slots[at] + _unzipped(counts, total.dtype, used), least)


def reached_slots(texts: DataFrame, slots: int, least: int, shards: int) -> np.ndarray:
    """Scan the shards in turn until every active phrase has been through all of them.

    Returns, for each number of words and each slot, the scan in which its phrases
    reached the least count, or NEVER.
    """
    spark = texts.sparkSession
    small = np.min_scalar_type(2 * least)
    reached, total = np.full((LONGEST, slots), NEVER, np.uint8), np.zeros((LONGEST, slots), small)
    scan = last = 0
    while scan < shards or scan <= last + shards:
        seen = spark.sparkContext.broadcast(reached)

        def count(batches, seen=seen, scan=scan):
            counts = np.zeros((LONGEST, slots), np.uint32)
            for batch in batches:
                languages = batch.column(0).dictionary_encode()
                for part in words.slices(_in_pieces(batch.column(1))):
                    for found in _phrases(languages, part, seen.value):
                        # Each phrase is counted for one full cycle, or until its slot has the least count.
                        active = found.slot[(found.begun < scan) & (scan <= found.begun + shards)]
                        active = active[seen.value[found.length - 1, active] == NEVER]
                        np.add.at(counts[found.length - 1], active, 1)
            yield from _packed(np.minimum(counts, least).astype(small))

        def merge(batches):
            counts = np.zeros((LONGEST, slots), small)
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    _add(counts, *row, least)
            yield from _packed(counts)

        schema = "place int, used int, gaps binary, counts binary"
        for row in (texts.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == scan % shards).mapInArrow(count, schema)
                              .repartition(MERGE_TASKS).mapInArrow(merge, schema).toLocalIterator()):
            _add(total, *row, least)
        new = (total >= least) & (reached == NEVER)
        reached = np.where(new, np.uint8(scan), reached)
        if new[:-1].any():  # the longest phrases make no others active
            last = scan
        seen.destroy()  # else its file stays on the driver's disk
        scan += 1
    return reached


def _summed(tables: Iterable[pa.Table], most: float = np.inf) -> Iterator[pa.Table]:
    """Add up the counts of equal phrases. A table is given out as soon as it has ``most`` of them."""
    held, size, new = [], 0, 0
    for table in tables:
        held.append(table)
        new += len(table)
        if new > max(BATCH, size):
            held = [_sum(held)]
            size, new = len(held[0]), 0
            if size >= most:
                yield held.pop()
                size = 0
    if held:
        yield _sum(held)


def _sum(tables: list[pa.Table]) -> pa.Table:
    keys = [name for name in tables[0].column_names if name != "count"]
    return (pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("count", "sum")])
            .select([*keys, "count_sum"]).rename_columns([*keys, "count"]))


def _packed_phrases(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A row for each group and language, with its phrases in order and their counts, both compressed."""
    table = table.sort_by([(name, "ascending") for name in ("part", "lang", "phrase")]).combine_chunks()
    lang = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    changes = np.flatnonzero(np.diff(table["part"].to_numpy()) | np.diff(lang)) + 1
    rows = []
    for begin, end in pairwise([0, *changes.tolist(), len(table)]):
        # No phrase has a line feed, as pieces end there.
        spelled = b"\n".join(table["phrase"].slice(begin, end - begin).to_pylist())
        rows.append((table["part"][begin].as_py(), table["lang"][begin].as_py(), end - begin, len(spelled),
                     pa.compress(spelled, "zstd", asbytes=True), _zipped(table["count"].to_numpy()[begin:end])))
    kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                     ["part", "lang", "phrases", "size", "spelled", "counts"])


def _unpacked_phrases(packed: pa.Table) -> Iterator[pa.Table]:
    for batch in packed.select(["lang", "phrases", "size", "spelled", "counts"]).to_batches():
        for lang, phrases, size, spelled, counts in zip(*(column.to_pylist() for column in batch.columns)):
            phrase = pa.decompress(spelled, size, "zstd", asbytes=True).split(b"\n")
            yield pa.table({"lang": pa.repeat(lang, phrases), "phrase": pa.array(phrase, pa.binary()),
                            "count": _unzipped(counts, np.int64, phrases)})


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """Count the phrases of 1 to 5 words that occur at least ``least`` times in a language.

    Returns lang, words, phrase, count. A row with words = 0 holds the number of all
    word occurrences of its language. ``documents`` is read once per scan, so it should be
    a stored table. A text's hash decides its shard.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # With this many slots, rare phrases seldom fill one together.
    size = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    slots = min(MOST_SLOTS, (size // (2 * least) // SLOTS_PER_ROW + 1) * SLOTS_PER_ROW)
    seen = spark.sparkContext.broadcast(reached_slots(texts, slots, least, shards))

    groups = max(LEAST_GROUPS, size // BYTES_PER_GROUP)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            names = languages.dictionary.cast(pa.string())
            for part in words.slices(_in_pieces(batch.column(1))):
                of = np.repeat(languages.indices.to_numpy()[part.first:part.first + part.texts], np.diff(part.bounds))
                yield _rows(np.zeros(len(names)), names, pa.array([b""] * len(names), pa.binary()), np.bincount(of, minlength=len(names)))
                for found in _phrases(languages, part, seen.value):
                    some = np.flatnonzero(seen.value[found.length - 1, found.slot] < NEVER)
                    code, first, counts = np.unique(found.code[some], return_index=True, return_counts=True)
                    for begin in range(0, len(first), BATCH):
                        start = found.start[some[first[begin:begin + BATCH]]]
                        yield _rows(code[begin:begin + BATCH] % np.uint64(groups), names.take(pa.array(of[start])),
                                    _spelled(part, start, found.length), counts[begin:begin + BATCH])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _summed(spell(batches), MOST_HELD):
            yield from _packed_phrases(table)

    def merge(packed: pa.Table) -> pa.Table:
        return next(_summed(_unpacked_phrases(packed)))

    (texts.mapInArrow(count, "part int, lang string, phrases int, size long, spelled binary, counts binary")
     .groupBy("part").applyInArrow(merge, "lang string, phrase binary, count long")
     .withColumn("phrase", F.col("phrase").cast("string"))
     .withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))
     .where((F.col("count") >= least) | (F.col("words") == 0)).write.parquet(f"{folder}/counts"))
    seen.destroy()
    return spark.read.parquet(f"{folder}/counts").select("lang", "words", "phrase", "count")


def _rows(part: np.ndarray, language: pa.Array, phrase: pa.Array, counts: np.ndarray) -> pa.Table:
    return pa.table({"part": part.astype(np.int32), "lang": language, "phrase": phrase, "count": counts.astype(np.int64)})


def _without_first(phrase: Column, taken: Column) -> Column:
    """What follows ``taken``, the first words of ``phrase``, and a space."""
    return F.substring(phrase, F.length(taken) + 2, F.length(phrase))


def score() -> Column:
    """``floor(1000 * a * n / (l * r))``; the products have up to 38 digits."""
    return F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) "
                  "div (cast(l as decimal(19)) * cast(r as decimal(19)))")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language whose parts attract each other most.

    Words are runs of characters other than space and tab, A-Z in lower case. Phrases
    don't reach across ``.,;:!?`` or line ends. Returns lang, rank, phrase, a (its
    occurrences), l and r (those of the two parts where it falls apart most easily),
    n (all words of the language) and score = floor(1000 * a * n / (l * r)). A phrase
    that only occurs within one longer phrase is left out. Ties are ranked by a, then by
    phrase.

    A null text counts as empty, and a null lang is ``und``. Every row counts, repeated
    ones too. Columns other than text and lang are ignored. An empty table gives no rows.
    """
    counts = phrase_counts(documents, least)
    phrase = F.col("phrase")
    known = counts.where("words > 0").select("lang", "phrase", "count")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    candidates = counts.where("words > 1").withColumnRenamed("count", "a")
    longer = (candidates.where("words > 2")
              .withColumn("start", F.expr("substring_index(phrase, ' ', words - 1)"))
              .withColumn("first", F.substring_index(phrase, " ", 1))
              .select("lang", "a", F.explode(F.array("start", _without_first(phrase, F.col("first")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    cuts = (candidates.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", _without_first(phrase, F.col("first")))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
            .join(totals, "lang")
            .withColumn("score", score()))
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
