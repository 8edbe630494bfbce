"""A class-based bigram language model, learned from all training documents.

Exchange clustering finds the classes to start from: it moves the most frequent words
one at a time, and all others by their endings, to the class that makes the training
text likeliest. Then every word of the corpus, however rare, chooses the class that
suits its own neighbours best, in a few rounds. A text's probability is that of its
classes following each other, times that of each word in its class. Words are
lower-cased (A-Z) and a text ends with an end token.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.session import new_run_dir

CLASSES = 64
# Words that have a starting class of their own. All others start in one class with those
# that share their last two bytes (by hash), and so do words that training never saw.
OWN_WORDS = 768
ENDINGS = 255
# Rounds in which every word chooses its class anew.
ROUNDS = 2
# Frequent words whose counts and classes every task holds; those of all others are joined.
# As neighbours of a word that chooses, the others stand for their endings.
KNOWN_WORDS = 200_000
SMOOTHING = 0.1
END = b""

# Distinct words, or occurrences of rare ones, that a task counts before it hands them on.
HELD_WORDS = 500_000
UNITS = 1 + OWN_WORDS + ENDINGS
ENCODED = "doc_id long, learned boolean, n_tokens long, places binary, rare array<binary>"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text (runs of bytes other than white space), then the end token."""
    return [*(text or "").encode().lower().split(), END]


class Places(dict):
    """Places of known words; an unknown word has the place of its ending, after all known ones."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.known = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.known + zlib.crc32(word[-2:]) % ENDINGS

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64)

    def units(self) -> np.ndarray:
        """Unit of each place: the end token, the most frequent words, then endings."""
        own = np.arange(min(self.known, 1 + OWN_WORDS))
        others = [1 + OWN_WORDS + zlib.crc32(w[-2:]) % ENDINGS for w in list(self)[1 + OWN_WORDS:]]
        return np.concatenate([own, np.array(others, int), 1 + OWN_WORDS + np.arange(ENDINGS)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = lambda counts: pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def _encode(known):
    """Texts as the places of their tokens (32-bit), with the words that have no place of their own."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(known.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [tokens(t) for t in part.column(1).to_pylist()]
                place, words = places.of(texts), list(chain.from_iterable(texts))
                bounds = np.cumsum([0, *map(len, texts)])
                rare = np.flatnonzero(place >= places.known)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.diff(bounds)),
                     pa.array([p.tobytes() for p in np.split(place.astype(np.int32), bounds[1:-1])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()),
                                              pa.array([words[i] for i in rare], pa.binary()))],
                    ["doc_id", "learned", "n_tokens", "places", "rare"])

    return encode


def _places_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int32)


def _count_pairs(units):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unit = np.zeros(UNITS * UNITS, np.int64), units.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                found = unit[_places_of(batch.slice(at, 512))]
                # The end token of one text stands before the next text's first word.
                before = np.concatenate([[0], found[:-1]])
                np.add.at(total, before * UNITS + found, 1)
        yield _pair_rows(total)

    return count


def _context_rows(words: list[bytes] | pa.Array, place: np.ndarray, offsets: np.ndarray,
                  codes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [words if isinstance(words, pa.Array) else pa.array(words, pa.binary()), pa.array(place, pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes, pa.int64()))],
        ["word", "place", "codes"])


def _contexts(model, classes: int):
    """How often each word stands before (0 to classes - 1) and after each class.

    A count and its context are one number: count * 2 * classes + context. A task counts
    before it hands on, so a word has few rows however often it occurs.
    """
    width = 2 * classes

    def rare_rows(words: list[pa.Array], places: list[np.ndarray], contexts: list[np.ndarray]) -> pa.RecordBatch:
        coded = pa.concat_arrays(words).dictionary_encode()
        word, ids = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        place = np.empty(len(ids), np.int64)
        place[word] = np.concatenate(places)
        seen, times = np.unique((word[:, None] * width + np.concatenate(contexts)).ravel(), return_counts=True)
        _, first = np.unique(seen // width, return_index=True)
        return _context_rows(ids, place, np.append(first, len(seen)), times * width + seen % width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, group = model.value
        total = np.zeros(len(known) * width, np.int32)
        words, word_places, contexts, held_words = [], [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                place = _places_of(part).astype(np.int64)
                before = np.concatenate([[0], place[:-1]])
                ahead, behind = group[place], classes + group[before]
                held = place < len(known)
                np.add.at(total, place[held] * width + behind[held], np.int32(1))
                held = before < len(known)
                np.add.at(total, before[held] * width + ahead[held], np.int32(1))
                rare = np.flatnonzero(place >= len(known))
                if len(rare):
                    # An end token follows at the latest, so every word has a next one.
                    words.append(part.column("rare").flatten())
                    word_places.append(place[rare])
                    contexts.append(np.stack([ahead[rare + 1], behind[rare]], 1))
                    held_words += len(rare)
                if held_words > HELD_WORDS:
                    yield rare_rows(words, word_places, contexts)
                    words, word_places, contexts, held_words = [], [], [], 0
        if words:
            yield rare_rows(words, word_places, contexts)
        for at in range(0, len(known), 10_000):
            part = total[at * width:(at + 10_000) * width]
            seen = np.flatnonzero(part)
            place, first = np.unique(seen // width, return_index=True)
            yield _context_rows([known[at + i] for i in place], at + place, np.append(first, len(seen)),
                                part[seen].astype(np.int64) * width + seen % width)

    return count


def _one_row_per_word(classes: int):
    """Merge the rows of each word, which follow each other."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch if last is None else pa.concat_batches([last, batch.cast(last.schema)])
            word, codes = batch.column(0), batch.column(2)
            new = pc.not_equal(word.slice(1), word.slice(0, len(word) - 1)).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.append(True, new))
            # Codes lie in the order of their rows, so joining rows only drops the bounds between them.
            bounds = codes.offsets.to_numpy()[np.append(first, len(batch))]
            merged = pa.RecordBatch.from_arrays(
                [word.take(pa.array(first)), batch.column(1).take(pa.array(first)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), codes.values)], ["word", "place", "codes"])
            if len(merged) > 1:
                yield merged.slice(0, len(merged) - 1)
            # The last word may go on in the next batch. Its codes are added up, so that they stay few.
            rest = merged.slice(len(merged) - 1)
            counts = _counts_of(rest, classes)[0].astype(np.int64)
            seen = np.flatnonzero(counts)
            last = _context_rows(rest.column(0).to_pylist(), rest.column(1).to_numpy(), np.array([0, len(seen)]),
                                 counts[seen] * 2 * classes + seen)
        if last is not None:
            yield last

    return merge


def _counts_of(batch: pa.RecordBatch, classes: int) -> np.ndarray:
    """Contexts of each word of a batch as a row of counts."""
    codes, width = batch.column(2), 2 * classes
    word = np.repeat(np.arange(len(batch)), codes.value_lengths().to_numpy())
    count, context = np.divmod(codes.flatten().to_numpy(), width)
    return np.bincount(word * width + context, count, len(batch) * width).reshape(-1, width)


def _follow_counts(model, classes: int):
    """How often each class follows each, from the contexts of all words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, group = model.value
        total = np.zeros((classes, classes))
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                np.add.at(total, group[part.column(1).to_numpy()], _counts_of(part, classes)[:, :classes])
        yield _pair_rows(total)

    return add


def _pair_rows(total: np.ndarray) -> pa.RecordBatch:
    total = total.ravel().astype(np.int64)
    seen = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "count"])


def _pair_table(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of (pair, count) rows as a square table."""
    found, total = rows.groupBy("pair").agg(F.sum("count").alias("count")).toArrow(), np.zeros(size * size)
    total[found["pair"].to_numpy()] = found["count"].to_numpy()
    return total.reshape(size, size)


def best_classes(counts: np.ndarray, own: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class in which each word makes its neighbours likeliest.

    ``counts`` has a row of contexts per word, ``own`` its present class and ``between`` how
    often classes follow each other. A word's own counts don't speak for its present class.
    The last class is the end token's and no word's.
    """
    classes, left, right = len(between), between.sum(1), between.sum(0)
    # One more neighbour, spread like those of all words, so that an empty class fits no word well.
    spread_ahead, spread_behind = right / max(1, right.sum()) + 1e-9, left / max(1, left.sum()) + 1e-9
    share = lambda n, size, spread: np.log(np.maximum(n, 0) + spread) - np.log(np.maximum(size, 0) + 1)[:, None]
    fit = counts @ np.concatenate([share(between, left, spread_ahead).T, share(between.T, right, spread_behind).T])
    ahead, behind = counts[:, :classes], counts[:, classes:]
    fit[np.arange(len(own)), own] = (
        (ahead * share(between[own] - ahead, left[own] - ahead.sum(1), spread_ahead)).sum(1)
        + (behind * share(between.T[own] - behind, right[own] - behind.sum(1), spread_behind)).sum(1))
    return np.argmax(fit[:, :-1], 1)


def _choose(model, between: np.ndarray):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, group), classes = model.value, len(between)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                counts, place = _counts_of(part, classes), part.column(1).to_numpy()
                best = np.where(place == 0, classes - 1, best_classes(counts, group[place], between))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts[:, :classes].sum(1).astype(np.int64)),
                     pa.array(best, pa.int32())], ["word", "place", "count", "class"])

    return choose


def exchange_clustering(pairs: np.ndarray, classes: int, rounds: int = 15) -> np.ndarray:
    """Class of each unit, from counts of neighbouring units.

    Unit 0, the end token, keeps the last class for itself. The others are dealt out
    by frequency first. Each is then taken out of its class and put into the one
    that gives the greatest likelihood, until none moves or ``rounds`` are over.
    """
    plogp = lambda x: x * np.log(np.maximum(x, 1e-9))
    pairs = pairs.astype(float)
    before, after = pairs.sum(1), pairs.sum(0)
    order = np.argsort(-before[1:], kind="stable") + 1
    group = np.full(len(pairs), classes - 1)
    group[order] = np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[group]
    between, left, right = member.T @ pairs @ member, before @ member, after @ member

    def shift(unit: int, into: int, to: np.ndarray, back: np.ndarray, sign: int) -> None:
        between[into] += sign * to
        between[:, into] += sign * back
        between[into, into] += sign * pairs[unit, unit]
        left[into] += sign * before[unit]
        right[into] += sign * after[unit]
        member[unit, into] += sign

    for _ in range(rounds):
        moved = 0
        for unit in order[before[order] > 0]:
            own, self_pair = group[unit], pairs[unit, unit]
            to, back = pairs[unit] @ member, pairs[:, unit] @ member
            to[own] -= self_pair
            back[own] -= self_pair
            shift(unit, own, to, back, -1)
            diagonal = np.diag(between)
            gain = ((plogp(between + to) - plogp(between)).sum(1)
                    + (plogp(between + back[:, None]) - plogp(between)).sum(0)
                    - plogp(diagonal + to) - plogp(diagonal + back) + plogp(diagonal)
                    + plogp(diagonal + to + back + self_pair)
                    - plogp(left + before[unit]) + plogp(left) - plogp(right + after[unit]) + plogp(right))
            best = int(np.argmax(gain[:-1]))
            shift(unit, best, to, back, 1)
            group[unit] = best
            moved += best != own
        if not moved:
            break
    return group


def _classify(model, classes: int):
    """The class of every token, as bytes. Rare words, whose class must be joined, have the number
    of classes added to the class that they get if training never saw them."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, group, log_count = model.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                place = _places_of(part)
                start = np.cumsum([0, *part.column("n_tokens").to_pylist()])[:-1]
                rare = place >= known
                path = np.split((group[place] + classes * rare).astype(np.uint8), start[1:])
                yield pa.RecordBatch.from_arrays([
                    *(part.column(n) for n in ("row", "doc_id", "learned", "n_tokens")),
                    pa.array(np.add.reduceat((~rare).astype(np.int64), start)),
                    pa.array(np.add.reduceat(log_count[place], start)),
                    pa.array([p.tobytes() for p in path], pa.binary())],
                    ["row", "doc_id", "learned", "n_tokens", "n_known", "counts", "path"])

    return classify


def _fill(classes: int):
    """Put the joined classes of rare words into the texts' paths."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for path, found in zip(batch.column("path").to_pylist(), batch.column("rare_classes")):
                path = np.frombuffer(path, np.uint8).copy()
                rare = np.flatnonzero(path >= classes)
                path[rare] -= classes
                if found.is_valid and len(found.values):
                    at, joined = (found.values.field(i).to_numpy() for i in range(2))
                    path[rare[at]] = joined
                paths.append(path.tobytes())
            at = batch.schema.get_field_index("path")
            yield batch.set_column(at, "path", pa.array(paths, pa.binary())).select(
                [n for n in batch.schema.names if n != "rare_classes"])

    return fill


def _steps(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class before each token of a batch of paths, its own class, and where texts start."""
    paths = batch.column("path").to_pylist()
    own = np.frombuffer(b"".join(paths), np.uint8).astype(np.int64)
    start = np.concatenate([[0], np.cumsum([len(p) for p in paths])])[:-1].astype(np.int64)
    return np.concatenate([[end], own[:-1]]), own, start


def _count_steps(classes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            before, own, _ = _steps(batch, classes - 1)
            total += np.bincount(before * classes + own, minlength=classes * classes)
        yield _pair_rows(total)

    return count


def _score(follow: np.ndarray, room: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                before, own, start = _steps(batch, len(room) - 1)
                steps = np.add.reduceat(follow[before, own] - room[own], start)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "n_tokens", "n_known", "counts")),
                                                  pa.array(steps)], ["doc_id", "n_tokens", "n_known", "counts", "steps"])

    return score


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The rows as a table in the shared folder. A later turn's table takes the place of the one before."""
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def score_texts(documents: DataFrame, held_out: Column, classes: int = CLASSES) -> DataFrame:
    """Score every text with a model of those that aren't ``held_out``.

    Returns one row per input row: doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (of a smoothed unigram model), score and
    perplexity; scores are base-10 logarithms of the text's probability. Null and
    empty texts have only the end token. Where ``held_out`` is null, the row isn't
    learned from. Repeated rows count each; other columns are ignored. There can be
    up to 128 ``classes``.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "class_model")
    learn = ~F.coalesce(held_out, F.lit(True))
    learned = documents.where(learn).select(F.col("text").cast("string"))
    words = (learned.mapInArrow(_count_words, "word binary, count long")
             .groupBy("word").agg(F.sum("count").alias("count")).checkpoint())
    end = F.lit(END)
    totals = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words"),
        # How many words are at least this frequent, for each power of two.
        F.array(*[F.count_if(F.col("count") >= 2 ** k) for k in range(50)]).alias("at_least")).first()
    least = 2 ** next(k for k, n in enumerate(totals.at_least) if n <= KNOWN_WORDS)
    frequent = (words.where((F.col("count") >= least) & (F.col("word") != end)).toArrow()
                .sort_by([("count", "descending"), ("word", "ascending")]))
    known = [END, *frequent["word"].to_pylist()]
    ends = words.where(F.col("word") == end).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    counts = np.array([ends, *frequent["count"].to_pylist()], float)

    # Texts are split and looked up once; all later steps read the places.
    encoded = _written(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn.alias("learned"))
                       .mapInArrow(_encode(spark.sparkContext.broadcast(known)),
                                   ENCODED)
                       .withColumn("row", F.monotonically_increasing_id()), f"{folder}/encoded")
    learned, units = encoded.where("learned").select("places", "rare"), Places(known).units()
    pairs = _pair_table(learned.select("places").mapInArrow(
        _count_pairs(spark.sparkContext.broadcast(units)), "pair long, count long"), UNITS)
    group = exchange_clustering(pairs, classes)[units]
    for _ in range(ROUNDS):
        model = spark.sparkContext.broadcast((known, group))
        columns = "word binary, place long, codes array<long>"
        contexts = _written(learned.mapInArrow(_contexts(model, classes), columns)
                            .repartition("word").sortWithinPartitions("word")
                            .mapInArrow(_one_row_per_word(classes), columns), f"{folder}/contexts")
        between = _pair_table(contexts.mapInArrow(_follow_counts(model, classes), "pair long, count long"), classes)
        chosen = _written(contexts.mapInArrow(_choose(model, between), "word binary, place long, count long, class int"),
                          f"{folder}/chosen")
        found = chosen.where(F.col("place") < len(known)).select("place", "class").toArrow()
        group = group.copy()
        group[found["place"].to_numpy()] = found["class"].to_numpy()

    log_count = np.concatenate([np.log10(counts + SMOOTHING), np.zeros(ENDINGS)])
    model = spark.sparkContext.broadcast((len(known), group, log_count))
    columns = "doc_id long, learned boolean, n_tokens long, n_known long, counts double, path binary"
    classified = encoded.drop("rare").mapInArrow(_classify(model, classes), f"row long, {columns}")
    others = chosen.where(F.col("place") >= len(known)).select("word", "count", "class")
    rare = (encoded.select("row", F.posexplode("rare").alias("at", "word")).join(others, "word", "left")
            .groupBy("row").agg(F.count("count").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_counts"),
                                F.collect_list(F.when(F.col("class").isNotNull(), F.struct("at", "class"))).alias("rare_classes")))
    paths = _written(classified.join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        # Without a text to learn from, the end token isn't known either.
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) - (0 if ends else 1)).alias("n_known"),
        (F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))).alias("counts"), "path", "rare_classes")
        .mapInArrow(_fill(classes), columns), f"{folder}/paths")

    follow = _pair_table(paths.where("learned").select("path").mapInArrow(_count_steps(classes), "pair long, count long"), classes)
    # Distinct words of each class.
    rest = others.groupBy("class").agg(F.count("*").alias("words")).toArrow()
    kinds = np.bincount(group[:len(known)], minlength=classes)
    kinds[rest["class"].to_numpy()] += rest["words"].to_numpy()
    room = np.log10(follow.sum(0) + SMOOTHING * (kinds + 1))
    follow = follow + SMOOTHING
    follow = np.log10(follow / follow.sum(1, keepdims=True))
    every = math.log10(totals.tokens + SMOOTHING * (totals.words + 1))
    return (paths.mapInArrow(_score(follow, room), "doc_id long, n_tokens long, n_known long, counts double, steps double")
            .select("doc_id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
                    (F.col("counts") - F.col("n_tokens") * every).alias("base_score"),
                    (F.col("counts") + F.col("steps")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
