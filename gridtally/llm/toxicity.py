"""Toxicity of texts, scored by a bidirectional gated recurrent network.

Words enter with what the labelled texts say about them and about their characters:
how much likelier a toxic text is to hold the word, and the n-grams it begins and ends
with. The network reads overlapping windows of a text in both directions,
attention pools each window, and the text's score is that of its worst window.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.llm.recurrent import Adam, gru, gru_back, sigmoid, start_weights

# Labelled texts of each class that the network learns from.
TRAINING_TEXTS = 1500
WINDOW, STEP, HIDDEN = 32, 24, 8
HELD_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def ngrams(word: str) -> list[str]:
    """What a word begins and ends with, 3 to 6 characters each."""
    return [f"^{word[:n]}" for n in range(3, 7) if len(word) >= n] + [f"{word[-n:]}$" for n in (4, 5) if len(word) >= n]


class Evidence:
    """Smoothed log ratio of how often toxic and clean texts hold a word or an n-gram.

    What fewer than one in fifty toxic texts hold is no evidence: most of it is chance.
    """

    def __init__(self, texts: list[list[str]], toxic: np.ndarray):
        clean, counts = (1 - toxic.mean()) / max(toxic.mean(), 1e-9), (Counter(), Counter())
        for own, label in zip(texts, toxic):
            own = set(own)
            counts[int(label)].update(own | {g for w in own for g in ngrams(w)})
        self.ratio = {k: float(np.log((n + 1) * clean / (counts[0][k] + 1)) / 4)
                      for k, n in counts[1].items() if n > max(3, 0.02 * toxic.sum())}
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, 5), np.float32)

    def _inputs(self, word: str) -> tuple[float, ...]:
        parts = [self.ratio.get(g, 0.0) for g in ngrams(word)] or [0.0]
        return (self.ratio.get(word, 0.0), max(parts), sum(parts) / len(parts), len(word) / 10, 1.0)

    def inputs(self, words: list[str]) -> np.ndarray:
        """Word and character inputs of each word; those of recent words are remembered."""
        if len(self.rows) > HELD_WORDS:
            self.rows = {}
        new = set(words).difference(self.rows)
        if new:
            begin = len(self.rows)
            self.rows.update(zip(new, range(begin, begin + len(new))))
            if len(self.rows) > len(self.table):
                self.table = np.concatenate([self.table[:begin], np.zeros((2 * len(self.rows), 5), np.float32)])
            self.table[begin:len(self.rows)] = [self._inputs(w) for w in new]
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places (windows, WINDOW) over texts laid end to end, -1 past a text's end, and
    each window's text. Together they cover every word; an empty text has one empty window."""
    count = np.maximum(1, -(-(lengths - (WINDOW - STEP)) // STEP))
    text = np.repeat(np.arange(len(lengths)), count)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    place = begin[:, None] + np.arange(WINDOW)
    start = np.cumsum(lengths) - lengths
    return np.where(place < lengths[text][:, None], place + start[text][:, None], -1), text


def forward(weights: dict, x: np.ndarray, keep: bool = False):
    """Logit per window; x: (window, time, inputs), zeros where there is no word."""
    x = np.ascontiguousarray(x.transpose(1, 0, 2))
    ahead, g1 = gru(x @ weights["in1"], weights["u1"], keep)
    back, g2 = gru(x[::-1] @ weights["in2"], weights["u2"], keep)
    states = np.concatenate([ahead, back[::-1]], 2)
    focus = states @ weights["focus"] - 1e4 * (x[:, :, -1] == 0)
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = (focus[:, :, None] * states).sum(0)
    return pooled @ weights["out"] + weights["bias"][0], (x, g1, g2, states, focus, pooled)


def gradients(weights: dict, d: np.ndarray, kept: tuple) -> dict:
    x, g1, g2, states, focus, pooled = kept
    d_pooled = d[:, None] * weights["out"]
    d_focus = (states * d_pooled).sum(2)
    d_focus = focus * (d_focus - (focus * d_focus).sum(0))
    d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * weights["focus"]
    dx1, du1 = gru_back(d_states[:, :, :HIDDEN], g1, weights["u1"])
    dx2, du2 = gru_back(d_states[::-1, :, HIDDEN:], g2, weights["u2"])
    return {"out": pooled.T @ d, "bias": d.sum(keepdims=True), "focus": np.einsum("tbh,tb->h", states, d_focus),
            "u1": du1, "u2": du2, "in1": np.einsum("tbi,tbh->ih", x, dx1), "in2": np.einsum("tbi,tbh->ih", x[::-1], dx2)}


def train(texts: list[str | None], toxic: np.ndarray, epochs: int = 4) -> tuple[dict, dict]:
    """Learn from whole texts, each stood for by its most suspicious window and a random one.

    The inputs of one half of the texts come from the labels of the other, so that the
    network sees words as it will in new texts. A random window of a toxic text may be clean and
    isn't used.
    """
    rng = np.random.default_rng(7)
    # Near copies mostly share the two words with the smallest hashes. One of them is enough:
    # more would make their rare words look like evidence.
    different = {}
    for text, label in zip(texts, toxic):
        own = words_of(text)
        different.setdefault(tuple(sorted(zlib.crc32(w.encode()) for w in set(own))[:2]), (own, label))
    split, toxic = [own for own, _ in different.values()], np.array([label for _, label in different.values()])
    half = rng.permutation(len(split)) % 2
    examples, labels = [], []
    for side in (0, 1):
        evidence = Evidence([w for w, h in zip(split, half) if h != side], toxic[half != side])
        for own, label in ((split[i], toxic[i]) for i in np.flatnonzero(half == side)):
            x = evidence.inputs(own)
            place, _ = windows(np.array([len(own)]))
            x = np.concatenate([x, np.zeros((1, 5), np.float32)])[place]
            worst = int(np.argmax(np.maximum(x[:, :, 0], x[:, :, 1]).max(1)))
            for pick in {worst} if label else {worst, int(rng.integers(len(x)))}:
                examples.append(x[pick])
                labels.append(label)
    x, y = np.stack(examples), np.array(labels, np.float32)
    weights = start_weights(rng, in1=(5, 3 * HIDDEN), in2=(5, 3 * HIDDEN), u1=(HIDDEN, 3 * HIDDEN),
                            u2=(HIDDEN, 3 * HIDDEN), bias=(1,))
    weights |= {k: rng.normal(size=2 * HIDDEN).astype(np.float32) * 0.3 for k in ("focus", "out")}
    adam = Adam(weights, 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for some in np.array_split(order, max(1, len(order) // 64)):
            logit, kept = forward(weights, x[some], keep=True)
            adam.step(gradients(weights, (sigmoid(logit) - y[some]) / len(some), kept))
    return weights, Evidence(split, toxic).ratio


def _score(model, keep: Sequence[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ratio = model.value
        evidence = Evidence([], np.array([0.5]))
        evidence.ratio = ratio
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                texts = [words_of(t.as_py()) for t in part.column("text")]
                x = evidence.inputs([w for t in texts for w in t])
                x = np.concatenate([x, np.zeros((1, 5), np.float32)])
                place, text = windows(np.array([len(t) for t in texts]))
                logit = np.concatenate([forward(weights, x[place[i:i + 2048]])[0] for i in range(0, len(place), 2048)])
                logit[place[:, 0] < 0] = -np.inf  # no words, nothing toxic
                worst = np.full(len(part), -np.inf)
                np.maximum.at(worst, text, logit)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in keep), pa.array(sigmoid(worst))], [*keep, "score"])

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column,
                   training_texts: int = TRAINING_TEXTS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every whole text from 0 to 1: the columns ``keep``, score (one row per input row).

    Learns from up to ``training_texts`` rows of each class of ``labels`` (doc_id, toxic)
    for which ``learn`` holds, chosen by a hash of their doc_id. Texts
    without words score 0. Without labels of both classes all scores are 0.
    Other columns are ignored.
    """
    usable = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
              for label in (0, 1)]
    # At most twice ``training_texts`` ids are broadcast, and as many texts come to the driver.
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    toxic = np.array(sample["toxic"].to_pylist(), float)
    if not 0 < toxic.sum() < len(toxic):
        return documents.select(*keep, F.lit(0.0).alias("score"))
    model = documents.sparkSession.sparkContext.broadcast(train(sample["text"].to_pylist(), toxic))
    rows = (documents.select(*dict.fromkeys([*keep, "doc_id", "text"]))
            .withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}))
    return rows.mapInArrow(_score(model, keep), T.StructType([*(rows.schema[n] for n in keep), T.StructField("score", T.DoubleType())]))
