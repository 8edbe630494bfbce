"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns find the usual spellings. A character-level bidirectional LSTM with CRF
transitions adds spellings that they miss, such as phone numbers without a country code.
It is trained on labelled spans: those the patterns find in sampled texts, and made-up
numbers in other spellings. It decodes overlapping windows, and a span counts if some
window holds it whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.recurrent import Adam, lstm, lstm_back, start_weights

KINDS = ["email", "ip", "card", "phone"]
# Texts whose windows the network learns from.
TRAINING_TEXTS = 1000
WINDOW, STEP, HIDDEN = 96, 48, 12
TAGS = 1 + len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LONG_NUMBER = re.compile(r"[0-9(][\x20().0-9-]{5,}[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_ANCHOR = re.compile(r"[0-9@]")
_SYMBOLS = "@.-+() _%:/=\"'\n,"
_CLASSES = 4 + len(_SYMBOLS)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def is_valid(kind: str, span: str) -> bool:
    digits = _DIGITS.sub("", span)
    if kind == "ip":
        parts = span.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[-9:]) <= 255 and not p[:-9].strip("0") for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return "@" in span and "." in span.rpartition("@")[2]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind's pattern that pass its check, by kind, then start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


def _classes(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(128, 3)
    table[48:58], table[97:123], table[65:91] = 0, 1, 2
    for i, c in enumerate(_SYMBOLS):
        table[ord(c)] = 4 + i
    return np.where(code < 128, table[np.minimum(code, 127)], 1)


def _forward(weights: dict, x: np.ndarray, keep: bool = False):
    """Tag scores (time, window, TAGS) for character classes (time, window)."""
    ahead, g1 = lstm(weights["in1"][x], weights["u1"], keep)
    back, g2 = lstm(weights["in2"][x[::-1]], weights["u2"], keep)
    states = np.concatenate([ahead, back[::-1]], 2)
    return states @ weights["out"], (x, g1, g2, states)


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis, keepdims=True)
    return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)


def _crf_gradients(scores: np.ndarray, follow: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` by scores and transitions."""
    alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
    for now in scores[1:]:
        alpha.append(now + _log_sum(alpha[-1][:, :, None] + follow, 1))
    for now in scores[:0:-1]:
        beta.append(_log_sum(follow + (now + beta[-1])[:, None, :], 2))
    alpha, beta = np.stack(alpha), np.stack(beta[::-1])
    total = _log_sum(alpha[-1], 1)
    d_scores = np.exp(alpha + beta - total[:, None]) - np.eye(TAGS)[tags]
    pairs = np.exp(alpha[:-1, :, :, None] + follow + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
    d_follow = pairs.sum((0, 1))
    np.subtract.at(d_follow, (tags[:-1], tags[1:]), 1)
    return d_scores, d_follow


def decode(weights: dict, x: np.ndarray) -> np.ndarray:
    """Best tags (time, window) under scores and transitions."""
    scores, _ = _forward(weights, x)
    best, came = scores[0], []
    for now in scores[1:]:
        paths = best[:, :, None] + weights["follow"]
        came.append(paths.argmax(1))
        best = now + paths.max(1)
    tags = [best.argmax(1)]
    for step in came[::-1]:
        tags.append(step[np.arange(len(tags[-1])), tags[-1]])
    return np.stack(tags[::-1])


def _made_up(rng: np.random.Generator) -> tuple[int, str]:
    """A made-up number or address and its tag (0: looks similar but is not personal)."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdehilmnorst"), rng.integers(3, 9)))
    area, sep = digits(3), str(rng.choice([" ", "-", "."]))
    card = digits(15)
    card += next(d for d in "0123456789" if luhn(card + d))
    choices = [
        (4, f"({area}) {digits(3)}-{digits(4)}"), (4, f"{area}{sep}{digits(3)}{sep}{digits(4)}"),
        (4, f"+{digits(1)} ({area}) {digits(3)}-{digits(4)}"), (4, f"00{digits(2)} {digits(3)} {digits(6)}"),
        (3, card), (3, " ".join(card[i:i + 4] for i in range(0, 16, 4))),
        (2, ".".join(map(str, rng.integers(1, 255, 4)))), (1, f"{word()}.{digits(2)}@{word()}.{word()}.com"),
        (0, digits(int(rng.integers(1, 8)))), (0, f"20{digits(2)}-{digits(2)}-{digits(2)}"),
        (0, f'token = "{"".join(rng.choice(list("0123456789abcdef"), 40))}"'), (0, f"{digits(2)}.{digits(2)}"),
        (0, f"password={digits(5)}{word()}{digits(4)}"), (0, f"{word()}{digits(9)}{word()}"),
    ]
    return choices[rng.integers(len(choices))]


def train(texts: list[str], steps: int = 250) -> dict:
    """Learn from windows of ``texts``: pattern spans as they are, and made-up ones put in."""
    rng = np.random.default_rng(11)
    texts = [t for t in texts if t] or ["and so on "]
    rows, tags = [], []
    for i in range(4000):
        text = texts[i % len(texts)]
        begin = int(rng.integers(0, len(text)))
        around = text[begin:begin + WINDOW].ljust(WINDOW)
        marks = np.zeros(WINDOW, int)
        for kind, a, b in pattern_spans(around):
            marks[a:b] = 1 + KINDS.index(kind)
        # Nobody has labelled other long numbers of the text, so they teach nothing.
        for m in _LONG_NUMBER.finditer(around):
            if not marks[m.start():m.end()].any():
                around = around[:m.start()] + " " * len(m[0]) + around[m.end():]
        tag, span = _made_up(rng)
        at = int(rng.integers(0, WINDOW - 50))
        at = around.find(" ", at) + 1
        rows.append(_classes((around[:at] + span + " " + around[at:])[:WINDOW]))
        tags.append(np.concatenate([marks[:at], np.full(len(span), tag), [0], marks[at:]])[:WINDOW])
    x, y = np.stack(rows, 1), np.stack(tags, 1)
    weights = start_weights(rng, in1=(_CLASSES, 4 * HIDDEN), in2=(_CLASSES, 4 * HIDDEN), u1=(HIDDEN, 4 * HIDDEN),
                            u2=(HIDDEN, 4 * HIDDEN), out=(2 * HIDDEN, TAGS), follow=(TAGS, TAGS))
    adam = Adam(weights, 0.02)
    for _ in range(steps):
        some = rng.integers(0, x.shape[1], 64)
        scores, (now, g1, g2, states) = _forward(weights, x[:, some], keep=True)
        d, d_follow = _crf_gradients(scores, weights["follow"], y[:, some])
        d = (d / 64).astype(np.float32)
        d_states = d @ weights["out"].T
        grown = {"out": np.einsum("tbh,tbk->hk", states, d), "follow": d_follow / 64}
        for side, gates, part, seen in (("1", g1, d_states[:, :, :HIDDEN], now), ("2", g2, d_states[::-1, :, HIDDEN:], now[::-1])):
            d_x, grown["u" + side] = lstm_back(part, gates, weights["u" + side])
            grown["in" + side] = np.zeros_like(weights["in" + side])
            np.add.at(grown["in" + side], seen, d_x)
        adam.step(grown)
    return weights


def network_spans(weights: dict, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Valid spans that the network finds in each text.

    Every span of these kinds holds a digit or an @, so windows without either can't
    add one and aren't decoded.
    """
    where, rows = [], []
    for i, text in enumerate(texts):
        last, classes = -1, None
        for m in _ANCHOR.finditer(text):
            for window in range(max(last + 1, (m.start() - WINDOW) // STEP + 1), m.start() // STEP + 1):
                classes = _classes(text) if classes is None else classes
                part = classes[window * STEP:window * STEP + WINDOW]
                rows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=_CLASSES - 2))
                where.append((i, window * STEP))
                last = window
    found: list[set] = [set() for _ in texts]
    for at in range(0, len(rows), 2048):
        tags = decode(weights, np.stack(rows[at:at + 2048], 1)).T
        for (i, begin), own in zip(where[at:at + 2048], tags):
            if not own.any():
                continue
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0))
            for a, b in zip(edges, edges[1:]):
                cut = a == 0 and begin > 0 or b == WINDOW and begin + b < len(texts[i])
                start, end = begin + int(a), begin + min(int(b), len(texts[i]) - begin)
                span = texts[i][start:end]
                start, end = start + len(span) - len(span.lstrip()), end - len(span) + len(span.rstrip())
                beside = texts[i][max(0, start - 1):start] + texts[i][end:end + 1]
                if own[a] and not cut and not any(c.isalnum() for c in beside) and is_valid(KINDS[own[a] - 1], texts[i][start:end]):
                    found[i].add((KINDS[own[a] - 1], start, end))
    return [sorted(f, key=lambda s: (s[1] - s[2], s[1])) for f in found]


def merge_spans(base: list[tuple[str, int, int]], added: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """All pattern spans, and added ones that touch nothing taken before; by kind, then start."""
    out = list(base)
    for span in added:
        if all(span[2] <= a or b <= span[1] for _, a, b in out):
            out.append(span)
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_private_data(documents: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Spans of personal data in every whole text, in code points with exclusive ends.

    Returns one row per input row: doc_id, base and spans, each an array of
    ``kind:start:end``; base holds what the patterns find, spans also what the network adds.
    Null texts count as empty. At most ``training_texts`` texts, those with the smallest hashes
    of their doc_id, lend their first 5,000 characters to train the network; the spans are
    those of whole texts. Other columns are ignored.
    """
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    sample = documents.select("doc_id", F.substring("text", 1, 5000).alias("text")).join(F.broadcast(ids), "doc_id")
    texts = sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].to_pylist()
    model = documents.sparkSession.sparkContext.broadcast(train(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        show = lambda spans: [f"{kind}:{start}:{end}" for kind, start, end in spans]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                spans = [merge_spans(b, a) for b, a in zip(base, network_spans(model.value, texts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(list(map(show, s)), pa.list_(pa.string())) for s in (base, spans))],
                    ["doc_id", "base", "spans"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(find, "doc_id long, base array<string>, spans array<string>"))
