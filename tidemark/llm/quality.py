"""Text quality from weak labels.

Overlapping heuristics vote on every text: good, bad or no opinion. Nobody
says how reliable they are; expectation-maximisation estimates it from how
often they agree, over the vote patterns of all documents. The resulting
probability of being good labels the texts that a linear scorer over hashed
byte trigrams is trained on, and the scorer rates every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import SpanHashes, runs_between, text_bytes, with_text_columns

BAD, GOOD, ABSTAIN = 0, 1, 2
HEURISTICS = ("symbols", "capitals", "odd_marks", "word_length", "length", "refrains", "repeated_lines", "digits",
              "echoes")
DIMENSIONS = 1 << 12
FEATURES = DIMENSIONS + 3 * len(HEURISTICS)
#: Training uses at most about this many rows, and this much from the middle of each.
MOST_SAMPLES = 6000
SAMPLE_CHARS = 2000
#: Shorter texts count as having so many trigrams, since few of them say little.
LEAST_TRIGRAMS = 400

_PLAIN = np.isin(np.arange(256), np.frombuffer(b" \n\t\r.,;:'\"-()?!", np.uint8)) | (np.arange(256) >= 128)
_BLANK, _NEWLINE = np.arange(256) <= 32, np.arange(256) == 10
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/;<=>?@\\^_`{|}~.,:", np.uint8))


def votes(texts: pa.Array) -> np.ndarray:
    """One column per heuristic for each text. Nulls count as empty texts."""
    data, ends = text_bytes(texts)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(ends[:-1], ends[1:])])
    total = np.maximum(1, counts.sum(1))
    upper, lower, digits = counts[:, 65:91].sum(1), counts[:, 97:123].sum(1), counts[:, 48:58].sum(1)
    symbols = total - counts[:, _PLAIN].sum(1) - upper - lower - digits
    mark, blank = _MARKS[data], data <= 32
    odd = np.zeros(len(data) + 1, np.int64)  # marks next to each other, and marks that stand alone
    odd[1:-1] = (mark[:-1] & mark[1:]) | (blank[:-1] & mark[1:] & np.append(blank[2:], True)) if len(data) else 0
    odd = np.cumsum(odd)[ends]
    odd = np.diff(odd)
    hashes = SpanHashes(data)
    starts, stops, owner = runs_between(data, ends, _BLANK)
    word = hashes.of(starts, stops)
    n_words = np.bincount(owner, minlength=len(texts))

    def same_as(back: int) -> np.ndarray:
        """Words equal to the one ``back`` words before, for each text."""
        same = (word[back:] == word[:-back]) & (owner[back:] == owner[:-back])
        return np.bincount(owner[back:][same], minlength=len(texts))

    echoes = same_as(1)
    refrains = np.maximum(same_as(2), same_as(3))
    starts, stops, owner = runs_between(data, ends, _NEWLINE)
    line = np.unique(np.stack([owner.astype(np.uint64), hashes.of(starts, stops)]), axis=1)[0].astype(np.int64)
    n_lines = np.bincount(owner, minlength=len(texts))
    repeated = 1 - np.bincount(line, minlength=len(texts)) / np.maximum(1, n_lines)
    word_length = total / np.maximum(1, n_words)

    def vote(bad, good):
        return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))

    return np.stack([
        vote(symbols > 0.05 * total, symbols < 0.01 * total),
        vote(upper > 0.4 * (upper + lower + 1), upper < 0.2 * (upper + lower + 1)),
        vote(odd > 0.2 * n_words, odd < 0.05 * n_words + 1),
        vote((word_length < 2.5) | (word_length > 14), (word_length > 4) & (word_length < 9)),
        vote(n_words < 2, n_words > 30),
        vote(refrains > 0.15 * n_words + 1, refrains < 0.05 * n_words + 1),
        vote(repeated > 0.5, repeated < 0.1),
        vote(digits > 0.25 * total, digits < 0.05 * total),
        vote(echoes > 0.1 * n_words, echoes < 0.02 * n_words + 1),
    ], 1)


def label_votes(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``votes``: a digit per heuristic (0 bad, 1 good, 2 no opinion)."""

    def setup():
        return lambda texts: [["".join(map(str, row)) for row in votes(texts).tolist()]]

    return with_text_columns(docs, "votes string", setup, keep)


def estimate_labels(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of being good for each vote pattern, given how many documents show it.

    Expectation: a pattern's class from the heuristics' accuracies.
    Maximisation: the accuracies from the classes. It starts from
    taking texts as good that have over four good votes for each bad one.
    """
    if not patterns:
        return {}
    table = np.array([[int(c) for c in p] for p in patterns])
    n = np.array(list(patterns.values()), float)
    good = np.where((table == GOOD).sum(1) > 4 * (table == BAD).sum(1), 0.9, 0.1)
    for _ in range(rounds):
        score = np.zeros((len(n), 2))
        for k, weight in enumerate((n * (1 - good), n * good)):
            score[:, k] = np.log(weight.sum() + 1)
            for h in range(table.shape[1]):
                seen = np.bincount(table[:, h], weight, 3) + 1
                score[:, k] += np.log(seen / seen.sum())[table[:, h]]
        good = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram starting at each byte but the last two."""
    b = data.astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)


def vote_features(voted: np.ndarray) -> np.ndarray:
    """An indicator for each outcome of each heuristic."""
    return (voted[:, :, None] == np.arange(3)).reshape(len(voted), -1).astype(np.float32)


@dataclass
class Scorer:
    """Linear over the shares of a text's trigrams that fall in each bucket, and over the votes on it."""

    weights: np.ndarray
    offset: float

    def scores(self, texts: pa.Array, voted: np.ndarray) -> np.ndarray:
        data, ends = text_bytes(texts)
        at = np.zeros(len(data) + 1)
        if len(data) > 2:
            at[:len(data) - 2] = self.weights[trigram_buckets(data)]
        sizes = np.diff(ends)
        for back in (1, 2):  # trigrams that would reach into the next text
            at[(ends[1:] - back)[sizes >= back]] = 0
        total = np.where(sizes > 2, np.add.reduceat(at, ends[:-1]), 0)
        total = total / np.maximum(LEAST_TRIGRAMS, sizes - 2) + vote_features(voted) @ self.weights[DIMENSIONS:]
        return 1 / (1 + np.exp(-np.clip(total + self.offset, -50, 50)))


def train_scorer(texts: list[str], voted: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.3) -> Scorer:
    """Logistic regression on probabilities, both classes weighing the same."""
    x = np.zeros((len(texts), FEATURES), np.float32)
    x[:, DIMENSIONS:] = vote_features(voted)
    for row, text in zip(x, texts):
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) > 2:
            row[:DIMENSIONS] = np.bincount(trigram_buckets(data), minlength=DIMENSIONS) / max(LEAST_TRIGRAMS, len(data) - 2)
    spread = np.sqrt((x ** 2).mean(0)) + 1e-3
    x /= spread
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    balance /= balance.sum()
    w, b, m, v = np.zeros(FEATURES, np.float32), 0.0, np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - good)
        error = error.astype(np.float32)
        slope = x.T @ error + 1e-4 * w
        m += 0.1 * (slope - m)
        v += 0.01 * (slope ** 2 - v)
        w -= (0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        b -= rate * error.sum()
    return Scorer((w / spread).astype(np.float64), float(b))


def rate_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``good`` (quality of at least a half) to every document.

    Null and empty texts are rated 0.
    """
    voted = label_votes(docs.select("text"), keep=["text"])
    patterns = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}  # bounded by the number of patterns
    labels = estimate_labels(patterns)
    share = min(1.0, MOST_SAMPLES / max(1, sum(patterns.values())))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    middle = F.greatest(F.lit(1), ((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    chosen = docs.where((F.length("text") > 0) & (draw < share)).orderBy(F.xxhash64("text")).limit(2 * MOST_SAMPLES)
    rows = label_votes(chosen.select("text"), keep=["text"]).select(
        "votes", F.col("text").substr(middle, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    scorer = (train_scorer([r.text for r in rows], np.array([[int(c) for c in r.votes] for r in rows]),
                           np.array([labels[r.votes] for r in rows]))
              if rows else Scorer(np.zeros(FEATURES), 0.0))

    def setup():
        def run(texts: pa.Array):
            quality = np.where(np.diff(text_bytes(texts)[1]) > 0, scorer.scores(texts, votes(texts)), 0.0)
            return quality, quality >= 0.5

        return run

    return with_text_columns(docs, "quality double, good boolean", setup, keep)
