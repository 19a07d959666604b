"""Language identification with a small convolutional network over bytes.

Texts are lower-cased and cut into windows of ``WINDOW`` bytes. Filters of
several widths slide over a window's bytes, the largest response of each
filter feeds a softmax over the languages, and a text's prediction is the mean
over all of its windows. Training is plain numpy on the driver, on at most
``MOST_SAMPLES`` labelled rows chosen by a hash of their ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.common import with_text_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
MOST_SAMPLES = 6000
UNKNOWN = "und"
CHUNK = 32


@dataclass
class ByteNetwork:
    """Filters as one table of responses per byte and offset, so a convolution is a sum of look-ups."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: width x 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray  # filters of all widths x languages
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it starts."""
        best, place = [], []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :n]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + n]]
            at = total.argmax(1)
            place.append(at)
            best.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
        return np.concatenate(best, 1) + self.bias, np.concatenate(place, 1)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to each pair of bytes at their start, and to each pair two bytes on."""
        pairs = np.arange(1 << 16)
        first, second = pairs & 255, pairs >> 8
        start = [t[0][first] + t[1][second] for t in self.filters]
        rest = [t[2][first] + (t[3][second] if len(t) > 3 else 0) for t in self.filters if len(t) > 2]
        return np.concatenate(start, 1), np.concatenate(rest, 1)

    def strongest(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """As :meth:`pooled`, without the places: two look-ups per byte serve all filters."""
        pairs = windows[:, :-1].astype(np.intp) | windows[:, 1:].astype(np.intp) << 8
        total = np.take(tables[0], pairs, 0, mode="clip")
        short = total.shape[2] - tables[1].shape[1]  # filters of two bytes need no more
        total[:, :-2, short:] += np.take(tables[1], pairs[:, 2:], 0, mode="clip")
        last = total.shape[1] - max(WIDTHS) + 2
        best = total[:, :last].max(1)
        for k, w in enumerate(WIDTHS):  # the few places where only shorter filters fit
            if w < max(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                tail = [sum(self.filters[k][j][windows[:, at + j]] for j in range(w))
                        for at in range(last, windows.shape[1] - w + 1)]
                best[:, part] = np.maximum(best[:, part], np.max(tail, 0))
        return best + self.bias

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.offset
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def windows_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded with zero bytes, and the number of each text's windows."""
    raw = [(t or "").lower().encode() for t in texts]
    counts = np.array([max(1, -(-len(b) // WINDOW)) for b in raw])
    padded = b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(raw, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def labelled_sample(docs: DataFrame, most: int = MOST_SAMPLES) -> list[tuple[str, str]]:
    """At most about ``most`` rows of ``lang`` and a piece of ``text``, spread evenly over the languages."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, most / len(sizes) / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - WINDOW)
    chosen = labelled.where(draw < share).orderBy(F.xxhash64("doc_id"), "lang", "text").limit(2 * most)
    return [(r.lang, r.piece) for r in chosen.select("lang", F.expr("text").substr(middle, F.lit(2 * WINDOW)).alias("piece")).collect()]


def train(sample: list[tuple[str, str]], steps: int = 1500, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam. Windows are cut at random places and lengths, so short texts are learned too."""
    random = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in sample})
    target = np.array([languages.index(lang) for lang, _ in sample])
    texts = [t.lower().encode() for _, t in sample]
    width = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(width, np.float32), random.normal(0, 0.3, (width, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        rows = random.integers(0, len(texts), batch)
        x = np.zeros((batch, WINDOW), np.uint8)
        for i, r in enumerate(rows):
            size = int(min(len(texts[r]), WINDOW if random.random() < 0.5 else random.integers(8, WINDOW)))
            start = random.integers(0, len(texts[r]) - size + 1)
            x[i, :size] = np.frombuffer(texts[r], np.uint8)[start:start + size]
        pooled, place = net.pooled(x)
        slope = net.probabilities(pooled)
        slope[np.arange(batch), target[rows]] -= 1
        slope /= batch
        hidden = np.maximum(pooled, 0)
        back = (slope @ net.weights.T) * (pooled > 0)
        slopes = []
        for k, table in enumerate(net.filters):
            change = np.zeros_like(table)
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(len(table)):
                np.add.at(change[j], (np.take_along_axis(x, place[:, part] + j, 1), np.arange(FILTERS)), back[:, part])
            slopes.append(change)
        slopes += [back.sum(0), hidden.T @ slope, slope.sum(0)]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def learn(docs: DataFrame, most: int = MOST_SAMPLES) -> ByteNetwork | None:
    """Train on the labelled rows of ``docs``; None if there are none."""
    sample = labelled_sample(docs, most)
    return train(sample) if sample else None


def identify(docs: DataFrame, network: ByteNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its mean probability).

    Texts that are null or have no letter get ``und`` with score 0, as does
    every text without a trained network.
    """

    def setup():
        tables = network.pair_tables() if network else None

        def run(texts: pa.Array):
            values = texts.to_pylist()
            spoken = np.array([bool(t) and network is not None and has_letter(t) for t in values], bool)
            lang, score = np.full(len(values), UNKNOWN, object), np.zeros(len(values))
            if spoken.any():
                windows, counts = windows_of([t for t, s in zip(values, spoken) if s])
                found = np.concatenate([network.probabilities(network.strongest(windows[k:k + CHUNK], tables))
                                        for k in range(0, len(windows), CHUNK)])
                mean = np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]
                lang[spoken] = np.array(network.languages, object)[mean.argmax(1)]
                score[spoken] = np.minimum(mean.max(1), 1)
            return lang, score

        return run

    return with_text_columns(docs, "lang_pred string, score double", setup, keep)


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter."""

    def setup():
        return lambda texts: [[bool(t) and has_letter(t) for t in texts.to_pylist()]]

    return with_text_columns(docs, "lettered boolean", setup).where("lettered").select(docs.columns)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training leaves out."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
