"""A small convolutional network over bytes, trained and applied in numpy.

Texts are read as fixed-length windows of UTF-8 bytes that overlap by the
widest filter and cover the whole text. Filters of several widths slide over a
window, the strongest response of each is kept, and a softmax layer turns the
responses into one score per class. A text's probabilities come from the mean
score of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 256
WIDTHS = (2, 3, 5)
FILTERS = 16
# Windows convolved at once: their responses stay in the processor's cache.
BATCH = 32


class ByteNet:
    """``weights[i][k]`` holds what a byte adds to each filter of width ``WIDTHS[i]`` at place ``k``."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, (len(self.bias), classes)).astype(np.float32)
        self.out_bias = np.zeros(classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.weights, self.bias, self.out, self.out_bias]

    def responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, what every filter gives at every place of the windows ``x``."""
        for weight in self.weights:
            places = x.shape[1] - len(weight) + 1
            total = weight[0].take(x[:, :places], axis=0)
            for k in range(1, len(weight)):
                total += weight[k].take(x[:, k:k + places], axis=0)
            yield total

    def scores(self, x: np.ndarray) -> np.ndarray:
        """One score per window and class."""
        pooled = [np.concatenate([r.max(1) for r in self.responses(x[lo:lo + BATCH])], axis=1)
                  for lo in range(0, len(x), BATCH)]
        return np.maximum(np.concatenate(pooled) + self.bias, 0) @ self.out + self.out_bias

    def gradients(self, x: np.ndarray, label: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss, in the order of :meth:`parameters`."""
        best = [(r.argmax(1), r.max(1)) for r in self.responses(x)]
        pooled = np.concatenate([top for _, top in best], axis=1) + self.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ self.out + self.out_bias)
        error[np.arange(len(x)), label] -= 1
        error *= importance[:, None] / len(x)
        back = (error @ self.out.T) * (pooled > 0)
        grads, filters = [], np.arange(FILTERS)
        for i, (weight, (place, _)) in enumerate(zip(self.weights, best)):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            byte = [x[np.arange(len(x))[:, None], place + k].astype(np.int64) * FILTERS + filters for k in range(len(weight))]
            grads.append(np.stack([np.bincount(b.ravel(), part.ravel(), 256 * FILTERS) for b in byte]).reshape(weight.shape))
        return [*grads, back.sum(0), active.T @ error, error.sum(0)]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as rows of bytes, zero-padded, and where each text's rows start."""
    step = LENGTH - max(WIDTHS) + 1
    data = [(t or "").encode() for t in texts]
    counts = [max(1, -(-(len(d) - max(WIDTHS) + 1) // step)) for d in data]
    starts = np.concatenate([[0], np.cumsum(counts)])
    rows = np.zeros((starts[-1], LENGTH), np.uint8)
    for d, at, n in zip(data, starts, counts):
        padded = np.zeros((n - 1) * step + LENGTH, np.uint8)
        padded[:len(d)] = np.frombuffer(d, np.uint8)
        rows[at:at + n] = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[::step]
    return rows, starts[:-1]


def train(texts: list[str], labels: np.ndarray, classes: int, balance: float, steps: int = 1500, seed: int = 1) -> ByteNet:
    """Fit a network with Adam on the windows of the labelled texts.

    ``balance`` is the power by which rarer classes weigh more: 0 not at all, 1 until all weigh the same.
    """
    rng = np.random.default_rng(seed)
    x, starts = windows(texts)
    counts = np.diff(np.append(starts, len(x)))
    label = np.repeat(labels, counts)
    share = np.bincount(label, minlength=classes) / len(label)
    importance = (1 / share.clip(1e-9)) ** balance
    importance = importance[label] / importance[label].mean()
    net = ByteNet(classes, seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 64)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(net.parameters(), net.gradients(x[rows], label[rows], importance[rows]), moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_texts(docs: DataFrame, labelled: DataFrame, label: str, key: str, text: str, per_label: int,
                   pieces: int) -> pd.DataFrame:
    """``label`` and ``text`` of at most ``per_label`` documents per label, as ``pieces`` stretches of each text.

    ``labelled`` holds keys and labels. The documents are those with the
    smallest key hashes, so a rerun draws the same ones; the stretches are
    spread evenly over the text.
    """
    rows = labelled.select(F.col(label).alias("label"), F.col(key).alias("key"),
                           (F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)).alias("draw")).where("label IS NOT NULL")
    # One row per label. Twice the share needed leaves enough rows to draw from, few to sort.
    counts = F.broadcast(rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("label").orderBy("draw", "key")
    drawn = (rows.join(counts, "label").where(F.col("draw") * F.col("n") <= 2 * per_label + 10)
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
             .select("label", "key", "draw"))
    size, share = F.length("text"), F.col("i") / max(1, pieces - 1)
    taken = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text <> ''")
             .join(F.broadcast(drawn), "key")  # at most per_label rows per label
             .withColumn("i", F.explode(F.when(size <= LENGTH, F.array(F.lit(0)))
                                        .otherwise(F.sequence(F.lit(0), F.lit(pieces - 1)))))
             .select("label", "draw", "i", F.substring(
                 "text", (1 + share * F.greatest(size - LENGTH, F.lit(0))).cast("int"), F.lit(LENGTH)).alias("text")))
    return taken.toPandas().sort_values(["draw", "label", "i", "text"], ignore_index=True)


def probabilities(net: ByteNet, text: Column) -> Column:
    """The class probabilities of each whole text as ``array<double>``."""
    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in _portions(texts):
                rows, starts = windows(part)
                scores = np.add.reduceat(net.scores(rows), starts) / np.diff(np.append(starts, len(rows)))[:, None]
                yield pa.array(list(softmax(scores.astype(np.float64))), pa.list_(pa.float64()))

    # Evaluated once per row, whatever filters follow.
    return score.asNondeterministic()(text)


def _portions(texts: pa.Array, chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in lists of about ``chars`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
