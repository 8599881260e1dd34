"""A byte-level convolutional network in numpy that scores the quality of whole texts.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of a chunk; the highest response of each filter is kept.
A chunk of good prose sets off many filters, junk few or unusual ones. The
chunks' scores are averaged and squashed into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK, STEP = 256, 192
WIDTH, STRIDE = 8, 2
DEPTH, FILTERS = 8, 32
# Labelled documents of each class that a fit reads at most, and chunks of each in one training step.
SAMPLE, TRAINED_CHUNKS = 1500, 6
# Chunks scored at once.
SCORED = 512


def chunks(text: bytes) -> np.ndarray:
    """All overlapping chunks of a text as byte codes from 1; 0 fills up the last. An empty text has one chunk."""
    count = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    codes = np.zeros((count - 1) * STEP + CHUNK, dtype=np.int64)
    codes[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    codes[: len(text)] += 1
    return np.lib.stride_tricks.sliding_window_view(codes, CHUNK)[::STEP]


@dataclass
class ByteNet:
    """Weights: a vector for each byte, filters over ``WIDTH`` bytes, and a score for each filter."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    scores: np.ndarray

    @classmethod
    def fresh(cls, random: np.random.Generator) -> ByteNet:
        made = lambda *size, scale: (random.standard_normal(size) * scale).astype(np.float32)
        return cls(made(257, DEPTH, scale=0.5), made(WIDTH * DEPTH, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32), made(FILTERS + 1, scale=0.1))

    def windows(self, codes: np.ndarray) -> np.ndarray:
        flat = self.bytes_[codes].reshape(len(codes), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each chunk, and where it was."""
        response = self.windows(codes).reshape(-1, WIDTH * DEPTH) @ self.filters
        response = response.reshape(len(codes), -1, FILTERS)
        where = response.argmax(axis=1)
        return np.tanh(np.take_along_axis(response, where[:, None], axis=1)[:, 0] + self.bias), where

    def chunk_scores(self, codes: np.ndarray) -> np.ndarray:
        highest = (self.windows(codes).reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(len(codes), -1, FILTERS).max(axis=1)
        return np.tanh(highest + self.bias) @ self.scores[:-1] + self.scores[-1]

    def probabilities(self, texts: list[bytes | None]) -> Iterator[float]:
        """One probability for each text, in order; chunks of many texts are scored together."""
        waiting: list[np.ndarray] = []
        held = 0
        for text in texts:
            waiting.append(chunks(text or b""))
            held += len(waiting[-1])
            if held >= SCORED:
                yield from self._together(waiting)
                waiting, held = [], 0
        yield from self._together(waiting)

    def _together(self, parts: list[np.ndarray]) -> Iterator[float]:
        if not parts:
            return
        every = np.concatenate(parts)
        scores = np.concatenate([self.chunk_scores(every[i:i + SCORED]) for i in range(0, len(every), SCORED)])
        at = 0
        for part in parts:
            yield float(1 / (1 + np.exp(-np.clip(scores[at:at + len(part)].mean(), -30, 30))))
            at += len(part)


def train(texts: list[bytes], labels: np.ndarray, steps: int = 900, batch: int = 48, rate: float = 0.004, seed: int = 7) -> ByteNet:
    """Fit a network by Adam; each step takes as many documents of either class, and random chunks of each."""
    random = np.random.default_rng(seed)
    net = ByteNet.fresh(random)
    parts = [chunks(t) for t in texts]
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    weights = [net.bytes_, net.filters, net.bias, net.scores]
    if not len(classes[0]) or not len(classes[1]):  # nothing to tell apart: always the class that is there
        net.scores[:] = 0
        net.scores[-1] = 5.0 if len(classes[1]) else -5.0 if len(classes[0]) else 0.0
        return net
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(c, batch // 2) for c in classes])
        taken = [parts[i][random.integers(0, len(parts[i]), min(TRAINED_CHUNKS, len(parts[i])))] for i in chosen]
        owner = np.repeat(np.arange(len(chosen)), [len(t) for t in taken])
        codes = np.concatenate(taken)
        highest, where = net.pooled(codes)
        per_text = np.bincount(owner)
        logits = np.bincount(owner, highest @ net.scores[:-1] + net.scores[-1]) / per_text
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[chosen]) / len(chosen) / per_text)[owner].astype(np.float32)
        slope = error[:, None] * net.scores[:-1] * (1 - highest**2)
        # Only the window with the highest response passes its error on.
        at = where[:, :, None] * STRIDE + np.arange(WIDTH)
        seen = codes[np.arange(len(codes))[:, None, None], at]
        inputs = net.bytes_[seen].reshape(len(codes), FILTERS, -1)
        to_filters = np.einsum("nfk,nf->kf", inputs, slope)
        per_byte = (slope[:, :, None] * net.filters.T).reshape(-1, DEPTH)
        to_bytes = np.stack([np.bincount(seen.ravel(), part, len(net.bytes_)) for part in per_byte.T], axis=1)
        slopes = [to_bytes, to_filters, slope.sum(0), np.append(error @ highest, error.sum())]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> ByteNet:
    """Fit on at most ``SAMPLE`` labelled documents of each class, chosen by a hash of their id.

    Rows with null ids, labels or texts are not learned from. Without labels the
    network gives every text one half.
    """
    order = F.xxhash64(id_col, F.lit("sample"))
    named = labels.select(id_col, F.col(label_col).cast("int").alias("label_")).filter(F.col(id_col).isNotNull())
    chosen = [named.filter(F.col("label_") == c).orderBy(order, id_col).limit(SAMPLE) for c in (0, 1)]
    rows = (
        docs.select(id_col, F.col(text_col).cast("binary").alias("text_")).filter("text_ is not null")
        .join(F.broadcast(chosen[0].union(chosen[1])), id_col).select(id_col, "text_", "label_").collect()
    )
    rows.sort(key=lambda r: (r[0], r[2]))
    return train([bytes(r[1]) for r in rows], np.array([r[2] for r in rows], dtype=np.float32))


def score_quality(docs: DataFrame, net: ByteNet, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows of ``docs`` with the probability that their whole text is good; null counts as empty.

    A column that has the name ``score_col`` is replaced.
    """
    own = docs.drop(score_col)
    place = own.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(net.probabilities(texts)), pa.float64())], names)

    names = [*own.columns, score_col]
    return own.mapInArrow(score, T.StructType([*own.schema.fields, T.StructField(score_col, T.DoubleType())]))
