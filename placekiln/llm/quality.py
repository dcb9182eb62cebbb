"""Quality classifier: random-indexing word vectors, pooled per document, into a small network.

A word's vector sums fixed random vectors of its neighbours and itself, so words used alike have
vectors alike. A document is the mean, the spread and the word-to-word change of its vectors. Two
dense layers turn that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.llm.training import temperature

# Labelled documents that the classifier learns from, at most.
SAMPLE_ROWS = 6000
WORD_BUCKETS = 1 << 16
WIDTH = 32
HIDDEN = 32
NEIGHBOURS = 2
EPOCHS = 60

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_numbers(text: str) -> np.ndarray:
    """The hashed words and punctuation runs of a text."""
    found = _TOKEN.findall(text)
    return (np.fromiter(map(crc32, map(str.encode, found)), np.uint32, len(found)) % WORD_BUCKETS).astype("<u2")


def word_vectors(documents: list[np.ndarray]) -> np.ndarray:
    """Unit vectors of all word buckets from the words that stand near each other."""
    rng = np.random.default_rng(11)
    signs = rng.choice([-1.0, 1.0], (WORD_BUCKETS, WIDTH)).astype(np.float32)
    index = signs * (rng.random((WORD_BUCKETS, WIDTH)) < 0.2)
    vectors = index.copy()
    words = np.concatenate(documents) if documents else np.zeros(0, "<u2")
    for at in range(0, len(words), 1 << 17):
        part = words[at : at + (1 << 17)]
        for gap in range(1, NEIGHBOURS + 1):
            for centre, near in ((part[gap:], part[:-gap]), (part[:-gap], part[gap:])):
                order = np.argsort(centre, kind="stable")
                distinct, first = np.unique(centre[order], return_index=True)
                if len(distinct):
                    vectors[distinct] += np.add.reduceat(index[near[order]], first)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features; zeros where it has no words."""
    sums, count = np.zeros((3, vectors.shape[1])), max(1, len(words))
    for at in range(0, len(words), 1 << 15):
        part = vectors[words[max(0, at - 1) : at + (1 << 15)]]
        own = part[1:] if at else part
        sums += own.sum(axis=0), (own * own).sum(axis=0), np.abs(np.diff(part, axis=0)).sum(axis=0)
    mean, square, change = sums / count
    return np.concatenate([mean, np.sqrt(np.maximum(0, square - mean * mean)), change])


@dataclass
class QualityModel:
    """Scores texts from 0 to 1; untrained, it scores all 0.5."""

    vectors: np.ndarray
    shift: np.ndarray = field(default_factory=lambda: np.zeros(3 * WIDTH))
    scale: np.ndarray = field(default_factory=lambda: np.ones(3 * WIDTH))
    layers: list[np.ndarray] = field(default_factory=lambda: [np.zeros((3 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)])
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((features - self.shift) / self.scale @ inner + inner_bias) @ outer + outer_bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        features = np.array([pool(word_numbers(t or ""), self.vectors) for t in texts]).reshape(-1, 3 * WIDTH)
        low, high = self.logits(features).T / self.temperature
        return 1 / (1 + np.exp(np.clip(low - high, -50, 50)))

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit both layers with Adam on shuffled batches."""
        rng = np.random.default_rng(5)
        self.shift, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = (features - self.shift) / self.scale
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 2)), np.zeros(2)]
        first, second, step = [np.zeros_like(a) for a in self.layers], [np.zeros_like(a) for a in self.layers], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 64):
                rows = order[at : at + 64]
                inner, inner_bias, outer, outer_bias = self.layers
                active = np.tanh(x[rows] @ inner + inner_bias)
                logits = active @ outer + outer_bias
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ outer.T * (1 - active * active)
                slopes = [x[rows].T @ back + 1e-4 * inner, back.sum(axis=0), active.T @ error + 1e-4 * outer, error.sum(axis=0)]
                step += 1
                for layer, slope, m, v in zip(self.layers, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    layer -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs``.

    It learns from at most ``rows`` labelled documents, the same ones each time; a fifth of them
    sets the temperature. Null labels and labels without a document are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "words": [word_numbers(t or "").tobytes() for t in batch["text"]]})

    # The sample's size is bounded by ``rows``, so it can go to every executor.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select(F.col("doc_id").cast("string"), "quality", "text").mapInPandas(number, "doc_id string, quality int, words binary").toPandas()
    sample = sample.sort_values(["doc_id", "words"], kind="stable").sample(frac=1, random_state=7)
    words = [np.frombuffer(w, "<u2") for w in sample["words"]]
    model = QualityModel(word_vectors(words))
    if not words:
        return model
    features, quality = np.array([pool(w, model.vectors) for w in words]), sample["quality"].to_numpy()
    held = np.arange(len(words)) % 5 == 4
    model.learn(features[~held], quality[~held])
    model.temperature = temperature(model.logits(features[held]), quality[held])
    return model


def quality_score(model: QualityModel, docs: DataFrame, text: str = "text") -> Column:
    """A column of ``docs`` with the probability that each text is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype=float)

    return score(docs[text].cast("string"))
