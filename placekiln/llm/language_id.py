"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies cover all training texts. The weights are learned with
follow-the-regularised-leader steps under elastic-net penalties from a bounded sample of them,
and a temperature fitted on a part held back from that sample calibrates the probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.llm.training import sample_rows, softmax, temperature

# N-grams of 1 to 3 characters are hashed into 2**BUCKET_BITS features.
BUCKET_BITS = 14
SAMPLE_ROWS = 4000
EPOCHS = 3
STEP, SMOOTHING, L1, L2 = 0.3, 1.0, 0.02, 0.05
UNDETERMINED = "und"

_WORD_SIGN = re.compile(r"[^\W\d_]")
_MIX = np.uint32(0x9E3779B1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text, in lower case, and how often each occurs."""
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    shift = np.uint32(32 - BUCKET_BITS)
    for at in range(0, len(text), 1 << 20):
        # Pieces overlap by two characters, so that no n-gram is lost at a cut.
        points = np.frombuffer(text[max(0, at - 2) : at + (1 << 20)].lower().encode("utf-32-le", "replace"), np.uint32)
        grams, skip = points + np.uint32(1), min(at, 2)
        for size in (1, 2, 3):
            total += np.bincount((grams[max(0, skip - size + 1) :] * _MIX) >> shift, minlength=len(total))
            grams = grams[:-1] * np.uint32(0x01000193) + points[size:] + np.uint32(1)
    used = np.flatnonzero(total)
    return used, total[used]


@dataclass
class LanguageModel:
    """Predicts a language with its probability. Without languages, all is undetermined."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[features]
        return values / max(float(np.sqrt((values * values).sum())), 1e-9)

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(features, counts) @ self.weights[features]

    def predict(self, text: str | None) -> tuple[str, float]:
        """``und`` with score 0 for a null text or one without letters."""
        if not text or not self.languages or not any(m[0].isalpha() for m in _WORD_SIGN.finditer(text)):
            return UNDETERMINED, 0.0
        chances = softmax(self.logits(*ngram_counts(text)) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])

    def follow_leader(self, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Learn the weights. L1 keeps a weight at 0 until its summed gradients outgrow it."""
        pull, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(EPOCHS):
            for features, counts, label in rows:
                x, z, n = self.vector(features, counts), pull[features], squares[features]
                w = -(z - np.sign(z) * L1) / ((SMOOTHING + np.sqrt(n)) / STEP + L2)
                w[np.abs(z) <= L1] = 0
                error = softmax(x @ w)
                error[label] -= 1
                slope = np.outer(x, error)
                grown = n + slope * slope
                pull[features] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / STEP * w
                squares[features] = grown
        shrunk = -(pull - np.sign(pull) * L1) / ((SMOOTHING + np.sqrt(squares)) / STEP + L2)
        self.weights = np.where(np.abs(pull) <= L1, 0, shrunk)


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang); rows without text or lang are
    left out. The weights come from about ``rows`` of them, a fifth of which sets the temperature."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    size = 1 << BUCKET_BITS

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
        seen[size] = texts
        yield pd.DataFrame({"feature": np.flatnonzero(seen), "n": seen[seen > 0]})

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang": batch["lang"],
                "features": [f.astype("<u2").tobytes() for f, _ in found],
                "counts": [c.astype("<u4").tobytes() for _, c in found],
            })

    seen = known.select("text").mapInPandas(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    texts = np.zeros(size + 1)
    texts[seen["feature"]] = seen["n"]
    idf = np.log((1 + texts[size]) / (1 + texts[:size])) + 1

    schema = f"doc_id {known.schema['doc_id'].dataType.simpleString()}, lang string, features binary, counts binary"
    sample = sample_rows(known, "doc_id", rows).mapInPandas(features, schema).toPandas()
    sample = sample.sort_values(["doc_id", "lang"], kind="stable").sample(frac=1, random_state=7)
    languages = sorted(sample["lang"].unique())
    read = [
        (np.frombuffer(f, "<u2"), np.frombuffer(c, "<u4"), languages.index(lang))
        for f, c, lang in zip(sample["features"], sample["counts"], sample["lang"])
    ]
    model = LanguageModel(languages, idf, np.zeros((size, len(languages))))
    held = read[4::5]
    model.follow_leader([r for i, r in enumerate(read) if i % 5 < 4])
    if held:
        model.temperature = temperature(np.array([model.logits(f, c) for f, c, _ in held]), np.array([r[2] for r in held]))
    return model


def identify(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """A column of ``docs`` with the language and score of each text, as lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(docs[text].cast("string"))
