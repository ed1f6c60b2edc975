"""Quality classifier on learned subword embeddings.

Words, pairs of words and character n-grams are hashed to vectors; a text is the
average of its vectors, and a softmax turns that into the probability of good
quality. Both are learned together by stochastic gradient descent in numpy. To
score a text, each vector is first reduced to what it adds to the outcome, which
gives the same result from one number for each feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickflow.llm.labelled import prior_shift, sigmoid, training_rows
from clickflow.llm.text_hashes import mix, ngram_hashes, slices, words_of

SLOT_BITS = 18
NGRAM = 4
REPEAT = 0  # the slot of a word that follows itself


def features(data: bytes) -> np.ndarray:
    """Slots of the words, word pairs and character n-grams of a text."""
    words = words_of(data)[2]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    shift = np.uint64(64 - SLOT_BITS)
    pair_slots = np.where(words[:-1] == words[1:], np.uint64(REPEAT), pairs >> shift)
    return np.concatenate([words >> shift, pair_slots, ngram_hashes(data, NGRAM) >> shift]).astype(np.int64)


def _parts(text: str | None):
    return slices((text or "").encode("utf-8", "surrogatepass"), 1 << 20)


@dataclass
class QualityModel:
    """What each feature adds to the log-odds of good quality, before averaging."""

    effects: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for part in _parts(text):
            slots = features(part)
            total, n = total + float(self.effects[slots].sum()), n + len(slots)
        return float(sigmoid(self.bias + total / max(n, 1)))


def train_quality(
    rows: list[tuple[str, int]], size: int = 8, epochs: int = 6, rate: float = 20.0, seed: int = 0
) -> QualityModel:
    """Fit the model to (text, 0 or 1) rows. Without rows, every text scores a half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << SLOT_BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    texts = []
    for text, label in rows:
        slots, counts = np.unique(np.concatenate([features(x) for x in _parts(text)]), return_counts=True)
        texts.append((slots, (counts / max(counts.sum(), 1)).astype(np.float32), int(bool(label))))
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            slots, shares, label = texts[i]
            pace = 1 - step / steps
            hidden = shares @ vectors[slots]
            odds = _softmax(hidden @ output + bias)
            odds[label] -= 1
            back = output @ odds
            output -= 0.5 * pace * np.outer(hidden, odds)
            bias -= 0.05 * pace * odds
            vectors[slots] -= rate * pace * np.outer(shares, back)
            step += 1
    lean = output[:, 1] - output[:, 0]
    return QualityModel(vectors @ lean, float(bias[1] - bias[0]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 5_000) -> DataFrame:
    """``docs`` with ``quality_score``: the probability (0 to 1) that ``text`` is of good quality.

    The model learns from at most ``most_rows`` documents that ``labels`` (doc_id,
    quality) marks. Null and empty texts have no features and score the model's bias.
    """
    rows, counts = training_rows(docs, labels, "quality", most_rows)
    model = train_quality(rows)
    model.bias += prior_shift(rows, counts)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return docs.withColumn("quality_score", score("text"))
