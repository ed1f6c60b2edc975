"""Toxicity classifier that does not hold the mention of a group against a text.

A text is described by the character n-grams in it that tell toxic from harmless
training texts best. A logistic regression weighs them. During training, identity
terms are swapped for others of their kind, and a change of the score that comes
with the swap is penalised, so the weights can't rest on who is mentioned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickflow.llm.labelled import prior_shift, sigmoid, training_rows
from clickflow.llm.memory import release_memory
from clickflow.llm.text_hashes import ngram_hashes, slices

# Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "healthy"),
)
_OTHERS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_TERM = re.compile(rf"\b(?:{'|'.join(_OTHERS)})\b")
_NOT_LETTERS = re.compile(r"[\W\d_]+")

NGRAMS = (5, 6)
SLOT_BITS = 22


def plain(text: str | None) -> str:
    """Lower-case words between single spaces, without digits and punctuation."""
    return f" {_NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "


def swapped(text: str) -> str:
    """A plain text with each identity term replaced by the next of its kind."""
    return _TERM.sub(lambda m: _OTHERS[m[0]], text)


def _hashes(text: str) -> Iterator[np.ndarray]:
    for part in slices(text.encode("utf-8", "surrogatepass"), 1 << 20):
        for n in NGRAMS:
            yield ngram_hashes(part, n)


@dataclass
class ToxicityModel:
    """Weights of chosen n-grams, sorted by hash."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.known = np.zeros(1 << SLOT_BITS, bool)  # a quick test before the search
        self.known[self.ngrams >> np.uint64(64 - SLOT_BITS)] = True

    def present(self, text: str) -> np.ndarray:
        """Places of the chosen n-grams that a plain text contains."""
        hits = [h[self.known[h >> np.uint64(64 - SLOT_BITS)]] for h in _hashes(text)]
        h = np.unique(np.concatenate(hits))
        at = np.searchsorted(self.ngrams, h)
        return at[(at < len(self.ngrams)) & (self.ngrams[np.minimum(at, len(self.ngrams) - 1)] == h)] if len(h) else at

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.bias + self.weights[self.present(plain(text))].sum()))


def _telling_ngrams(texts: list[str], toxic: np.ndarray, most: int, least_texts: int) -> np.ndarray:
    """Hashes of the n-grams whose share among toxic texts exceeds that among others most clearly."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
    sets = [np.unique(np.concatenate(list(_hashes(text)))) for text in texts]
    for label, hashes in zip(toxic, sets):
        counts[int(label), np.unique(hashes >> np.uint64(64 - SLOT_BITS))] += 1
    n = np.maximum([np.sum(~toxic), np.sum(toxic)], 1)
    share = counts.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n.sum()) * (1 / n).sum())
    clear = (counts[1] / n[1] - counts[0] / n[0]) / spread
    clear[(counts[1] < least_texts) | (clear < 4)] = 0
    best = np.zeros(len(clear), bool)
    best[np.argsort(-clear)[:most]] = True
    best &= clear > 0
    chosen = [h[best[h >> np.uint64(64 - SLOT_BITS)]] for label, h in zip(toxic, sets) if label]
    return np.unique(np.concatenate(chosen)) if chosen else np.empty(0, np.uint64)


def train_toxicity(
    rows: list[tuple[str, int]], most_ngrams: int = 2000, penalty: float = 1.0, epochs: int = 60, least_texts: int = 4
) -> ToxicityModel:
    """Fit the model to (text, 0 or 1) rows. Without rows, every text scores a half."""
    texts = [plain(text) for text, _ in rows]
    toxic = np.array([bool(label) for _, label in rows], bool)
    if not rows:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    model = ToxicityModel(_telling_ngrams(texts, toxic, most_ngrams, least_texts), np.empty(0), 0.0)
    k = len(model.ngrams)
    here, there = np.zeros((2, len(texts), k + 1), np.float32)  # the last column is the bias
    for a, b, text in zip(here, there, texts):
        a[model.present(text)] = 1
        if (other := swapped(text)) == text:
            b[:] = a
        else:
            b[model.present(other)] = 1
    here[:, k] = there[:, k] = 1
    weights, squares, order = np.zeros(k + 1), np.full(k + 1, 1e-6), np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(len(texts)), -(-len(texts) // 256)):
            a, b = here[batch], there[batch]
            change = a - b  # the penalty is on log-odds, which don't level off for clear cases
            slope = a.T @ (sigmoid(a @ weights) - toxic[batch]) + 2 * penalty * change.T @ (change @ weights)
            slope = slope / len(batch) + 1e-5 * weights
            squares += slope**2
            weights -= 0.3 * slope / np.sqrt(squares)
    return ToxicityModel(model.ngrams, weights[:k], float(weights[k]))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 5_000) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each ``text``.

    The model learns from at most ``most_rows`` documents that ``labels`` (doc_id,
    toxic) marks. A text without letters, null or empty, gets the score of a text
    without any telling n-gram.
    """
    rows, counts = training_rows(docs, labels, "toxic", most_rows)
    model = train_toxicity(rows)
    model.bias += prior_shift(rows, counts)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        scores = texts.map(model.score).astype(float)
        release_memory()
        return scores

    return docs.withColumn("toxicity", score("text"))
