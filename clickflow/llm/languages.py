"""Language identification by unigram models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which the
forward algorithm computes; a text's is the product over its words. The piece
probabilities are learned by expectation maximisation over the same cuts. All
different words of a batch are handled at once, as columns of bytes.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from clickflow.llm.labelled import training_rows
from clickflow.llm.text_hashes import slices, words_of


def _characters(wanted: Callable[[str], bool]) -> str:
    return "".join(c for c in map(chr, range(sys.maxunicode + 1)) if wanted(c))


# Signs such as ½ and ③ count as word characters but are no letters.
NUMBER_SIGNS = frozenset(_characters(lambda c: c.isnumeric() and not (c.isalpha() or c.isdecimal())))
# Vowel signs and accents that follow a letter belong to its word. None is ASCII, which is quicker to test.
MARKS = _characters(lambda c: unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"[^\W\d_]+(?:(?![\x00-\x7f])[{MARKS}]+[^\W\d_]*)*")
RESCALE_EVERY = 8  # bytes, so that the sums of long words stay within a double's range
BLOCK_CELLS = 1 << 18  # places of words whose pieces are looked up at once
BATCH_BYTES = 1 << 22
UNKNOWN = "und"
PREDICTION = StructType().add("lang_pred", StringType()).add("score", DoubleType())


def vocabulary(path: str) -> list[bytes]:
    """The letters-only pieces of a sentencepiece file in lower case, and all single bytes."""
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted({p.encode() for p in pieces if p.isalpha()} | {bytes([i]) for i in range(256)})


def _longer(keys: np.ndarray | int, column: np.ndarray) -> np.ndarray:
    """Integer keys of pieces that are one byte longer than those of ``keys``."""
    mixed = (keys ^ column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def piece_key(piece: bytes) -> np.uint64:
    key = np.zeros(1, np.uint64)
    for byte in piece:
        key = _longer(key, np.array([byte]))
    return key[0]


@dataclass
class LanguageModel:
    languages: list[str]
    keys: np.ndarray  # of the pieces, sorted
    shares: np.ndarray  # piece x language
    longest: int  # bytes of the longest piece

    def lattice(self, words: np.ndarray, backwards: bool = False) -> Iterator[tuple[int, list[tuple]]]:
        """For each place in words of one length, the pieces that start there: (end, words, pieces).

        Places are looked up in blocks, so a very long word needs little memory.
        """
        count, size = words.shape
        step = max(1, BLOCK_CELLS // count)
        blocks = range(0, size, step)
        for first in reversed(blocks) if backwards else blocks:
            last = min(first + step, size)
            found: list[list[tuple]] = [[] for _ in range(first, last)]
            keys = np.zeros((last - first, count), np.uint64)
            for length in range(1, min(self.longest, size - first) + 1):
                starts = min(last, size - length + 1) - first
                keys = _longer(keys[:starts], words[:, first + length - 1 : first + length - 1 + starts].T)
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                places, members = np.nonzero(self.keys[at] == keys)
                pieces = at[places, members]
                ends = np.searchsorted(places, np.arange(starts + 1))
                for place in np.flatnonzero(np.diff(ends)):
                    part = slice(ends[place], ends[place + 1])
                    found[place].append((first + place + length, members[part], pieces[part]))
            order = range(first, last)
            for start in reversed(order) if backwards else order:
                yield start, found[start - first]

    def forward(self, words: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability of all cuts of the first i bytes: i x word x language."""
        count, size = words.shape
        sums = np.zeros((size + 1, count, len(self.languages)))
        sums[0] = 1
        scale = np.zeros(sums.shape[1:])
        for start, pieces in self.lattice(words):
            if start and start % RESCALE_EVERY == 0:
                top = sums[start].copy()
                sums[start : start + self.longest] /= top
                scale += np.log(top)
            for end, members, piece in pieces:
                sums[end][members] += sums[start][members] * self.shares[piece]
            sums[start] = np.log(sums[start]) + scale
        sums[size] = np.log(sums[size]) + scale
        return sums

    def expected(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected use of each piece when words occur ``counts`` (word x language) times."""
        ahead = self.forward(words)
        cuts = np.zeros_like(ahead)  # how often a cut is expected at each place
        cuts[-1] = counts
        used = np.zeros_like(self.shares)
        for start, pieces in self.lattice(words, backwards=True):
            for end, members, piece in pieces:
                odds = np.exp(ahead[start][members] - ahead[end][members]) * self.shares[piece]
                uses = cuts[end][members] * odds
                cuts[start][members] += uses
                np.add.at(used, piece, uses)
        return used

    def log_probabilities(self, texts: list[str]) -> np.ndarray:
        """Log-probability of each text (letters and spaces only) in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        for owners, groups in _word_groups(texts):
            for words, members, which in groups:
                np.add.at(total, owners[members], self.forward(words)[-1][which])
        return total

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        plain = [letters(text) for text in texts]
        logs = self.log_probabilities(plain)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True)) if self.languages else np.zeros((len(plain), 1))
        best = odds.argmax(axis=1)
        known = [bool(text) and bool(self.languages) for text in plain]
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
        share = odds.max(axis=1) / np.maximum(odds.sum(axis=1), 1e-300)
        return pd.DataFrame({"lang_pred": names, "score": np.where(known, share, 0.0)})


def letters(text: str | None) -> str:
    """Lower-case words between single spaces."""
    text = (text or "").lower()
    for sign in NUMBER_SIGNS.intersection(text):
        text = text.replace(sign, " ")
    return " ".join(WORD.findall(text))


def _word_groups(texts: list[str]):
    """Batches of words: the text that each belongs to, and the different ones by length.

    Each group has its words as a matrix of bytes, the places of all its words in
    the batch and which row each of them is.
    """
    batch: list[bytes] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for part in slices(text.encode("utf-8", "surrogatepass"), BATCH_BYTES):
            batch.append(part)
            owners.append(i)
            size += len(part)
            if size >= BATCH_BYTES:
                yield _grouped(batch, owners)
                batch, owners, size = [], [], 0
    if batch:
        yield _grouped(batch, owners)


def _grouped(batch: list[bytes], owners: list[int]):
    data = b" ".join(batch) + b" "
    starts, lengths, hashes = words_of(data)
    lengths = lengths - 1  # a single space follows each word
    ends = np.cumsum([len(part) + 1 for part in batch])
    owner = np.array(owners)[np.searchsorted(ends, starts, side="right")]
    text = np.frombuffer(data, np.uint8)
    groups = []
    for length in np.unique(lengths):
        members = np.flatnonzero(lengths == length)
        _, firsts, which = np.unique(hashes[members], return_index=True, return_inverse=True)
        words = text[starts[members[firsts]][:, None] + np.arange(length)]
        groups.append((words, members, which))
    return owner, groups


def train_languages(rows: list[tuple[str, str]], pieces: list[bytes], rounds: int = 3) -> LanguageModel:
    """Fit the piece probabilities to (text, language) rows, from even ones on."""
    languages = sorted({language for _, language in rows})
    keys = np.unique([piece_key(piece) for piece in pieces])
    shares = np.full((len(keys), len(languages)), 1 / len(keys))
    model = LanguageModel(languages, keys, shares, max(map(len, pieces)))
    texts = [letters(text) for text, _ in rows]
    spoken = np.array([languages.index(language) for _, language in rows])
    for _ in range(rounds if languages else 0):
        used = np.zeros_like(shares)
        for owners, groups in _word_groups(texts):
            for words, members, which in groups:
                counts = np.zeros((len(words), len(languages)))
                np.add.at(counts, (which, spoken[owners[members]]), 1)
                used += model.expected(words, counts)
        used += 0.01
        model.shares = used / used.sum(axis=0)
    return model


def identify_languages(docs: DataFrame, labels: DataFrame, pieces_path: str, most_rows: int = 1_000) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (its probability among the learned languages).

    The model learns from at most ``most_rows`` documents that ``labels`` (doc_id,
    lang) marks, or 250 of each language if that is more.
    A text without letters, null or empty, is ``und`` with score 0.
    """
    rows, _ = training_rows(docs, labels, "lang", most_rows, least_each=250)
    model = train_languages(rows, vocabulary(pieces_path))

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "lang_score": F.col("_found.score")}).drop("_found")
