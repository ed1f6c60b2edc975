"""Vectorised hashes of the words, shingles and byte n-grams of one text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE[_IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(data: bytes, size: int = 1 << 21) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes that end at white space, so memory stays bounded."""
    at = 0
    while len(data) - at > size:
        ends = [e for e in (data.find(c, at + size) for c in (b" ", b"\n")) if e >= 0]
        end = min(ends, default=len(data))
        yield data[at:end]
        at = end
    yield data[at:]


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length (with the white space that follows) and 64-bit hash of each word of ``data``."""
    b = np.frombuffer(data, np.uint8)
    inside = ~_IS_SPACE[b]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    b = b[starts[0] :]
    lengths = np.diff(starts, append=starts[0] + len(b))
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    place = np.arange(len(b)) - np.repeat(starts - starts[0], lengths)
    return starts, lengths, mix(np.add.reduceat(_BYTE[b] * powers[place], starts - starts[0]))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word (a run without ASCII white space), in order."""
    return np.concatenate([words_of(part)[2] for part in slices(data)])


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles, with A-Z in lower case.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    n = len(words)
    if n == 0:
        return words
    if n < size:
        return mix(np.array([(words * _PLACE[:n]).sum() + np.uint64(n)], np.uint64))
    return np.unique(mix(sum(words[i : n - size + 1 + i] * _PLACE[i] for i in range(size))))


def ngram_hashes(data: bytes, n: int) -> np.ndarray:
    """A 64-bit hash of every n-gram of bytes, in order. White space bytes are all alike."""
    b = _BYTE[np.frombuffer(data, np.uint8)]
    if len(b) < n:
        return np.empty(0, np.uint64)
    return mix(sum(b[i : len(b) - n + 1 + i] * _PLACE[i + 8] for i in range(n)))
