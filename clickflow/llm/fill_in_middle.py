"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut twice between its units (runs of the letters A-Z, or any other single
character) and written as prefix, suffix, middle with a marker before each part. To
find the place of a cut, each text gets a small learned index: straight lines, fitted
to the offsets of all unit boundaries with a bounded error, predict the offset of any
boundary, and a stored residual of one byte corrects it exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
FORMS = ("plain", "psm", "spm")  # psm: prefix, suffix, middle; spm: suffix, prefix, middle
MOST_ERROR = 120  # characters that a line may be off by; residuals are kept in 8 bits
MOST_RANKS = 4096  # boundaries that one line covers at most

CUT = (
    StructType()
    .add("n_units", LongType())
    .add("form", StringType())
    .add("prefix_chars", LongType())
    .add("middle_chars", LongType())
    .add("fim_text", StringType())
)


def boundaries(text: str) -> np.ndarray:
    """Offsets in characters of the start of every unit and of the end of the text."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    inside = np.r_[False, letter[1:] & letter[:-1]][: len(codes)]
    return np.r_[np.flatnonzero(~inside), len(codes)]


class BoundaryIndex:
    """The offset of any boundary by its rank, from fitted lines and residuals."""

    def __init__(self, offsets: np.ndarray):
        lines = []  # first rank, its offset, slope
        self.residuals = np.empty(len(offsets), np.int8)
        at = 0
        while at < len(offsets):
            rise = offsets[at : at + MOST_RANKS] - offsets[at]
            run = np.arange(len(rise))
            # Slopes that keep all boundaries so far within the error form a range that narrows.
            low = np.maximum.accumulate((rise[1:] - MOST_ERROR) / run[1:])
            high = np.minimum.accumulate((rise[1:] + MOST_ERROR) / run[1:])
            n = int(np.searchsorted(low > high, True))
            slope = (low[n - 1] + high[n - 1]) / 2 if n else 0.0
            self.residuals[at : at + n + 1] = rise[: n + 1] - np.rint(run[: n + 1] * slope)
            lines.append((at, offsets[at], slope))
            at += n + 1
        self.first, self.start, self.slope = map(np.array, zip(*lines))

    def __getitem__(self, rank: int) -> int:
        line = np.searchsorted(self.first, rank, "right") - 1
        predicted = self.start[line] + np.rint((rank - self.first[line]) * self.slope[line])
        return int(predicted) + int(self.residuals[rank])


def rearrange(text: str | None, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, lengths of prefix and middle, and the new text, for four random numbers.

    The first two choose the cuts, the third whether a text stays plain (one in ten),
    the fourth the order of the parts (one in five starts with the suffix). Empty texts
    and those that contain a marker stay plain; a null text counts as empty.
    """
    text = text or ""
    offsets = boundaries(text)
    n = len(offsets) - 1
    if not text or draws[2] % 100 >= 90 or any(marker in text for marker in MARKERS):
        return n, "plain", None, None, text
    index = BoundaryIndex(offsets)
    first, second = (index[rank] for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < 20:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(text: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.substr(F.substring_index(text, MIDDLE, 1), F.lit(len(PREFIX) + 1))  # all but the middle and the first marker
    middle = F.substring_index(text, MIDDLE, -1)
    psm = F.concat(F.substring_index(parts, SUFFIX, 1), middle, F.substring_index(parts, SUFFIX, -1))
    spm = F.concat(F.substring_index(parts, PREFIX, -1), middle, F.substring_index(parts, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


@F.pandas_udf(CUT)
def _rearranged(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
    draws = [[int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)] for digest in digests]
    found = pd.DataFrame(map(rearrange, texts, draws), columns=CUT.names)
    return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document (doc_id, text) with its rearranged text.

    Returns doc_id, n_units, form (see ``FORMS``), prefix_chars, middle_chars (null
    if plain) and fim_text. The cuts follow from ``seed`` and ``doc_id`` alone, so
    repeated rows get equal results; rows without an id share their random numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", _rearranged("text", digest).alias("cut")).select("doc_id", "cut.*")
