"""Bounded training samples and steps that the text classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def quotas(counts: dict[object, int], most: int) -> dict[object, int]:
    """How many of ``most`` rows each label value gets: even shares, and what rare values leave goes to the others."""
    found: dict[object, int] = {}
    for i, value in enumerate(sorted(counts, key=lambda v: (counts[v], str(v)))):
        found[value] = min(counts[value], (most - sum(found.values())) // (len(counts) - i))
    return found


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, most: int, least_each: int = 0
) -> tuple[list[tuple[str, object]], dict[object, int]]:
    """(text, label) of documents that ``labels`` (doc_id, label) marks, and how often each label value occurs there.

    Up to ``most`` rows, or ``least_each`` for each label value if that is more, are
    chosen by a hash of the id within each value, so that rare values are learned too.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = {r[0]: r[1] for r in known.groupBy(label).agg(F.count("*")).collect()}
    # A little more than the quota passes the first test, so few rows are left to rank.
    shares = [(v, q, (q + 6 * q**0.5 + 10) / counts[v]) for v, q in quotas(counts, max(most, least_each * len(counts))).items()]
    kind = known.schema[label].dataType.simpleString()
    quota = docs.sparkSession.createDataFrame(shares, f"`{label}` {kind}, quota long, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    likely = known.join(F.broadcast(quota), label).withColumn("draw", draw).where(F.col("draw") < F.col("share") * (1 << 40))
    place = F.row_number().over(Window.partitionBy(label).orderBy("draw", "doc_id"))
    chosen = likely.withColumn("place", place).where("place <= quota").select("doc_id", label)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return list(zip(rows["text"], rows[label])), counts


def prior_shift(rows: list[tuple[str, object]], counts: dict[object, int]) -> float:
    """What to add to log-odds learned from ``rows`` so that they suit the true shares of a label of 0 and 1."""
    learned, good = len(rows), sum(bool(label) for _, label in rows)
    every, all_good = sum(counts.values()), sum(n for label, n in counts.items() if label)
    if not 0 < good < learned:
        return 0.0
    return float(np.log(all_good / (every - all_good)) - np.log(good / (learned - good)))


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
