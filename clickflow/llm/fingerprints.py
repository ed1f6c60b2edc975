"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Every five-word shingle is hashed once; the top bits of the hash choose one of
``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows from a
filled one that a second hash chooses for it (optimal densification), so that
all bins can be compared. The fingerprint is the low ``8`` bits of each bin, and
the likeness of two fingerprints is their share of equal bins, less what equal
low bits alone would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.order import id_buckets, settled, with_next_bucket

BINS = 128
BIN_BITS = 7
TRIES = 4
SHINGLE_WORDS = 5
SPACES = " \t\n\x0b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")


def _shingle_hashes(text: Column) -> Column:
    words = F.split(F.btrim(F.lower(text), F.lit(SPACES)), f"[{SPACES}]+")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        each = F.transform(starts, lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(w) >= SHINGLE_WORDS, each).otherwise(F.array(F.xxhash64(w)))

    return _let(words, hashes)


def _filled_bins(hashes: Column) -> Column:
    """The smallest hash of each bin that has one, by bin."""
    first = lambda h: F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(h[F.greatest(i - 1, F.lit(0))])))
    return _let(F.sort_array(hashes), first)


def _value(b: Column, by_bin: Column, filled: Column) -> Column:
    """The value of bin ``b``, or if it is empty, of a filled bin that hashes of ``b`` choose.

    A few tries mostly hit a filled bin. After that one is drawn from the list
    of filled bins, which is short if so many tries fail.
    """
    tries = [by_bin[F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")] for k in range(TRIES)]
    drawn = F.transform(filled, lambda x: F.struct(F.xxhash64(b, _bin(x)).alias("draw"), x.alias("value")))
    return F.coalesce(by_bin[b], *tries, F.array_min(drawn)["value"])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``2 * BINS`` hexadecimal digits.

    White space and case do not matter. A text of fewer than five words has its
    whole sequence as one shingle, and all texts without words share one
    fingerprint; null gives null.
    """
    low_bits = lambda h: F.lpad(F.hex(h.bitwiseAND(255)), 2, "0")

    def packed(filled: Column) -> Column:
        own = F.map_from_arrays(F.transform(filled, _bin), filled)
        every = lambda by_bin: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: low_bits(_value(b, by_bin, filled))
        )
        return F.array_join(_let(own, every), "")

    return _let(_filled_bins(_shingle_hashes(text)), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, i * 2 + 1, 2) == F.substring(b, i * 2 + 1, 2)
    )
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (F.size(same) / BINS - chance) / (1 - chance))


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, fingerprint) beside the text and fingerprint of the next lower id.

    The lowest id is followed by the highest. Documents meet in buckets of
    neighbouring ids, and the first document of each bucket is also sent to the
    bucket above, so texts move once and no task sees all ids.
    """
    bucket = id_buckets(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bucket.alias("bucket"))
    heads = rows.groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))
    heads = settled(with_next_bucket(heads, "above").select("bucket", "doc_id", "above"), "bucket-heads")
    guests = rows.join(heads, ["bucket", "doc_id"]).select("doc_id", "text", F.col("above").alias("bucket"), F.lit(1).alias("guest"))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").desc(), "text")
    return (
        rows.withColumn("guest", F.lit(0))
        .unionByName(guests)
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("next", F.lead(F.struct("text", "fingerprint")).over(order))
        .where("guest = 0")
        .select(
            "doc_id",
            "text",
            "fingerprint",
            F.coalesce("next.text", F.lit("")).alias("next_text"),
            F.coalesce("next.fingerprint", fingerprint(F.lit(""))).alias("next_fingerprint"),
        )
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, to see how both hold up.

    In the copy, the last third of the characters gives way to as many from the
    start of the next document in descending order of ids. Null texts count as
    empty; repeated rows are kept; other columns are ignored.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third)
    )
    return (
        with_next_document(docs)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
