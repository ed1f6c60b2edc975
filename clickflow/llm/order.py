"""Documents in the order of their ids, without a task that sees them all."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.storage import checkpoint_dir

DOCS_PER_BUCKET = 1024
MOST_BUCKETS = 1 << 16  # their bounds are part of the query plan


def work_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This ends its lineage, and from the files Spark knows the true size when it
    chooses how to join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _up_to(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; 0 for null."""
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    further = lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further).cast("long")


def id_buckets(docs: DataFrame, docs_per_bucket: int = DOCS_PER_BUCKET) -> Column:
    """Bucket numbers that rise with ``doc_id``, of up to ``docs_per_bucket`` documents each.

    The bounds are ids at even distances in the sorted list of all ids, so gaps and
    clusters of ids don't matter. Only beyond ``MOST_BUCKETS`` buckets do these grow.
    Rows without an id come before all others. If they, or rows that share an id,
    are too many for one bucket, a hash of the text deals them out to several.
    """
    n, with_id = docs.agg(F.count("*"), F.count("doc_id")).first()
    size = max(docs_per_bucket, math.ceil(n / MOST_BUCKETS))
    ids = docs.where("doc_id IS NOT NULL").select("doc_id").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within the partition
    bounds = sorted(r.doc_id for r in ids.withColumn("place", place).where(F.col("place") % size == 0).collect())
    if not bounds:
        bounds = [0]
    bucket = _up_to(bounds, F.col("doc_id"))
    if len(set(bounds)) < len(bounds):  # an id with several bounds has as many buckets
        shared = bucket - _up_to(bounds, F.greatest("doc_id", F.lit(1 - (1 << 63))) - 1)
        bucket = bucket - F.pmod(F.xxhash64("text"), F.greatest(shared, F.lit(1)))
    if n - with_id > size:
        spread = -F.pmod(F.xxhash64("text"), F.lit(math.ceil((n - with_id) / size)))
        bucket = F.when(F.col("doc_id").isNull(), spread).otherwise(bucket)
    return bucket


def with_totals_before(buckets: DataFrame, value: str, name: str, group: int = 4096) -> DataFrame:
    """``buckets`` (bucket, value) with the sum of ``value`` over all lower buckets.

    Sums run within groups of buckets and over the groups, so the one task that
    sees all groups reads one row for each ``group`` buckets.
    """
    part = F.floor(F.col("bucket") / group)
    rows = buckets.withColumn("_part", part)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("_part").agg(F.sum(value).alias("_sum"))
    groups = groups.select("_part", F.sum("_sum").over(before.orderBy("_part")).alias("_earlier"))
    inside = F.sum(value).over(before.partitionBy("_part").orderBy("bucket"))
    return (
        rows.withColumn("_inside", inside)
        .join(groups, "_part")
        .withColumn(name, F.coalesce("_inside", F.lit(0)) + F.coalesce("_earlier", F.lit(0)))
        .drop("_part", "_inside", "_earlier")
    )


def with_next_bucket(buckets: DataFrame, name: str, group: int = 4096) -> DataFrame:
    """``buckets`` with the number of the next higher bucket; the lowest follows the highest."""
    rows = buckets.withColumn("_part", F.floor(F.col("bucket") / group))
    firsts = rows.groupBy("_part").agg(F.min("bucket").alias("_first"))
    firsts = firsts.select(
        "_part",
        F.coalesce(
            F.lead("_first").over(Window.orderBy("_part")),
            F.min("_first").over(Window.orderBy("_part")),
        ).alias("_after"),
    )
    inside = F.lead("bucket").over(Window.partitionBy("_part").orderBy("bucket"))
    return (
        rows.withColumn("_inside", inside)
        .join(firsts, "_part")
        .withColumn(name, F.coalesce("_inside", "_after"))
        .drop("_part", "_inside", "_after")
    )
