"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should make up more of the mixture than it does now is repeated,
one that should make up less is thinned. Each document is copied ``k`` times,
where ``k`` follows a Poisson distribution whose mean is the repetition rate of
its source; the draw inverts that distribution at a hash of the document, so a
second run gives the same mixture. Only Spark expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.order import settled


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) * F.lit(2.0**-53)


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """Per source, the distribution function of its Poisson distribution: ``steps`` at ``first``, ``first`` + 1, ...

    Only numbers of copies up to 12 standard deviations from the mean are listed,
    since in doubles no others have any weight. So a rate of a million needs some
    thousand steps. ``rates`` has (source, rate).
    """
    reach = 12 * F.sqrt("rate") + 40
    lowest = F.floor(F.col("rate") - reach)
    spans = rates.withColumn("first", F.when(lowest < 100, F.lit(0).cast("long")).otherwise(lowest))
    rows = spans.withColumn("k", F.explode(F.sequence("first", F.floor(F.col("rate") + reach))))

    k, rate = F.col("k").cast("double"), F.col("rate")
    # The logarithm of the first probability, with Stirling's series for the factorial of 100 or more.
    series = 0.5 * F.log(2 * math.pi * k) + 1 / (12 * k) - 1 / (360 * k * k * k)
    start = F.when(F.col("k") == 0, -rate).otherwise(k * F.log(rate / k) + k - rate - series)
    change = F.when(F.col("k") == F.col("first"), start).otherwise(F.log(rate / k))
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("log_p", F.sum(change).over(so_far))
        .withColumn("total", F.sum(F.exp("log_p")).over(so_far))
        .groupBy("source", "first")
        .agg(F.array_sort(F.collect_list("total")).alias("steps"))
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """Mean number of copies for each source, such that the mixture keeps the corpus's size.

    ``weights`` names target shares of the characters by source; a source that
    it doesn't name has weight 0. Without it, a source weighs its size to the
    power of ``exponent``, which lifts small sources and holds back large ones.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.when(F.col("source").isNotNull(), named[F.col("source")]), F.lit(0)).cast("double")
    weighed = sizes.withColumn("weight", weight)
    whole = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return weighed.join(F.broadcast(whole)).select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """Copies of ``docs`` in a global random order, with the sources at their target weights.

    All columns are kept; ``copy`` numbers the copies of a row from 0, unless
    ``docs`` has a column of that name, which then stays as it is. Null sources
    form a source of their own, and null and empty texts are copied like others.
    Equal rows get equal numbers of copies. An empty table stays empty.
    """
    steps = settled(_poisson_steps(repetition_rates(docs, weights, exponent).where("rate > 0")), "rates")
    draw = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = (F.col("rate.first") + F.size(F.filter("rate.steps", lambda step: step < F.col("draw")))).cast("int")
    number = [] if "copy" in map(str.lower, docs.columns) else ["copy"]
    return (
        docs.select(F.struct("*").alias("doc"), draw.alias("draw"))
        .join(steps.select(F.struct("*").alias("rate")), F.col("doc.source").eqNullSafe(F.col("rate.source")))
        .select("doc", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*", *number)
    )
