"""Correct funnel values that the tracker sent in another spelling.

Reports compare steps, products and currencies exactly, so `` Checkout`` or ``usd``
are lost to them. Which spellings occur, and which known value each of them means, is
found once over the distinct values. They are few, since each is a variant of a known
value, so they then travel with the plan and the events are rewritten in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.params import has_any_key
from clickflow.operators.revenue import BASE_CURRENCY
from clickflow.sources.events import EVENT_SCHEMA

TEXT_KEYS = ["step", "product", "currency"]
AMOUNT_KEY = "amount"


def known_values(funnel_steps: DataFrame, catalog: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The values that reports know, as (key, known)."""
    named = lambda df, key, column: df.select(F.lit(key).alias("key"), F.col(column).alias("known"))
    base = funnel_steps.sparkSession.range(1).withColumn("currency", F.lit(BASE_CURRENCY))
    parts = [named(funnel_steps, "step", "step"), named(catalog, "product", "product"), named(base, "currency", "currency")]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(named(fx_rates, "currency", "currency"))
    return values.where("known IS NOT NULL").distinct()


def spelling(value: str | Column) -> Column:
    """What is left when case, white space and punctuation don't count: small ASCII letters and digits."""
    return F.lower(F.regexp_replace(value, "[^A-Za-z0-9]", ""))


def corrections(events: DataFrame, known: DataFrame) -> DataFrame:
    """Each misspelt value in the events with the known value it stands for: (key, value, known).

    If several known values are spelt alike, the smallest is taken.
    """
    found = (
        events.where(has_any_key(TEXT_KEYS))
        .select(F.explode("event_params").alias("p"))
        .where(F.col("p.key").isin(TEXT_KEYS))
        .select("p.key", F.col("p.value.string_value").alias("value"))
        .distinct()
    )
    unknown = found.join(known.withColumnRenamed("known", "value"), ["key", "value"], "left_anti")
    alike = known.groupBy("key", spelling("known").alias("spelling")).agg(F.min("known").alias("known"))
    unknown = unknown.withColumn("spelling", spelling("value")).where("spelling != ''")
    return unknown.join(alike, ["key", "spelling"]).select("key", "value", "known")


def repair_events(events: DataFrame, known: DataFrame) -> DataFrame:
    """``events`` with misspelt steps, products and currencies corrected and amounts sent as text as numbers.

    Every row is kept, repeated ones too, and ``event_params`` keeps its elements and
    their order. Values that match no known one stay. Repairing twice changes nothing.
    """
    right: dict[str, dict[str, str]] = {key: {} for key in TEXT_KEYS}
    for row in corrections(events, known).collect():
        right[row.key][row.value] = row.known

    def corrected(param: Column) -> Column:
        text, number = param["value"]["string_value"], param["value"]["int_value"]
        fixed = text
        for key, values in right.items():
            if values:
                lookup = F.create_map(*[F.lit(part) for pair in sorted(values.items()) for part in pair])
                fixed = F.when((param["key"] == key) & text.isin(list(values)), F.element_at(lookup, text)).otherwise(fixed)
        sent = F.when((param["key"] == AMOUNT_KEY) & number.isNull() & text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))
        value = F.struct(
            F.coalesce(number, sent).alias("int_value"), F.when(sent.isNull(), fixed).alias("string_value")
        )
        return F.when(param["value"].isNotNull(), F.struct(param["key"].alias("key"), value.alias("value"))).otherwise(param)

    repaired = F.transform("event_params", corrected).cast(EVENT_SCHEMA["event_params"].dataType)
    affected = has_any_key([*TEXT_KEYS, AMOUNT_KEY])
    return events.withColumn("event_params", F.when(affected, repaired).otherwise(F.col("event_params")))
