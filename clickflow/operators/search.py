"""What sessions do after they search the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.params import has_key
from clickflow.operators.revenue import purchase_events

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def search_to_purchase(events: DataFrame) -> DataFrame:
    """Per search term: sessions that searched for it, and those that viewed or bought something from then on.

    Terms are compared in lower case and without white space around them. A
    session is reduced to its first search for each term and to its last view and
    purchase before the two meet, so long sessions cost no more than short ones.
    """
    timed = events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    term = F.btrim(F.lower("param.value.string_value"), F.lit(WHITE_SPACE))
    searches = (
        timed.where(has_key("search_term"))
        .select("session_id", "event_timestamp", F.explode("event_params").alias("param"))
        .where("param.key = 'search_term'")
        .select("session_id", "event_timestamp", term.alias("term"))
        .where("term != ''")
        .groupBy("session_id", "term")
        .agg(F.min("event_timestamp").alias("searched"))
    )
    views = timed.where("event_name = 'view_item'").select("session_id", F.col("event_timestamp").alias("viewed"))
    buys = purchase_events(timed).select("session_id", F.col("event_timestamp").alias("bought"))
    last = views.unionByName(buys, allowMissingColumns=True).groupBy("session_id")
    last = last.agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    return (
        searches.join(last, "session_id", "left")
        .groupBy("term")
        .agg(
            F.count("*").alias("searching_sessions"),
            F.count_if(F.col("viewed") >= F.col("searched")).alias("viewing_sessions"),
            F.count_if(F.col("bought") >= F.col("searched")).alias("buying_sessions"),
        )
    )
