"""Flattening the parameter bag: one row per event parameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT_COLUMNS = [
    "event_timestamp",
    "event_name",
    "key",
    "int_value",
    "string_value",
    "user_id",
    "user_pseudo_id",
    "session_id",
]


def flat_rows(events: DataFrame) -> DataFrame:
    """Flat parameter rows plus ``param_pos``, the position in the event's list.

    One ``posexplode`` unnests key, int and string value together; an event
    whose list is NULL or empty gives no row. ``param_pos`` breaks ties
    between parameters of the same millisecond in a fixed way.
    """
    exploded = events.select(
        "event_timestamp",
        "event_name",
        F.posexplode("event_params").alias("param_pos", "param"),
        "user_id",
        "user_pseudo_id",
        "session_id",
    )
    return exploded.select(
        "event_timestamp",
        "event_name",
        F.col("param.key").alias("key"),
        F.col("param.value.int_value").alias("int_value"),
        F.col("param.value.string_value").alias("string_value"),
        "user_id",
        "user_pseudo_id",
        "session_id",
        "param_pos",
    )


def flatten_params(events: DataFrame) -> DataFrame:
    """The flat view every metric reads: one row per event parameter.

    Values are carried unchanged: nothing is trimmed, case-folded or parsed,
    and repeated events or keys each give their own rows.
    """
    return flat_rows(events).select(*FLAT_COLUMNS)


def distinct_steps(flat: DataFrame, step_key: str = "step") -> DataFrame:
    """Every distinct step value, compared exactly; NULL is one value."""
    return flat.where(F.col("key") == F.lit(step_key)).select("string_value").distinct()
