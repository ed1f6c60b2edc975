"""Deterministic ordered lists and last values inside aggregations.

Spark gives no order to ``collect_list``; these helpers collect a sort key
per flat row and sort it, so a list or a last value never depends on
partitioning or input order. The key is (time with NULL last, position in
the event's parameter list, value with NULL first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_order_key(value: str = "string_value", ts: str = "event_timestamp", pos: str = "param_pos") -> Column:
    """Sort key of a flat row, carrying its value in field ``v``."""
    return F.struct(
        F.col(ts).isNull().alias("n"),
        F.col(ts).alias("t"),
        F.col(pos).alias("p"),
        F.col(value).alias("v"),
    )


def sorted_keys(predicate: Column, drop_null_values: bool = False, value: str = "string_value") -> Column:
    """Aggregate: the sorted keys of rows matching ``predicate`` (``[]`` if none)."""
    cond = predicate & F.col(value).isNotNull() if drop_null_values else predicate
    return F.array_sort(F.collect_list(F.when(cond, row_order_key(value))))


def key_values(keys: Column) -> Column:
    """The values of sorted keys, in order."""
    return F.transform(keys, lambda s: s["v"])


def list_or_null(keys: Column) -> Column:
    """Values of sorted keys as a list; NULL instead of an empty list."""
    return F.when(F.size(keys) > 0, key_values(keys))


def joined_or_null(keys: Column, separator: str = "") -> Column:
    """Values of sorted keys joined with ``separator``; NULL if there are none."""
    return F.when(F.size(keys) > 0, F.array_join(key_values(keys), separator))


def last_value(predicate: Column, value: str = "string_value") -> Column:
    """Aggregate: value of the last matching row in event order (may be NULL).

    A ``max_by`` with map-side partial aggregation: it never materialises a
    group's whole list, so a hot group costs no more memory than a cold one.
    """
    return F.max_by(F.when(predicate, F.col(value)), F.when(predicate, row_order_key(value)))
