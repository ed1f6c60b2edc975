"""Cheap tests on an event's parameter list.

Lambda functions over arrays (``exists``, ``filter``, ``aggregate``) are
interpreted row by row, while reading ``event_params.key`` or
``event_params.value.string_value`` as plain arrays is vectorised and lets
the Parquet scan skip the other fields. These helpers answer "could this
event match?" that way, so exact lambda checks run only on candidates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_keys(params: str = "event_params") -> Column:
    """The keys of an event's parameters, in order."""
    return F.col(f"{params}.key")


def param_strings(params: str = "event_params") -> Column:
    """The string values of an event's parameters, in order."""
    return F.col(f"{params}.value.string_value")


def has_key(key: str, params: str = "event_params") -> Column:
    """True when some parameter has exactly this key (false for NULL or empty lists)."""
    return F.coalesce(F.array_contains(param_keys(params), F.lit(key)), F.lit(False))


def has_any_key(keys: list[str], params: str = "event_params") -> Column:
    """True when some parameter has one of ``keys``."""
    return F.coalesce(F.arrays_overlap(param_keys(params), F.array(*[F.lit(k) for k in keys])), F.lit(False))


def may_have_pair(key: str, value: str, params: str = "event_params") -> Column:
    """Necessary condition for a parameter ``key`` = ``value``: both occur somewhere in the list."""
    return has_key(key, params) & F.coalesce(F.array_contains(param_strings(params), F.lit(value)), F.lit(False))


def has_pair(key: str, value: str, params: str = "event_params") -> Column:
    """True when some parameter has exactly this key and string value."""
    exact = F.exists(
        params, lambda p: (p["key"] == F.lit(key)) & (p["value"]["string_value"] == F.lit(value))
    )
    return F.when(may_have_pair(key, value, params), F.coalesce(exact, F.lit(False))).otherwise(F.lit(False))
