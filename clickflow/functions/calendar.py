"""Calendar keys derived from epoch-millisecond event times.

All keys are computed by integer day arithmetic on the UTC date, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; NULL stays NULL."""
    day = F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def iso_week(ts_ms: str | Column) -> Column:
    """ISO-8601 week number (1-53) of the UTC date, as ``long``."""
    return F.weekofyear(utc_date(ts_ms)).cast("long")


def calendar_year(ts_ms: str | Column) -> Column:
    """Calendar year of the UTC date, as ``long``."""
    return F.year(utc_date(ts_ms)).cast("long")


def iso_year(ts_ms: str | Column) -> Column:
    """ISO week-numbering year of the UTC date, as ``long`` (2024-12-30 is 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), utc_date(ts_ms)).cast("long")


def with_calendar_keys(
    df: DataFrame, ts: str = "event_timestamp", calendar: str = "gregorian"
) -> DataFrame:
    """Add ``year`` and ``week`` columns for each row's event time.

    ``calendar="gregorian"`` pairs the ISO week number with the calendar year
    (so 2024-12-30 is year 2024, week 1); ``calendar="iso"`` uses the ISO
    week-numbering year instead (2025, week 1). Both are NULL for a NULL time.
    """
    if calendar not in ("gregorian", "iso"):
        raise ValueError("calendar must be 'gregorian' or 'iso'")
    year = calendar_year(ts) if calendar == "gregorian" else iso_year(ts)
    return df.withColumn("year", year).withColumn("week", iso_week(ts))


def calendar_keys(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """The week and year of every event: ISO week and calendar year."""
    return with_calendar_keys(df, ts)
