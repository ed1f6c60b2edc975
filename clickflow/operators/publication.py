"""Weekly figures as they were when they were first published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import MS_PER_DAY
from clickflow.operators.metrics import funnel_conversion
from clickflow.operators.sessions import session_summary

MS_PER_WEEK = 7 * MS_PER_DAY
MONDAY = 4 * MS_PER_DAY  # the first Monday after 1970-01-01, which was a Thursday


def _week_number(ts: str) -> Column:
    return F.floor((F.col(ts) - MONDAY) / MS_PER_WEEK)


def published_sessions(raw: DataFrame, delay_ms: int) -> DataFrame:
    """The session summary that each week's report was made from, for all weeks at once.

    A week is published ``delay_ms`` after its end. A session counts in the week of its
    earliest event among those that had arrived by then, so it may count in several
    weeks: in a later one first, and after late events in an earlier one. Each session
    is therefore summed up once for each of its weeks, from the events in time for it.
    Weeks are left out if an event of an earlier week had arrived by then.
    """
    week = _week_number("event_timestamp")
    published = (week + 1) * MS_PER_WEEK + MONDAY + delay_ms
    rows = raw.where("event_timestamp IS NOT NULL").select(
        "event_timestamp",
        "event_name",
        "event_params",
        "user_id",
        "user_pseudo_id",
        F.struct("session_id", week.alias("week")).alias("session_id"),
        F.unix_millis("ingested_at").alias("arrived"),
        published.alias("published"),
    )
    weeks = (
        rows.where(F.size("event_params.key") > 0)
        .groupBy("session_id", "published")
        .agg(F.min("arrived").alias("arrived"))
    )
    before = Window.partitionBy("session_id.session_id").orderBy("published").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.withColumn("earlier", F.min("arrived").over(before))
    first = weeks.where("earlier IS NULL OR earlier >= published").select("session_id")
    summary = session_summary(rows.where("arrived < published").drop("arrived", "published"), calendar="iso")
    return summary.join(first, "session_id", "left_semi")


def published_funnel_drift(raw: DataFrame, delay_days: float = 1) -> DataFrame:
    """Funnel conversion per step and ISO week when it was published, next to the final figures.

    A total is 0 and a rate NULL where one of the two results has no such row.
    """
    then = funnel_conversion(published_sessions(raw, int(delay_days * MS_PER_DAY)), by_year=True)
    now = funnel_conversion(session_summary(raw, calendar="iso"), by_year=True)
    both = then.withColumn("final", F.lit(False)).unionByName(now.withColumn("final", F.lit(True)))
    of = lambda column, final: F.max(F.when(F.col("final") == final, F.col(column)))
    return both.where("week IS NOT NULL").groupBy("step", "year", "week").agg(
        F.coalesce(of("total", False), F.lit(0)).alias("published_total"),
        F.coalesce(of("total", True), F.lit(0)).alias("final_total"),
        of("conversion_rate", False).alias("published_rate"),
        of("conversion_rate", True).alias("final_rate"),
    )
