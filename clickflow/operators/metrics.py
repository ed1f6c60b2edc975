"""Weekly funnel and revenue metrics over the session roll-up.

Every metric takes a session summary (``session_summary`` or
``summarize_sessions`` of a stored session table): one row per session with
``week``, ``year``, ``step_set`` (distinct non-NULL steps), ``last_step``,
``product`` and ``amount``.

Conversion counts sessions, not users: ``total`` is the number of sessions
whose steps contain a step, ``dropped`` the number whose last step it is,
and the rate is the share that did not end there. A session that ends at
``purchase`` therefore counts as dropped at ``purchase``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.rates import conversion_rate

# The five named funnel steps, in the order of the reach report's columns.
FUNNEL_STEPS = ("landing", "checkout", "login-options", "sign-up", "purchase")


def step_column(step: str) -> str:
    """Column name of a step in the reach reports (``login-options`` becomes ``login_options``)."""
    return step.replace("-", "_")


def _smallest_year_per_week(df: DataFrame) -> DataFrame:
    """Keep, for each week number, only the row of the smallest year."""
    w = Window.partitionBy("week").orderBy(F.col("year").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def revenue_by_product_week(sessions: DataFrame) -> DataFrame:
    """Purchasing sessions and revenue per product string and week number.

    Sessions with a product count, whether or not they reached the purchase
    step; years are pooled and amounts are summed in whatever currency they
    came in. Sorted by week, then product.
    """
    return (
        sessions.where(F.col("product").isNotNull())
        .groupBy("product", "week")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("long").alias("revenue"))
        .orderBy("week", "product")
    )


def step_reach_by_week(sessions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each named step per week number.

    Counted per (year, week), then only the smallest year of each week
    number is kept, so a week number shared by two years shows one of them.
    """
    counts = [
        F.count_if(F.array_contains("step_set", F.lit(s))).cast("long").alias(step_column(s)) for s in steps
    ]
    per_year = sessions.groupBy("year", "week").agg(*counts)
    return _smallest_year_per_week(per_year).select(*[step_column(s) for s in steps], "year", "week")


def _step_counts(sessions: DataFrame, step: str, by: Sequence[str]) -> DataFrame:
    s = F.lit(step)
    return sessions.groupBy(*by).agg(
        F.count_if(F.array_contains("step_set", s)).cast("long").alias("total"),
        F.count_if(F.col("last_step") == s).cast("long").alias("dropped"),
    )


def step_conversion(sessions: DataFrame, step: str, digits: int | None = 2) -> DataFrame:
    """Conversion of one step per week number.

    Counted per (year, week); weeks where nobody reached the step are
    removed, then the smallest remaining year of each week number is kept.
    The step is a value, never code, so any string is safe.
    """
    counts = _step_counts(sessions, step, ["year", "week"]).where(F.col("total") > 0)
    return _smallest_year_per_week(counts).select(
        "total",
        "dropped",
        conversion_rate("total", "dropped", digits).alias("conversion_rate"),
        F.lit(step).alias("step"),
        "week",
        "year",
    )


def step_conversion_unrounded(sessions: DataFrame, step: str = "landing") -> DataFrame:
    """``step_conversion`` without rounding, columns ending in year, week."""
    return step_conversion(sessions, step, digits=None).select(
        "total", "dropped", "conversion_rate", "step", "year", "week"
    )


def funnel_conversion(sessions: DataFrame, digits: int | None = 2, by_year: bool = False) -> DataFrame:
    """Conversion of every step found in the data, per week number.

    One pass: each session's distinct steps are exploded and grouped by
    (step, week), which yields exactly the pairs with ``total > 0``. Years
    are pooled and ``year`` reports the smallest year among the counted
    sessions; ``by_year=True`` groups by (step, year, week) instead.
    """
    exploded = sessions.select("week", "year", "last_step", F.explode("step_set").alias("step"))
    keys = ["step", "year", "week"] if by_year else ["step", "week"]
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_step") == F.col("step")).cast("long").alias("dropped"),
    ]
    if not by_year:
        aggs.append(F.min("year").alias("year"))
    grouped = exploded.groupBy(*keys).agg(*aggs)
    return grouped.select(
        "total",
        "dropped",
        conversion_rate("total", "dropped", digits).alias("conversion_rate"),
        "step",
        "week",
        "year",
    )


def step_conversion_from_paths(paths: DataFrame, step: str = "landing") -> DataFrame:
    """Unrounded conversion of one step per week over step paths.

    Every week of the paths is reported, including weeks where no session
    reached the step; their rate is NULL.
    """
    counts = _step_counts(paths, step, ["week"])
    return counts.select(
        "week",
        "total",
        "dropped",
        conversion_rate("total", "dropped", None).alias("conversion_rate"),
        F.lit(step).alias("step"),
    )


def funnel_conversion_from_paths(paths: DataFrame, digits: int | None = 2) -> DataFrame:
    """Conversion of every step per week over step paths; no year column."""
    exploded = paths.select("week", "last_step", F.explode("step_set").alias("step"))
    grouped = exploded.groupBy("step", "week").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_step") == F.col("step")).cast("long").alias("dropped"),
    )
    return grouped.select(
        "total", "dropped", conversion_rate("total", "dropped", digits).alias("conversion_rate"), "step", "week"
    )


def route_reconciliation(by_session: DataFrame, by_event: DataFrame) -> DataFrame:
    """(step, week) pairs where the session route and the event route disagree.

    Pairs present in one result only, or whose total or dropped differ, are
    reported with both sides' counts (NULL where a side has no row).
    """
    s = by_session.select(
        F.struct("step", "week").alias("_k"),
        F.col("total").alias("session_total"),
        F.col("dropped").alias("session_dropped"),
    )
    e = by_event.select(
        F.struct("step", "week").alias("_k"),
        F.col("total").alias("event_total"),
        F.col("dropped").alias("event_dropped"),
    )
    joined = s.join(e, "_k", "full_outer")
    differs = ~F.col("session_total").eqNullSafe(F.col("event_total")) | ~F.col("session_dropped").eqNullSafe(
        F.col("event_dropped")
    )
    return joined.where(differs).select(
        F.col("_k.step").alias("step"),
        F.col("_k.week").alias("week"),
        "session_total",
        "session_dropped",
        "event_total",
        "event_dropped",
    )


def funnel_conversion_by_segment(sessions: DataFrame, segments: DataFrame, segment: str, digits: int | None = 2) -> DataFrame:
    """``funnel_conversion`` split by a per-session segment (such as the platform).

    ``segments`` has one row per session: ``session_id`` and ``segment``.
    Both sides hold one row per session, so the join moves no event rows;
    the NULL session joins its own segment null-safely.
    """
    keyed = segments.select(F.struct("session_id").alias("_s"), segment)
    joined = sessions.withColumn("_s", F.struct("session_id")).join(keyed, "_s", "left")
    exploded = joined.select(segment, "week", "year", "last_step", F.explode("step_set").alias("step"))
    grouped = exploded.groupBy("step", "week", segment).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_step") == F.col("step")).cast("long").alias("dropped"),
        F.min("year").alias("year"),
    )
    return grouped.select(
        "total",
        "dropped",
        conversion_rate("total", "dropped", digits).alias("conversion_rate"),
        "step",
        "week",
        segment,
        "year",
    )
