"""Approximate aggregates for very large data: sketches instead of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.calendar import iso_week

# HyperLogLog++ relative standard deviation; 5% bounds lie at five deviations.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy; rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_step_week(flat: DataFrame, step_key: str = "step", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct devices per step value and week (HyperLogLog++)."""
    return (
        flat.where(F.col("key") == F.lit(step_key))
        .groupBy("string_value", iso_week("event_timestamp").alias("week"))
        .agg(F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_users"))
    )


def approx_session_duration_quantiles(stats: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of session duration per week of the session's first event."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        stats.where(F.col("session_id").isNotNull() & F.col("first_ms").isNotNull())
        .groupBy(iso_week("first_ms").alias("week"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "week",
            "sessions",
            F.col("_q")[0].cast("double").alias("p50_ms"),
            F.col("_q")[1].cast("double").alias("p90_ms"),
            F.col("_q")[2].cast("double").alias("p99_ms"),
        )
    )


def time_to_purchase(flat: DataFrame, start_step: str = "landing", end_step: str = "purchase") -> DataFrame:
    """Per session: first ``start_step`` time and the first ``end_step`` time at or after it.

    Both sides are reduced per session before the join: starts to one row,
    ends to distinct (session, time) pairs.
    """
    steps = flat.where(
        (F.col("key") == F.lit("step")) & F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    starts = (
        steps.where(F.col("string_value") == F.lit(start_step))
        .groupBy("session_id")
        .agg(F.min("event_timestamp").alias("t0"))
    )
    ends = steps.where(F.col("string_value") == F.lit(end_step)).select(
        "session_id", F.col("event_timestamp").alias("t1")
    ).distinct()
    return (
        starts.join(ends, "session_id")
        .where(F.col("t1") >= F.col("t0"))
        .groupBy("session_id", "t0")
        .agg(F.min("t1").alias("t1"))
    )


def approx_time_to_purchase_quantiles(flat: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50 and p90 of time from first landing to first purchase, per week of landing."""
    q = F.percentile_approx(F.col("t1") - F.col("t0"), [0.5, 0.9], accuracy)
    return (
        time_to_purchase(flat)
        .groupBy(iso_week("t0").alias("week"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "week",
            "sessions",
            F.col("_q")[0].cast("double").alias("p50_ms"),
            F.col("_q")[1].cast("double").alias("p90_ms"),
        )
    )
