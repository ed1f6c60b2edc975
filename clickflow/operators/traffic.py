"""Traffic reports: session statistics, arrival delays, volumes, gap sessions, samples, bots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import MS_PER_HOUR, calendar_year, iso_week, utc_date
from clickflow.functions.params import has_pair
from clickflow.functions.rates import percentage


def session_stats(events: DataFrame) -> DataFrame:
    """Per session (NULL is one): events, first and last time, duration, devices, weeks touched."""
    pair = F.when(
        F.col("event_timestamp").isNotNull(),
        F.struct(calendar_year("event_timestamp").alias("y"), iso_week("event_timestamp").alias("w")),
    )
    return (
        events.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_ms"),
            F.max("event_timestamp").alias("last_ms"),
            F.count_distinct("user_pseudo_id").alias("devices"),
            F.count_distinct(pair).alias("weeks"),
        )
        .select(
            "session_id",
            "events",
            "first_ms",
            "last_ms",
            (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
            "devices",
            "weeks",
        )
    )


def _arrival_ms(col: str = "ingested_at") -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(1000)).cast("long")


def late_arrivals_by_day(raw: DataFrame, hours: float = 24) -> DataFrame:
    """Per UTC arrival day: rows, rows without time, late rows, rows from clocks ahead, max delay.

    Lateness is arrival time minus event time in milliseconds.
    """
    lateness = _arrival_ms() - F.col("event_timestamp")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        raw.select(day.alias("arrival_date"), lateness.alias("_late"), "event_timestamp")
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("event_timestamp").isNull()).cast("long").alias("null_time_rows"),
            F.count_if(F.col("_late") > F.lit(int(hours * MS_PER_HOUR))).cast("long").alias("late_rows"),
            F.count_if(F.col("_late") < 0).cast("long").alias("future_rows"),
            F.max("_late").alias("max_lateness_ms"),
        )
    )


def hour_start(ts_ms: str = "event_timestamp") -> Column:
    """Start of the UTC hour holding an epoch-millisecond time, as a timestamp."""
    return F.timestamp_millis(F.floor(F.col(ts_ms) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def event_volume_hourly(events: DataFrame) -> DataFrame:
    """Events and distinct devices per event name and event-time hour, late rows included."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(hour_start().alias("hour_start"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("devices"))
    )


def top_sessions_by_events(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sessions with the most events (ties by id), with their distinct devices."""
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("devices"))
    )
    top = per_session.orderBy(F.col("events").desc(), F.col("session_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("session_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "session_id", "events", "devices")


def rolling_7day_purchase_rate(events: DataFrame, purchase_step: str = "purchase") -> DataFrame:
    """Share of sessions that purchase over a sliding seven-day window of session start days.

    Sessions are reduced to one row each, then to one row per start day, so
    the sliding window runs over days (bounded by the calendar), not rows.
    """
    purchased = has_pair("step", purchase_step)
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("event_timestamp").alias("_start"), F.bool_or(purchased).alias("_bought"))
        .where(F.col("_start").isNotNull())
    )
    daily = per_session.groupBy(utc_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_bought").cast("long").alias("_p")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        F.sum("_n").over(w).alias("sessions"),
        F.sum("_p").over(w).alias("purchasing"),
    ).withColumn("purchase_rate", percentage("purchasing", "sessions"))


def gap_sessions(events: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Sessions rebuilt per device from inactivity gaps longer than ``gap_ms``.

    Built to survive a device holding a large share of all rows: windows are
    partitioned by (device, time bucket of width ``gap_ms``) instead of by
    device. The previous event of a bucket's first event can only lie in the
    previous bucket (otherwise the gap exceeds ``gap_ms``), so a per-bucket
    summary supplies it. Session starts are then carried across buckets by a
    running maximum over per-bucket summaries, one row per (device, bucket),
    so no task ever sorts a whole device's events.
    """
    rows = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id",
        F.col("event_timestamp").alias("ts"),
        "session_id",
        F.floor(F.col("event_timestamp") / F.lit(gap_ms)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("user_pseudo_id", "bucket").orderBy("ts")
    buckets = rows.groupBy("user_pseudo_id", "bucket").agg(F.max("ts").alias("_last"))
    prev_bucket = buckets.select(
        "user_pseudo_id", (F.col("bucket") + 1).alias("bucket"), F.col("_last").alias("_prev_bucket_last")
    )
    flagged = (
        rows.withColumn("_prev", F.lag("ts").over(in_bucket))
        .join(prev_bucket, ["user_pseudo_id", "bucket"], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
        .withColumn(
            "_start",
            F.when(F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") > F.lit(gap_ms)), F.col("ts")),
        )
    )
    # Latest start at or before each row (ties included): within the bucket, else carried in.
    within = flagged.withColumn(
        "_own", F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    bucket_starts = flagged.groupBy("user_pseudo_id", "bucket").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy("user_pseudo_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_starts.select(
        "user_pseudo_id", "bucket", F.max("_bucket_start").over(carry_w).alias("_carried")
    )
    assigned = within.join(carry, ["user_pseudo_id", "bucket"]).withColumn(
        "start_ms", F.coalesce("_own", "_carried")
    )
    return assigned.groupBy("user_pseudo_id", "start_ms").agg(
        F.max("ts").alias("end_ms"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("tracker_sessions"),
    )


def sample_fraction_filter(fraction: float, column: str = "session_id") -> Column:
    """True for a repeatable ``fraction`` of ids, decided by a hash of the id alone.

    The same id is chosen on every run and data size, and the sample for a
    smaller fraction is contained in that for a larger one. NULL ids are
    never chosen.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col(column)), F.lit(buckets))
    return F.col(column).isNotNull() & (u < F.lit(int(fraction * buckets)))


def sample_sessions(events: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Every row of a repeatable sample of about ``fraction`` of the sessions."""
    return events.where(sample_fraction_filter(fraction))


def bot_sessions(
    events: DataFrame,
    max_events_per_hour: float = 600.0,
    min_events: int = 50,
    max_span_hours: float = 24.0,
    max_same_ms_share: float = 0.2,
) -> DataFrame:
    """Flag sessions that behave like automated traffic.

    Per session (non-NULL id): events, active span, event rate, share of
    events sharing a millisecond with another event of the session, and
    distinct weeks. A session with at least ``min_events`` events is
    flagged when its rate exceeds ``max_events_per_hour``, it stays active
    longer than ``max_span_hours``, or more than ``max_same_ms_share`` of
    its events share a millisecond. ``reasons`` lists the rules that fired.
    """
    per_ms = (
        events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("session_id", "event_timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_session = per_ms.groupBy("session_id").agg(
        F.sum("_n").alias("events"),
        F.min("event_timestamp").alias("first_ms"),
        F.max("event_timestamp").alias("last_ms"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_same_ms"),
        F.count_distinct(iso_week("event_timestamp"), calendar_year("event_timestamp")).alias("weeks"),
    )
    span_h = (F.col("last_ms") - F.col("first_ms")) / F.lit(MS_PER_HOUR)
    rate = F.col("events") / F.greatest(span_h, F.lit(1.0 / 60))
    share = F.col("_same_ms") / F.col("events")
    enough = F.col("events") >= F.lit(min_events)
    fast = enough & (rate > F.lit(max_events_per_hour))
    long_lived = enough & (span_h > F.lit(max_span_hours))
    bursty = enough & (share > F.lit(max_same_ms_share))
    reasons = F.array_compact(
        F.array(
            F.when(fast, F.lit("rate")),
            F.when(long_lived, F.lit("span")),
            F.when(bursty, F.lit("same_millisecond")),
        )
    )
    return per_session.select(
        "session_id",
        "events",
        (F.col("last_ms") - F.col("first_ms")).alias("span_ms"),
        rate.alias("events_per_hour"),
        share.alias("same_ms_share"),
        "weeks",
        (F.size(reasons) > 0).alias("is_bot"),
        reasons.alias("reasons"),
    )


def with_devices(flags: DataFrame, events: DataFrame) -> DataFrame:
    """``bot_sessions`` with one row for each device of a session, and its events there.

    A session id may be reused by a second device, and both then carry the flag.
    """
    timed = events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    devices = timed.groupBy("session_id", F.col("user_pseudo_id").alias("device"))
    return flags.join(devices.agg(F.count(F.lit(1)).alias("device_events")), "session_id")


def bot_devices(flags: DataFrame) -> DataFrame:
    """Devices with at least one flagged session, from ``with_devices``: flagged sessions and events in them."""
    return (
        flags.where("is_bot")
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("bot_sessions"), F.sum("device_events").alias("events"))
    )
