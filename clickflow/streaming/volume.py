"""Hourly event counts from a stream, finalised after a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.sources.events import conform_events
from clickflow.streaming.ingest import event_stream


def hourly_volume(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Events and approximate devices per event-time hour, with a watermark.

    Each hour is emitted once the watermark (the latest event time seen
    minus ``lateness``) passes its end; rows for an hour already emitted are
    dropped. Rows without an event time are left out.
    """
    timed = events.where(F.col("event_timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("event_timestamp")
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_pseudo_id").alias("approx_devices"))
        .select(F.col("window.start").alias("hour_start"), "events", "approx_devices")
    )


# The event time lies after the arrival of the row.
CLOCK_AHEAD = "coalesce(event_timestamp > unix_millis(ingested_at), false)"


def start_clock_ahead(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the rows that ``start_hourly_volume`` leaves out to a table of their own."""
    ahead = event_stream(spark, source_path, max_files_per_trigger).where(CLOCK_AHEAD)
    writer = ahead.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def start_hourly_volume(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append finalised hourly counts to a Parquet table (exactly once, via the file sink).

    Rows whose device clock was ahead of their arrival take no part: one wrong
    clock would move the watermark and drop everything after it.
    ``start_clock_ahead`` stores them.
    """
    raw = event_stream(spark, source_path, max_files_per_trigger)
    writer = (
        hourly_volume(conform_events(raw.where(f"NOT {CLOCK_AHEAD}")), lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)
