"""Streaming ingest of raw event files into an append-only events table.

The Parquet file sink records every committed micro-batch in its metadata
log and the checkpoint records source progress, so after a stop or a crash
the query resumes where it stopped: each input row is stored exactly once.
Readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickflow.sources.events import RAW_SCHEMA, conform_events


def event_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw event files arriving in ``source_path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def start_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending conformed events from ``source_path`` to ``table_path``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running with ``processing_time`` triggers. Late rows are
    kept and exact repeats are not removed.
    """
    events = conform_events(event_stream(spark, source_path, max_files_per_trigger))
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a streamed events table."""
    return spark.read.parquet(table_path)
