"""Keeping the session table and its weekly reports current while events stream in.

Each micro-batch is handled in ``foreachBatch``:

1. the batch's events are reduced to fragment partials (per session and
   week: earliest event, sorted step, product and currency keys, amount)
   and stored in the query's checkpoint folder under ``batch=<id>``,
   replacing that folder, so a batch replayed after a crash counts once;
2. the sessions the batch touches are recomputed by merging all of their
   partials and merged into the session table, written as a new snapshot
   version (``refresh_sessions``), so late rows, even days late, change
   their session as a full rebuild would;
3. the requested weekly reports are recomputed from the new session table
   and stored, replacing the previous ones.

The partials are the per-session state kept across micro-batches; they are
far smaller than the raw events, which are never read back. Any batch
boundaries give the same final tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import metrics, sessions
from clickflow.plans import jobs
from clickflow.sources import sinks, storage
from clickflow.sources.events import EVENT_COLUMNS, conform_events
from clickflow.streaming.ingest import event_stream

REPORTS = {
    "funnel_conversion": metrics.funnel_conversion,
    "revenue_by_product_week": metrics.revenue_by_product_week,
    "step_reach_by_week": metrics.step_reach_by_week,
}


def session_batch_handler(out_dir: str, state_dir: str, reports: Sequence[str] = ()):
    """The ``foreachBatch`` function maintaining sessions and ``reports`` under ``out_dir``."""
    unknown = set(reports) - set(REPORTS)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = jobs.refresh_sessions(batch.select(*EVENT_COLUMNS), state_dir, f"{out_dir}/sessions", batch_id)
        summary = sessions.summarize_sessions(table)
        for name in reports:
            sinks.replace_table(REPORTS[name](summary), f"{out_dir}/{name}")

    return handle


def start_session_maintenance(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint_path: str,
    reports: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the session table (and ``reports``) from event files arriving in ``source_path``.

    The fragment partials live in ``<checkpoint_path>/fragments`` next to
    Spark's own progress records, so a restart from the checkpoint resumes
    with its state.
    """
    events = conform_events(event_stream(spark, source_path, max_files_per_trigger))
    handler = session_batch_handler(out_dir, f"{checkpoint_path.rstrip('/')}/fragments", reports)
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current session table maintained under ``out_dir``."""
    return storage.read_snapshot(spark, f"{out_dir}/sessions")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A weekly report maintained under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/{name}")
