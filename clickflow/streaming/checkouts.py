"""Keep a list of checkouts that were left without a purchase while events stream in.

Spark's state store holds, for each session, its latest checkout and a row for each
purchase. Rows may arrive late and in any order: a later checkout replaces the listed
one, and a late purchase withdraws it. What a batch changes is appended to a log. The
list follows from the log and the clock: a checkout is on it once its wait for a
purchase is over.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.flatten import flat_rows
from clickflow.sources import sinks
from clickflow.sources.events import conform_events
from clickflow.streaming.ingest import event_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkout_steps(events: DataFrame) -> DataFrame:
    """Checkout and purchase steps of sessions: all that the watch looks at."""
    steps = flat_rows(events).where((F.col("key") == "step") & F.col("string_value").isin("checkout", "purchase"))
    steps = steps.where("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
    return steps.select("session_id", "user_pseudo_id", "event_timestamp", F.col("string_value").alias("step"))


def _latest_checkout() -> Column:
    """The latest checkout of a group with its device; of several at that time, the smallest device."""
    at, device = F.col("checkout_ms"), F.col("user_pseudo_id")
    # The inverted time falls as the time rises, so one minimum finds both.
    return F.min(F.when(at.isNotNull(), F.struct(F.bitwise_not(at).alias("inverted"), device.isNull().alias("unknown"), device)))


def checkout_changes(steps: DataFrame) -> DataFrame:
    """Per session its latest checkout, and a row of its own for the time of each purchase."""
    at = F.col("event_timestamp")
    timed = [F.when(F.col("step") == step, at).alias(name) for step, name in (("checkout", "checkout_ms"), ("purchase", "purchased_ms"))]
    found = steps.select("session_id", "user_pseudo_id", *timed).groupBy("session_id", "purchased_ms").agg(_latest_checkout().alias("latest"))
    return found.select("session_id", "latest.user_pseudo_id", F.bitwise_not("latest.inverted").alias("checkout_ms"), "purchased_ms")


def start_checkout_watch(
    spark: SparkSession,
    source_path: str,
    changes_path: str,
    checkpoint_path: str,
    grace_minutes: float = 60,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start following the checkouts in event files arriving in ``source_path``.

    What each batch changes is appended to ``changes_path``, with ``grace_minutes``, the time
    that a checkout may wait for a purchase. A batch that is repeated after a failure may
    append its rows again, which changes nothing. The state is kept in ``checkpoint_path``,
    by RocksDB, so it may be larger than memory.
    """
    steps = checkout_steps(conform_events(event_stream(spark, source_path, max_files_per_trigger)))
    changes = checkout_changes(steps).withColumn("grace_ms", F.lit(int(grace_minutes * 60_000)).cast("long"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes_path)

    writer = changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path).outputMode("update")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        return writer.start()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a query, which keeps those that it starts with."""
    earlier = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store_abandoned_checkouts(spark: SparkSession, changes_path: str, table_path: str, ended: bool = False) -> DataFrame:
    """Store the current list, replacing the last one: a row for each session with an abandoned checkout.

    When the stream has ``ended``, checkouts that still wait count as abandoned too.
    """
    changes = spark.read.parquet(changes_path)
    latest = _latest_checkout().over(Window.partitionBy("session_id")).alias("latest")
    rows = changes.select("session_id", "purchased_ms", "grace_ms", "batch_id", latest).where("latest IS NOT NULL")
    rows = rows.select("*", "latest.user_pseudo_id", F.bitwise_not("latest.inverted").alias("checkout_ms"))
    next_purchase = F.min(F.when(F.col("purchased_ms") >= F.col("checkout_ms"), F.col("purchased_ms")))
    sessions = rows.groupBy("session_id", "user_pseudo_id", "checkout_ms").agg(
        next_purchase.alias("purchased_ms"), F.max_by("grace_ms", "batch_id").alias("grace_ms")
    )
    over = F.col("checkout_ms").cast("decimal(20,0)") + F.col("grace_ms")  # some device clocks are far off
    listed = sessions.where(F.col("purchased_ms").isNull() | (F.col("purchased_ms") > over))
    if not ended:
        listed = listed.where(F.unix_millis(F.current_timestamp()) > over)
    return sinks.replace_table(listed.drop("grace_ms"), table_path)
