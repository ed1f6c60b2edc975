"""Batch jobs that store their results.

Each job reads Parquet inputs, writes Parquet (or JSON) outputs with
overwrite semantics, so a rerun or a restart after a failure replaces its
outputs instead of adding to them, and returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.calendar import calendar_year, iso_week
from clickflow.functions.params import has_key
from clickflow.operators import customers, flatten, metrics, quality, repair, revenue, sessions, users
from clickflow.sources import sinks, storage
from clickflow.sources.events import conform_events, load_events, read_events

REVENUE_WEEKS = "product string, purchases long, revenue long, week long"


def ingest_events_table(spark: SparkSession, events_path: str, table_path: str) -> DataFrame:
    """Load raw event files into the stored events table, replacing the previous load."""
    return sinks.replace_table(load_events(spark, events_path), table_path)


def archive_events_by_week(events: DataFrame, archive_path: str) -> DataFrame:
    """Store events partitioned by calendar year and ISO week; a rerun replaces the archive.

    Readers of one week then scan one folder only (partition pruning). The
    rows are range-partitioned on (year, week, time) before writing, so a
    large week is spread over many tasks while each task writes into only
    one or two week folders; hash-partitioning on (year, week) alone would
    send a whole week to one task.
    """
    keyed = events.withColumn("year", calendar_year("event_timestamp")).withColumn(
        "week", iso_week("event_timestamp")
    )
    ranged = keyed.repartitionByRange("year", "week", "event_timestamp")
    ranged.write.mode("overwrite").partitionBy("year", "week").parquet(archive_path)
    stored = events.sparkSession.read.parquet(archive_path)
    return stored.select(*events.columns, F.col("year").cast("long"), F.col("week").cast("long"))


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per group of copies: equal in all columns but arrival time, first arrival kept."""
    keys = [c for c in raw.columns if c != "ingested_at"]
    return raw.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at")).select(*raw.columns)


def store_deduped_events(spark: SparkSession, events_path: str, table_path: str) -> DataFrame:
    raw = conform_events(read_events(spark, events_path), keep_delivery=True)
    return sinks.replace_table(dedupe_events(raw), table_path)


def store_repaired_events(spark: SparkSession, events_path: str, known: DataFrame, table_path: str) -> DataFrame:
    """Store the events with misspelt funnel values corrected, replacing any earlier copy."""
    return sinks.replace_table(repair.repair_events(load_events(spark, events_path), known), table_path)


def store_purchase_ledger(
    raw: DataFrame, known: DataFrame, catalog: DataFrame, fx_rates: DataFrame, out_dir: str
) -> DataFrame:
    """Book every purchase once and set aside those that can't be booked; return the booked ones.

    Only events with an amount are looked at. Copies are merged and misspelt values
    corrected first. One write stores both parts: ``outcome=booked``, and
    ``outcome=rejected`` with the ``reason``.
    """
    purchases = dedupe_events(raw.where(has_key("amount")))
    ledger = revenue.purchase_ledger(repair.repair_events(purchases, known), catalog, fx_rates)
    outcome = F.when(F.col("reason").isNull(), "booked").otherwise("rejected")
    stored = sinks.replace_table(ledger.withColumn("outcome", outcome), out_dir, partition_by=["outcome"])
    return stored.where("outcome = 'booked'").select(*revenue.LEDGER_COLUMNS)


def store_active_people(raw: DataFrame, table_path: str, days: int) -> DataFrame:
    """Store the events of people seen within ``days`` days in place of the earlier copy, whose files go."""
    people = users.identity_graph_components(raw)
    return sinks.replace_table(customers.without_inactive_people(raw, people, days), table_path)


def quarantine_job(events: DataFrame, out_dir: str) -> DataFrame:
    """Split events into clean rows and quarantined rows tagged with the first rule broken.

    Events are tagged once and written in one pass, partitioned by outcome:
    ``outcome=clean`` holds the clean events, ``outcome=quarantined`` the
    others with their ``reason``. Returns the quarantined rows, read back.
    """
    tagged = quality.tag_events(events).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    stored = events.sparkSession.read.parquet(out_dir)
    return stored.where(F.col("outcome") == "quarantined").select(*events.columns, "reason")


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean side of a stored quarantine split."""
    stored = spark.read.parquet(out_dir)
    return stored.where(F.col("outcome") == "clean").drop("outcome", "reason")


def quality_details(events: DataFrame, funnel_steps: DataFrame) -> dict[str, DataFrame]:
    """The six data-quality checks over one events table, as lazy DataFrames."""
    flat = flatten.flat_rows(events)
    return {
        "check_completeness": quality.check_completeness(events),
        "check_value_types": quality.check_value_types(flat),
        "check_ranges": quality.check_ranges(flat),
        "check_session_uniqueness": quality.check_session_uniqueness(events),
        "check_purchase_congruence": quality.check_purchase_congruence(sessions.purchase_flags(events)),
        "check_step_order": quality.check_step_order(sessions.kept_step_rows(events), funnel_steps),
    }


def data_quality_job(events: DataFrame, funnel_steps: DataFrame, out_dir: str) -> DataFrame:
    """Store every check's detail rows, then the six-row summary computed from them."""
    stored = {
        name: sinks.replace_table(df, f"{out_dir}/{name}")
        for name, df in quality_details(events, funnel_steps).items()
    }
    return sinks.replace_table(quality.quality_summary(stored), f"{out_dir}/summary")


def run_pipeline(spark: SparkSession, events_path: str, out_dir: str) -> DataFrame:
    """Full refresh: sessions, weekly revenue, step reach and funnel conversion.

    Reads the raw event files with the declared six-column schema, stores
    the session table, the revenue and reach reports, and the funnel
    conversion as Parquet and as JSON records (NULL fields kept). The events
    are not copied: at scale that would rewrite the whole input on every
    refresh (``ingest_events_table`` stores them when a copy is wanted). The
    metrics read the stored session table, so the session roll-up runs once.
    Returns the funnel conversion rows.
    """
    events = load_events(spark, events_path)
    table = sinks.replace_table(sessions.session_table(events), f"{out_dir}/sessions")
    summary = sessions.summarize_sessions(table)
    sinks.replace_table(metrics.revenue_by_product_week(summary), f"{out_dir}/revenue_by_product_week")
    sinks.replace_table(metrics.step_reach_by_week(summary), f"{out_dir}/step_reach_by_week")
    funnel = sinks.replace_table(metrics.funnel_conversion(summary), f"{out_dir}/funnel_conversion")
    sinks.write_json_records(funnel, f"{out_dir}/funnel_conversion_json")
    return funnel


def read_revenue_weeks(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored weekly revenue; without rows if nothing has been stored yet."""
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], REVENUE_WEEKS)
    stored = spark.read.schema(REVENUE_WEEKS).parquet(table_path)
    return stored.where("purchases IS NOT NULL")


def backfill_revenue_weeks(events: DataFrame, table_path: str, first_week: int, last_week: int) -> DataFrame:
    """Recompute weekly product revenue for weeks ``first_week..last_week`` only.

    The table is partitioned by week and only the partitions of these weeks are
    written; the files of other weeks stay. A stored week that has no rows any more is
    replaced by a row without values, which ``read_revenue_weeks`` leaves out.
    Returns the recomputed rows, read back.
    """
    if first_week > last_week:
        raise ValueError("first_week must not exceed last_week")
    spark = events.sparkSession
    in_range = F.col("week").between(first_week, last_week)
    summary = sessions.session_summary(events)
    rows = metrics.revenue_by_product_week(summary).where(in_range).select("product", "purchases", "revenue", "week")
    weeks = read_revenue_weeks(spark, table_path).where(in_range).select("week").distinct().collect()
    stored = spark.createDataFrame(weeks, "week long")
    writer = rows.join(stored, "week", "full").write.mode("overwrite").partitionBy("week")
    writer.option("partitionOverwriteMode", "dynamic").parquet(table_path)
    return read_revenue_weeks(spark, table_path).where(in_range).select("product", "week", "purchases", "revenue")


def read_fragment_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """All fragment partials of a state folder: the latest base plus the batches after it.

    Older batch folders, already merged into the base, are not read, so the
    cost of reading the state is bounded by the base and at most
    ``compact_every`` batches.
    """
    root = state_dir.rstrip("/")
    bases = storage.committed_parts(spark, root, "base")
    base = bases[-1] if bases else None
    paths = [f"{root}/base={base}"] if base is not None else []
    paths += [f"{root}/batch={b}" for b in storage.committed_parts(spark, root, "batch") if base is None or b > base]
    return spark.read.parquet(*paths).select(*sessions.PARTIAL_COLUMNS)


def refresh_sessions(
    new_events: DataFrame,
    state_dir: str,
    table_path: str,
    batch_id: int,
    compact_every: int | None = 20,
) -> DataFrame:
    """Merge newly arrived events into the stored session table.

    ``state_dir`` holds the fragment partials of every earlier batch, one
    folder per batch id. This batch's events are reduced to partials and
    stored under ``batch=<batch_id>`` (replacing that folder, so a rerun of
    the same batch counts once); batch ids must increase. Every
    ``compact_every`` batches the merged partials are written as
    ``base=<batch_id>`` and later reads start from there (nothing is
    deleted; old batch folders are simply no longer read). Each session the
    batch touches is then
    recomputed by merging all of its partials, so a late row can change its
    steps, product, amount, user or kept week; untouched sessions keep their
    stored rows. Only the small partials are read back, never the raw events.
    The table is written as a new snapshot version, so a failed run leaves
    the previous table readable and can simply be rerun.
    """
    spark = new_events.sparkSession
    batch_path = f"{state_dir.rstrip('/')}/batch={batch_id}"
    sessions.fragment_partials(new_events).write.mode("overwrite").parquet(batch_path)
    fresh = spark.read.parquet(batch_path)
    touched = fresh.select(F.struct(F.col("_frag.session_id").alias("session_id")).alias("_s")).distinct()
    state = read_fragment_state(spark, state_dir)
    if compact_every and (batch_id + 1) % compact_every == 0:
        merged_state = sessions.merge_partials(state)
        merged_state.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/base={batch_id}")
        state = read_fragment_state(spark, state_dir)
    affected = state.withColumn("_s", F.struct(F.col("_frag.session_id").alias("session_id"))).join(
        touched, "_s", "left_semi"
    )
    recomputed = sessions.sessions_from_fragments(sessions.merge_partials(affected.drop("_s")))
    previous = storage.read_snapshot(spark, table_path)
    if previous is None:
        merged = recomputed
    else:
        kept = previous.withColumn("_s", F.struct("session_id")).join(touched, "_s", "left_anti").drop("_s")
        merged = kept.unionByName(recomputed)
    return storage.write_snapshot(merged.select(*sessions.SESSION_COLUMNS), table_path)
