"""Stored jobs: replacement on rerun, partitioned archive, backfill, refresh, quarantine, pipeline."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow.operators import quality, sessions
from clickflow.plans import jobs, tables
from clickflow.sources import storage
from clickflow.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, conform_events
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path)


def test_ingest_twice_keeps_one_copy(spark, data_dir, out):
    src = tables.table_path(str(data_dir / "sf0.001"), "web_events")
    first = jobs.ingest_events_table(spark, src, f"{out}/events").count()
    second = jobs.ingest_events_table(spark, src, f"{out}/events").count()
    assert first == second == spark.read.parquet(src).count()


def test_archive_reads_back_one_week(spark, data_dir, out):
    events = tables.events(spark, str(data_dir / "odd"))
    jobs.archive_events_by_week(events, f"{out}/archive")
    stored = spark.read.parquet(f"{out}/archive")
    one = stored.where((F.col("year") == 2024) & (F.col("week") == 1)).select(*EVENT_COLUMNS)
    keyed = events.withColumn("d", F.date_from_unix_date(F.floor(F.col("event_timestamp") / 86400000).cast("int")))
    want = keyed.where((F.year("d") == 2024) & (F.weekofyear("d") == 1)).select(*EVENT_COLUMNS)
    assert bag(one) == bag(want)
    nulls = stored.where(F.col("week").isNull()).count()
    assert nulls == events.where(F.col("event_timestamp").isNull()).count()


def test_backfill_replaces_only_its_weeks(spark, data_dir, out):
    events = tables.events(spark, str(data_dir / "sf0.001"))
    full = bag(jobs.backfill_revenue_weeks(events, f"{out}/rev", 1, 53).where("week between 2 and 3"))
    before = bag(jobs.read_revenue_weeks(spark, f"{out}/rev").where("week not between 2 and 3"))
    again = bag(jobs.backfill_revenue_weeks(events, f"{out}/rev", 2, 3))
    after = jobs.read_revenue_weeks(spark, f"{out}/rev")
    assert bag(after.where("week not between 2 and 3")) == before
    assert again == full
    whole = bag(after)
    others = {f: f.stat().st_mtime_ns for f in Path(out).glob("rev/week=*/*.parquet") if f.parent.name not in ("week=2", "week=3")}
    jobs.backfill_revenue_weeks(events, f"{out}/rev", 2, 3)
    assert bag(jobs.read_revenue_weeks(spark, f"{out}/rev")) == whole
    assert others and all(f.stat().st_mtime_ns == written for f, written in others.items())


def test_backfill_empties_a_week_that_lost_its_rows(spark, data_dir, out):
    events = tables.events(spark, str(data_dir / "sf0.001"))
    assert jobs.backfill_revenue_weeks(events.limit(0), f"{out}/rev", 1, 5).count() == 0  # a first run without rows
    assert jobs.backfill_revenue_weeks(events, f"{out}/rev", 1, 5).count() > 0
    others = jobs.backfill_revenue_weeks(events, f"{out}/rev", 44, 52).count()
    assert jobs.backfill_revenue_weeks(events.limit(0), f"{out}/rev", 1, 5).count() == 0
    assert jobs.read_revenue_weeks(spark, f"{out}/rev").count() == others > 0


@pytest.mark.parametrize("cutoff", ["2024-11-20", "2025-01-02", "2025-02-10"])
def test_refresh_equals_rebuild(spark, data_dir, out, cutoff):
    raw = tables.raw_events(spark, str(data_dir / "odd"))
    c = F.lit(cutoff).cast("timestamp")
    old = raw.where(F.col("ingested_at") < c).select(*EVENT_COLUMNS)
    new = raw.where(F.col("ingested_at") >= c).select(*EVENT_COLUMNS)
    first = jobs.refresh_sessions(old, f"{out}/state", f"{out}/sessions", 0)
    assert bag(first) == bag(sessions.session_table(old))
    everything = raw.select(*EVENT_COLUMNS)
    want = bag(sessions.session_table(everything))
    assert bag(jobs.refresh_sessions(new, f"{out}/state", f"{out}/sessions", 1)) == want
    # rerunning the same batch counts it once
    assert bag(jobs.refresh_sessions(new, f"{out}/state", f"{out}/sessions", 1)) == want
    assert storage.committed_versions(spark, f"{out}/sessions") == [1, 2, 3]


def test_refresh_with_compaction_over_many_batches(spark, data_dir, out):
    raw = tables.raw_events(spark, str(data_dir / "sf0.001"))
    days = F.date_format("ingested_at", "yyyyMMdd")
    cuts = ["20241110", "20241201", "20241215", "20250101", "20250120"]
    lo = "00000000"
    for i, hi in enumerate(cuts + ["99999999"]):
        part = raw.where((days >= lo) & (days < hi)).select(*EVENT_COLUMNS)
        table = jobs.refresh_sessions(part, f"{out}/state", f"{out}/sessions", i, compact_every=2)
        lo = hi
    assert bag(table) == bag(sessions.session_table(raw.select(*EVENT_COLUMNS)))
    assert storage.committed_parts(spark, f"{out}/state", "base") == [1, 3, 5]


def test_fragment_partials_rebuild_the_session_table(spark, data_dir):
    events = tables.events(spark, str(data_dir / "odd"))
    halves = events.randomSplit([0.5, 0.5], seed=7)
    partials = sessions.fragment_partials(halves[0]).unionByName(sessions.fragment_partials(halves[1]))
    rebuilt = sessions.sessions_from_fragments(sessions.merge_partials(partials))
    assert bag(rebuilt) == bag(sessions.session_table(events))


def test_quarantine_split_is_a_partition_of_the_input(spark, data_dir, out):
    events = tables.events(spark, str(data_dir / "odd"))
    bad = jobs.quarantine_job(events, f"{out}/q")
    clean = jobs.read_clean_events(spark, f"{out}/q")
    assert bag(bad.drop("reason").unionByName(clean)) == bag(events)
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_timestamp", "null_session", "no_params", "misplaced_value", "negative_amount"}
    assert clean.where(quality.quarantine_reason().isNotNull()).count() == 0


def test_data_quality_job_summary(spark, data_dir, out):
    d = str(data_dir / "odd")
    summary = jobs.data_quality_job(tables.events(spark, d), tables.table(spark, d, "funnel_steps"), f"{out}/dq")
    got = {r["check"]: (r["violations"], r["passed"]) for r in summary.collect()}
    assert set(got) == set(quality.CHECKS)
    ranges = spark.read.parquet(f"{out}/dq/check_ranges").count()
    assert got["check_ranges"] == (ranges, ranges == 0)


def test_pipeline_outputs_and_json(spark, data_dir, out):
    d = str(data_dir / "sf0.001")
    first = bag(jobs.run_pipeline(spark, tables.table_path(d, "web_events"), f"{out}/p"))
    funnel = jobs.run_pipeline(spark, tables.table_path(d, "web_events"), f"{out}/p")
    assert bag(funnel) == first
    lines = [ln for f in Path(f"{out}/p/funnel_conversion_json").glob("part-*") for ln in f.read_text().splitlines()]
    assert len(lines) == funnel.count()
    assert all(set(json.loads(ln)) == {"total", "dropped", "conversion_rate", "step", "week", "year"} for ln in lines)
    assert any(json.loads(ln)["week"] is None for ln in lines) == (funnel.where("week is null").count() > 0)
    for name in ("sessions", "revenue_by_product_week", "step_reach_by_week"):
        assert spark.read.parquet(f"{out}/p/{name}").count() > 0


def test_conform_matches_struct_fields_by_name_and_fails_on_overflow(spark):
    # made-up rows whose struct fields come in another order and whose ints are too wide
    src = spark.createDataFrame(
        [(1, "e", [("step", ("landing", 5))], None, "u", 1, "x")],
        "event_timestamp long, event_name string, "
        "event_params array<struct<key:string,value:struct<string_value:string,int_value:long>>>, "
        "user_id string, user_pseudo_id string, session_id long, extra string",
    )
    got = conform_events(src)
    assert got.schema == EVENT_SCHEMA
    p = got.first()["event_params"][0]
    assert (p["key"], p["value"]["int_value"], p["value"]["string_value"]) == ("step", 5, "landing")
    wide = spark.createDataFrame(
        [(1, "e", [("amount", ("x", 2**40))], None, "u", 1)],
        "event_timestamp long, event_name string, "
        "event_params array<struct<key:string,value:struct<string_value:string,int_value:long>>>, "
        "user_id string, user_pseudo_id string, session_id long",
    )
    with pytest.raises(Exception):
        conform_events(wide).collect()


def test_archive_keeps_long_calendar_keys(spark, data_dir, out):
    stored = jobs.archive_events_by_week(tables.events(spark, str(data_dir / "sf0.001")), f"{out}/archive")
    types = dict(stored.dtypes)
    assert types["year"] == "bigint" and types["week"] == "bigint"


def test_snapshots_ignore_uncommitted_versions(spark, out):
    table = f"{out}/snap"
    assert storage.read_snapshot(spark, table) is None
    storage.write_snapshot(spark.range(3), table)
    # a version folder without Spark's commit marker, as a failed write leaves it
    spark.range(100).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/version=2"
    )
    from pathlib import Path

    for marker in Path(f"{table}/version=2").glob("_SUCCESS"):
        marker.unlink()
    assert storage.committed_versions(spark, table) == [1]
    assert storage.read_snapshot(spark, table).count() == 3
    storage.write_snapshot(spark.range(5), table)
    assert storage.committed_versions(spark, table) == [1, 2]
    assert storage.read_snapshot(spark, table).count() == 5
