"""Streaming jobs give the batch answer whatever the batches, also across a restart."""

from collections import Counter

from pyspark.sql import functions as F

from clickflow.operators import metrics, sessions
from clickflow.plans import tables
from clickflow.streaming import ingest, volume
from clickflow.streaming import sessions as stream_sessions
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def split_arrivals(spark, data_dir, folder, parts):
    """Write the odd events as ``parts`` files, one per range of arrival times."""
    raw = tables.table(spark, str(data_dir / "odd"), "web_events")
    raw.repartitionByRange(parts, "ingested_at").write.mode("overwrite").parquet(folder)
    return sorted(p for p in __import__("pathlib").Path(folder).glob("part-*.parquet"))


def test_ingest_restart_stores_each_row_once(spark, data_dir, tmp_path):
    files = split_arrivals(spark, data_dir, str(tmp_path / "all"), 4)
    src = tmp_path / "src"
    src.mkdir()
    for f in files[:2]:
        (src / f.name).write_bytes(f.read_bytes())
    ingest.start_ingest(spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"), 1).awaitTermination()
    ingest.start_ingest(spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"), 1).awaitTermination()
    for f in files[2:]:
        (src / f.name).write_bytes(f.read_bytes())
    ingest.start_ingest(spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"), 1).awaitTermination()
    got = ingest.read_ingested(spark, str(tmp_path / "t"))
    assert bag(got) == bag(tables.events(spark, str(data_dir / "odd")))


def test_session_maintenance_equals_batch(spark, data_dir, tmp_path):
    files = split_arrivals(spark, data_dir, str(tmp_path / "all"), 3)
    src = tmp_path / "src"
    src.mkdir()
    # Deliver the latest arrivals first, so late rows reopen sessions already stored.
    for f in reversed(files[1:]):
        (src / f.name).write_bytes(f.read_bytes())
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    reports = ["funnel_conversion", "revenue_by_product_week"]
    stream_sessions.start_session_maintenance(spark, str(src), out, ckpt, reports, 1).awaitTermination()
    (src / files[0].name).write_bytes(files[0].read_bytes())
    stream_sessions.start_session_maintenance(spark, str(src), out, ckpt, reports, 1).awaitTermination()
    events = tables.events(spark, str(data_dir / "odd"))
    assert bag(stream_sessions.read_sessions(spark, out)) == bag(sessions.session_table(events))
    summary = sessions.session_summary(events)
    assert bag(stream_sessions.read_report(spark, out, "funnel_conversion")) == bag(metrics.funnel_conversion(summary))
    assert bag(stream_sessions.read_report(spark, out, "revenue_by_product_week")) == bag(
        metrics.revenue_by_product_week(summary)
    )
    batches = sorted(p.name for p in (tmp_path / "ckpt" / "fragments").iterdir() if p.name.startswith("batch="))
    assert batches == ["batch=0", "batch=1", "batch=2"]


def test_hourly_volume_finalises_hours(spark, data_dir, tmp_path):
    files = split_arrivals(spark, data_dir, str(tmp_path / "all"), 3)
    q = volume.start_hourly_volume(spark, str(tmp_path / "all"), str(tmp_path / "h"), str(tmp_path / "c"), "2 hours", 1)
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "h"))
    assert got.count() > 0
    events = tables.events(spark, str(data_dir / "odd")).where(F.col("event_timestamp").isNotNull())
    assert got.agg(F.sum("events")).first()[0] <= events.count()
    assert got.groupBy("hour_start").count().where("count > 1").count() == 0
    assert len(files) == 3


def test_hourly_volume_drops_rows_later_than_the_allowance(spark, tmp_path):
    import datetime as dt
    import os

    from clickflow.sources.events import RAW_SCHEMA

    def at(h, m):
        return int(dt.datetime(2024, 11, 4, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def rows(times):
        # made-up events: one parameter each, one device
        return [
            (t, "page_view", [("step", (None, "landing"))], None, "d1", 1, "20241104", "WEB", dt.datetime(2024, 11, 4, 23))
            for t in times
        ]

    batches = {"a": [at(10, 5), at(10, 40), at(11, 10), at(14, 30)], "b": [at(13, 20)], "c": [at(10, 50)]}
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    for i, (name, times) in enumerate(batches.items()):
        spark.createDataFrame(rows(times), RAW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "src" / name))
        part = next((tmp_path / "src" / name).glob("part-*.parquet"))
        target = arrivals / f"{name}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    q = volume.start_hourly_volume(spark, str(arrivals), str(tmp_path / "h"), str(tmp_path / "c"), "2 hours", 1)
    q.awaitTermination()
    got = {r.hour_start.hour: r.events for r in spark.read.parquet(str(tmp_path / "h")).collect()}
    # the first file moves the watermark to 12:30, so the second batch finalises
    # hours 10 and 11; the 10:50 row of the third file comes after that and is dropped
    assert got == {10: 2, 11: 1}


def test_a_clock_in_the_future_drops_no_later_hours(spark, tmp_path):
    import datetime as dt

    from clickflow.sources.events import RAW_SCHEMA

    utc = dt.timezone.utc
    start = dt.datetime(2024, 11, 4, tzinfo=utc)

    def event(sent, arrived):  # made-up event of one device
        return (int(sent.timestamp() * 1000), "page_view", None, None, "d1", 1, "20241104", "WEB", arrived)

    wrong = event(dt.datetime(2032, 1, 1, tzinfo=utc), start)
    src = str(tmp_path / "src")
    for hour in range(0, 12, 3):
        at = [start + dt.timedelta(hours=hour + k) for k in range(3)]
        rows = [event(t, t + dt.timedelta(minutes=1)) for t in at] + [wrong] * (hour == 0)
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    volume.start_hourly_volume(spark, src, str(tmp_path / "h"), str(tmp_path / "c"), "2 hours", 1).awaitTermination()
    volume.start_clock_ahead(spark, src, str(tmp_path / "a"), str(tmp_path / "ac")).awaitTermination()
    hours = sorted(r.hour_start.hour for r in spark.read.parquet(str(tmp_path / "h")).collect())
    assert hours == list(range(9))  # the last hours are not final yet
    assert spark.read.parquet(str(tmp_path / "a")).count() == 1


def test_checkout_list_follows_late_rows_timers_and_restarts(spark, tmp_path):
    import time

    from clickflow.sources.events import RAW_SCHEMA
    from clickflow.streaming import checkouts

    old, soon = 1_736_164_800_000, int(time.time() * 1000) + 3_600_000
    hour, paths = 3_600_000, [str(tmp_path / name) for name in ("src", "changes", "checkpoint", "list")]

    def arrive(*rows):  # made-up steps of sessions: (session, step, time)
        events = [(at, "e", [("step", (None, s))], None, f"d{i}", i, "20250106", "WEB", None) for i, s, at in rows]
        spark.createDataFrame(events, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(paths[0])
        checkouts.start_checkout_watch(spark, *paths[:3]).awaitTermination()
        return found(ended=False)

    def found(ended):
        rows = checkouts.store_abandoned_checkouts(spark, *paths[1::2], ended=ended).collect()
        return {r.session_id: (r.user_pseudo_id, r.checkout_ms, r.purchased_ms) for r in rows}

    almost = soon - 2 * hour + 25_000  # its wait is over in 25 seconds
    first = arrive((1, "checkout", old), (2, "checkout", old), (3, "purchase", old + 5), (4, "checkout", soon), (5, "checkout", almost))
    assert first == {1: ("d1", old, None), 2: ("d2", old, None)}
    assert found(ended=True) == first | {4: ("d4", soon, None), 5: ("d5", almost, None)}
    time.sleep(max(0, (almost + hour) / 1000 - time.time()) + 1)
    # Late rows: 1 had paid in time, 2 came back and paid after two hours, 3 had checked out before.
    second = arrive((1, "purchase", old + hour), (2, "checkout", old + 9), (2, "purchase", old + 2 * hour), (3, "checkout", old))
    assert second == {2: ("d2", old + 9, old + 2 * hour), 5: ("d5", almost, None)}


def test_checkout_list_keeps_up_with_many_sessions(spark, tmp_path):
    import time

    from clickflow.sources.events import RAW_SCHEMA
    from clickflow.streaming import checkouts

    old, hour, n = 1_736_164_800_000, 3_600_000, 60_000
    steps = [(i, "checkout", old + i) for i in range(n)] + [(i, "purchase", old + i + hour) for i in range(0, n, 2)]
    steps += [(1, "checkout", 2**63 - 1)]  # a device clock that is far off
    # Made-up events.
    events = [(at, "e", [("step", (None, s))], None, f"d{i}", i, "20250106", "WEB", None) for i, s, at in steps]
    src, changes, checkpoint, table = [str(tmp_path / name) for name in ("src", "changes", "checkpoint", "list")]
    spark.createDataFrame(events, RAW_SCHEMA).write.parquet(src)
    began = time.monotonic()
    checkouts.start_checkout_watch(spark, src, changes, checkpoint).awaitTermination()
    listed = checkouts.store_abandoned_checkouts(spark, changes, table)
    assert listed.count() == n // 2 - 1  # the checkout of session 1 still waits
    assert time.monotonic() - began < 60
