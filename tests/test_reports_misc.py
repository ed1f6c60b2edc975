"""Reports without reference SQL, checked by round trips and brute force."""

from collections import Counter

from pyspark.sql import functions as F

from clickflow.operators import metrics, quality, sessions, traffic
from clickflow.plans import reports, tables
from clickflow.sources.events import EVENT_SCHEMA
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_preview_events_returns_loaded_rows(spark, data_dir):
    d = str(data_dir / "odd")
    loaded = bag(tables.events(spark, d))
    for n in (0, 3, 10):
        got = bag(reports.preview_events(spark, d, n))
        assert sum(got.values()) == n
        assert not got - loaded


def test_preview_is_the_first_rows_in_order(spark, data_dir):
    d = str(data_dir / "sf0.001")
    got = [tuple(norm(x) for x in r) for r in reports.preview(spark, d, 5).collect()]
    events = tables.events(spark, d).toPandas()
    events = events.sort_values(["event_timestamp", "session_id", "user_pseudo_id", "event_name"], na_position="last")
    assert [r[0] for r in got] == list(events.event_timestamp.head(5))


def test_without_bots_equals_conversion_over_human_sessions(spark, data_dir):
    d = str(data_dir / "sf0.01")
    events = tables.events(spark, d)
    bots = [r[0] for r in traffic.bot_sessions(events).where("is_bot").select("session_id").collect()]
    assert bots
    human = events.where(~F.col("session_id").isin(bots) | F.col("session_id").isNull())
    want = bag(metrics.funnel_conversion(sessions.session_summary(human)))
    assert bag(reports.funnel_conversion_without_bots(spark, d)) == want


def test_quality_report_summarises_the_checks(spark, data_dir):
    d = str(data_dir / "odd")
    summary = {r["check"]: (r["violations"], r["passed"]) for r in reports.data_quality_report(spark, d).collect()}
    sums = {
        "check_completeness": reports.check_completeness(spark, d).agg(F.sum("violations")).first()[0],
        "check_value_types": reports.check_value_types(spark, d).agg(F.sum("violations")).first()[0],
    }
    counts = {
        name: getattr(reports, name)(spark, d).count()
        for name in ("check_ranges", "check_session_uniqueness", "check_purchase_congruence", "check_step_order")
    }
    expected = {**sums, **counts}
    assert set(summary) == set(quality.CHECKS)
    for name, v in expected.items():
        assert summary[name] == (v, v == 0)


def test_register_view_and_json_round_trip(spark, data_dir):
    d = str(data_dir / "sf0.001")
    assert bag(reports.register_view(spark, d)) == bag(reports.flatten_params(spark, d))
    assert bag(reports.write_json_records(spark, d)) == bag(reports.funnel_conversion(spark, d))


def test_conversion_by_platform_splits_the_pooled_conversion(spark, data_dir):
    d = str(data_dir / "sf0.01")
    by_platform = reports.funnel_conversion_by_platform(spark, d)
    pooled = {(r.step, r.week): (r.total, r.dropped) for r in reports.funnel_conversion(spark, d).collect()}
    summed = {
        (r.step, r.week): (r.t, r.dr)
        for r in by_platform.groupBy("step", "week").agg(F.sum("total").alias("t"), F.sum("dropped").alias("dr")).collect()
    }
    assert summed == pooled
    raw = (
        tables.raw_events(spark, d)
        .where(F.size("event_params") > 0)
        .select(F.col("session_id").cast("string").alias("session_id"), "event_timestamp", "platform")
        .toPandas()
    )
    raw["null_t"] = raw.event_timestamp.isna()
    raw = raw.sort_values(["session_id", "null_t", "event_timestamp", "platform"], na_position="last")
    first = raw.groupby("session_id", dropna=False).platform.first()
    attrs = sessions.session_attribute(tables.raw_events(spark, d), "platform")
    got = {str(r.session_id): r.platform for r in attrs.collect() if r.session_id is not None}
    assert got == {k: v for k, v in first.items() if isinstance(k, str)}


def test_clean_and_quarantined_events_split_the_input(spark, data_dir):
    events = tables.events(spark, str(data_dir / "odd"))
    clean = quality.clean_events(events)
    bad = quality.quarantined_events(events)
    assert bag(clean.unionByName(bad.drop("reason"))) == bag(events)
    assert bad.where("reason is null").count() == 0


def test_every_device_of_a_flagged_session_is_named(spark):
    # a made-up session that two devices send many events for within milliseconds
    rows = [(1_700_000_000_000 + i // 4, "e", [], None, f"d{i % 2}", 1) for i in range(200)]
    rows += [(1_700_000_000_000 + i * 60_000, "e", [], None, "d9", 2) for i in range(60)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    flags = traffic.with_devices(traffic.bot_sessions(events), events)
    assert {(r.session_id, r.device, r.device_events) for r in flags.where("is_bot").collect()} == {(1, "d0", 100), (1, "d1", 100)}
    assert {tuple(r) for r in traffic.bot_devices(flags).collect()} == {("d0", 1, 100), ("d1", 1, 100)}
