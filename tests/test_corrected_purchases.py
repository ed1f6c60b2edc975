"""Repaired events, the purchase ledger, campaign credit and published figures, on made-up events."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickflow.operators import campaigns, publication, repair, revenue
from clickflow.plans import jobs, tables
from clickflow.sources.events import EVENT_SCHEMA, RAW_SCHEMA
from tests.compare import spark_rows

DAY = 86_400_000
NOON = 1_736_164_800_000  # Monday 2025-01-06 12:00 UTC


def references(spark):
    steps = spark.createDataFrame([("check-out",), ("login-options",)], "step string")
    catalog = spark.createDataFrame([("PRD-1", "toys"), ("PRD-2", None)], "product string, category string")
    rate = (dt.date(2025, 1, 3), dt.datetime(2025, 1, 3, 16))
    rates = spark.createDataFrame([("EUR", *rate, 0.5)], "currency string, rate_date date, published_at timestamp, units_per_usd double")
    return steps, catalog, rates


def test_repair_changes_only_misspelt_values_and_only_once(spark):
    sent = [
        [("step", (None, " Login_Options")), ("step", (None, "cart")), ("step", (None, None)), ("note", (None, "PRD 1"))],
        [("product", (None, "prd-1 ")), ("amount", (None, "-40")), ("currency", (None, "usd")), ("amount", (None, "4.0"))],
        [("currency", (None, "US$")), ("amount", (7, "8")), ("amount", (None, "99999999999")), ("currency", (3, "Eur"))],
        [("step", None), None, ("step", (None, "--")), ("step", (None, "CHECK‑OUT"))],
        [],
        None,
    ]
    right = [
        [("step", (None, "login-options")), ("step", (None, "cart")), ("step", (None, None)), ("note", (None, "PRD 1"))],
        [("product", (None, "PRD-1")), ("amount", (-40, None)), ("currency", (None, "USD")), ("amount", (None, "4.0"))],
        [("currency", (None, "US$")), ("amount", (7, "8")), ("amount", (None, "99999999999")), ("currency", (3, "EUR"))],
        [("step", None), None, ("step", (None, "--")), ("step", (None, "check-out"))],
        [],
        None,
    ]
    table = lambda lists: spark.createDataFrame([(i, "e", p, None, "d", 1) for i, p in enumerate([*lists, lists[0]])], EVENT_SCHEMA)
    known = repair.known_values(*references(spark))
    repaired = repair.repair_events(table(sent), known)
    assert repaired.schema == table(sent).schema
    assert spark_rows(repaired) == spark_rows(table(right)) == spark_rows(repair.repair_events(repaired, known))


def buy(product, amount, currency, at=NOON, session=1, arrived=0):
    params = [("product", (None, product)), ("amount", amount), ("currency", (None, currency))]
    when = dt.datetime(2025, 1, 7) + dt.timedelta(hours=arrived)
    return (at, "purchase", params, None, "d", session, "20250106", "WEB", when)


def test_ledger_books_each_purchase_once_or_says_why_not(spark, tmp_path):
    rows = [
        buy("prd-1", (None, "10"), "eur"),
        buy("prd-1", (None, "10"), "eur", arrived=5),
        buy("PRD-2", (-3, None), "USD", session=None),
        buy("PRD-2", (3, None), "USD", at=None),
        buy("PRD-2", (None, None), "USD"),
        buy("PRD-9", (3, None), "USD"),
        buy("PRD-1", (3, None), "EUR", at=NOON - 7 * DAY),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    steps, catalog, rates = references(spark)
    known = repair.known_values(steps, catalog, rates)
    for _ in range(2):  # a second run replaces the first
        booked = jobs.store_purchase_ledger(raw, known, catalog, rates, str(tmp_path / "ledger"))
    assert spark_rows(booked) == {
        (NOON, "d", 1, "PRD-1", "toys", 10, "EUR", 20.0): 1,
        (NOON, "d", None, "PRD-2", None, -3, "USD", -3.0): 1,
    }
    rejected = spark.read.parquet(str(tmp_path / "ledger")).where("outcome = 'rejected'")
    assert sorted(r.reason for r in rejected.collect()) == ["no_amount", "no_rate", "no_time", "unknown_product"]


def test_campaign_sources_are_read_from_the_query(spark):
    urls = {
        "https://x.io/a?utm_source=News&b=1": "News",
        "https://x.io/a?b=1&utm_source=&utm_source=a%20b#utm_source=c": "a%20b",
        "https://x.io/a#x?utm_source=late": "late",
        "https://x.io/a?xutm_source=no&UTM_SOURCE=no?utm_source=no": None,
        "https://x.io/utm_source=no": None,
    }
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", campaigns.campaign_source("url").alias("s"))
    assert {r.url: r.s for r in rows.collect()} == urls


def test_purchases_take_the_last_touch_within_the_limit(spark):
    draw = random.Random(4)
    time = lambda: NOON + draw.randrange(0, 40 * DAY, DAY // 48)  # half hours, so many are equal
    device = lambda: draw.choice(["busy", "busy", "a", "b", "c", "d"])
    touched = [(device(), time(), draw.choice("xyz")) for _ in range(150)]
    bought = [(i, device(), draw.choice([time(), time(), time(), None])) for i in range(300)]
    marks = spark.createDataFrame(touched, "user_pseudo_id string, event_timestamp long, source string")
    marks = marks.groupBy("user_pseudo_id", "event_timestamp").agg(F.min("source").alias("source"))
    purchases = spark.createDataFrame(bought, "id long, user_pseudo_id string, event_timestamp long")
    got = {r.id: r.source for r in campaigns.with_last_touch(purchases, marks, 5 * DAY).collect()}
    for i, who, at in bought:
        found = [(-t, s) for d, t, s in touched if d == who and at is not None and at - 5 * DAY <= t <= at]
        assert got[i] == (min(found)[1] if found else None)
    assert len(got) == 300


def test_published_figures_equal_final_ones_when_all_rows_were_in_time(spark, data_dir):
    raw = tables.raw_events(spark, str(data_dir / "odd"))
    rows = publication.published_funnel_drift(raw, delay_days=100_000).collect()
    assert rows and all(r.published_total == r.final_total and r.published_rate == r.final_rate for r in rows)


def test_a_late_event_moves_a_session_to_an_earlier_week(spark):
    def step(at, arrived, name):
        when = dt.datetime.fromtimestamp(arrived / 1000, dt.timezone.utc)
        return (at, "e", [("step", (None, name))], None, "d", 1, "20250106", "WEB", when)

    rows = [step(NOON, NOON, "landing"), step(NOON - DAY, NOON + 8 * DAY, "landing"), step(NOON + 1, NOON + 9 * DAY, "late")]
    got = publication.published_funnel_drift(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    figures = {(r.step, r.year, r.week): tuple(r)[3:] for r in got}
    assert figures == {("landing", 2025, 2): (1, 0, 0.0, None), ("landing", 2025, 1): (0, 1, None, 0.0)}


def test_purchase_attempts_include_those_without_a_value(spark):
    events = spark.createDataFrame([buy("P", (None, None), "USD"), buy("P", (1, None), "USD")], RAW_SCHEMA)
    assert revenue.purchase_attempts(events).count() == 2 and revenue.purchase_events(events).count() == 1
