"""Retention, product conversion and dollar revenue per session, on made-up events with known answers."""

import datetime as dt

import pytest

from clickflow.operators import revenue, search, users
from clickflow.sources.events import EVENT_SCHEMA

UTC = dt.timezone.utc


def ms(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def test_retention_counts_devices_by_first_week(spark):
    seen = [
        ("a", "2024-12-25T10:00", 0), ("a", "2024-12-25T10:00", 0), ("a", "2025-01-08T00:00", 0),
        ("b", "2024-12-29T23:59", 1), ("b", "2024-12-30T00:00", 0), ("c", "2025-01-05T12:00", 0),
        ("c", "2024-12-24T12:00", 31), ("d", None, 0),
    ]
    rows = [
        (device, time and ms(time), dt.datetime.fromisoformat(time or "2025-01-01T00:00") + dt.timedelta(days=late))
        for device, time, late in seen
    ]
    raw = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, ingested_at timestamp")
    got = {(str(r.cohort_week), r.weeks_later): tuple(r)[2:] for r in users.weekly_retention_cohorts(raw).collect()}
    assert got == {
        ("2024-12-23", 0): (2, 2, 100.0),
        ("2024-12-23", 1): (2, 1, 50.0),
        ("2024-12-23", 2): (2, 1, 50.0),
        ("2024-12-30", 0): (1, 1, 100.0),
    }


def view(session, product, key="item_id", name="view_item"):
    return (ms("2025-01-01T10:00"), name, [(key, (None, product))], None, "d", session)


def buy(session, product, amount, currency, day="2025-01-01"):
    params = [("product", (None, product)), ("amount", (amount, None)), ("currency", (None, currency))]
    return (ms(f"{day}T12:00"), "purchase", params, None, "d", session)


def test_active_devices_count_once_in_each_span(spark):
    days = [("a", 1), ("a", 1), ("a", 3), ("b", 9), ("a", 32), ("c", None)]
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(d, n and int((start + dt.timedelta(days=n)).timestamp() * 1000), start + dt.timedelta(days=n or 0)) for d, n in days]
    raw = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, ingested_at timestamp")
    got = {(r.day - start.date()).days: tuple(r)[1:] for r in users.active_devices_by_day(raw).collect()}
    seen = {(d, n) for d, n in days if n}
    count = lambda day, span: len({d for d, n in seen if day - span < n <= day})
    assert got == {day: tuple(count(day, span) for span in (1, 7, 28)) for day in range(1, 33)}
    assert users.active_devices_by_day(raw.limit(0)).count() == 0


def test_searches_lead_to_later_views_and_purchases(spark):
    def event(session, minute, name, key="other", text=None, number=None):
        return (minute and ms("2025-01-01T10:00") + minute * 60_000, name, [(key, (number, text))], None, "d", session)

    events = [
        event(1, 5, "search", "search_term", " Red\u3000"), event(1, 9, "search", "search_term", "red"),
        event(1, 5, "view_item"), event(1, 4, "purchase", "amount", None, 3),
        event(2, 5, "search", "search_term", "RED"), event(2, 4, "view_item"), event(2, 6, "purchase", "amount", None, 3),
        event(3, 5, "search", "search_term", "blue"), event(3, 5, "search", "search_term", " "),
        event(None, 5, "search", "search_term", "red"), event(4, None, "search", "search_term", "red"),
    ]
    got = search.search_to_purchase(spark.createDataFrame(events, EVENT_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("blue", 1, 0, 0), ("red", 2, 1, 1)]


def test_product_conversion_counts_sessions_once(spark):
    events = [
        view(1, "A"), view(1, "A"), view(2, "A", "product"), view(3, "a"), view(4, "A", name="click"), view(None, "A"),
        buy(1, "A", 5, "USD"), buy(5, "A", 5, "USD"), buy(5, "B", 5, "USD"), buy(6, "X", 5, "USD"),
    ]
    catalog = spark.createDataFrame([("A", "shoes"), ("B", None), ("C", "hats")], "product string, category string")
    got = revenue.product_view_to_purchase(spark.createDataFrame(events, EVENT_SCHEMA), catalog)
    assert {tuple(r) for r in got.collect()} == {("A", "shoes", 2, 2, 1, 50.0), ("B", None, 0, 1, 0, None), ("C", "hats", 0, 0, 0, None)}


def test_dollars_use_the_fixing_of_each_purchase(spark):
    events = [
        buy(1, "A", 10, "EUR", "2025-01-02"), buy(1, "A", 10, "EUR", "2025-01-03"), buy(1, "A", 3, "USD", "2025-01-03"),
        buy(1, "A", 10, "EUR", "2025-01-07"), buy(2, "A", 9, "??"), buy(None, "A", 4, "USD"),
    ]
    day = lambda d: dt.date(2025, 1, d)
    at = dt.datetime(2025, 1, 9)
    rates = spark.createDataFrame(
        [("EUR", day(1), 0.5, at), ("EUR", day(3), 0.7, at), ("EUR", day(3), 0.8, at + dt.timedelta(hours=1))],
        "currency string, rate_date date, units_per_usd double, published_at timestamp",
    )
    daily = revenue.daily_amounts(revenue.purchase_events(spark.createDataFrame(events, EVENT_SCHEMA)), "session_id")
    got = {(r.session_id, r.week): tuple(r)[2:] for r in revenue.revenue_in_usd_by_week(revenue.with_usd_rate(daily, rates), "session_id").collect()}
    assert got == {
        (1, 1): (3, pytest.approx(10 / 0.5 + 10 / 0.8 + 3), 0),
        (1, 2): (1, pytest.approx(10 / 0.8), 0),
        (2, 1): (1, None, 1),
        (None, 1): (1, 4.0, 0),
    }
