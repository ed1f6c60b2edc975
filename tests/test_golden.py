"""Known answers on a hand-built clean funnel and on hand-built edge cases."""

from collections import Counter

import pytest

from clickflow.operators import event_metrics, flatten, metrics, quality, sessions, users
from tests.compare import norm
from tests.fixtures import CLEAN_FUNNEL, EDGE_CASES, events_df, funnel_df


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def expect(*rs):
    return Counter(tuple(norm(x) for x in r) for r in rs)


@pytest.fixture(scope="module")
def clean(spark):
    return events_df(spark, CLEAN_FUNNEL)


@pytest.fixture(scope="module")
def edges(spark):
    return events_df(spark, EDGE_CASES)


def test_clean_flat_rows(clean):
    assert flatten.flat_rows(clean).count() == 26


def test_clean_revenue(clean):
    s = sessions.session_summary(clean)
    assert rows(metrics.revenue_by_product_week(s)) == expect(("A", 10, 1, 100), ("B", 11, 2, 120))
    assert rows(event_metrics.revenue_from_events(flatten.flat_rows(clean))) == expect(("A", 100, 1, 10), ("B", 120, 2, 11))


def test_clean_reach_and_conversion(clean):
    s = sessions.session_summary(clean)
    assert rows(metrics.step_reach_by_week(s)) == expect((3, 2, 1, 1, 1, 2023, 10), (3, 3, 1, 0, 2, 2023, 11))
    assert rows(metrics.step_conversion(s, "landing")) == expect(
        (3, 1, 66.67, "landing", 10, 2023), (3, 0, 100.0, "landing", 11, 2023)
    )
    assert rows(metrics.step_conversion_unrounded(s, "landing")) == expect(
        (3, 1, 66.66666666666666, "landing", 2023, 10), (3, 0, 100.0, "landing", 2023, 11)
    )
    m5 = expect(
        (3, 1, 66.67, "landing", 10, 2023), (2, 1, 50.0, "checkout", 10, 2023), (1, 0, 100.0, "login-options", 10, 2023),
        (1, 0, 100.0, "sign-up", 10, 2023), (1, 1, 0.0, "purchase", 10, 2023), (3, 0, 100.0, "landing", 11, 2023),
        (3, 0, 100.0, "checkout", 11, 2023), (1, 1, 0.0, "login-options", 11, 2023), (2, 2, 0.0, "purchase", 11, 2023),
    )
    assert rows(metrics.funnel_conversion(s)) == m5
    e4 = metrics.funnel_conversion_from_paths(sessions.step_path_summary(clean))
    assert rows(e4) == Counter({k[:5]: v for k, v in m5.items()})


def test_clean_events_route(clean):
    assert rows(event_metrics.distinct_users_by_step_week(flatten.flat_rows(clean))) == expect(
        ("landing", 2, 10), ("checkout", 2, 10), ("login-options", 1, 10), ("sign-up", 1, 10), ("purchase", 1, 10),
        ("landing", 3, 11), ("checkout", 3, 11), ("login-options", 1, 11), ("purchase", 2, 11),
    )
    e3 = metrics.step_conversion_from_paths(sessions.step_path_summary(clean), "sign-up")
    assert rows(e3) == expect((10, 1, 0, 100.0, "sign-up"), (11, 0, 0, None, "sign-up"))


def test_clean_checks_pass(spark, clean):
    events = clean
    flat = flatten.flat_rows(clean)
    assert all(v == 0 for _, v in quality.check_completeness(events).collect())
    assert all(v == 0 for _, v in quality.check_value_types(flat).collect())
    assert quality.check_ranges(flat).count() == 0
    assert quality.check_session_uniqueness(events).count() == 0
    assert quality.check_purchase_congruence(sessions.purchase_flags(clean)).count() == 0
    assert quality.check_step_order(sessions.kept_step_rows(clean), funnel_df(spark)).count() == 0


def test_edge_session_table(edges):
    got = rows(sessions.session_table(edges))
    assert got == expect(
        (10, "u1", 10, 2023, ["purchase", "purchase"], "AB", 30, "USDUSD"),
        (11, "u2", 10, 2023, ["landing"], None, None, None),
        (13, "u4", 10, 2023, None, None, None, None),
        (14, "u5", 10, 2023, ["landing", None], None, None, None),
        (None, "u6", 10, 2023, ["landing", "checkout"], None, None, None),
        (15, "u8", 52, 2022, ["landing"], None, None, None),
        (16, "u9", 52, 2023, ["landing"], None, None, None),
        (17, "u10", 52, 2023, ["landing", "checkout"], None, None, None),
        (18, "u11", 10, 2023, ["checkout", "landing", "landing"], None, None, None),
        (19, "u12", 10, 2023, ["purchase"], None, -5, "USD"),
        (20, "u13", None, None, ["landing"], None, None, None),
        (21, "u14", 10, 2023, None, None, None, None),
    )


def test_edge_summary_matches_table(edges):
    full = sessions.summarize_sessions(sessions.session_table(edges))
    direct = sessions.session_summary(edges)

    def canon(df):
        return Counter(
            (r.session_id, r.week, r.year, tuple(sorted(r.step_set)), r.last_step, r.product, r.amount, r.currency)
            for r in df.collect()
        )

    assert canon(full) == canon(direct)


def test_edge_metrics(edges):
    s = sessions.session_summary(edges)
    assert rows(metrics.revenue_by_product_week(s)) == expect(("AB", 10, 1, 30))
    assert rows(metrics.step_reach_by_week(s)) == expect(
        (4, 2, 0, 0, 2, 2023, 10), (1, 0, 0, 0, 0, 2022, 52), (1, 0, 0, 0, 0, None, None)
    )
    assert rows(metrics.step_conversion(s, "landing")) == expect(
        (4, 2, 50.0, "landing", 10, 2023), (1, 1, 0.0, "landing", 52, 2022), (1, 1, 0.0, "landing", None, None)
    )
    assert rows(metrics.step_conversion(s, "checkout")) == expect(
        (2, 1, 50.0, "checkout", 10, 2023), (1, 1, 0.0, "checkout", 52, 2023)
    )
    assert rows(metrics.funnel_conversion(s)) == expect(
        (4, 2, 50.0, "landing", 10, 2023), (2, 1, 50.0, "checkout", 10, 2023), (2, 2, 0.0, "purchase", 10, 2023),
        (3, 2, 33.33, "landing", 52, 2022), (1, 1, 0.0, "checkout", 52, 2023), (1, 1, 0.0, "landing", None, None),
    )


def test_edge_events_route(edges):
    assert rows(event_metrics.revenue_from_events(flatten.flat_rows(edges))) == expect(("A", 30, 2, 10), ("B", 30, 2, 10), ("C", 5, 1, 11))
    assert rows(event_metrics.distinct_users_by_step_week(flatten.flat_rows(edges))) == expect(
        ("landing", 4, 10), ("checkout", 2, 10), ("purchase", 2, 10), (None, 1, 10), ("landing", 1, 11),
        ("purchase", 1, 11), ("landing", 3, 52), ("checkout", 1, 52), ("landing", 1, None),
    )
    paths = sessions.step_path_summary(edges)
    assert rows(metrics.step_conversion_from_paths(paths, "checkout")) == expect(
        (10, 2, 1, 50.0, "checkout"), (11, 0, 0, None, "checkout"), (52, 1, 1, 0.0, "checkout"),
        (None, 0, 0, None, "checkout"),
    )
    assert rows(metrics.funnel_conversion_from_paths(paths)) == expect(
        (4, 2, 50.0, "landing", 10), (2, 1, 50.0, "checkout", 10), (2, 2, 0.0, "purchase", 10),
        (1, 1, 0.0, "landing", 11), (3, 2, 33.33, "landing", 52), (1, 1, 0.0, "checkout", 52),
        (1, 1, 0.0, "landing", None),
    )


def test_edge_checks(spark, edges):
    events = edges
    flat = flatten.flat_rows(edges)
    assert rows(quality.check_completeness(events)) == expect(
        ("event_timestamp", 1), ("event_name", 0), ("event_params", 2), ("user_pseudo_id", 0), ("session_id", 2)
    )
    assert rows(quality.check_value_types(flat)) == expect(("step", 1), ("product", 0), ("amount", 0), ("currency", 0))
    assert rows(quality.check_ranges(flat)) == expect((19, -5))
    assert rows(quality.check_session_uniqueness(events)) == expect((11, 2), (21, 2))
    assert rows(quality.check_purchase_congruence(sessions.purchase_flags(edges))) == expect((19,))
    assert rows(quality.check_step_order(sessions.kept_step_rows(edges), funnel_df(spark))) == expect(
        (18, "checkout", "landing")
    )


def test_rounding_tie():
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F

    from clickflow.functions.rates import conversion_rate

    spark = SparkSession.getActiveSession()
    got = spark.range(1).select(conversion_rate(F.lit(4000), F.lit(19)).alias("r")).first()["r"]
    assert got == 99.53


def test_hostile_step_name_and_empty_input(spark):
    from tests.fixtures import build

    rows_ = build([(1, "u1", "2023-03-06T10:00", ["it's", "landing"])])
    from clickflow.sources.events import EVENT_SCHEMA

    s = sessions.session_summary(spark.createDataFrame(rows_, EVENT_SCHEMA))
    assert rows(metrics.step_conversion(s, "it's")) == expect((1, 0, 100.0, "it's", 10, 2023))
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert metrics.funnel_conversion(sessions.session_summary(empty)).count() == 0


def test_same_millisecond_steps_ordered_by_position_then_value(spark):
    from clickflow.sources.events import EVENT_SCHEMA

    ts = 1678096800000
    data = [
        (ts, "e", [("step", (None, "checkout")), ("step", (None, "landing"))], None, "u", 1),
        (ts, "e", [("step", (None, "b")), ("step", (None, "a"))], None, "u", 1),
    ]
    table = sessions.session_table(spark.createDataFrame(data, EVENT_SCHEMA))
    assert table.first()["steps"] == ["b", "checkout", "a", "landing"]


def test_devices_per_step_and_conversion_from_step_paths(spark):
    # made-up sessions: d1 visits twice in one week, d2 once and stops at checkout
    visits = [
        (1, "d1", "2023-03-06T10:00", ["landing", "checkout"]),
        (2, "d1", "2023-03-07T10:00", ["landing", "purchase"]),
        (3, "d2", "2023-03-08T10:00", ["landing", "checkout"]),
    ]
    events = events_df(spark, visits)
    reach = users.step_reach_users_by_week(sessions.session_summary(events)).first().asDict()
    assert [reach[c] for c in ("landing", "checkout", "login_options", "sign_up", "purchase")] == [2, 2, 0, 0, 1]
    paths = sessions.step_path_summary(events)
    assert rows(metrics.step_conversion_from_paths(paths, "checkout")) == expect((10, 2, 2, 0.0, "checkout"))
    assert rows(metrics.step_conversion_from_paths(paths, "sign-up")) == expect((10, 0, 0, None, "sign-up"))
