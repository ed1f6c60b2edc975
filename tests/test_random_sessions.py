"""Session roll-ups against a plain-Python brute force on random events.

The events are made up for the test: few sessions and devices, times that
tie and cross week and year ends, NULLs everywhere, repeated keys.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickflow.operators import metrics, sessions
from clickflow.sources.events import EVENT_SCHEMA
from tests.compare import norm

BASE = int(dt.datetime(2024, 12, 29, 22, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
KEYS = ["step", "product", "amount", "currency", "page", None]
STEPS = ["landing", "checkout", "purchase", "Landing", None]


def random_events(rng, n=80):
    out = []
    for _ in range(n):
        ts = None if rng.random() < 0.08 else BASE + rng.choice([0, 1, 1, 2]) * rng.randrange(0, 3 * 86_400_000)
        k = rng.choice([0, 0, 1, 2, 3, 4])
        params = None if rng.random() < 0.05 else []
        for _ in range(k if params is not None else 0):
            key = rng.choice(KEYS)
            if key == "amount":
                value = (rng.choice([None, -3, 0, 7, 12]), rng.choice([None, None, "9"]))
            elif key == "step":
                value = (None, rng.choice(STEPS))
            else:
                value = (None, rng.choice([None, "A", "B", "usd"]))
            params.append((key, value))
        out.append((ts, "e", params, None, rng.choice(["d1", "d2", "d3"]), rng.choice([None, 1, 2, 3, 4])))
    return out


def _iso(ts):
    if ts is None:
        return None, None
    d = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()
    return d.year, d.isocalendar()[1]


def brute_session_table(events, span="fragment"):
    flat = []
    for ts, _, params, _, user, sid in events:
        for pos, (key, (iv, sv)) in enumerate(params or []):
            flat.append((ts, pos, key, iv, sv, user, sid))
    by_session = defaultdict(list)
    for r in flat:
        by_session[r[6]].append(r)

    def order(r):
        return (r[0] is None, r[0] or 0, r[1], r[4] is not None, r[4] or "")

    out = []
    for sid, rows in by_session.items():
        first = min(rows, key=lambda r: (r[0] is None, r[0] or 0, r[5]))
        year, week = _iso(first[0])
        if span == "fragment":
            rows = [r for r in rows if _iso(r[0]) == (year, week)]
        rows = sorted(rows, key=order)
        steps = [r[4] for r in rows if r[2] == "step"] or None
        products = "".join(r[4] for r in rows if r[2] == "product" and r[4] is not None) or None
        amounts = [r[3] for r in rows if r[2] == "amount" and r[3] is not None]
        currency = "".join(r[4] for r in rows if r[2] == "currency" and r[4] is not None) or None
        out.append((sid, first[5], week, year, steps, products, sum(amounts) if amounts else None, currency))
    return Counter(tuple(norm(x) for x in r) for r in out)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("span", ["fragment", "whole"])
def test_session_table_matches_brute_force(spark, seed, span):
    events = random_events(random.Random(seed))
    df = spark.createDataFrame(events, EVENT_SCHEMA).repartition(3)
    got = Counter(tuple(norm(x) for x in r) for r in sessions.session_table(df, span=span).collect())
    assert got == brute_session_table(events, span)


@pytest.mark.parametrize("seed", range(4))
def test_summary_agrees_with_table(spark, seed):
    events = random_events(random.Random(100 + seed), 120)
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    a = metrics.funnel_conversion(sessions.summarize_sessions(sessions.session_table(df)))
    b = metrics.funnel_conversion(sessions.session_summary(df))
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_results_do_not_depend_on_time_zone_or_partitions(spark, data_dir):
    from clickflow.plans import tables

    events = tables.events(spark, str(data_dir / "sf0.001"))
    base = Counter(map(tuple, metrics.funnel_conversion(sessions.session_summary(events)).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shuffled = events.repartition(5).sortWithinPartitions("user_pseudo_id")
        other = Counter(map(tuple, metrics.funnel_conversion(sessions.session_summary(shuffled)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == base


@pytest.mark.parametrize("seed", range(4))
def test_step_rows_give_the_pairs_of_the_step_lists(spark, seed):
    from clickflow.operators import quality

    events = random_events(random.Random(200 + seed), 120)
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    want_pairs, want_exits = Counter(), Counter()
    for sid, _, week, _, steps, *_ in brute_session_table(events).elements():
        steps = list(steps or [])
        for a, b in zip(steps, steps[1:]):
            want_pairs[(sid, week, a, b)] += 1
        if steps:
            want_exits[(sid, steps[-1])] += 1
    rows = sessions.kept_step_rows(df)
    got_pairs = Counter(tuple(r) for r in quality.adjacent_steps(rows).collect())
    got_exits = Counter((r.session_id, r.step) for r in rows.where("is_last").collect())
    assert got_pairs == want_pairs
    assert got_exits == want_exits


@pytest.mark.parametrize("seed", range(3))
def test_ordered_funnel_matches_greedy_matching(spark, seed):
    from clickflow.operators import paths

    rng = random.Random(300 + seed)
    events = random_events(rng, 150)
    funnel = ["landing", "checkout", "purchase"]
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    want = Counter()
    weeks = set()
    for sid, _, week, _, steps, *_ in brute_session_table(events).elements():
        weeks.add(week)
        depth = 0
        for s in steps or []:
            if depth < len(funnel) and s == funnel[depth]:
                depth += 1
        for k in range(depth):
            want[(week, funnel[k])] += 1
    got = paths.ordered_funnel_by_week(df, funnel).collect()
    assert {r.week for r in got} == weeks
    assert Counter({(r.week, r.step): r.sessions for r in got if r.sessions}) == want
