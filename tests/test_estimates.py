"""Sketches, samples, graphs and probabilities checked against exact brute force."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickflow.operators import approx, event_metrics, paths, revenue, sessions, traffic, users
from clickflow.plans import tables


@pytest.fixture(scope="module")
def sf01(spark, data_dir):
    return str(data_dir / "sf0.01")


def test_approx_distinct_within_five_percent(spark, sf01):
    flat = tables.flat(spark, sf01)
    exact = {(r[0], r[2]): r[1] for r in event_metrics.distinct_users_by_step_week(flat).collect()}
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_users_by_step_week(flat).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def _exact_quantile(values, q):
    s = np.sort(np.asarray(values))
    n = len(s)
    r = min(max(q, 0.0), 1.0)
    idx = int(np.ceil(r * n)) - 1
    return s[max(idx, 0)]


def test_duration_quantiles_within_rank_bounds(spark, sf01):
    stats = traffic.session_stats(tables.events(spark, sf01))
    pdf = stats.where("session_id is not null and first_ms is not null").select(
        F.weekofyear(F.date_from_unix_date(F.floor(F.col("first_ms") / 86400000).cast("int"))).alias("week"),
        "duration_ms",
    ).toPandas()
    est = approx.approx_session_duration_quantiles(stats).toPandas().set_index("week")
    for week, g in pdf.groupby("week"):
        row = est.loc[week]
        assert row["sessions"] == len(g)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            lo, hi = _exact_quantile(g.duration_ms, q - 0.01), _exact_quantile(g.duration_ms, q + 0.01)
            assert lo <= row[col] <= hi


def test_time_to_purchase_matches_brute_force(spark, sf01):
    flat = tables.flat(spark, sf01)
    pdf = flat.where("key = 'step' and session_id is not null and event_timestamp is not null").select(
        "session_id", "event_timestamp", "string_value"
    ).toPandas()
    want = {}
    for sid, g in pdf.groupby("session_id"):
        lands = g[g.string_value == "landing"].event_timestamp
        if lands.empty:
            continue
        t0 = lands.min()
        buys = g[(g.string_value == "purchase") & (g.event_timestamp >= t0)].event_timestamp
        if not buys.empty:
            want[sid] = buys.min() - t0
    got = {r.session_id: r.t1 - r.t0 for r in approx.time_to_purchase(flat).collect()}
    assert got == want


def test_top_products_bound(spark, sf01):
    purchases = revenue.purchase_events(tables.events(spark, sf01)).where("product is not null")
    counts = purchases.groupBy("product").count().toPandas().set_index("product")["count"]
    got = revenue.approx_top_products(purchases, 20).toPandas()
    n = counts.sum()
    kth = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
    for _, r in got.iterrows():
        assert abs(r.approx_purchases - counts[r["product"]]) <= 0.005 * n
    for p, c in counts.items():
        if c > kth + 0.01 * n:
            assert p in set(got["product"])


def test_sample_is_whole_repeatable_and_nested(spark, sf01):
    events = tables.events(spark, sf01)
    small = traffic.sample_sessions(events, 0.05)
    large = traffic.sample_sessions(events, 0.2)
    s_ids = {r[0] for r in small.select("session_id").distinct().collect()}
    l_ids = {r[0] for r in large.select("session_id").distinct().collect()}
    assert None not in l_ids and s_ids <= l_ids
    per = events.where(F.col("session_id").isin(list(s_ids))).count()
    assert small.count() == per
    total = events.where("session_id is not null").select("session_id").distinct().count()
    assert abs(len(l_ids) - 0.2 * total) <= 0.2 * 0.2 * total
    again = {r[0] for r in traffic.sample_sessions(events.repartition(7), 0.05).select("session_id").distinct().collect()}
    assert again == s_ids


def test_identity_components_match_union_find(spark, sf01):
    events = tables.events(spark, sf01)
    pdf = events.select("user_pseudo_id", "user_id").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a in pdf.itertuples(index=False):
        if d is None:
            continue
        find(("d", d))
        if a is not None:
            ra, rb = find(("d", d)), find(("a", a))
            if ra != rb:
                parent[ra] = rb
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        devs = sorted(n[1] for n in nodes if n[0] == "d")
        accs = [n for n in nodes if n[0] == "a"]
        for d in devs:
            want[d] = (devs[0], len(devs), len(accs))
    got = {r[0]: (r[1], r[2], r[3]) for r in users.identity_graph_components(events).collect()}
    assert got == want


def test_identity_components_long_chain(spark):
    # made-up chain d0 - a0 - d1 - a1 - ... - d40: one component however long
    rows = []
    for i in range(40):
        rows.append((f"d{i:03d}", f"a{i:03d}"))
        rows.append((f"d{i + 1:03d}", f"a{i:03d}"))
    rows.append(("lonely", None))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["user_pseudo_id", "user_id"]))
    got = {r[0]: (r[1], r[2], r[3]) for r in users.identity_graph_components(df).collect()}
    assert got["lonely"] == ("lonely", 1, 0)
    assert {v for k, v in got.items() if k != "lonely"} == {("d000", 41, 40)}


@pytest.mark.parametrize("devices", [41, 1000])
def test_identity_components_chain_in_any_order(spark, devices):
    # made-up chain of devices whose ids are in no particular order along it
    ids = np.random.default_rng(devices).permutation(devices)
    rows = [(f"d{ids[i + k]:04d}", f"a{i:04d}") for i in range(devices - 1) for k in (0, 1)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["user_pseudo_id", "user_id"]))
    got = {tuple(r)[1:] for r in users.identity_graph_components(df).collect()}
    assert got == {("d0000", devices, devices - 1)}


def test_purchase_probability_matches_value_iteration(spark, sf01):
    probs = paths.next_step_probabilities(sessions.kept_step_rows(tables.events(spark, sf01)))
    funnel = [("landing", 1), ("checkout", 2), ("login-options", 3), ("sign-up", 4), ("purchase", 5)]
    got = {r.step: r.reach_probability for r in paths.purchase_probability_by_step(spark, probs, funnel).collect()}
    steps = [s for s, _ in funnel]
    p = np.zeros((5, 5))
    for r in probs.where("not is_exit").collect():
        if r.from_step in steps and r.to_step in steps:
            p[steps.index(r.from_step), steps.index(r.to_step)] = r.probability
    x = np.zeros(5)
    x[4] = 1.0
    for _ in range(20000):
        x = p @ x
        x[4] = 1.0
    for i, s in enumerate(steps):
        assert got[s] == pytest.approx(x[i], abs=1e-6)


def test_absorption_handles_unreachable_and_loops():
    p = np.array([[0.0, 0.5, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0]])
    assert list(paths.absorption_probabilities(p, 2)) == [0.0, 0.0, 1.0]
    q = np.array([[0.5, 0.25, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]])
    x = paths.absorption_probabilities(q, 2)
    assert x[0] == pytest.approx(0.5)


def test_bot_detection_flags_the_monitor(spark, sf01):
    flags = traffic.bot_sessions(tables.events(spark, sf01))
    top = flags.orderBy(F.col("events").desc()).first()
    assert top.is_bot and top.weeks > 1
    share = flags.where("is_bot").count() / flags.count()
    assert share < 0.05


def test_gap_sessions_match_pandas(spark, sf01):
    events = tables.events(spark, sf01)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in traffic.gap_sessions(events, 30 * 60 * 1000).collect()}
    pdf = events.where("user_pseudo_id is not null and event_timestamp is not null").select(
        "user_pseudo_id", "event_timestamp", "session_id"
    ).toPandas().sort_values(["user_pseudo_id", "event_timestamp"])
    want = {}
    for dev, g in pdf.groupby("user_pseudo_id"):
        ts = g.event_timestamp.to_numpy()
        starts = np.concatenate([[True], np.diff(ts) > 30 * 60 * 1000])
        ids = np.cumsum(starts)
        for k in np.unique(ids):
            part = g[ids == k]
            want[(dev, int(part.event_timestamp.min()))] = (
                int(part.event_timestamp.max()), len(part), part.session_id.dropna().nunique()
            )
    assert got == want


def test_propensity_beats_base_rate(spark, sf01):
    from clickflow.operators import propensity

    events = tables.events(spark, sf01)
    scored = propensity.purchase_propensity(propensity.session_features(events)).toPandas()
    assert len(scored) > 50
    pos = scored[scored.purchased].purchase_probability
    neg = scored[~scored.purchased].purchase_probability
    auc = (pos.to_numpy()[:, None] > neg.to_numpy()[None, :]).mean() + 0.5 * (
        pos.to_numpy()[:, None] == neg.to_numpy()[None, :]
    ).mean()
    assert auc > 0.6


def test_approx_distinct_is_zero_without_devices(spark):
    from clickflow.operators import flatten
    from clickflow.sources.events import EVENT_SCHEMA

    # made-up step events: one group whose devices are all missing
    ts = 1_730_000_000_000
    rows = [
        (ts, "e", [("step", (None, "landing"))], None, None, 1),
        (ts + 1, "e", [("step", (None, "landing"))], None, None, 2),
        (ts, "e", [("step", (None, "checkout"))], None, "d1", 3),
    ]
    flat = flatten.flat_rows(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = {r.string_value: r.approx_users for r in approx.approx_distinct_users_by_step_week(flat).collect()}
    assert got == {"landing": 0.0, "checkout": 1.0}
