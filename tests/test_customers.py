"""Customer scores and the deletion of inactive people, on made-up events and against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickflow.operators import customers, users
from clickflow.plans import reports, tables
from clickflow.sources.events import RAW_SCHEMA


def scored(values):
    return {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segments_equal_a_plain_version(spark, data_dir, folder):
    path = str(data_dir / folder)
    person = {r.user_pseudo_id: r.component for r in users.identity_graph_components(tables.events(spark, path)).collect()}
    bought = defaultdict(list)
    for r in reports.purchase_ledger(spark, path).collect():
        bought[person[r.user_pseudo_id]].append(r)
    found = {r.customer: r for r in reports.customer_segments(spark, path).collect()}
    assert found.keys() == bought.keys() and found
    for customer, rows in bought.items():
        assert found[customer].purchases == len(rows)
        assert found[customer].revenue_usd == pytest.approx(sum(r.usd_amount for r in rows), abs=0.006)
        assert found[customer].last_purchase_ms == max(r.event_timestamp for r in rows)
    for name, column in customers.SCORES.items():
        right = scored([r[column] for r in found.values()])
        assert all(r[name] == right[r[column]] for r in found.values())


@pytest.mark.parametrize("values", [[], [7], [1] * 9 + [2], [random.Random(3).randint(-50, 2000) for _ in range(3000)]])
def test_scores_of_ties_and_few_rows(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "v long")
    rows = table.withColumn("score", customers.score(table, "v")).collect()
    assert {r.v: r.score for r in rows} == scored(values)


def test_people_are_kept_or_deleted_with_all_their_devices(spark):
    today = dt.datetime(2025, 3, 1)

    def seen(device, account, days_ago, seconds=0):
        arrived = today - dt.timedelta(days=days_ago, seconds=seconds)
        return (0, "e", [], account, device, 1, "20250101", "WEB", arrived)

    rows = [
        seen("a", "x", 300), seen("a", "x", 300), seen("b", "x", 90), seen("b", "y", 80), seen("c", "y", 0),
        seen("d", None, 60), seen("e", None, 60, 1), seen("f", "z", 61), seen("g", "z", 200),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    purge = lambda df: customers.without_inactive_people(df, users.identity_graph_components(df))
    kept = purge(raw)
    assert kept.columns == raw.columns
    assert Counter(r.user_pseudo_id for r in kept.collect()) == {"a": 2, "b": 2, "c": 1, "d": 1}
    assert purge(kept).count() == kept.count()
