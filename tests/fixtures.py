"""Small hand-built event sets with known answers.

All rows are made up for the tests. Each session is a run of events one
minute apart from a UTC start time; the rows are handed to Spark in reverse
so that no result can depend on input order.
"""

from __future__ import annotations

import datetime as dt

from clickflow.sources.events import EVENT_SCHEMA, RAW_SCHEMA


def _params(token):
    if token == "EMPTY":
        return []
    if token == "NOPARAMS":
        return None
    if token == "NULLSTEP":
        return [("step", (None, None))]
    if token == "OTHER":
        return [("page", (None, "x"))]
    if isinstance(token, tuple):
        _, product, amount, currency = token
        out = [("step", (None, "purchase"))]
        if product != "-":
            out.append(("product", (None, product)))
        out.append(("amount", (amount, None)))
        out.append(("currency", (None, currency)))
        return out
    return [("step", (None, token))]


def buy(product, amount, currency):
    return ("buy", product, amount, currency)


def build(sessions):
    """Rows for ``(session_id, user, start, tokens)`` tuples; ``start`` None means no time."""
    rows = []
    for sid, user, start, tokens in sessions:
        t0 = None if start is None else int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        for i, tok in enumerate(tokens):
            ts = None if t0 is None else t0 + i * 60_000
            rows.append((ts, "e", _params(tok), None, user, sid))
    return list(reversed(rows))


CLEAN_FUNNEL = [
    (1, "u1", "2023-03-06T10:00", ["landing", "checkout", "login-options", "sign-up", buy("A", 100, "USD")]),
    (2, "u1", "2023-03-07T10:00", ["landing"]),
    (3, "u2", "2023-03-08T10:00", ["landing", "checkout"]),
    (4, "u3", "2023-03-13T10:00", ["landing", "checkout", buy("B", 50, "USD")]),
    (5, "u4", "2023-03-14T10:00", ["landing", "checkout", buy("B", 70, "EUR")]),
    (6, "u2", "2023-03-15T10:00", ["landing", "checkout", "login-options"]),
]

EDGE_CASES = [
    (10, "u1", "2023-03-06T10:00", [buy("A", 10, "USD"), buy("B", 20, "USD")]),
    (11, "u2", "2023-03-12T23:59", ["landing", buy("C", 5, "USD")]),
    (12, "u3", "2023-03-06T10:00", ["EMPTY", "NOPARAMS"]),
    (13, "u4", "2023-03-06T10:00", ["OTHER"]),
    (14, "u5", "2023-03-06T10:00", ["landing", "NULLSTEP"]),
    (None, "u6", "2023-03-06T10:00", ["landing"]),
    (None, "u7", "2023-03-07T10:00", ["checkout"]),
    (15, "u8", "2022-12-31T10:00", ["landing"]),
    (16, "u9", "2023-01-01T10:00", ["landing"]),
    (17, "u10", "2023-12-28T10:00", ["landing", "checkout"]),
    (18, "u11", "2023-03-06T10:00", ["checkout", "landing", "landing"]),
    (19, "u12", "2023-03-06T10:00", [buy("-", -5, "USD")]),
    (20, "u13", None, ["landing"]),
    (21, "u14", "2023-03-12T23:59", ["OTHER", "landing"]),
]

FUNNEL = [("landing", 1, "Landing"), ("checkout", 2, "Checkout"), ("login-options", 3, "Login"),
          ("sign-up", 4, "Sign up"), ("purchase", 5, "Purchase")]


def events_df(spark, sessions):
    return spark.createDataFrame(build(sessions), EVENT_SCHEMA)


def funnel_df(spark):
    return spark.createDataFrame(FUNNEL, "step string, position int, label string")


def shop_folder(spark, folder):
    """A table folder with the events of ``CLEAN_FUNNEL``, each arriving when it happens."""
    day, moment = dt.date(2023, 3, 1), dt.datetime(2023, 3, 1)
    events = [(*r, "20230306", "WEB", dt.datetime.fromtimestamp(r[0] / 1000)) for r in build(CLEAN_FUNNEL)]
    products = [(p, p, "Toys", 50, "USD", day, True) for p in "AB"]
    product = "product string, product_name string, category string, list_price long, price_currency string, "
    tables = {
        "web_events": spark.createDataFrame(events, RAW_SCHEMA),
        "product_catalog": spark.createDataFrame(products, product + "launched_on date, active boolean"),
        "fx_rates": spark.createDataFrame(
            [("EUR", day, 0.9, moment)], "currency string, rate_date date, units_per_usd double, published_at timestamp"
        ),
        "funnel_steps": funnel_df(spark),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
