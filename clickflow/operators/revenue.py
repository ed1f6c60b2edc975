"""Purchase events and revenue reports, with currency conversion.

A purchase event is an event with an ``amount`` parameter holding an
integer; its amount is the first such value and its product and currency
are the string values of its first ``product`` and ``currency`` parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.calendar import iso_week, utc_date
from clickflow.functions.params import has_any_key, has_key
from clickflow.functions.rates import percentage
from clickflow.sources.tables import latest_fixings

BASE_CURRENCY = "USD"
LEDGER_COLUMNS = ["event_timestamp", "user_pseudo_id", "session_id", "product", "category", "amount", "currency", "usd_amount"]


def first_param(key: str, pred=None) -> Column:
    """The first parameter of an event with this key (and for which ``pred`` holds)."""

    def match(p: Column) -> Column:
        cond = p["key"] == F.lit(key)
        return cond & pred(p) if pred is not None else cond

    return F.try_element_at(F.filter("event_params", match), F.lit(1))


def purchase_events(events: DataFrame) -> DataFrame:
    """One row per purchase event: time, session, user, product, amount, currency, week, date."""
    return purchase_attempts(events).where("amount IS NOT NULL")


def purchase_attempts(events: DataFrame) -> DataFrame:
    """As ``purchase_events``, with a row for every event that carries an ``amount`` key, even without a value.

    Computed per event with array functions, without flattening; the
    lambdas run only on events that carry an ``amount`` key at all.
    """
    amount = first_param("amount", lambda p: p["value"]["int_value"].isNotNull())
    return events.where(has_key("amount")).select(
        "event_timestamp",
        "session_id",
        "user_pseudo_id",
        first_param("product")["value"]["string_value"].alias("product"),
        amount["value"]["int_value"].cast("long").alias("amount"),
        first_param("currency")["value"]["string_value"].alias("currency"),
        iso_week("event_timestamp").alias("week"),
        utc_date("event_timestamp").alias("event_date"),
    )


def with_usd_rate(purchases: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate`` (units per USD) valid on each purchase's UTC date, and ``usd_amount``.

    USD converts at 1. Other codes take the latest fixing on or before the
    date (the latest publication of that fixing). This as-of join is done on
    distinct (currency, date) keys, whose number is bounded by currencies
    times calendar days, and the resulting rate table is equi-joined back.
    """
    fixings = latest_fixings(fx_rates)
    keys = purchases.select("currency", "event_date").where(
        F.col("currency").isNotNull() & F.col("event_date").isNotNull() & (F.col("currency") != F.lit(BASE_CURRENCY))
    ).distinct()
    candidates = keys.join(fixings, (keys["currency"] == fixings["currency"]) & (fixings["rate_date"] <= keys["event_date"]))
    rates = candidates.groupBy(keys["currency"], keys["event_date"]).agg(
        F.max_by(fixings["units_per_usd"], fixings["rate_date"]).alias("_fx")
    )
    # The rate table is derived, so its size is known only at run time: AQE
    # turns this join into a broadcast when the measured shuffle output is small.
    joined = purchases.join(rates, ["currency", "event_date"], "left")
    rate = F.when(F.col("currency") == F.lit(BASE_CURRENCY), F.lit(1.0)).otherwise(F.col("_fx"))
    return joined.withColumn("rate", rate).withColumn("usd_amount", F.col("amount") / F.col("rate")).drop("_fx")


def daily_amounts(purchases: DataFrame, key: str) -> DataFrame:
    """Purchases and amounts per ``key``, week, currency and date: all that conversion needs, in few rows."""
    return purchases.groupBy(key, "week", "currency", "event_date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")
    )


def _purchases_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("purchases")).otherwise(0))


def revenue_in_usd_by_week(daily_usd: DataFrame, key: str) -> DataFrame:
    """Purchase events and US-dollar revenue per ``key`` and week; unconvertible ones counted."""
    return daily_usd.groupBy(key, "week").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("usd_amount").alias("revenue_usd"),
        _purchases_where(F.col("rate").isNull()).alias("unconverted"),
    )


def revenue_by_category_week(daily_usd: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase events and US-dollar revenue per catalog category and week, from amounts per product."""
    cat = catalog.select("product", "category", F.lit(True).alias("_known"))
    joined = daily_usd.join(cat, "product", "left")
    return joined.groupBy("category", "week").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("usd_amount").alias("revenue_usd"),
        _purchases_where(F.col("_known").isNull()).alias("unknown_product"),
    )


def revenue_by_currency_week(purchases: DataFrame) -> DataFrame:
    """Purchase events and unconverted amounts per currency code and week."""
    return purchases.groupBy("currency", "week").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").cast("long").alias("amount"),
        F.count_if(F.col("amount") < 0).cast("long").alias("negative_amounts"),
    )


def revenue_week_over_week(purchases: DataFrame) -> DataFrame:
    """Revenue per ISO year-week next to the preceding ISO week's, with the change in percent.

    Weeks are identified by their Monday, so the preceding week is the
    Monday seven days earlier, across ISO year ends too.
    """
    dated = purchases.where(F.col("event_timestamp").isNotNull()).withColumn(
        "_monday", F.date_sub(F.col("event_date"), (F.dayofweek("event_date") + 5) % 7)
    )
    weekly = (
        dated.groupBy("_monday")
        .agg(F.sum("amount").cast("long").alias("revenue"))
        .withColumn("iso_year", F.extract(F.lit("YEAROFWEEK"), F.col("_monday")).cast("long"))
        .withColumn("week", F.weekofyear("_monday").cast("long"))
    )
    prev = weekly.select(F.date_add("_monday", 7).alias("_monday"), F.col("revenue").alias("prev_revenue"))
    return weekly.join(prev, "_monday", "left").select(
        "iso_year",
        "week",
        "revenue",
        "prev_revenue",
        percentage(F.col("revenue") - F.col("prev_revenue"), "prev_revenue").alias("change_pct"),
    )


def purchase_ledger(events: DataFrame, catalog: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every purchase with its category and dollar amount, and in ``reason`` why it can't be booked.

    ``reason`` is NULL for booked purchases, else the first of no_time, no_amount,
    unknown_product and no_rate that applies. Negative and zero amounts are booked.
    """
    known = catalog.select("product", "category", F.lit(True).alias("known"))
    rated = with_usd_rate(purchase_attempts(events), fx_rates).join(known, "product", "left")
    reason = (
        F.when(F.col("event_timestamp").isNull(), "no_time")
        .when(F.col("amount").isNull(), "no_amount")
        .when(F.col("known").isNull(), "unknown_product")
        .when(F.col("rate").isNull(), "no_rate")
    )
    return rated.select(*LEDGER_COLUMNS, reason.alias("reason")).withColumn("amount", F.col("amount").cast("int"))


def approx_top_products(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most purchased products by purchase events.

    Counting is a single pass with map-side partial aggregation, so only
    one partial count per product and task crosses the shuffle; the counts
    are exact, well inside any approximation bound, and the top ``k`` are
    taken with a distributed top-k (``orderBy`` + ``limit``).
    """
    return (
        purchases.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("approx_purchases"))
        .orderBy(F.col("approx_purchases").desc(), F.col("product").asc())
        .limit(k)
    )


def product_view_to_purchase(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: sessions that viewed it, that bought it, that did both, and the share of viewers who bought.

    Views and purchases of other codes are dropped before the shuffle, and a
    session counts once per product however often it looked.
    """
    known = catalog.select("product", "category")
    views = (
        events.where((F.col("event_name") == "view_item") & has_any_key(["item_id", "product"]))
        .select("session_id", F.explode("event_params").alias("p"))
        .where(F.col("p.key").isin("item_id", "product"))
        .select("session_id", F.col("p.value.string_value").alias("product"), F.lit(1).alias("viewed"), F.lit(0).alias("bought"))
    )
    buys = purchase_events(events).select("session_id", "product", F.lit(0).alias("viewed"), F.lit(1).alias("bought"))
    per_session = (
        views.unionByName(buys)
        .where(F.col("session_id").isNotNull())
        .join(known.select("product"), "product", "left_semi")
        .groupBy("product", "session_id")
        .agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    )
    counts = per_session.groupBy("product").agg(
        F.sum("viewed").alias("v"), F.sum("bought").alias("b"), F.sum(F.col("viewed") * F.col("bought")).alias("c")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return known.join(counts, "product", "left").select(
        "product",
        "category",
        count("v").alias("viewing_sessions"),
        count("b").alias("buying_sessions"),
        count("c").alias("converted_sessions"),
        F.when(F.col("v") > 0, F.col("c") / F.col("v") * 100).alias("conversion_pct"),
    )
