"""Metrics computed straight from the flat parameter rows, without sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.calendar import iso_week


def revenue_from_events(
    flat: DataFrame, product_key: str = "product", amount_key: str = "amount"
) -> DataFrame:
    """Revenue and purchase count per product and week from flat rows.

    Every amount row is paired with every product row of the same non-NULL
    session, so a session with p products and a amounts yields p * a pairs
    and each product receives the session's full amount; the week is that
    of the amount row. Both sides are first reduced per session (amounts per
    (session, week), products per (session, product)) so the join moves one
    row per distinct key instead of p * a pairs, which keeps a session with
    thousands of amounts and products cheap.
    """
    amounts = (
        flat.where((F.col("key") == F.lit(amount_key)) & F.col("session_id").isNotNull())
        .groupBy("session_id", iso_week("event_timestamp").alias("week"))
        .agg(F.sum("int_value").cast("long").alias("_amount"), F.count(F.lit(1)).alias("_amounts"))
    )
    products = (
        flat.where((F.col("key") == F.lit(product_key)) & F.col("session_id").isNotNull())
        .groupBy("session_id", F.col("string_value").alias("product"))
        .agg(F.count(F.lit(1)).alias("_products"))
    )
    pairs = amounts.join(products, "session_id", "inner")
    return pairs.groupBy("product", "week").agg(
        F.sum(F.col("_products") * F.col("_amount")).cast("long").alias("revenue"),
        F.sum(F.col("_products") * F.col("_amounts")).cast("long").alias("purchases"),
    ).select("product", "revenue", "purchases", "week")


def distinct_users_by_step_week(flat: DataFrame, step_key: str = "step") -> DataFrame:
    """Exact distinct devices per step value and week number, years pooled."""
    return (
        flat.where(F.col("key") == F.lit(step_key))
        .groupBy("string_value", iso_week("event_timestamp").alias("week"))
        .agg(F.count_distinct("user_pseudo_id").alias("users"))
        .select("string_value", "users", "week")
    )
