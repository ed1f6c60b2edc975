"""Customers across their devices: how they buy, and whose data is due for deletion.

A customer or person is a component of ``users.identity_graph_components``: all
devices that shared login accounts connect.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.storage import checkpoint_dir

RANGES = 256
SCORES = {"recency": "last_purchase_ms", "frequency": "purchases", "monetary": "revenue_usd"}


def rows_below(table: DataFrame, column: str) -> DataFrame:
    """For each value of a numeric column, the number of rows with a smaller one, as ``below``.

    Equal values are counted first. The rest are ordered within ranges of about equally
    many rows, so no task puts all values in order.
    """
    inner = table.approxQuantile(column, [i / RANGES for i in range(1, RANGES)], 0.25 / RANGES)
    bounds = [-float("inf"), *sorted(set(inner) or {0.0}), float("inf")]
    counts = table.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).withColumn("place", F.col(column).cast("double"))
    counts = Bucketizer(splits=bounds, inputCol="place", outputCol="range").transform(counts)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("rows").alias("rows"))
    ranges = ranges.select("range", F.sum("rows").over(before.orderBy("range")).alias("in_earlier"))
    inside = F.sum("rows").over(before.partitionBy("range").orderBy(column))
    total = F.coalesce("in_earlier", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return counts.withColumn("inside", inside).join(ranges, "range").select(column, total.alias("below"))


def score(table: DataFrame, column: str, classes: int = 5) -> Column:
    """1 to ``classes``: one more than the full ``classes``-ths of all rows that have a smaller value."""
    rows = table.count()
    least = [F.min(F.when(F.col("below") * classes >= k * rows, F.col(column))) for k in range(1, classes)]
    found = rows_below(table, column).agg(*[value.alias(f"from_{k}") for k, value in enumerate(least)]).first()
    return sum((F.when(F.col(column) >= value, 1).otherwise(0) for value in found if value is not None), F.lit(1))


def customer_segments(booked: DataFrame, people: DataFrame) -> DataFrame:
    """Each customer's purchases, dollars and last purchase, and a score from 1 to 5 for each of them.

    ``booked`` are the purchases of the ledger, ``people`` the devices with their
    component. Purchases are summed per device first, so that a busy device sends one
    row to the join. Customers with equal values have equal scores.
    """
    checkpoint_dir(booked.sparkSession)
    sums = [F.sum("usd_amount").alias("usd"), F.max("event_timestamp").alias("last_ms")]
    devices = booked.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("bought"), *sums)
    customers = (
        devices.join(people.select("user_pseudo_id", F.col("component").alias("customer")), "user_pseudo_id")
        .groupBy("customer")
        .agg(
            F.sum("bought").alias("purchases"),
            F.round(F.sum("usd"), 2).alias("revenue_usd"),
            F.max("last_ms").alias("last_purchase_ms"),
        )
        .checkpoint()
    )
    return customers.withColumns({name: score(customers, column).cast("int") for name, column in SCORES.items()})


def without_inactive_people(raw: DataFrame, people: DataFrame, days: int = 60) -> DataFrame:
    """``raw`` without the events of people not seen for more than ``days`` days on any device.

    Arrival times count, since the clocks of devices can be wrong, and the latest
    arrival of all is taken for today. Kept rows stay as they are, repeated ones too.
    """
    seen = raw.groupBy("user_pseudo_id").agg(F.max("ingested_at").alias("seen"))
    persons = seen.join(people.select("user_pseudo_id", "component"), "user_pseudo_id")
    last = persons.groupBy("component").agg(F.max("seen").alias("last"))
    today = raw.agg(F.max("ingested_at").alias("today"))
    gone = last.join(F.broadcast(today), F.col("last") < F.col("today") - F.make_dt_interval(F.lit(days))).select("component")
    devices = people.join(gone, "component", "left_semi").select("user_pseudo_id")
    return raw.join(devices, "user_pseudo_id", "left_anti").select(*raw.columns)
