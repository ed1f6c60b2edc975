"""Device-level reports: per-device summaries, reach and conversion in devices, identity graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import MS_PER_DAY, utc_date
from clickflow.functions.graph import connected_components
from clickflow.functions.params import has_key, has_pair
from clickflow.functions.rates import conversion_rate
from clickflow.operators.metrics import FUNNEL_STEPS, step_column


def _amount_sum() -> Column:
    """Sum of an event's integer ``amount`` parameters; NULL when it has none."""
    amounts = F.filter(
        "event_params", lambda p: (p["key"] == F.lit("amount")) & p["value"]["int_value"].isNotNull()
    )
    total = F.aggregate(
        amounts,
        F.lit(None).cast("long"),
        lambda acc, p: F.coalesce(acc, F.lit(0).cast("long")) + p["value"]["int_value"].cast("long"),
    )
    return F.when(has_key("amount"), total)


def user_summary(events: DataFrame) -> DataFrame:
    """Per device: events, sessions, first and last activity, purchasing sessions, amount.

    One aggregation over the events: the purchase flag and the amounts are
    read from each event's parameter list with array functions, so the
    parameters are never flattened or joined back.
    """
    purchased = has_pair("step", "purchase")
    return (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("event_timestamp").alias("first_ms"),
            F.max("event_timestamp").alias("last_ms"),
            F.count_distinct(F.when(purchased, F.col("session_id"))).alias("purchase_sessions"),
            F.sum(_amount_sum()).alias("amount"),
        )
    )


def step_reach_users_by_week(sessions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Distinct devices reaching each named step per (year, week); no year discarded."""
    counts = [
        F.count_distinct(F.when(F.array_contains("step_set", F.lit(s)), F.col("user_pseudo_id"))).alias(
            step_column(s)
        )
        for s in steps
    ]
    return sessions.groupBy("year", "week").agg(*counts).select("year", "week", *[step_column(s) for s in steps])


def funnel_conversion_by_user(sessions: DataFrame, digits: int | None = 2) -> DataFrame:
    """Funnel conversion per step and week counted in devices.

    A device counts once per (step, week) if any of its sessions contains
    the step, and as dropped if every such session ends with it.
    """
    per_device = (
        sessions.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "week", "last_step", F.explode("step_set").alias("step"))
        .groupBy("user_pseudo_id", "week", "step")
        .agg(F.bool_and(F.coalesce(F.col("last_step") == F.col("step"), F.lit(False))).alias("_dropped"))
    )
    return (
        per_device.groupBy("step", "week")
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if("_dropped").cast("long").alias("dropped_users"))
        .select(
            "step",
            "week",
            "total_users",
            "dropped_users",
            conversion_rate("total_users", "dropped_users", digits).alias("conversion_rate"),
        )
    )


def identity_graph_components(events: DataFrame) -> DataFrame:
    """Group devices linked through shared login accounts, however long the chain.

    Devices and accounts are the nodes of a graph with an edge for every
    (device, account) pair seen together. The component id is its smallest
    device id; a device that never logged in is a component of its own.
    """
    dev = F.concat(F.lit("0"), F.col("user_pseudo_id"))  # devices sort before accounts
    acc = F.concat(F.lit("1"), F.col("user_id"))
    pairs = events.where(F.col("user_pseudo_id").isNotNull()).select(dev.alias("a"), F.coalesce(acc, dev).alias("b"))
    labels = connected_components(pairs).withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(
        F.count_if(F.substring("node", 1, 1) == "0").alias("devices"),
        F.count_if(F.substring("node", 1, 1) == "1").alias("accounts"),
    )
    return (
        labels.where(F.substring("node", 1, 1) == "0")
        .join(sizes, "label")
        .select(
            F.expr("substring(node, 2)").alias("user_pseudo_id"),
            F.expr("substring(label, 2)").alias("component"),
            "devices",
            "accounts",
        )
    )


def _days_seen(raw: DataFrame, most_days_off: int) -> DataFrame:
    """Device and UTC day of each event whose time is at most ``most_days_off`` days from its arrival."""
    off = F.abs(F.unix_micros("ingested_at") / 1000 - F.col("event_timestamp"))
    return raw.where(off <= most_days_off * MS_PER_DAY).select("user_pseudo_id", utc_date("event_timestamp").alias("day"))


def active_devices_by_day(raw: DataFrame, spans: Sequence[int] = (1, 7, 28), most_days_off: int = 30) -> DataFrame:
    """Per UTC day, the devices active within the last 1, 7 and 28 days (``devices_1d``, ...).

    Takes events with their arrival time, like ``weekly_retention_cohorts``. An
    active day counts for the days after it until the span ends or the device is
    active again. So each one adds a device on its day and takes it away on a later
    one, and running sums over the days give the counts without repeating any row.
    """
    again = F.lead("day").over(Window.partitionBy("user_pseudo_id").orderBy("day"))
    active = _days_seen(raw, most_days_off).distinct().withColumn("again", again)
    names = [f"devices_{n}d" for n in spans]
    comes = F.struct("day", *[F.lit(1).alias(name) for name in names])
    goes = [
        F.struct(F.least(F.date_add("day", n), "again").alias("day"), *[F.lit(-1 if m == n else 0).alias(f"devices_{m}d") for m in spans])
        for n in spans
    ]
    changes = active.select(F.inline(F.array(comes, *goes))).groupBy("day").agg(*[F.sum(name).alias(name) for name in names])
    days = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])


def weekly_retention_cohorts(raw: DataFrame, most_days_off: int = 30) -> DataFrame:
    """Of the devices first seen in each ISO week, how many are active in each later week.

    Takes events with their arrival time (``ingested_at``). Event times more than
    ``most_days_off`` days from arrival are clock faults and left out. Events are
    first reduced to one row per device and week.
    """
    monday = F.date_sub("day", F.weekday("day"))
    active = _days_seen(raw, most_days_off).select("user_pseudo_id", monday.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_pseudo_id"))
    counts = (
        active.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_devices"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_devices", size).select(
        "cohort_week",
        "weeks_later",
        "cohort_devices",
        "active_devices",
        (F.col("active_devices") / F.col("cohort_devices") * 100).alias("retention_pct"),
    )
