"""Credit purchases to the campaign that last brought the device to the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import MS_PER_DAY, MS_PER_HOUR
from clickflow.functions.params import has_key
from clickflow.operators.revenue import daily_amounts, first_param, purchase_events, revenue_in_usd_by_week, with_usd_rate


def campaign_source(url: str | Column) -> Column:
    """The first non-empty ``utm_source`` in the query of a URL, as it stands there; NULL if there is none."""
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    source = F.regexp_extract(F.concat(F.lit("&"), query), "&utm_source=([^&]+)", 1)
    return F.when(source != "", source)


def touches(events: DataFrame) -> DataFrame:
    """Visits that came from a campaign: (user_pseudo_id, event_timestamp, source), one for each device and time."""
    url = first_param("page_location")["value"]["string_value"]
    found = events.where(F.col("event_timestamp").isNotNull() & has_key("page_location"))
    found = found.select("user_pseudo_id", "event_timestamp", campaign_source(url).alias("source"))
    return found.where("source IS NOT NULL").groupBy("user_pseudo_id", "event_timestamp").agg(F.min("source").alias("source"))


def with_last_touch(purchases: DataFrame, touched: DataFrame, within_ms: int) -> DataFrame:
    """``purchases`` with the ``source`` of the device's latest touch, up to ``within_ms`` before and at its own time.

    An as-of join in two levels: touches of the same hour are found in order, and each
    hour knows the last touch before it. So a device with many events is spread over
    its hours, and only one row for each of them is ever put in order for a whole device.
    """
    rows = purchases.select("user_pseudo_id", "event_timestamp", F.struct(*purchases.columns).alias("purchase"))
    touch = F.struct(F.col("event_timestamp").alias("at"), "source").alias("touch")
    rows = rows.unionByName(touched.select("user_pseudo_id", "event_timestamp", touch), allowMissingColumns=True)
    # Purchases without a time come before all hours, where no touch is.
    hour = F.coalesce(F.floor(F.col("event_timestamp") / MS_PER_HOUR), F.lit(-(1 << 62)))
    rows = rows.withColumn("hour_of", F.struct("user_pseudo_id", hour.alias("hour")))

    so_far = Window.partitionBy("hour_of").orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("inside", F.max("touch").over(so_far)).where("purchase IS NOT NULL")
    earlier = Window.partitionBy("hour_of.user_pseudo_id").orderBy("hour_of.hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("hour_of").agg(F.max("touch").alias("last"))
    hours = hours.select("hour_of", F.max("last").over(earlier).alias("before"))

    last = F.coalesce("inside", "before")
    source = F.when(F.col("purchase.event_timestamp") - last["at"] <= within_ms, last["source"])
    return placed.join(hours, "hour_of").select("purchase.*", source.alias("source"))


def campaign_revenue_by_week(events: DataFrame, fx_rates: DataFrame, within_days: int = 30) -> DataFrame:
    """Purchases and US-dollar revenue per campaign source and week. Purchases without a campaign have source NULL."""
    credited = with_last_touch(purchase_events(events), touches(events), within_days * MS_PER_DAY)
    daily = with_usd_rate(daily_amounts(credited, "source"), fx_rates)
    return revenue_in_usd_by_week(daily, "source")
