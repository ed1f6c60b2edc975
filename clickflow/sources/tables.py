"""Helpers for the small reference tables (exchange rates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_fixings(fx_rates: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date): the latest publication wins."""
    w = Window.partitionBy("currency", "rate_date").orderBy(F.col("published_at").desc())
    return (
        fx_rates.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("currency", "rate_date", "units_per_usd")
    )
