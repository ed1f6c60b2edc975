"""Locating and loading the input tables of a table folder.

A table folder holds one Parquet dataset per table: ``web_events`` (the raw
tracker export), ``product_catalog``, ``fx_rates`` and ``funnel_steps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.flatten import flat_rows
from clickflow.sources.events import conform_events, load_events, read_events, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six conformed event columns."""
    return load_events(spark, table_path(data_dir, "web_events"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine columns of the raw export, types conformed."""
    return conform_events(read_events(spark, table_path(data_dir, "web_events")), keep_delivery=True)


def flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat parameter rows with their list positions."""
    return flat_rows(events(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))
