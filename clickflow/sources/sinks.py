"""Sinks: stored tables, named views, JSON records and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing any earlier copy.

    Returns the stored table, read back lazily. The write must not read from
    ``path`` itself: Spark refuses to overwrite a path it is reading.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame so later ``spark.sql`` can read it; replaces a view of that name."""
    df.createOrReplaceTempView(name)
    return df


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON Lines), NULL fields kept, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rows for a quick look; which rows is left to Spark."""
    return df.limit(n)
