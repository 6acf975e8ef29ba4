"""Stored tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def log_scan(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Read the stored ad log, optionally projecting columns at the scan."""
    df = read_table(spark, base, "ad_events")
    return df.select(*columns) if columns else df
