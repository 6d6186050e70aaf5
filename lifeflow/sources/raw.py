"""Reading landed raw tables.

A raw folder holds one Parquet table per source entity, named
``<table>.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "policies_raw",
    "customers_raw",
    "payments_raw",
    "coverages_raw",
    "schedules_raw",
    "endorsements_raw",
)


def raw_path(raw_dir: str, table: str) -> str:
    """Where a raw table lives under a raw folder."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One landed table; the schema comes from the Parquet footers."""
    return spark.read.parquet(raw_path(raw_dir, table))


def read_raw_tables(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Lazily open several landed tables at once (no data is read yet)."""
    return {t: read_raw(spark, raw_dir, t) for t in tables}
