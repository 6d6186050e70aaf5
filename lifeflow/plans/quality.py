"""Data-quality reports over the raw tables: schema conformance, column
profiles, duplicate rows, referential integrity and unreadable dates.

All of them are single aggregations per table (map-side partial aggregation,
one shuffle), unioned into one result; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import parse_text_date
from lifeflow.sources.raw import RAW_TABLES, read_raw
from lifeflow.sources.schemas import DECLARED_SCHEMAS


class SchemaMismatch(RuntimeError):
    """A landed table's schema differs from its declared schema."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------ conformance

def schema_conformance(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> DataFrame:
    """One row per declared or found column of each raw table.

    Only Parquet footers are read (the schema), never the data.
    """
    rows = []
    for table in tables:
        declared = {f.name: f.dataType.simpleString() for f in DECLARED_SCHEMAS[table].fields}
        found = {f.name: f.dataType.simpleString() for f in read_raw(spark, raw_dir, table).schema.fields}
        names = list(declared) + [n for n in found if n not in declared]
        for name in names:
            d, f = declared.get(name), found.get(name)
            rows.append((table, name, d, f, d is not None and d == f))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, found_type string, conforms boolean")


def require_conforming(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> None:
    """Stop the run when any raw column does not conform."""
    bad = []
    for table in tables:
        declared = {f.name: f.dataType.simpleString() for f in DECLARED_SCHEMAS[table].fields}
        found = {f.name: f.dataType.simpleString() for f in read_raw(spark, raw_dir, table).schema.fields}
        for name in set(declared) | set(found):
            if declared.get(name) != found.get(name):
                bad.append(f"{table}.{name}: declared {declared.get(name)}, found {found.get(name)}")
    if bad:
        raise SchemaMismatch("raw tables do not conform: " + "; ".join(sorted(bad)))


def schema_conformance_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformance of every raw column; raises when any column does not conform."""
    report = schema_conformance(spark, raw_dir)
    require_conforming(spark, raw_dir)
    return report


# ---------------------------------------------------------------- profiles

def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    One aggregation per table; Spark expands the distinct counts once and
    partially aggregates before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        # Spark normalises NaN in grouping and distinct keys, so all NaN count
        # as one value; text compares by code point.
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"'{table}' AS table_name", "__rows AS row_count",
        f"stack({len(df.columns)}, {stack}) AS (column_name, null_count, distinct_count)",
    ).select("table_name", "column_name", "row_count", "null_count", "distinct_count")


def column_profile(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of the raw tables."""
    return _union([profile_table(read_raw(spark, raw_dir, t), t) for t in tables])


def _single_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates that each fill different columns into one
    row, by a union and a final aggregation (no join needed)."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows and repeated first-column keys of one table.

    Rows are grouped by all columns (NULL equals NULL and NaN equals NaN in
    grouping), and these groups by the first column, so the table is read once.
    Both are aggregations, never pair comparisons, so a hot key costs one
    partial row per map task.
    """
    key = F.col(df.columns[0])
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    keys = rows.groupBy(key.alias("key")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
    zero = F.lit(0).cast("bigint")
    return keys.agg(
        F.coalesce(F.sum("n"), zero).alias("row_count"),
        F.coalesce(F.sum("different"), zero).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), zero).alias("null_keys"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "null_keys", "repeated_keys")


def duplicate_row_report(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Exact repeated rows and repeated keys of every raw table."""
    return _union([duplicate_summary(read_raw(spark, raw_dir, t), t) for t in tables])


# ------------------------------------------------------- referential checks

RELATIONS = (
    ("policies_raw", "customer_id", "customers_raw", "customer_id"),
    ("policies_raw", "coverage_id", "coverages_raw", "coverage_id"),
    ("payments_raw", "policy_id", "policies_raw", "policy_id"),
    ("schedules_raw", "policy_id", "policies_raw", "policy_id"),
    ("endorsements_raw", "policy_id", "policies_raw", "policy_id"),
)


def relation_integrity(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """Child rows, NULL references, dangling rows and dangling keys.

    The child is first reduced to one row per reference value with its row
    count (partial aggregation absorbs a hot reference), then left-anti
    joined to the distinct parent keys, so the join sees each value once.
    """
    refs = child.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_column).alias("ref")).where(F.col("ref").isNotNull()).distinct()
    dangling = refs.where(F.col("ref").isNotNull()).join(parents, "ref", "left_anti")
    totals = refs.agg(F.sum("n").alias("child_rows"),
                      F.sum(F.when(F.col("ref").isNull(), F.col("n")).otherwise(0)).alias("null_refs"))
    lost = dangling.agg(F.sum("n").alias("dangling_rows"), F.count(F.lit(1)).alias("dangling_keys"))
    return _single_row([totals, lost]).select(
        F.lit(name).alias("relation"),
        F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce("null_refs", F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce("dangling_rows", F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.coalesce("dangling_keys", F.lit(0)).cast("bigint").alias("dangling_keys"))


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling references between the raw tables."""
    frames = []
    for child, column, parent, parent_column in RELATIONS:
        frames.append(relation_integrity(read_raw(spark, raw_dir, child), column,
                                         read_raw(spark, raw_dir, parent), parent_column, f"{child}.{column}"))
    return _union(frames)


# --------------------------------------------------------- unreadable dates

DATE_TEXT_COLUMNS = (
    ("policies_raw", ("effective_date", "end_date", "update_timestamp")),
    ("customers_raw", ("date_of_birth", "update_timestamp")),
    ("payments_raw", ("payment_date", "update_timestamp")),
    ("schedules_raw", ("due_date",)),
)


def unreadable_dates(df: DataFrame, table: str, columns) -> DataFrame:
    """Non-NULL and unreadable values of the listed text date columns of one table."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_text_date(c).isNull()).alias(f"u{i}"))
    stack = ", ".join(f"'{c}', n{i}, u{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack}) AS (column_name, non_null_count, unreadable_count)")


def unreadable_date_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Non-NULL and unreadable values of every raw text date column."""
    return _union([unreadable_dates(read_raw(spark, raw_dir, t), t, cols) for t, cols in DATE_TEXT_COLUMNS])
