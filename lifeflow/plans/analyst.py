"""Analyst access: catalog tables over a published warehouse, ad-hoc SQL,
and the partition and load checks analysts run after each daily load."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.plans import jobs, warehouse
from lifeflow.plans.layout import Layout
from lifeflow.session import as_utc, tune
from lifeflow.sinks import catalog
from lifeflow.sinks.parquet import overwrite

# A typical question: premium and policies per product family and status in
# the newest fact snapshot, with the customers' countries.
DEFAULT_ADHOC_SQL = """
SELECT c.coverage_type, f.policy_status,
       COUNT(*) AS policy_count,
       COUNT(DISTINCT d.country) AS country_count,
       SUM(f.premium_amount) AS total_premium
FROM fact_policy_transactions f
JOIN dim_customer d ON d.customer_id = f.customer_id
LEFT JOIN coverages c ON c.coverage_id = f.coverage_id
WHERE f.processing_date = (SELECT MAX(processing_date) FROM fact_policy_transactions)
GROUP BY c.coverage_type, f.policy_status
"""


def register_tables(spark: SparkSession, layout: Layout, database: str = "lifeflow") -> None:
    """External catalog tables over the warehouse root, in ``database``; the
    cleansed payments and coverages are registered next to them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    jobs.register_warehouse(spark, layout, database, replace=True)
    for entity in ("payments", "coverages"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{entity}")
        spark.sql(f"CREATE TABLE {database}.{entity} USING parquet LOCATION '{layout.cleansed(entity)}'")


def warehouse_adhoc_sql(spark: SparkSession, raw_dir: str, sql: str = DEFAULT_ADHOC_SQL, run_ts=None,
                        out_dir: str | None = None, database: str = "lifeflow") -> DataFrame:
    """Publish a day, register the warehouse in the catalog and run ``sql``
    against it (table names resolve in ``database``)."""
    from lifeflow.plans.stages import Stages

    tune(spark)
    run_ts = as_utc(run_ts)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "adhoc")
    jobs.publish_warehouse_day(spark, raw_dir, layout, run_ts)
    stages = Stages(spark, raw_dir, run_ts)
    overwrite(stages.cleansed_payments, layout.cleansed("payments"))
    overwrite(stages.cleansed_coverages, layout.cleansed("coverages"))
    register_tables(spark, layout, database)
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase("default")
    return result


def fact_partitions(spark: SparkSession, layout: Layout, table: str = "fact_policy_transactions",
                    database: str | None = None) -> DataFrame:
    """Create the fact table if needed, register every date folder
    (idempotent) and list the registered processing dates."""
    from lifeflow.plans.catalog_schemas import TABLE_COMMENTS, WAREHOUSE_TABLES, commented

    schema, partition = WAREHOUSE_TABLES[table]
    name = f"{database}.{table}" if database else table
    catalog.create_external_table(spark, name, commented(schema), layout.warehouse(table), partition, TABLE_COMMENTS[table])
    catalog.recover_partitions(spark, name)
    return catalog.list_partitions(spark, name, partition)


def load_sizes(spark: SparkSession, layout: Layout, n: int = 10) -> DataFrame:
    """Fact rows per processing date, newest ``n`` dates first."""
    return warehouse.recent_loads(spark.read.parquet(layout.warehouse("fact_policy_transactions")), n)


def book_trend(spark: SparkSession, layout: Layout) -> DataFrame:
    """Policies, customers and exact premium in every fact snapshot."""
    return warehouse.premium_trend(spark.read.parquet(layout.warehouse("fact_policy_transactions")))


def mart_day(spark: SparkSession, layout: Layout, day: dt.date) -> DataFrame:
    """The summary mart rows of one date, reading only that partition."""
    mart = spark.read.parquet(layout.warehouse("agg_daily_policy_summary"))
    return warehouse.one_day(mart, day).select(*jobs.MART_COLUMNS)


def backfill(spark: SparkSession, raw_dir: str, layout: Layout, run_dates) -> None:
    """Publish detail, summary, fact and mart for each run date from one raw
    snapshot: the first date runs the whole day, later dates republish its
    detail.  Re-running a date replaces only its partitions."""
    for i, day in enumerate(run_dates):
        run_ts = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        if i == 0:
            jobs.daily_policy_run(spark, raw_dir, layout.root, run_ts)
        else:
            jobs.republish_detail(spark, layout, run_ts, run_dates[0])
            jobs.write_summary(spark, layout, run_ts)
        jobs.write_fact(spark, layout, run_ts)
        jobs.write_mart(spark, layout, run_ts)


def catalog_listing(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Databases, or the tables of ``database``, as analysts list them."""
    return spark.sql("SHOW DATABASES") if database is None else spark.sql(f"SHOW TABLES IN {database}")


# The tables that analysts report from.
DICTIONARY_TABLES = ("dim_customer", "fact_policy_transactions", "agg_daily_policy_summary")


def data_dictionary(spark: SparkSession, database: str, day: dt.date, tables=DICTIONARY_TABLES) -> DataFrame:
    """What each column of the registered tables means, its type, and how many
    values are missing: on ``day`` in partitioned tables, else in all rows.

    Meanings come from the catalog, and the NULLs of a table from one pass.
    """
    reports = []
    for table in tables:
        about, columns = catalog.describe_table(spark, f"{database}.{table}")
        rows = spark.table(f"{database}.{table}")
        for name, _, is_partition, _ in columns:
            rows = rows.where(F.col(name) == F.lit(day)) if is_partition else rows
        counts = rows.agg(*[F.count_if(F.col(name).isNull()).alias(f"n{i}") for i, (name, *_) in enumerate(columns)])
        entries = F.array(*[F.struct(
            F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), F.lit(is_partition).alias("is_partition"),
            F.col(f"n{i}").alias("null_count"), F.lit(comment).alias("column_comment"), F.lit(about).alias("table_comment"))
            for i, (name, kind, is_partition, comment) in enumerate(columns)])
        reports.append(counts.select(F.inline(entries)).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def warehouse_data_dictionary(spark: SparkSession, raw_dir: str, run_ts=None, out_dir: str | None = None,
                              database: str | None = None) -> DataFrame:
    """Publish a day, register it in the catalog and describe its tables from there."""
    run_ts = as_utc(run_ts)
    layout = Layout(out_dir) if out_dir else Layout.fresh(tune(spark), "dictionary")
    jobs.publish_warehouse_day(spark, raw_dir, layout, run_ts)
    database = database or f"dictionary_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    jobs.register_warehouse(spark, layout, database, replace=True)
    return data_dictionary(spark, database, run_ts.date())
