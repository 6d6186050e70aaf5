"""Catalog tables over the warehouse: creation is idempotent, partitions
appear only once registered, and registering again changes nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from lifeflow.plans.catalog_schemas import FACT_POLICY_TRANSACTIONS
from lifeflow.sinks import catalog
from lifeflow.sinks.parquet import replace_partition
from lifeflow.session import new_output_dir


def _fact_rows(spark, day):
    row = (1, 2, 3, "ACTIVE", None, None, None, None, day)
    return spark.createDataFrame([row], FACT_POLICY_TRANSACTIONS).withColumn(
        "premium_amount", F.lit("1.00").cast("decimal(12,2)"))


def test_partition_registration_is_idempotent(spark):
    root = new_output_dir(spark, "catalog")
    database = "cat_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database}")
    name = f"{database}.fact_policy_transactions"
    days = [dt.date(2027, 1, 1), dt.date(2027, 1, 2)]
    for day in days:
        replace_partition(_fact_rows(spark, day), root, "processing_date", day)
    catalog.create_external_table(spark, name, FACT_POLICY_TRANSACTIONS, root, "processing_date")
    catalog.create_external_table(spark, name, FACT_POLICY_TRANSACTIONS, root, "processing_date")
    catalog.add_partition(spark, name, "processing_date", days[0])
    catalog.add_partition(spark, name, "processing_date", days[0])
    assert [r[0] for r in catalog.list_partitions(spark, name, "processing_date").collect()] == [days[0]]
    catalog.recover_partitions(spark, name)
    catalog.recover_partitions(spark, name)
    listed = sorted(r[0] for r in catalog.list_partitions(spark, name, "processing_date").collect())
    assert listed == days
    assert spark.table(name).count() == 2
    assert spark.table(name).where(F.col("processing_date") == F.lit(days[1])).count() == 1


def test_catalog_listing(spark):
    from lifeflow.plans.analyst import catalog_listing

    database = "list_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE TABLE {database}.t (x int) USING parquet")
    assert database in [r[0] for r in catalog_listing(spark).collect()]
    assert [r.tableName for r in catalog_listing(spark, database).collect()] == ["t"]


def test_adhoc_sql_runs_over_the_registered_warehouse(spark, small_dir):
    from lifeflow.plans.analyst import warehouse_adhoc_sql

    database = "adhoc_" + uuid.uuid4().hex[:8]
    sql = ("SELECT f.policy_status, COUNT(*) AS n FROM fact_policy_transactions f "
           "JOIN dim_customer d ON d.customer_id = f.customer_id GROUP BY f.policy_status")
    got = warehouse_adhoc_sql(spark, small_dir, sql=sql, run_ts="2027-01-10T00:00:00", database=database)
    total = sum(r.n for r in got.collect())
    assert total == spark.table(f"{database}.fact_policy_transactions").count() > 0
    assert spark.catalog.currentDatabase() == "default"
