"""Warehouse tables: the daily summary, the conformed fact and summary mart,
and the reports analysts run over one fact snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeflow.functions import round_half_up_cents


def summarize_day(detail: DataFrame) -> DataFrame:
    """Per processing date and status: policies, premium and customers.

    ``count_distinct`` stays exact; Spark first groups by (date, status,
    customer) with map-side partial aggregation, so a customer holding a large
    share of the policies is reduced before any shuffle.
    """
    return (detail.groupBy("processing_date", "policy_status")
            .agg(F.count("policy_id").alias("policy_count"),
                 F.sum("premium_amount").alias("total_premium"),
                 (F.sum("premium_amount") / F.count(F.lit(1))).alias("average_premium"),
                 F.count_distinct("customer_id").alias("distinct_customer_count")))


def summary_mart(fact_day: DataFrame) -> DataFrame:
    """The summary in warehouse names and exact decimal money."""
    total = F.sum("premium_amount").cast("decimal(18,2)")
    return (fact_day.groupBy("processing_date", "policy_status")
            .agg(F.count("policy_id").alias("total_policies"),
                 total.alias("total_premium_value"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.count_distinct("customer_id").alias("distinct_customer_count"))
            .select(F.col("processing_date").alias("summary_date"), "policy_status", "total_policies",
                    "total_premium_value",
                    round_half_up_cents("total_premium_value", "_rows").alias("average_premium"),
                    "distinct_customer_count"))


def quarterly_enrollment(fact_day: DataFrame) -> DataFrame:
    """Policies, customers and premium per effective year, quarter and status."""
    return (fact_day
            .groupBy(F.year("effective_date").alias("effective_year"),
                     F.quarter("effective_date").alias("effective_quarter"),
                     "policy_status")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.count_distinct("customer_id").alias("customer_count"),
                 F.sum("premium_amount").cast("decimal(18,2)").alias("total_premium")))


def premium_rollup(fact_day: DataFrame) -> DataFrame:
    """Year x status totals with year subtotals (level 1) and a grand total
    (level 2).  ``grouping_id`` tells a subtotal's NULL from a NULL year."""
    rolled = (fact_day
              .rollup(F.year("effective_date").alias("effective_year"), "policy_status")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("policy_count"),
                   F.sum("premium_amount").cast("decimal(18,2)").alias("total_premium")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "effective_year", "policy_status", "policy_count", "total_premium")


def premium_trend(fact: DataFrame) -> DataFrame:
    """Book size per daily snapshot; each snapshot is summed on its own."""
    return (fact.groupBy("processing_date")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.count_distinct("customer_id").alias("customer_count"),
                 F.sum("premium_amount").cast("decimal(18,2)").alias("total_premium")))


def recent_loads(fact: DataFrame, n: int = 10) -> DataFrame:
    """Rows per processing date, newest ``n`` dates first.  Counting needs no
    column but the partition value, so the scan reads no data columns."""
    return (fact.groupBy("processing_date").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("processing_date").desc()).limit(n))


def one_day(mart: DataFrame, day: dt.date) -> DataFrame:
    """One summary date; on a partitioned table only that folder is read."""
    return mart.where(F.col("summary_date") == F.lit(day))
