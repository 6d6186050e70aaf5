"""Month-end snapshots of the book, made from the policies' history.

A daily run publishes the book as it stands.  ``historical_backfill`` publishes
it as it stood at every past month end, so that trends begin before the first
daily run; ``snapshot_changes`` explains the difference of two snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import to_money, utc_date
from lifeflow.plans import warehouse
from lifeflow.plans.catalog_schemas import AGG_DAILY_POLICY_SUMMARY, FACT_POLICY_TRANSACTIONS
from lifeflow.plans.history import build_policy_history
from lifeflow.plans.jobs import MART_COLUMNS
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date
from lifeflow.sinks.parquet import partition_path, path_exists, replace_partitions

FIRST_MONTH, LAST_MONTH = dt.date(2015, 1, 31), dt.date(2026, 12, 31)
# Columns whose change makes a policy CHANGED, in the order in which they are listed.
COMPARED = ("customer_id", "coverage_id", "policy_status", "premium_amount", "effective_date", "end_date")


def month_end(value: dt.date | str | None, default: dt.date) -> dt.date:
    day = as_date(value, default)
    if (day + dt.timedelta(days=1)).day != 1:
        raise ValueError(f"{day} is not the last day of a month")
    return day


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from ``first`` to ``last``."""
    days, day = [], first
    while day <= last:
        days.append(day)
        start = day + dt.timedelta(days=1)
        day = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    return days


def snapshots(history: DataFrame, dimension: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Fact rows of every month end: the policy versions in force when it ended (UTC).

    A version is in force from the first month end on or after its start to the
    last one before its successor's, so one pass over the history makes all
    snapshots.  Policies of unknown customers are left out, as in a daily run.
    Versions are dealt out by year and then repeated for each month, so that one
    shuffled row makes up to twelve and a task writes few partitions.
    """
    begins = F.greatest(F.last_day(utc_date("valid_from")), F.lit(first))
    ends = F.least(F.date_sub(F.trunc(utc_date("valid_to"), "month"), 1), F.lit(last))  # ignores an open end
    covering = history.withColumns({"_begins": begins, "_ends": ends}).where("_begins <= _ends")
    fact = ("policy_id", "customer_id", "coverage_id", "policy_status", "premium_amount", "effective_date", "end_date",
            "last_update_timestamp")
    yearly = (covering.join(dimension.select("customer_id"), "customer_id", "left_semi")
              .withColumns({"premium_amount": to_money("premium_amount"), "last_update_timestamp": F.col("valid_from")})
              .select(*fact, "_begins", "_ends", F.explode(F.sequence(F.year("_begins"), F.year("_ends"))).alias("_year"))
              .hint("rebalance", F.col("_year")))
    january, december = (F.make_date("_year", F.lit(month), F.lit(1)) for month in (1, 12))
    months = F.sequence(F.greatest(F.trunc("_begins", "month"), january), F.least(F.trunc("_ends", "month"), december),
                        F.expr("INTERVAL 1 MONTH"))
    return (yearly.select(*fact, F.explode(months).alias("_month"))
            .select(*fact, F.last_day("_month").alias("processing_date")))


def historical_backfill(spark: SparkSession, raw_dir: str, first: dt.date | str | None = None,
                        last: dt.date | str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish a fact and a summary snapshot for every month end from ``first``
    to ``last``; returns their summary rows.

    Partitions of other dates stay as they are, and running it again gives the
    same partitions.  Customers are today's in every snapshot.
    """
    first, last = month_end(first, FIRST_MONTH), month_end(last, LAST_MONTH)
    stages = Stages(spark, raw_dir)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "backfill")
    days = month_ends(first, last)
    rows = snapshots(build_policy_history(stages.valid_policies), stages.dimension, first, last)
    replace_partitions(rows, layout.warehouse("fact_policy_transactions"), "processing_date", days, even=False)
    summary = warehouse.summary_mart(read_fact(spark, layout).where(F.col("processing_date").isin(days)))
    replace_partitions(summary, layout.warehouse("agg_daily_policy_summary"), "summary_date", days)
    mart = spark.read.schema(AGG_DAILY_POLICY_SUMMARY).parquet(layout.warehouse("agg_daily_policy_summary"))
    return mart.where(F.col("summary_date").isin(days)).select(*MART_COLUMNS)


def read_fact(spark: SparkSession, layout: Layout) -> DataFrame:
    """All published snapshots; a filter on processing_date reads only those dates."""
    return spark.read.schema(FACT_POLICY_TRANSACTIONS).parquet(layout.warehouse("fact_policy_transactions"))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Policies that only one of two snapshots has, or whose columns differ.

    NULL equals NULL and differs from every value; text compares exactly.
    """
    sides = [side.select("policy_id", F.struct(*COMPARED).alias(name)) for side, name in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], "policy_id", "full_outer")
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in COMPARED]))
    kind = F.when(F.col("_old").isNull(), "ADDED").when(F.col("_new").isNull(), "REMOVED").otherwise("CHANGED")
    named = both.select("policy_id", kind.alias("change_type"), differ.alias("_differ"))
    changed = F.col("change_type") == "CHANGED"
    return (named.where(~changed | (F.size("_differ") > 0))
            .select("policy_id", "change_type",
                    F.when(changed, F.col("_differ")).otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def snapshot_changes(spark: SparkSession, raw_dir: str, old_date: dt.date | str | None = None,
                     new_date: dt.date | str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Policies that appeared, disappeared or changed between two published snapshots.

    The snapshots are those that ``warehouse_dir`` holds for the two dates, of
    whatever kind; without it, both month ends are published first.
    """
    old_date, new_date = as_date(old_date, dt.date(2026, 11, 30)), as_date(new_date, LAST_MONTH)
    layout = Layout(warehouse_dir) if warehouse_dir else Layout.fresh(spark, "snapshot-changes")
    for day in {old_date, new_date}:
        if not warehouse_dir:
            historical_backfill(spark, raw_dir, day, day, layout.root)
        elif not path_exists(spark, partition_path(layout.warehouse("fact_policy_transactions"), "processing_date", day)):
            raise ValueError(f"no snapshot was published for {day}")
    old, new = (read_fact(spark, layout).where(F.col("processing_date") == F.lit(day)) for day in (old_date, new_date))
    return changes(old, new)
