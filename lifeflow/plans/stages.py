"""Lazy stage DataFrames of one daily build.

``Stages`` opens the raw tables and exposes every intermediate result of the
daily policy build as a lazily defined DataFrame: nothing runs until an action
or a write.  Reports and jobs pick the stage they need, and Catalyst plans the
whole chain from the Parquet scan onwards, pruning columns and pushing filters
into the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import parse_text_timestamp, to_money
from lifeflow.operators.validate import flag_errors, split_valid
from lifeflow.plans import rules
from lifeflow.plans.layout import Layout
from lifeflow.session import as_utc, tune
from lifeflow.sinks.parquet import partition_path, path_exists
from lifeflow.sources.raw import read_raw


def publish(deduped: DataFrame, dimension: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Policy detail: deduplicated policies inner-joined to the customer
    dimension on customer_id, stamped with the run time and its UTC date.

    Policies whose customer_id is NULL or unknown are dropped (they are
    reported by ``orphan_policies``).  No side is forced to broadcast: with
    adaptive execution Spark broadcasts the dimension only when its measured
    size is under the threshold, and splits a hot customer's partition.
    """
    dim = dimension.select(*rules.DIMENSION_COLUMNS)
    return stamp(deduped.join(dim, "customer_id", "inner"), run_ts)


def stamp(detail: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Policy detail as the run at ``run_ts`` publishes it, whatever run it was stamped for before."""
    run_ts = as_utc(run_ts)
    return detail.withColumns({
        "processed_timestamp": F.lit(run_ts).cast("timestamp"),
        "processing_date": F.lit(run_ts.date()),
    })


def conform_fact(detail: DataFrame) -> DataFrame:
    """Policy detail in the fact table's schema: money as decimal(12,2) and
    the update time parsed."""
    return detail.select(
        "policy_id", "customer_id", "coverage_id", "policy_status",
        to_money("premium_amount").alias("premium_amount"),
        "effective_date", "end_date",
        parse_text_timestamp("update_timestamp").alias("last_update_timestamp"),
        "processing_date",
    )


class Stages:
    """Every stage of one daily build over the raw tables in ``raw_dir``.

    With ``warehouse_dir`` (the output root of a daily run) every stage that
    run has already written is read from its table instead of being
    recomputed -- the cleansed, validated and deduplicated policies, the
    customer dimension, and the run date's detail and fact partitions -- so
    reports cost a scan of the published tables, not a rebuild.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, run_ts: dt.datetime | str | None = None,
                 warehouse_dir: str | None = None):
        self.spark = tune(spark)
        self.raw_dir = raw_dir
        self.run_ts = as_utc(run_ts)
        self.layout = Layout(warehouse_dir) if warehouse_dir else None

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    def _published(self, kind: str, name: str) -> DataFrame | None:
        """A table the daily run wrote (``kind`` names the Layout folder), if any."""
        if self.layout is None:
            return None
        path = getattr(self.layout, kind)(name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _published_day(self, table: str) -> DataFrame | None:
        if self.layout is None:
            return None
        root = self.layout.warehouse(table)
        if not path_exists(self.spark, partition_path(root, "processing_date", self.run_date)):
            return None
        return self.spark.read.parquet(root).where(F.col("processing_date") == F.lit(self.run_date))

    def raw(self, table: str) -> DataFrame:
        landed = self._published("raw", table)
        return landed if landed is not None else read_raw(self.spark, self.raw_dir, table)

    # policies
    @cached_property
    def cleansed_policies(self) -> DataFrame:
        published = self._published("cleansed", "policies")
        return published if published is not None else rules.cleanse_policies(self.raw("policies_raw"))

    @cached_property
    def flagged_policies(self) -> DataFrame:
        return flag_errors(self.cleansed_policies, rules.policy_rules())

    @cached_property
    def valid_policies(self) -> DataFrame:
        published = self._published("validated", "policies")
        return published if published is not None else split_valid(self.flagged_policies)[0]

    @cached_property
    def quarantined_policies(self) -> DataFrame:
        published = self._published("quarantine", "policies")
        return published if published is not None else split_valid(self.flagged_policies)[1]

    @cached_property
    def deduped_policies(self) -> DataFrame:
        published = self._published("deduped", "policies")
        return published if published is not None else rules.latest_policies(self.valid_policies)

    # customers
    @cached_property
    def cleansed_customers(self) -> DataFrame:
        published = self._published("cleansed", "customers")
        return published if published is not None else rules.cleanse_customers(self.raw("customers_raw"))

    @cached_property
    def dimension(self) -> DataFrame:
        published = self._published("warehouse", "dim_customer")
        if published is not None:
            return published
        return rules.conform_customer(rules.latest_customers(self.cleansed_customers))

    # published
    @cached_property
    def detail(self) -> DataFrame:
        published = self._published_day("policies_final")
        return published if published is not None else publish(self.deduped_policies, self.dimension, self.run_ts)

    @cached_property
    def fact(self) -> DataFrame:
        published = self._published_day("fact_policy_transactions")
        return published if published is not None else conform_fact(self.detail)

    def customer_totals(self, *totals: Column) -> DataFrame:
        """Totals over each customer's published policies, with full_name.

        Policies are summed up before they meet the customer dimension, so the
        partial sums of one group customer come from many tasks.
        """
        published = self._published_day("policies_final")
        if published is not None:
            return published.groupBy("customer_id", "full_name").agg(*totals)
        names = self.dimension.select("customer_id", "full_name")
        return self.deduped_policies.groupBy("customer_id").agg(*totals).join(names, "customer_id")

    # other entities
    @cached_property
    def cleansed_payments(self) -> DataFrame:
        return rules.cleanse_payments(self.raw("payments_raw"))

    @cached_property
    def deduped_payments(self) -> DataFrame:
        return rules.latest_payments(self.cleansed_payments)

    @cached_property
    def cleansed_coverages(self) -> DataFrame:
        return rules.cleanse_coverages(self.raw("coverages_raw"))

    @cached_property
    def cleansed_schedules(self) -> DataFrame:
        return rules.cleanse_schedules(self.raw("schedules_raw"))

    @cached_property
    def endorsements(self) -> DataFrame:
        return self.raw("endorsements_raw")
