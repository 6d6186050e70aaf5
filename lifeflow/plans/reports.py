"""Analyst reports over the published detail, the deduplicated policies and
the fact snapshot.  Each is one lazily planned DataFrame: aggregations are
partial (map-side) before their single shuffle, and joins to small tables
such as the coverage catalogue are left to adaptive execution, which
broadcasts a side only after measuring it."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeflow.functions import month_start, whole_years_between
from lifeflow.operators.validate import ERRORS, error_code_counts, outcome_counts
from lifeflow.plans import rules, warehouse
from lifeflow.plans.stages import Stages
from lifeflow.session import new_output_dir
from lifeflow.sinks.parquet import overwrite

log = logging.getLogger("lifeflow")

MAIN_STATUSES = ("ACTIVE", "PENDING", "EXPIRED", "LAPSED", "CANCELLED")

# Age bands by whole years at the run date: (label, lowest age, highest age).
AGE_BANDS = (("<25", 0, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
             ("55-64", 55, 64), ("65+", 65, 120))
MAX_PLAUSIBLE_AGE = 120


# ------------------------------------------------------------ validation

def validation_counts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Valid, rejected and total policy rows of one validation run.

    The counts come from one pass, are kept as a table and go to the log.
    """
    counts = outcome_counts(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).flagged_policies)
    kept = spark.read.parquet(overwrite(counts, new_output_dir(spark, "validation-counts")))
    log.info("policy validation: %s", kept.first().asDict())
    return kept


def validation_error_counts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Quarantined rows per error code; all four codes always appear."""
    return error_code_counts(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).quarantined_policies, rules.POLICY_ERROR_CODES)


def hidden_updates(flagged: DataFrame) -> DataFrame:
    """Policies whose newest version was rejected, with the codes it broke.

    One aggregation per policy.  A code belongs to the newest rejected version
    if the newest row that broke it is as new.
    """
    at, errors = rules.version_time(), F.col(ERRORS)
    valid = F.size(errors) == 0
    broke = {code: F.array_contains(errors, code) for code in rules.POLICY_ERROR_CODES}
    found = (flagged.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
             .agg(F.bool_or(valid).alias("has_valid_version"), F.bool_or(~valid).alias("_rejected"),
                  F.max(F.when(valid, at)).alias("valid_version_at"), F.max(F.when(~valid, at)).alias("rejected_version_at"),
                  *[F.bool_or(b).alias(f"_any_{code}") for code, b in broke.items()],
                  *[F.max(F.when(b, at)).alias(f"_last_{code}") for code, b in broke.items()]))
    valid_at, rejected_at = F.col("valid_version_at"), F.col("rejected_version_at")
    newest = [F.when(F.col(f"_any_{code}") & F.col(f"_last_{code}").eqNullSafe(rejected_at), F.lit(code)) for code in broke]
    later = rejected_at.isNotNull() & (valid_at.isNull() | (rejected_at > valid_at))
    return (found.where(F.col("_rejected") & (~F.col("has_valid_version") | later))
            .select("policy_id", "has_valid_version", "valid_version_at", "rejected_version_at",
                    F.array_compact(F.array(*newest)).alias(ERRORS)))


def hidden_policy_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Policies whose newest version was rejected, so that the warehouse shows
    an older one or none: what to correct at the source first."""
    return hidden_updates(Stages(spark, raw_dir).flagged_policies)


def orphans(deduped: DataFrame, dimension: DataFrame) -> DataFrame:
    """Deduplicated policies the inner join to customers would drop."""
    null_ref = deduped.where(F.col("customer_id").isNull()).select(
        "policy_id", "customer_id", F.lit("NullCustomerId").alias("reason"))
    unknown = (deduped.where(F.col("customer_id").isNotNull())
               .join(dimension.select("customer_id"), "customer_id", "left_anti")
               .select("policy_id", "customer_id", F.lit("UnknownCustomer").alias("reason")))
    return null_ref.unionByName(unknown)


def orphan_policies(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Deduplicated policies the join to customers drops, with the reason."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    return orphans(stages.deduped_policies, stages.dimension)


def stage_reconciliation(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Row counts at each stage of one daily build, in stage order.

    Two aggregations: one over the flagged rows (raw, valid, rejected) and
    one over the deduplicated policies left-joined to the dimension, which
    has one row per customer, so unmatched rows are the orphans and matched
    rows are exactly the published detail.
    """
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    counts = outcome_counts(stages.flagged_policies).selectExpr(
        "stack(3, 1, 'raw', total_count, 2, 'valid', valid_count, 3, 'rejected', rejected_count) "
        "AS (stage_order, stage, row_count)")
    dim = stages.dimension.select(F.col("customer_id").alias("_dim_customer"))
    matched = F.col("_dim_customer").isNotNull()
    joined = stages.deduped_policies.join(dim, F.col("customer_id") == F.col("_dim_customer"), "left")
    later = joined.agg(F.count(F.lit(1)).alias("d"), F.count_if(~matched).alias("o"),
                       F.count_if(matched).alias("p")).selectExpr(
        "stack(3, 4, 'deduplicated', d, 5, 'orphaned', o, 6, 'published', p) AS (stage_order, stage, row_count)")
    return counts.union(later).select(F.col("stage_order").cast("int"), "stage",
                                      F.col("row_count").cast("bigint"))


# --------------------------------------------------------- policy reports

def monthly_new_enrollments(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """New policies and premium per month of cover start."""
    return (Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_policies
            .groupBy(month_start("effective_date").alias("effective_month"))
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("premium_amount").alias("total_premium")))


def lapse_rate_by_cohort(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Share of deduplicated policies now lapsed, per start year."""
    return (Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_policies
            .groupBy(F.year("effective_date").alias("effective_year"))
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.count_if(F.col("policy_status") == "LAPSED").alias("lapsed_count"))
            .withColumn("lapse_rate", F.col("lapsed_count") / F.col("policy_count")))


def approx_distinct_customers_by_status(spark: SparkSession, raw_dir: str, rsd: float = 0.02,
        warehouse_dir: str | None = None) -> DataFrame:
    """Approximate distinct customers per status (HyperLogLog++ sketches,
    merged across partitions; no exact distinct shuffle)."""
    return (Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_policies.where(F.col("customer_id").isNotNull())
            .groupBy("policy_status")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def with_coverage_type(detail: DataFrame, coverages: DataFrame) -> DataFrame:
    """Each policy with its product type; unknown or NULL coverage gives NULL."""
    return detail.join(coverages.select("coverage_id", "coverage_type"), "coverage_id", "left")


def premium_by_coverage_type(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Published policies and premium per cleansed product type (unknown products as NULL)."""
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    return (with_coverage_type(stages.detail, stages.cleansed_coverages)
            .groupBy("coverage_type")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.sum("premium_amount").alias("total_premium"),
                 (F.sum("premium_amount") / F.count(F.lit(1))).alias("average_premium")))


def approx_premium_quantiles(spark: SparkSession, raw_dir: str, run_ts=None, accuracy: int = 10_000,
        warehouse_dir: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile premium per product type from
    mergeable quantile sketches (rank error at most 1/accuracy of n)."""
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    q = F.percentile_approx("premium_amount", [0.5, 0.9, 0.99], accuracy)
    return (with_coverage_type(stages.detail, stages.cleansed_coverages)
            .groupBy("coverage_type")
            .agg(F.count(F.lit(1)).alias("policy_count"), q.alias("q"))
            .select("coverage_type", "policy_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def status_by_coverage_pivot(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Policies per product type, one column per main status (a pivot done
    as conditional counts in one aggregation)."""
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    status = F.col("policy_status")
    counts = [F.count_if(status == s).alias(s.lower()) for s in MAIN_STATUSES]
    other = F.count_if(status.isNull() | ~status.isin(*MAIN_STATUSES)).alias("other_status")
    return (with_coverage_type(stages.detail, stages.cleansed_coverages)
            .groupBy("coverage_type").agg(*counts, other))


def enrollment_by_state(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Published policies, customers and premium per normalised state and status."""
    state = F.trim(F.upper("state_province")).alias("state")
    return (Stages(spark, raw_dir, run_ts, warehouse_dir).detail.groupBy(state, "policy_status")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.count_distinct("customer_id").alias("customer_count"),
                 F.sum("premium_amount").alias("total_premium")))


def age_band(age) -> F.Column:
    """The age band label of an age in whole years; implausible or missing ages are UNKNOWN."""
    band = None
    for label, low, high in AGE_BANDS:
        cond = (age >= low) & (age <= high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return band.otherwise("UNKNOWN")


def customer_age_band_summary(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Published policies, customers and average premium per policyholder age band."""
    age = whole_years_between("date_of_birth", "processing_date")
    return (Stages(spark, raw_dir, run_ts, warehouse_dir).detail
            .groupBy(age_band(age).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.count_distinct("customer_id").alias("customer_count"),
                 F.avg("premium_amount").alias("average_premium")))


def multi_policy_customers(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Customers holding two or more published policies, with their total premium."""
    totals = Stages(spark, raw_dir, run_ts, warehouse_dir).customer_totals(
        F.count(F.lit(1)).alias("policy_count"), F.sum("premium_amount").alias("total_premium"),
        F.count_distinct("policy_status").alias("status_count"))
    return (totals.where(F.col("policy_count") >= 2)
            .select("customer_id", "full_name", "policy_count", "total_premium", "status_count"))


def top_customers(per_customer: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total premium.

    ``orderBy().limit(k)`` plans a per-partition top-k merged on one task,
    so only k rows per partition move; ranking then runs over k rows.
    """
    order = [F.col("total_premium").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "full_name", "total_premium", "policy_count")


def top_customers_by_premium(spark: SparkSession, raw_dir: str, run_ts=None, k: int = 100,
        warehouse_dir: str | None = None) -> DataFrame:
    """The ``k`` customers paying the most premium across their published policies."""
    return top_customers(Stages(spark, raw_dir, run_ts, warehouse_dir).customer_totals(
        F.sum("premium_amount").alias("total_premium"), F.count(F.lit(1)).alias("policy_count")), k)


# ------------------------------------------------------ one fact snapshot

def quarterly_enrollment_report(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Policies, customers and exact premium per effective year, quarter and status of one fact snapshot."""
    return warehouse.quarterly_enrollment(Stages(spark, raw_dir, run_ts, warehouse_dir).fact)


def premium_rollup_year_status(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Year x status premium with year subtotals and a grand total, from one fact snapshot."""
    return warehouse.premium_rollup(Stages(spark, raw_dir, run_ts, warehouse_dir).fact)


# ------------------------------------------------------- premium in force

def in_force_by_month(policies: DataFrame, through: dt.date) -> DataFrame:
    """Policies and annual premium in force at each month end up to ``through``.

    A policy is in force at month end M when its cover has started
    (effective_date <= M) and not ended (end_date NULL or after M).  Instead
    of expanding every policy into its months, each policy adds itself at
    the month end its cover starts and removes itself at the month end its
    cover ends; a running sum over the (calendar-bounded) monthly totals then
    gives the book at every month end.  Money is summed in exact decimals.
    """
    money = F.col("premium_amount").cast("decimal(18,2)")
    started = policies.where(F.col("effective_date").isNotNull())
    adds = started.select(F.last_day("effective_date").alias("month_end"), F.lit(1).alias("n"), money.alias("p"))
    ends = (started.where(F.col("end_date").isNotNull())
            .select(F.last_day("end_date").alias("month_end"), F.lit(-1).alias("n"), (-money).alias("p")))
    deltas = (adds.unionByName(ends).groupBy("month_end")
              .agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    last = F.last_day(F.lit(through))
    # Without cover that started by then there are no months to report.
    bounds = deltas.agg(F.min("month_end").alias("first")).where(F.col("first") <= last)
    months = bounds.select(F.explode(F.sequence(F.col("first"), last, F.expr("INTERVAL 1 MONTH"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    earlier = deltas.where(F.col("month_end") <= last)
    filled = months.join(earlier, "month_end", "left")
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "month_end",
        F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("policies_in_force"),
        F.sum(F.coalesce("p", F.lit(0))).over(running).cast("decimal(20,2)").alias("premium_in_force"))


def premium_in_force_monthly(spark: SparkSession, raw_dir: str, run_ts=None,
        warehouse_dir: str | None = None) -> DataFrame:
    """The book at every month end, from the deduplicated valid policies."""
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    return in_force_by_month(stages.deduped_policies, stages.run_date)
