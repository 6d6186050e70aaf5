"""Policy and customer history: validity intervals, status transitions,
premium changes, persistency and the as-of view of payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import month_start, parse_text_date, utc_date, utc_midnight
from lifeflow.operators.asof import asof_join
from lifeflow.operators.history import consecutive_pairs, version_intervals
from lifeflow.plans import rules
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date

HISTORY_COLUMNS = (
    "policy_id", "customer_id", "coverage_id", "policy_status", "coverage_details", "effective_date",
    "end_date", "premium_amount", "valid_from", "valid_to", "is_current",
)


def build_policy_history(valid_policies: DataFrame) -> DataFrame:
    """Every valid version with a readable update time, with its interval.
    The current row of each policy equals the deduplicated policy."""
    ties = [c for c in valid_policies.columns if c != "policy_id"]
    hist = version_intervals(valid_policies, ["policy_id"], rules.version_time(), ties)
    return hist.select(*HISTORY_COLUMNS)


def build_customer_history(cleansed_customers: DataFrame) -> DataFrame:
    """Each customer version with a readable time, in dimension columns."""
    ties = [c for c in cleansed_customers.columns if c != "customer_id"]
    hist = version_intervals(cleansed_customers, ["customer_id"], rules.version_time(), ties)
    conformed = [parse_text_date(c).alias(c) if c == "date_of_birth" else F.col(c) for c in rules.DIMENSION_COLUMNS]
    return hist.select(*conformed, "valid_from", "valid_to", "is_current")


def policy_version_history(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every valid policy version with a readable update time and the interval during which it was current."""
    return build_policy_history(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).valid_policies)


def customer_history_scd2(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every customer version with a readable update time, in dimension columns, with its validity interval."""
    return build_customer_history(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_customers)


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions."""
    pairs = consecutive_pairs(history, ["policy_id"], ["policy_status", "valid_from"])
    moves = pairs.where(F.col("previous_valid_from").isNotNull()
                        & ~F.col("previous_policy_status").eqNullSafe(F.col("policy_status")))
    return (moves.groupBy(F.col("previous_policy_status").alias("from_status"),
                          F.col("policy_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transition_count"),
                 F.count_distinct("policy_id").alias("policy_count")))


def policy_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often policies move between two statuses from one version to the next."""
    return status_transitions(policy_version_history(spark, raw_dir))


def premium_changes(history: DataFrame) -> DataFrame:
    """Every premium change between a version and the one just before it."""
    pairs = consecutive_pairs(history, ["policy_id"], ["premium_amount", "valid_from"])
    changed = pairs.where(F.col("previous_valid_from").isNotNull()
                          & ~F.col("premium_amount").eqNullSafe(F.col("previous_premium_amount")))
    return changed.select("policy_id", F.col("valid_from").alias("changed_at"),
                          F.col("previous_premium_amount").alias("old_premium"),
                          F.col("premium_amount").alias("new_premium"),
                          (F.col("premium_amount") - F.col("previous_premium_amount")).alias("change"))


def premium_change_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each change of annual premium between consecutive valid versions of a policy."""
    return premium_changes(policy_version_history(spark, raw_dir))


def persistency(history: DataFrame, as_of: dt.date, months: int = 13) -> DataFrame:
    """Share of each start-month cohort still in force ``months`` after start.

    The status at the check instant is that of the version valid then, so each
    policy joins at most one of its versions and nothing is ranked.
    """
    current = (history.where("is_current")
               .select("policy_id", F.col("effective_date").alias("start_date"))
               .where(F.col("start_date").isNotNull()
                      & (F.col("start_date") <= F.add_months(F.lit(as_of), -months))))
    check = utc_midnight(F.add_months(F.col("start_date"), months))
    status_then = (history.select("policy_id", "policy_status", "valid_from", "valid_to")
                   .join(current, "policy_id")
                   .where((F.col("valid_from") <= check) & (F.col("valid_to").isNull() | (F.col("valid_to") > check))))
    persisted = ~F.col("policy_status").isin("LAPSED", "CANCELLED")
    return (status_then.groupBy(month_start("start_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("eligible_count"),
                 F.count_if(persisted).alias("persisted_count"))
            .withColumn("persistency_rate", F.col("persisted_count") / F.col("eligible_count")))


def persistency_13_month(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Thirteen-month persistency per start-month cohort as of ``as_of`` (default: the run date)."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    as_of = as_date(as_of, stages.run_date)
    return persistency(build_policy_history(stages.valid_policies), as_of)


def premium_as_of(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Each payment with the policy's status and premium in force on its date.

    A version answers the payment dates from the UTC date of its
    ``valid_from`` up to (not including) the date of the next version, so
    intervals never overlap and the join keeps every payment exactly once.
    """
    events = (payments.where(F.col("policy_id").isNotNull() & F.col("payment_date").isNotNull())
              .select("payment_id", "policy_id", "payment_date", "payment_amount"))
    intervals = history.select("policy_id", "policy_status", "premium_amount",
                               utc_date("valid_from").alias("from_date"), utc_date("valid_to").alias("to_date"))
    intervals = intervals.where(F.col("to_date").isNull() | (F.col("from_date") < F.col("to_date")))
    joined = asof_join(events, intervals, "policy_id", "payment_date", "from_date", "to_date")
    return joined.select("payment_id", "policy_id", "payment_date", "payment_amount", "policy_status", "premium_amount")


def premium_as_of_payment(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each payment with the policy status and premium in force on its payment date."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    return premium_as_of(stages.deduped_payments, build_policy_history(stages.valid_policies))
