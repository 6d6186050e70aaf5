"""Premium collection: payment history, reversals, arrears, dormancy and the
monthly collection rate.

A single group master policy may receive a large share of all payments, so
every per-policy figure is an aggregation (partial on the map side) rather
than a per-policy window, and joins happen only after reducing payments to
one row per policy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeflow.functions import month_start, utc_date
from lifeflow.operators.dedup import keep_first
from lifeflow.operators.validate import flag_errors, split_valid
from lifeflow.plans import rules
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date, tune
from lifeflow.sinks.parquet import overwrite

PAID = "PAID"
RETURNED = ("RETURNED", "BOUNCED")
REVERSAL = ("REVERSED", "RETURNED", "BOUNCED")
# The time that payment records cover.
FIRST_RECORDS, LAST_RECORDS = dt.date(2015, 1, 1), dt.date(2026, 12, 31)


def _layout(spark, out_dir, label):
    return Layout(out_dir) if out_dir else Layout.fresh(spark, label)



# ------------------------------------------------------------ cleansing jobs

def cleanse_payments(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Write the cleansed payments table (one row per raw row)."""
    layout = _layout(tune(spark), out_dir, "payments")
    overwrite(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_payments, layout.cleansed("payments"))
    return spark.read.parquet(layout.cleansed("payments"))


def cleanse_coverages(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Write the cleansed coverage catalogue."""
    layout = _layout(tune(spark), out_dir, "coverages")
    overwrite(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_coverages, layout.cleansed("coverages"))
    return spark.read.parquet(layout.cleansed("coverages"))


def cleanse_schedules(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Write the cleansed premium schedules (one row per schedule_id)."""
    layout = _layout(tune(spark), out_dir, "schedules")
    overwrite(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_schedules, layout.cleansed("schedules"))
    return spark.read.parquet(layout.cleansed("schedules"))


def validate_payments(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      payment_rules=None, warehouse_dir: str | None = None) -> DataFrame:
    """Validate cleansed payments; valid rows and the payments quarantine are
    written, and every row is returned with its (possibly empty) error list."""
    layout = _layout(tune(spark), out_dir, "payments")
    flagged = flag_errors(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_payments, payment_rules or rules.payment_rules())
    overwrite(flagged, layout.state("payments_flagged"))
    written = spark.read.parquet(layout.state("payments_flagged"))
    valid, rejected = split_valid(written)
    overwrite(valid, layout.validated("payments"))
    overwrite(rejected, layout.quarantine("payments"))
    return written


def dedup_payments(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The latest posted version of each payment."""
    return Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_payments


# ----------------------------------------------------------------- reports

def payment_history(payments: DataFrame) -> DataFrame:
    """Per policy: payments, paid and returned counts, amount paid, first and last payment dates."""
    status = F.col("payment_status")
    return (payments.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.count_if(status == PAID).alias("paid_count"),
                 F.count_if(status.isin(*RETURNED)).alias("returned_count"),
                 F.coalesce(F.sum(F.when(status == PAID, F.col("payment_amount"))), F.lit(0.0)).alias("amount_paid"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date")))


def payment_history_per_policy(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Payment history totals per policy over the latest version of each payment."""
    return payment_history(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_payments)


def payment_method_mix(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Payments and paid amount per payment month and cleansed payment method."""
    paid = F.when(F.col("payment_status") == PAID, F.col("payment_amount"))
    return (Stages(spark, raw_dir, warehouse_dir=warehouse_dir).deduped_payments
            .groupBy(month_start("payment_date").alias("payment_month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_amount")))


def late_postings(cleansed: DataFrame, days: int = 30) -> DataFrame:
    """Rows posted more than ``days`` after the payment date, per posting month."""
    posted_at = rules.version_time()
    timed = cleansed.withColumn("_posted", posted_at).where(F.col("_posted").isNotNull())
    both = F.col("payment_date").isNotNull()
    late = both & (F.datediff(utc_date("_posted"), F.col("payment_date")) > days)
    return (timed.groupBy(month_start(utc_date("_posted")).alias("posting_month"))
            .agg(F.count_if(both).alias("posted_count"),
                 F.count_if(late).alias("late_count"),
                 F.coalesce(F.sum(F.when(late, F.col("payment_amount"))), F.lit(0.0)).alias("late_amount")))


def late_payment_postings(spark: SparkSession, raw_dir: str, days: int = 30,
        warehouse_dir: str | None = None) -> DataFrame:
    """Rows posted more than ``days`` after the payment date, per posting month."""
    return late_postings(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_payments, days)


def reversals(cleansed: DataFrame) -> DataFrame:
    """Payments recorded as paid and later reversed, per month of reversal.

    The first PAID time of each payment is a partial aggregation joined back
    to the reversal rows (adaptive execution splits a hot payment id on the
    join), then the earliest later reversal row per payment is kept.
    """
    timed = cleansed.withColumn("_t", rules.version_time()).where(F.col("_t").isNotNull())
    first_paid = (timed.where(F.col("payment_status") == PAID)
                  .groupBy("payment_id").agg(F.min("_t").alias("_first_paid")))
    later = (timed.where(F.col("payment_status").isin(*REVERSAL))
             .join(first_paid, "payment_id")
             .where(F.col("_t") > F.col("_first_paid")))
    ties = [c for c in cleansed.columns if c != "payment_id"]
    first = keep_first(later, ["payment_id"], [F.col("_t").asc()] + [F.col(c).asc_nulls_last() for c in ties])
    return (first.groupBy(month_start(utc_date("_t")).alias("reversal_month"))
            .agg(F.count(F.lit(1)).alias("reversal_count"),
                 F.coalesce(F.sum(F.coalesce("payment_amount", F.lit(0.0))), F.lit(0.0)).alias("reversed_amount")))


def payment_reversal_report(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Payments first paid and later reversed, returned or bounced, per month of reversal."""
    return reversals(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).cleansed_payments)


def collection_rate(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed against collected premium per calendar month."""
    due = (schedules.where(F.col("due_date").isNotNull())
           .groupBy(month_start("due_date").alias("month"))
           .agg(F.sum(F.coalesce("amount_due", F.lit(0.0))).alias("amount_due")))
    paid = (payments.where((F.col("payment_status") == PAID) & F.col("payment_date").isNotNull())
            .groupBy(month_start("payment_date").alias("month"))
            .agg(F.sum("payment_amount").alias("amount_collected")))
    both = due.join(paid, "month", "full_outer")
    amount_due = F.coalesce("amount_due", F.lit(0.0))
    collected = F.coalesce("amount_collected", F.lit(0.0))
    return both.select("month", amount_due.alias("amount_due"), collected.alias("amount_collected"),
                       F.when(amount_due != 0, collected / amount_due).alias("collection_rate"))


def collection_rate_monthly(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Premium billed by schedule against premium collected, per calendar month."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    return collection_rate(stages.cleansed_schedules, stages.deduped_payments)


def arrears(schedules: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Installments due by ``as_of`` against payments received by then."""
    due = (schedules.where(F.col("policy_id").isNotNull() & (F.col("due_date") <= F.lit(as_of)))
           .groupBy("policy_id").agg(F.sum(F.coalesce("amount_due", F.lit(0.0))).alias("amount_due")))
    paid = (payments.where((F.col("payment_status") == PAID) & (F.col("payment_date") <= F.lit(as_of))
                           & F.col("policy_id").isNotNull())
            .groupBy("policy_id").agg(F.sum("payment_amount").alias("amount_paid")))
    joined = due.join(paid, "policy_id", "left")
    amount_paid = F.coalesce("amount_paid", F.lit(0.0))
    return joined.select("policy_id", "amount_due", amount_paid.alias("amount_paid"),
                         F.greatest(F.col("amount_due") - amount_paid, F.lit(0.0)).alias("arrears"))


def arrears_by_policy(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Installments due against payments received per policy, as of ``as_of`` (default: the run date)."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    return arrears(stages.cleansed_schedules, stages.deduped_payments, as_date(as_of, stages.run_date))


def dormant(detail: DataFrame, payments: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active policies with no paid premium in the ``days`` up to ``as_of``."""
    window_start = F.date_sub(F.lit(as_of), days)
    paid = payments.where((F.col("payment_status") == PAID) & (F.col("payment_date") <= F.lit(as_of)))
    per_policy = (paid.groupBy("policy_id")
                  .agg(F.max("payment_date").alias("last_paid_date"),
                       F.count_if(F.col("payment_date") > window_start).alias("_recent")))
    active = detail.where(F.col("policy_status") == "ACTIVE").select("policy_id", "customer_id")
    return (active.join(per_policy, "policy_id", "left")
            .where(F.coalesce("_recent", F.lit(0)) == 0)
            .select("policy_id", "customer_id", "last_paid_date"))


def dormant_policies(spark: SparkSession, raw_dir: str, run_ts=None, as_of: dt.date | str | None = None,
                     days: int = 90, warehouse_dir: str | None = None) -> DataFrame:
    """Active published policies with no paid premium in the ``days`` up to ``as_of``."""
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    return dormant(stages.detail, stages.deduped_payments, as_date(as_of, stages.run_date), days)


def punctuality(schedules: DataFrame, payments: DataFrame, as_of: dt.date, grace_days: int = 30,
                since: dt.date = FIRST_RECORDS) -> DataFrame:
    """Share of each policy's installments that were paid in time.

    The nth installment by due date is matched with the nth payment by date.  So
    of the installments due on a day, those are in time whose number is at most
    the number of payments made until the grace period's end, and counts per
    policy and day are all that is needed: a policy with a tenth of all
    payments is counted by many tasks and leaves one row a day.
    """
    last_due = as_of - dt.timedelta(days=grace_days)
    due = (schedules.where(F.col("policy_id").isNotNull() & F.col("due_date").between(F.lit(since), F.lit(last_due)))
           .groupBy("policy_id", F.date_add("due_date", grace_days).alias("day"))
           .agg(F.count(F.lit(1)).alias("due"), F.lit(0).cast("long").alias("paid")))
    paid = (payments.where(F.col("policy_id").isNotNull() & (F.col("payment_status") == PAID)
                           & F.col("payment_date").between(F.lit(since), F.lit(as_of)) & (F.col("payment_amount") >= 0))
            .groupBy("policy_id", F.col("payment_date").alias("day"))
            .agg(F.lit(0).cast("long").alias("due"), F.count(F.lit(1)).alias("paid")))
    so_far = Window.partitionBy("policy_id").orderBy("day")  # takes in the whole day
    days = due.unionByName(paid).select(
        "policy_id", "due", (F.sum("paid").over(so_far) - F.sum("due").over(so_far) + F.col("due")).alias("left"))
    in_time = F.greatest(F.least("left", "due"), F.lit(0))
    return (days.groupBy("policy_id")
            .agg(F.sum("due").alias("installment_count"), F.sum(in_time).alias("on_time_count"))
            .where("installment_count > 0")
            .withColumn("punctuality", F.col("on_time_count") / F.col("installment_count")))


def payment_punctuality(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None, grace_days: int = 30,
                        since: dt.date | str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Per policy, the share of installments paid within ``grace_days`` of their due date."""
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    return punctuality(stages.cleansed_schedules, stages.deduped_payments, as_date(as_of, LAST_RECORDS), grace_days,
                       as_date(since, FIRST_RECORDS))
