"""Customer views: the 360 row, shared e-mails, households, and incremental
maintenance of the customer dimension and the policy table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.operators.components import connected_components
from lifeflow.operators.validate import flag_errors, split_valid
from lifeflow.plans import rules
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import as_utc, tune
from lifeflow.sinks.parquet import overwrite, read_current, write_version
from lifeflow.sources.raw import read_raw

# An e-mail counts for matching when it has an '@' with a character on each side.
USABLE_EMAIL_REGEX = r"(?s).@."


def usable_email(c="email") -> F.Column:
    """TRUE for an e-mail with an '@' that has a character on each side."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & col.rlike(USABLE_EMAIL_REGEX)


# ------------------------------------------------------------------ 360

def customer_view(dimension: DataFrame, detail: DataFrame, payments: DataFrame, endorsements: DataFrame) -> DataFrame:
    """One row per dimension customer with policy, payment and endorsement totals.

    Payments and endorsements are first reduced to one row per policy (or per
    policy and endorsement), joined to the published policies, and only then
    rolled up per customer, so the hot master policy's payments never meet a
    join un-aggregated.
    """
    policies = detail.select("policy_id", "customer_id", "policy_status", "premium_amount")
    pay = (payments.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.when(F.col("payment_status") == "PAID", F.col("payment_amount"))).alias("paid")))
    per_customer = (policies.join(pay, "policy_id", "left").groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("policy_count"),
                         F.count_if(F.col("policy_status") == "ACTIVE").alias("active_policy_count"),
                         F.sum("premium_amount").alias("total_premium"),
                         F.sum("n").alias("payment_count"), F.sum("paid").alias("amount_paid")))
    endo = endorsements.where(F.col("policy_id").isNotNull()).select("policy_id", "endorsement_id").distinct()
    endo_customer = (endo.join(policies.select("policy_id", "customer_id"), "policy_id")
                     .groupBy("customer_id").agg(F.count_distinct("endorsement_id").alias("endorsement_count")))
    out = (dimension.select("customer_id", "full_name")
           .join(per_customer, "customer_id", "left")
           .join(endo_customer, "customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "customer_id", "full_name",
        F.coalesce("policy_count", zero).alias("policy_count"),
        F.coalesce("active_policy_count", zero).alias("active_policy_count"),
        F.coalesce("total_premium", F.lit(0.0)).alias("total_premium"),
        F.coalesce("payment_count", zero).alias("payment_count"),
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
        F.coalesce("endorsement_count", zero).alias("endorsement_count"))


def customer_360(spark: SparkSession, raw_dir: str, run_ts=None, warehouse_dir: str | None = None) -> DataFrame:
    """One wide row per customer across policies, payments and endorsements."""
    s = Stages(spark, raw_dir, run_ts, warehouse_dir)
    return customer_view(s.dimension, s.detail, s.deduped_payments, s.endorsements)


# ------------------------------------------------------ shared e-mails

def shared_emails(dimension: DataFrame) -> DataFrame:
    """E-mails held by two or more customers, with the sorted customer ids.

    Emails held by a single customer are dropped by a counting aggregation
    before any id list is built.
    """
    pairs = dimension.where(usable_email()).select("email", "customer_id").distinct()
    shared = (pairs.groupBy("email").agg(F.count(F.lit(1)).alias("customer_count"))
              .where(F.col("customer_count") >= 2))
    return (pairs.join(shared, "email", "left_semi").groupBy("email")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))


def customer_duplicates_by_email(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """E-mail addresses shared by several customers of the dimension."""
    return shared_emails(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).dimension)


# ------------------------------------------------------------ households

_SEP = "\u001f"


def address_key() -> F.Column:
    """Normalised street and postal code, or NULL when either is missing."""
    street = F.trim(F.regexp_replace(F.upper(F.col("street_address")), r"\s+", " "))
    postal = F.trim(F.col("postal_code"))
    defined = street.isNotNull() & postal.isNotNull() & (street != "") & (postal != "")
    return F.when(defined, F.concat(street, F.lit(_SEP), postal))


def households(dimension: DataFrame) -> DataFrame:
    """Customers in households of two or more, linked transitively by a
    shared address key or usable e-mail."""
    by_email = dimension.where(usable_email()).select(
        "customer_id", F.concat(F.lit("e"), F.lit(_SEP), F.col("email")).alias("link"))
    by_address = dimension.select("customer_id", F.concat(F.lit("a"), F.lit(_SEP), address_key()).alias("link"))
    edges = by_email.unionByName(by_address).where(F.col("link").isNotNull())
    labels = connected_components(edges, "customer_id", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes.where(F.col("household_size") >= 2), "component")
            .select("customer_id", F.col("component").alias("household_id"), "household_size"))


def household_linking(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customers grouped into households by shared address or e-mail."""
    return households(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).dimension)


# ------------------------------------------------------ incremental merge

def _since_text(since: dt.datetime) -> str:
    return since.strftime("%Y-%m-%d %H:%M:%S")


def changed_after(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """Rows whose update time is after ``since``.

    Readable update texts sort like their instants, so a plain text
    comparison -- which Parquet can push into the scan and use to skip row
    groups -- selects a superset; the exact parsed comparison follows.
    """
    coarse = raw.where(F.col("update_timestamp") >= F.lit(_since_text(since)))
    return coarse.where(rules.version_time() > F.lit(since).cast("timestamp"))


def at_or_before(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """Rows whose update time reads as an instant at or before ``since``."""
    return raw.where(rules.version_time() <= F.lit(since).cast("timestamp"))


def merge_cut_off(spark: SparkSession, table: str, raw: DataFrame) -> dt.datetime:
    """Where the next merge starts when the caller names no time.

    That is just before the newest update that the current table holds, so a
    merge takes in everything since the last one however many days lie between,
    and an update of that same instant is merged again rather than missed.
    Without a table yet, it is the start of the newest day in the source.

    Times that are still to come don't count: one mistyped year would put the
    cut-off past all later changes.
    """
    current = read_current(spark, table)
    rows = (current if current is not None else raw).where(rules.version_time() <= F.current_timestamp())
    newest = rows.agg(F.unix_micros(F.max(rules.version_time()))).first()[0]
    if newest is None:
        return as_utc(None)
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if current is not None:
        return start + dt.timedelta(microseconds=newest - 1)
    return start + dt.timedelta(days=newest // 86_400_000_000)


def merge_policies(current: DataFrame, increment_valid: DataFrame) -> DataFrame:
    """Keep, per policy, the latest of the current row and the increment."""
    return rules.latest_policies(current.unionByName(increment_valid))


def incremental_policy_merge(spark: SparkSession, raw_dir: str, since: dt.datetime | str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Daily upsert of policies changed after ``since`` into the current table.

    The current table starts as the deduplicated rows up to ``since``; the
    increment is cleansed and validated (rejects go to the increment
    quarantine) and merged, and the merged table replaces the current one
    atomically as a new committed version.  By default the merge goes on from
    the newest update in the current table (see ``merge_cut_off``).
    """
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "policy-merge")
    table = layout.state("policies_current")
    raw = read_raw(spark, raw_dir, "policies_raw")
    since = as_utc(since) if since is not None else merge_cut_off(spark, table, raw)
    if read_current(spark, table) is None:
        start_valid, _ = split_valid(flag_errors(rules.cleanse_policies(at_or_before(raw, since)), rules.policy_rules()))
        write_version(rules.latest_policies(start_valid), table)
    current = read_current(spark, table)
    flagged = flag_errors(rules.cleanse_policies(changed_after(raw, since)), rules.policy_rules())
    overwrite(flagged, layout.state("policy_increment"))
    valid, rejected = split_valid(spark.read.parquet(layout.state("policy_increment")))
    overwrite(rejected, layout.quarantine("policy_increment"))
    write_version(merge_policies(current, valid), table)
    return read_current(spark, table)


def incremental_customer_merge(spark: SparkSession, raw_dir: str, since: dt.datetime | str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Daily upsert of customers changed after ``since`` into the dimension.

    The latest of the current dimension row and the changed rows wins per
    customer; the merged dimension replaces the current one atomically.  By
    default the merge goes on from the newest update in the dimension.
    """
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "customer-merge")
    table = layout.state("dim_customer_current")
    raw = read_raw(spark, raw_dir, "customers_raw")
    since = as_utc(since) if since is not None else merge_cut_off(spark, table, raw)
    if read_current(spark, table) is None:
        write_version(rules.latest_customers(rules.cleanse_customers(at_or_before(raw, since))), table)
    current = read_current(spark, table)
    increment = rules.cleanse_customers(changed_after(raw, since))
    write_version(rules.latest_customers(current.unionByName(increment)), table)
    return rules.conform_customer(read_current(spark, table))
