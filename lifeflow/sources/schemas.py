"""Declared schemas of the six raw source tables, as the daily import lands them."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POLICIES_RAW = _schema(
    ("policy_id", LongType()), ("customer_id", LongType()), ("coverage_id", LongType()),
    ("policy_status", StringType()), ("coverage_details", StringType()),
    ("effective_date", StringType()), ("end_date", StringType()),
    ("premium_amount", DoubleType()), ("update_timestamp", StringType()),
)
CUSTOMERS_RAW = _schema(
    ("customer_id", LongType()), ("full_name", StringType()), ("gender", StringType()),
    ("email", StringType()), ("street_address", StringType()), ("city", StringType()),
    ("state_province", StringType()), ("postal_code", StringType()), ("country", StringType()),
    ("date_of_birth", StringType()), ("update_timestamp", StringType()),
)
PAYMENTS_RAW = _schema(
    ("payment_id", LongType()), ("policy_id", LongType()), ("payment_amount", DoubleType()),
    ("payment_date", StringType()), ("payment_status", StringType()),
    ("payment_method", StringType()), ("update_timestamp", StringType()),
)
SCHEDULES_RAW = _schema(
    ("schedule_id", LongType()), ("policy_id", LongType()), ("installment", IntegerType()),
    ("due_date", StringType()), ("amount_due", DoubleType()), ("frequency", StringType()),
)
ENDORSEMENTS_RAW = _schema(
    ("endorsement_id", LongType()), ("policy_id", LongType()), ("endorsement_type", StringType()),
    ("premium_change", DoubleType()), ("update_timestamp", TimestampType()),
    ("landing_date", DateType()), ("details", StringType()),
)
COVERAGES_RAW = _schema(
    ("coverage_id", LongType()), ("product_code", StringType()), ("coverage_type", StringType()),
    ("description", StringType()), ("coverage_limit", DoubleType()),
)

# Table name -> (declared schema, key column used to split parallel reads,
# number of parallel splits of a full import).
DECLARED_SCHEMAS: dict[str, StructType] = {
    "policies_raw": POLICIES_RAW,
    "customers_raw": CUSTOMERS_RAW,
    "payments_raw": PAYMENTS_RAW,
    "coverages_raw": COVERAGES_RAW,
    "schedules_raw": SCHEDULES_RAW,
    "endorsements_raw": ENDORSEMENTS_RAW,
}

IMPORT_SPLITS: dict[str, tuple[str, int]] = {
    "policies_raw": ("policy_id", 16),
    "customers_raw": ("customer_id", 8),
    "payments_raw": ("payment_id", 8),
    "coverages_raw": ("coverage_id", 8),
    "schedules_raw": ("schedule_id", 8),
    "endorsements_raw": ("endorsement_id", 8),
}
