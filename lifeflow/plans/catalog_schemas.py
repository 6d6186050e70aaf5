"""Schemas of the published warehouse tables and their partition columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def commented(schema: StructType) -> StructType:
    """The schema with what each column means, as the catalog stores it."""
    return StructType([StructField(f.name, f.dataType, True, {"comment": COLUMN_COMMENTS[f.name]}) for f in schema])


DIM_CUSTOMER = _schema(
    ("customer_id", LongType()), ("full_name", StringType()), ("gender", StringType()),
    ("email", StringType()), ("street_address", StringType()), ("city", StringType()),
    ("state_province", StringType()), ("postal_code", StringType()), ("country", StringType()),
    ("date_of_birth", DateType()),
)
POLICIES_FINAL = _schema(
    ("customer_id", LongType()), ("policy_id", LongType()), ("coverage_id", LongType()),
    ("policy_status", StringType()), ("coverage_details", StringType()), ("effective_date", DateType()),
    ("end_date", DateType()), ("premium_amount", DoubleType()), ("update_timestamp", StringType()),
    ("full_name", StringType()), ("gender", StringType()), ("email", StringType()),
    ("street_address", StringType()), ("city", StringType()), ("state_province", StringType()),
    ("postal_code", StringType()), ("country", StringType()), ("date_of_birth", DateType()),
    ("processed_timestamp", TimestampType()), ("processing_date", DateType()),
)
DAILY_POLICY_SUMMARY = _schema(
    ("policy_status", StringType()), ("policy_count", LongType()), ("total_premium", DoubleType()),
    ("average_premium", DoubleType()), ("distinct_customer_count", LongType()), ("processing_date", DateType()),
)
FACT_POLICY_TRANSACTIONS = _schema(
    ("policy_id", LongType()), ("customer_id", LongType()), ("coverage_id", LongType()),
    ("policy_status", StringType()), ("premium_amount", DecimalType(12, 2)), ("effective_date", DateType()),
    ("end_date", DateType()), ("last_update_timestamp", TimestampType()), ("processing_date", DateType()),
)
AGG_DAILY_POLICY_SUMMARY = _schema(
    ("policy_status", StringType()), ("total_policies", LongType()),
    ("total_premium_value", DecimalType(18, 2)), ("average_premium", DecimalType(12, 2)),
    ("distinct_customer_count", LongType()), ("summary_date", DateType()),
)

# What each table holds, for the catalog.
TABLE_COMMENTS = {
    "dim_customer": "Customers, one row each: the latest cleansed version",
    "policies_final": "Published policies with their customers, one full snapshot per processing date",
    "daily_policy_summary": "Policies, premium and customers per processing date and status",
    "fact_policy_transactions": "Policies in conformed types, one full snapshot per processing date",
    "agg_daily_policy_summary": "Daily summary in exact money: policies, premium and customers per status",
}
# What each column holds; columns of the same name mean the same in every table.
COLUMN_COMMENTS = {
    "customer_id": "Key of the customer who holds the policy",
    "full_name": "Name, with each word capitalised",
    "gender": "MALE, FEMALE or UNKNOWN",
    "email": "E-mail address in lower case",
    "street_address": "Street and number",
    "city": "City",
    "state_province": "State or province, as the source has it",
    "postal_code": "Postal code as text, with leading zeros",
    "country": "Country, as the source has it",
    "date_of_birth": "Birth date; NULL if it can't be read",
    "policy_id": "Key of the policy",
    "coverage_id": "Key of the insured product",
    "policy_status": "Status in capitals, such as ACTIVE, PENDING, EXPIRED, LAPSED or CANCELLED",
    "coverage_details": "Free text on the cover",
    "effective_date": "First day of cover",
    "end_date": "Last day of cover",
    "premium_amount": "Annual premium; 0 if the source has none",
    "update_timestamp": "When the source last changed the policy, as text",
    "last_update_timestamp": "When the source last changed the policy",
    "processed_timestamp": "When the daily run published the row",
    "processing_date": "Date of the snapshot: the UTC day of the daily run, or a past month end",
    "summary_date": "Date of the snapshot that is summed up",
    "policy_count": "Number of policies",
    "total_policies": "Number of policies",
    "total_premium": "Sum of the annual premiums",
    "total_premium_value": "Sum of the annual premiums",
    "average_premium": "Mean annual premium",
    "distinct_customer_count": "Number of customers who hold the policies",
}

# Warehouse table -> (schema, partition column or None).
WAREHOUSE_TABLES = {
    "dim_customer": (DIM_CUSTOMER, None),
    "policies_final": (POLICIES_FINAL, "processing_date"),
    "daily_policy_summary": (DAILY_POLICY_SUMMARY, "processing_date"),
    "fact_policy_transactions": (FACT_POLICY_TRANSACTIONS, "processing_date"),
    "agg_daily_policy_summary": (AGG_DAILY_POLICY_SUMMARY, "summary_date"),
}
