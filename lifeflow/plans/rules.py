"""Domain rules: how each raw entity is cleansed, validated and versioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeflow.functions import (
    clean_code,
    default_zero,
    map_exact,
    null_if_blank_code,
    null_if_sentinel,
    parse_text_date,
    parse_text_timestamp,
    title_case_words,
    trim_lower,
)
from lifeflow.operators.cleanse import apply_column_rules
from lifeflow.operators.dedup import keep_first, newest_first
from lifeflow.operators.validate import Rule

# Gender spellings accepted as each code; matching is exact, anything else
# (NULL, 'm', ' M', and the codes themselves) becomes UNKNOWN.
GENDER_SPELLINGS = {"MALE": ("M", "Male"), "FEMALE": ("F", "Female")}
GENDER_DEFAULT = "UNKNOWN"

# Policy validation codes, in the order they are listed on a rejected row.
POLICY_ERROR_CODES = ("NegativePremium", "InvalidDateSequence", "NullPolicyStatus", "NullPolicyId")
# Payment validation codes.
PAYMENT_ERROR_CODES = ("NullPolicyId", "NullPaymentDate")

POLICY_COLUMNS = (
    "policy_id", "customer_id", "coverage_id", "policy_status", "coverage_details",
    "effective_date", "end_date", "premium_amount", "update_timestamp",
)
CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "gender", "email", "street_address", "city",
    "state_province", "postal_code", "country", "date_of_birth", "update_timestamp",
)
DIMENSION_COLUMNS = CUSTOMER_COLUMNS[:-1]
PAYMENT_COLUMNS = (
    "payment_id", "policy_id", "payment_amount", "payment_date", "payment_status",
    "payment_method", "update_timestamp",
)


# ---------------------------------------------------------------- cleansing

def cleanse_policies(raw: DataFrame) -> DataFrame:
    """Normalise status, null out coverage sentinels, parse term dates and
    default missing premiums.  One output row per input row."""
    return apply_column_rules(raw, {
        "policy_status": clean_code,
        "coverage_details": null_if_sentinel,
        "effective_date": parse_text_date,
        "end_date": parse_text_date,
        "premium_amount": default_zero,
    })


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Title-case names, map gender to a closed set, trim and lower-case e-mail.
    Dates stay text here; the customer dimension parses them."""
    return apply_column_rules(raw, {
        "full_name": title_case_words,
        "gender": lambda c: map_exact(c, GENDER_SPELLINGS, GENDER_DEFAULT),
        "email": trim_lower,
    })


def cleanse_payments(raw: DataFrame) -> DataFrame:
    """Payment status and method normalised, status sentinels to NULL, payment
    date parsed, missing amounts defaulted to 0."""
    return apply_column_rules(raw, {
        "payment_amount": default_zero,
        "payment_date": parse_text_date,
        "payment_status": null_if_blank_code,
        "payment_method": clean_code,
    })


def cleanse_coverages(raw: DataFrame) -> DataFrame:
    """Product family normalised, description sentinels to NULL."""
    return apply_column_rules(raw, {
        "coverage_type": clean_code,
        "description": null_if_sentinel,
    })


def cleanse_schedules(raw: DataFrame) -> DataFrame:
    """One row per schedule_id (repeats are exact copies), due date parsed,
    frequency upper-cased and trimmed with '' as NULL."""
    cleansed = apply_column_rules(raw, {
        "due_date": parse_text_date,
        "frequency": lambda c: F.when(clean_code(c) != F.lit(""), clean_code(c)),
    })
    return cleansed.dropDuplicates(["schedule_id"])


# --------------------------------------------------------------- validation

def policy_rules() -> list[Rule]:
    """The four policy rules, in listing order."""
    return [
        Rule("NegativePremium", F.col("premium_amount") < 0),
        Rule("InvalidDateSequence", F.col("effective_date") > F.col("end_date")),
        Rule("NullPolicyStatus", F.col("policy_status").isNull()),
        Rule("NullPolicyId", F.col("policy_id").isNull()),
    ]


def payment_rules() -> list[Rule]:
    """Default payment rules; negative amounts (reversals) are valid."""
    return [
        Rule("NullPolicyId", F.col("policy_id").isNull()),
        Rule("NullPaymentDate", F.col("payment_date").isNull()),
    ]


# --------------------------------------------------------------- versioning

def version_time(column: str = "update_timestamp"):
    """The version instant of a row: its update time text read as UTC."""
    return parse_text_timestamp(F.col(column))


def latest_policies(valid: DataFrame) -> DataFrame:
    """One row per policy_id: the latest readable update time wins; ties go to
    the smallest remaining columns in table order (NULL last)."""
    ties = [c for c in valid.columns if c != "policy_id"]
    return keep_first(valid, ["policy_id"], newest_first(version_time(), ties))


def latest_payments(cleansed: DataFrame) -> DataFrame:
    """One row per payment_id, the latest posted version (same tie rule)."""
    ties = [c for c in cleansed.columns if c != "payment_id"]
    return keep_first(cleansed, ["payment_id"], newest_first(version_time(), ties))


def latest_customers(cleansed: DataFrame) -> DataFrame:
    """One row per customer_id, the latest version (same tie rule)."""
    ties = [c for c in cleansed.columns if c != "customer_id"]
    return keep_first(cleansed, ["customer_id"], newest_first(version_time(), ties))


def conform_customer(latest: DataFrame) -> DataFrame:
    """The ten dimension columns, with the birth date parsed."""
    return latest.select(*[
        parse_text_date(F.col(c)).alias(c) if c == "date_of_birth" else F.col(c)
        for c in DIMENSION_COLUMNS
    ])
