"""Every query with an expected-result SQL statement returns exactly the rows
DuckDB computes from the same raw tables, on the small sample and on the
sample with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from lifeflow.plans import (
    customers,
    endorsements,
    expected_sql,
    history,
    imports,
    jobs,
    payments,
    quality,
    reports,
    snapshots,
)
from tests.compare import assert_same

QUERIES = {
    "cleanse_policies_job": jobs.cleanse_policies_job,
    "cleanse_customers_job": jobs.cleanse_customers_job,
    "validate_policies_job": jobs.validate_policies_job,
    "policy_quarantine": jobs.policy_quarantine,
    "dedup_policies_job": jobs.dedup_policies_job,
    "customer_dimension": jobs.customer_dimension,
    "publish_policy_detail": jobs.publish_policy_detail,
    "daily_policy_summary": jobs.daily_policy_summary,
    "daily_policy_run": jobs.daily_policy_run,
    "rerun_daily_publish": jobs.rerun_daily_publish,
    "policy_fact": jobs.policy_fact,
    "summary_mart": jobs.summary_mart,
    "validation_counts": reports.validation_counts,
    "validation_error_counts": reports.validation_error_counts,
    "orphan_policies": reports.orphan_policies,
    "stage_reconciliation": reports.stage_reconciliation,
    "monthly_new_enrollments": reports.monthly_new_enrollments,
    "lapse_rate_by_cohort": reports.lapse_rate_by_cohort,
    "enrollment_by_state": reports.enrollment_by_state,
    "customer_age_band_summary": reports.customer_age_band_summary,
    "multi_policy_customers": reports.multi_policy_customers,
    "top_customers_by_premium": reports.top_customers_by_premium,
    "premium_in_force_monthly": reports.premium_in_force_monthly,
    "premium_by_coverage_type": reports.premium_by_coverage_type,
    "status_by_coverage_pivot": reports.status_by_coverage_pivot,
    "quarterly_enrollment_report": reports.quarterly_enrollment_report,
    "premium_rollup_year_status": reports.premium_rollup_year_status,
    "cleanse_payments": payments.cleanse_payments,
    "dedup_payments": payments.dedup_payments,
    "cleanse_schedules": payments.cleanse_schedules,
    "cleanse_coverages": payments.cleanse_coverages,
    "validate_payments": payments.validate_payments,
    "payment_history_per_policy": payments.payment_history_per_policy,
    "payment_method_mix": payments.payment_method_mix,
    "late_payment_postings": payments.late_payment_postings,
    "payment_reversal_report": payments.payment_reversal_report,
    "collection_rate_monthly": payments.collection_rate_monthly,
    "arrears_by_policy": payments.arrears_by_policy,
    "dormant_policies": payments.dormant_policies,
    "policy_version_history": history.policy_version_history,
    "customer_history_scd2": history.customer_history_scd2,
    "policy_status_transitions": history.policy_status_transitions,
    "premium_change_history": history.premium_change_history,
    "persistency_13_month": history.persistency_13_month,
    "premium_as_of_payment": history.premium_as_of_payment,
    "endorsement_premium_impact": endorsements.endorsement_premium_impact,
    "endorsement_daily_counts": endorsements.endorsement_daily_counts,
    "lagged_landing_read": endorsements.lagged_landing_read,
    "landing_latency_report": endorsements.landing_latency_report,
    "customer_360": customers.customer_360,
    "customer_duplicates_by_email": customers.customer_duplicates_by_email,
    "incremental_policy_merge": customers.incremental_policy_merge,
    "incremental_customer_merge": customers.incremental_customer_merge,
    "column_profile": quality.column_profile,
    "unreadable_date_report": quality.unreadable_date_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "duplicate_row_report": quality.duplicate_row_report,
    "raw_table_import": imports.raw_table_import,
    "modulo_sliced_import": imports.modulo_sliced_import,
    "query_import_policies": imports.query_import_policies,
    "payment_punctuality": payments.payment_punctuality,
    "historical_backfill": snapshots.historical_backfill,
    "snapshot_changes": snapshots.snapshot_changes,
    "hidden_policy_updates": reports.hidden_policy_updates,
}
STATEMENTS = expected_sql.load_all()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small_sample(spark, small_dir, name):
    assert_same(QUERIES[name](spark, small_dir), small_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])
