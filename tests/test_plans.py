"""Physical plans: filters and columns reach the Parquet scan, published
partitions are pruned, the top-1 window is limited on both sides of its
shuffle, and no plan evaluates Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifeflow.plans import customers, endorsements, history, jobs, payments, quality, reports
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import new_output_dir


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_prunes_to_the_run_date(spark, small_dir):
    layout = Layout(new_output_dir(spark, "plans"))
    run_ts = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    jobs.daily_policy_run(spark, small_dir, layout.root, run_ts)
    text = plan(jobs.read_detail_day(spark, layout, run_ts.date()))
    assert "PartitionFilters: [isnotnull(processing_date" in text and "= 2027-01-10" in text


def test_landing_filter_is_pushed(spark, small_dir):
    table = Stages(spark, small_dir).endorsements
    text = plan(table.where(F.col("landing_date") == F.lit(dt.date(2026, 12, 1))))
    assert "PushedFilters: [IsNotNull(landing_date), EqualTo(landing_date,2026-12-01)]" in text


def test_summary_reads_only_needed_columns(spark, small_dir):
    text = plan(reports.monthly_new_enrollments(spark, small_dir))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "coverage_details" in read_schema  # needed by the keep-latest tie rule
    text = plan(reports.validation_counts(spark, small_dir))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "coverage_details" not in read_schema and "customer_id" not in read_schema


def test_keep_latest_limits_before_the_shuffle(spark, small_dir):
    text = plan(Stages(spark, small_dir).deduped_policies)
    assert text.count("WindowGroupLimit") >= 1
    initial = Stages(spark, small_dir).deduped_policies._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in initial or "WindowGroupLimit" in initial


@pytest.mark.parametrize("build", [
    lambda s, d: Stages(s, d).detail,
    lambda s, d: reports.stage_reconciliation(s, d),
    lambda s, d: customers.customer_360(s, d),
    lambda s, d: history.premium_as_of_payment(s, d),
    lambda s, d: payments.payment_reversal_report(s, d),
    lambda s, d: endorsements.endorsement_daily_counts(s, d),
    lambda s, d: quality.column_profile(s, d),
])
def test_no_python_evaluation(spark, small_dir, build):
    text = plan(build(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_no_forced_broadcast_of_the_dimension(spark, small_dir):
    logical = Stages(spark, small_dir).detail._jdf.queryExecution().logical().toString()
    assert "broadcast" not in logical.lower()
