"""Publishing: partition replacement, decimal money, joins and summaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lifeflow.functions import round_half_up_cents, to_money
from lifeflow.plans import analyst, jobs
from lifeflow.plans.layout import Layout
from lifeflow.plans.reports import orphans
from lifeflow.plans.stages import publish
from lifeflow.session import new_output_dir
from lifeflow.sinks.parquet import replace_partition

POLICY = ("policy_id bigint, customer_id bigint, coverage_id bigint, policy_status string, coverage_details string, "
          "effective_date date, end_date date, premium_amount double, update_timestamp string")
DIM = ("customer_id bigint, full_name string, gender string, email string, street_address string, city string, "
       "state_province string, postal_code string, country string, date_of_birth date")


def test_replace_partition_only_touches_its_date(spark):
    root = new_output_dir(spark, "partitions")

    def day(d, n):
        return spark.range(n).withColumn("processing_date", F.lit(d))

    d1, d2 = dt.date(2027, 1, 1), dt.date(2027, 1, 2)
    replace_partition(day(d1, 3), root, "processing_date", d1)
    replace_partition(day(d2, 4), root, "processing_date", d2)
    replace_partition(day(d2, 4), root, "processing_date", d2)
    counts = {r[0]: r[1] for r in spark.read.parquet(root).groupBy("processing_date").count().collect()}
    assert counts == {d1: 3, d2: 4}
    replace_partition(day(d2, 0), root, "processing_date", d2)
    counts = {r[0]: r[1] for r in spark.read.parquet(root).groupBy("processing_date").count().collect()}
    assert counts == {d1: 3}


def test_money_rounds_half_up_and_overflow_fails(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (9999999999.99,), (None,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("0.13"), Decimal("9999999999.99"), None]
    with pytest.raises(Exception):
        spark.createDataFrame([(1e10,)], "x double").select(to_money("x")).collect()


def test_average_cents_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("10.00"), 3), (Decimal("0.05"), 10), (Decimal("1"), 0)],
                               "t decimal(18,2), n bigint")
    got = [r[0] for r in df.select(round_half_up_cents("t", "n")).collect()]
    assert got == [Decimal("0.01"), Decimal("3.33"), Decimal("0.01"), None]


def test_inner_join_drops_orphans_and_repeats_follow_the_dimension(spark):
    d = dt.date(2020, 1, 1)
    deduped = spark.createDataFrame([(1, 10, 1, "A", None, d, d, 1.0, None), (2, None, 1, "A", None, d, d, 1.0, None),
                                     (3, 99, 1, "A", None, d, d, 1.0, None)], POLICY)
    dim = spark.createDataFrame([(10, "x", "MALE", None, None, None, None, None, None, None)], DIM)
    detail = publish(deduped, dim, dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc))
    assert [r.policy_id for r in detail.collect()] == [1]
    assert detail.columns[:2] == ["customer_id", "policy_id"] and detail.columns[-2:] == [
        "processed_timestamp", "processing_date"]
    reasons = {r.policy_id: r.reason for r in orphans(deduped, dim).collect()}
    assert reasons == {2: "NullCustomerId", 3: "UnknownCustomer"}


def test_newest_version_rejected_publishes_the_older_one(spark, tmp_path):
    # made-up raw policies for the test: policy 1's newest version has a negative premium
    raw_dir = str(tmp_path)
    spark.createDataFrame([
        (1, 10, 1, "ACTIVE", None, "2020-01-01 00:00:00", "2030-01-01 00:00:00", 100.0, "2021-01-01 00:00:00"),
        (1, 10, 1, "ACTIVE", None, "2020-01-01 00:00:00", "2030-01-01 00:00:00", -5.0, "2022-01-01 00:00:00"),
    ], "policy_id bigint, customer_id bigint, coverage_id bigint, policy_status string, coverage_details string, "
       "effective_date string, end_date string, premium_amount double, update_timestamp string"
    ).write.parquet(f"{raw_dir}/policies_raw.parquet")
    deduped = jobs.dedup_policies_job(spark, raw_dir)
    assert [(r.policy_id, r.premium_amount) for r in deduped.collect()] == [(1, 100.0)]


def test_run_stops_after_requested_step_and_rerun_completes(spark, small_dir):
    out = new_output_dir(spark, "partial-run")
    run_ts = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    assert jobs.daily_policy_run(spark, small_dir, out, run_ts, until="publish_detail") is None
    full = jobs.daily_policy_run(spark, small_dir, out, run_ts)
    assert full.count() > 0
    with pytest.raises(ValueError):
        jobs.daily_policy_run(spark, small_dir, out, run_ts, until="no-such-step")


def test_reports_over_the_published_warehouse_match_a_rebuild(spark, small_dir):
    from lifeflow.plans import customers, history, reports
    from tests.compare import normalise, rows_close

    out = new_output_dir(spark, "published")
    run_ts = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    jobs.daily_policy_run(spark, small_dir, out, run_ts)
    jobs.write_fact(spark, jobs.Layout(out), run_ts)
    for build in (lambda **kw: customers.customer_360(spark, small_dir, run_ts, **kw),
                  lambda **kw: reports.status_by_coverage_pivot(spark, small_dir, run_ts, **kw),
                  lambda **kw: reports.validation_error_counts(spark, small_dir, **kw),
                  lambda **kw: reports.quarterly_enrollment_report(spark, small_dir, run_ts, **kw),
                  lambda **kw: history.premium_as_of_payment(spark, small_dir, **kw)):
        rebuilt = normalise(tuple(r) for r in build().collect())
        published = build(warehouse_dir=out)
        assert rows_close(normalise(tuple(r) for r in published.collect()), rebuilt)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = reports.multi_policy_customers(spark, small_dir, run_ts, warehouse_dir=out)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "row_number" not in plan and "policies_final" in plan


def test_failed_day_publishes_nothing_and_keeps_earlier_days(spark, small_dir, tmp_path):
    out = new_output_dir(spark, "failed-day")
    d1 = dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc)
    d2 = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    jobs.daily_policy_run(spark, small_dir, out, d1)
    before = spark.read.parquet(f"{out}/warehouse/policies_final").count()
    broken = str(tmp_path)
    for t in ("policies_raw", "payments_raw", "coverages_raw", "schedules_raw", "endorsements_raw"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(f"{broken}/{t}.parquet")
    with pytest.raises(Exception):
        jobs.daily_policy_run(spark, broken, out, d2)  # customers never landed
    detail = spark.read.parquet(f"{out}/warehouse/policies_final")
    assert detail.count() == before
    assert [r[0] for r in detail.select("processing_date").distinct().collect()] == [d1.date()]


def test_summary_mart_totals_equal_the_fact_partition(spark, small_dir):
    out = new_output_dir(spark, "mart-law")
    run_ts = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    mart = jobs.summary_mart(spark, small_dir, out, run_ts)
    fact = jobs.policy_fact(spark, small_dir, new_output_dir(spark, "fact-law"), run_ts)
    m = mart.agg(F.sum("total_policies"), F.sum("total_premium_value")).first()
    f = fact.agg(F.count("policy_id"), F.sum("premium_amount")).first()
    assert m[0] == f[0] and m[1] == f[1]
    daily = jobs.daily_policy_summary(spark, small_dir, new_output_dir(spark, "summary-law"), run_ts)
    assert daily.agg(F.sum("policy_count")).first()[0] == f[0]


def test_several_dates_of_one_snapshot_join_the_customers_once(spark, small_dir, monkeypatch):
    layout, joins, publish = Layout.fresh(spark, "several-dates"), [], jobs.publish
    monkeypatch.setattr(jobs, "publish", lambda *given: joins.append(given) or publish(*given))
    days = [dt.date(2027, 1, 8), dt.date(2027, 1, 9), dt.date(2027, 1, 10), dt.date(2027, 1, 9)]
    analyst.backfill(spark, small_dir, layout, days)
    assert len(joins) == 1
    published = [jobs.read_detail_day(spark, layout, day) for day in days[:3]]
    first, *later = [sorted(map(str, rows.drop("processed_timestamp", "processing_date").collect())) for rows in published]
    assert first and all(rows == first for rows in later)
    assert all(rows.where(F.to_date("processed_timestamp") != F.col("processing_date")).count() == 0 for rows in published)


def test_stored_tables_are_compressed_with_zstd(spark, small_dir):
    stored = jobs.cleanse_policies_job(spark, small_dir)
    assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())
