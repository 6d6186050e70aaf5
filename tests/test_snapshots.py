"""Laws of the month-end snapshots, payment punctuality, customer value
forecasts, dated landings and the data dictionary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifeflow.plans import analyst, endorsements, payments, snapshots, value
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import new_output_dir
from lifeflow.sinks.parquet import list_subfolders, replace_partition
from lifeflow.sources.raw import RAW_TABLES, read_raw

OCTOBER, NOVEMBER, DECEMBER = dt.date(2020, 10, 31), dt.date(2020, 11, 30), dt.date(2020, 12, 31)


def rows(df):
    return sorted(map(str, df.collect()))


def test_month_ends():
    assert snapshots.month_ends(dt.date(2023, 11, 30), dt.date(2024, 3, 31)) == [
        dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    with pytest.raises(ValueError):
        snapshots.month_end("2024-02-28", DECEMBER)


def test_backfill_replaces_its_own_dates_only(spark, small_dir):
    layout = Layout.fresh(spark, "backfill")
    root = layout.warehouse("fact_policy_transactions")
    first = rows(snapshots.historical_backfill(spark, small_dir, OCTOBER, DECEMBER, layout.root))
    daily = snapshots.read_fact(spark, layout).where(F.col("processing_date") == F.lit(NOVEMBER)).limit(3)
    for day in (dt.date(2020, 11, 29), dt.date(2014, 12, 31)):  # another day, and a month end before all policies
        replace_partition(daily, root, "processing_date", day)
    again = snapshots.historical_backfill(spark, small_dir, dt.date(2014, 12, 31), DECEMBER, layout.root)
    assert rows(again.where(F.col("summary_date") >= F.lit(OCTOBER))) == first
    sizes = {r.processing_date: r["count"] for r in snapshots.read_fact(spark, layout).groupBy("processing_date").count().collect()}
    assert sizes[dt.date(2020, 11, 29)] == 3 and dt.date(2014, 12, 31) not in sizes
    fact = snapshots.read_fact(spark, layout)
    assert fact.groupBy("processing_date", "policy_id").count().where("count > 1 AND processing_date <> '2020-11-29'").count() == 0


def test_changes_between_snapshots(spark, small_dir):
    layout = Layout.fresh(spark, "changes")
    snapshots.historical_backfill(spark, small_dir, OCTOBER, DECEMBER, layout.root)
    there = snapshots.snapshot_changes(spark, small_dir, OCTOBER, DECEMBER, layout.root)
    back = snapshots.snapshot_changes(spark, small_dir, DECEMBER, OCTOBER, layout.root)
    swapped = F.when(F.col("change_type") == "ADDED", "REMOVED").when(F.col("change_type") == "REMOVED", "ADDED").otherwise("CHANGED")
    assert rows(there) == rows(back.withColumn("change_type", swapped)) != []
    assert snapshots.snapshot_changes(spark, small_dir, OCTOBER, OCTOBER, layout.root).count() == 0
    with pytest.raises(ValueError):
        snapshots.snapshot_changes(spark, small_dir, OCTOBER, dt.date(2021, 1, 31), layout.root)


def test_punctuality_of_a_policy_with_most_payments(spark):
    day = dt.date(2020, 1, 1)
    due = [(1, day + dt.timedelta(days=k // 40)) for k in range(8000)] + [(2, day), (2, day), (3, None), (None, day)]
    paid = [(1, day + dt.timedelta(days=31 + k // 50)) for k in range(7000)] + [(2, day + dt.timedelta(days=30)), (4, day)]
    schedules = spark.createDataFrame(due, "policy_id long, due_date date")
    records = spark.createDataFrame([(*p, "PAID", 1.0) for p in paid] + [(2, day, "PAID", -1.0), (2, day, "RETURNED", 1.0)],
                                    "policy_id long, payment_date date, payment_status string, payment_amount double")
    got = {r.policy_id: (r.installment_count, r.on_time_count, r.punctuality)
           for r in payments.punctuality(schedules, records, dt.date(2026, 12, 31)).collect()}
    matched = zip(sorted(d for p, d in due if p == 1), sorted(d for p, d in paid if p == 1))
    on_time = sum(p <= d + dt.timedelta(days=30) for d, p in matched)
    assert 0 < on_time < 7000
    assert got == {1: (8000, on_time, on_time / 8000), 2: (2, 1, 0.5)}


def test_value_forecasts_rank_customers_and_ignore_what_comes_later(spark, medium_dir, tmp_path):
    found = value.customer_value_forecast(spark, medium_dir).toPandas()
    assert found.customer_id.is_unique and (found.predicted_premium >= 0).all()
    assert found.corr("spearman").loc["predicted_premium", "actual_premium"] >= 0.6
    table = read_raw(spark, medium_dir, "payments_raw")
    later = table.withColumns({"payment_date": F.lit("2026-03-01 00:00:00"), "update_timestamp": F.lit("2026-03-02 00:00:00"),
                               "payment_id": F.col("payment_id") + 10**12})
    corrected = table.withColumns({"payment_amount": F.lit(1.0), "update_timestamp": F.lit("2026-12-30 00:00:00")})
    for name in RAW_TABLES:
        rows_ = table.unionByName(later).unionByName(corrected) if name == "payments_raw" else read_raw(spark, medium_dir, name)
        rows_.write.parquet(f"{tmp_path}/{name}.parquet")
    again = value.customer_value_forecast(spark, str(tmp_path)).toPandas()
    both = found.merge(again, on="customer_id", how="outer")
    assert (both.predicted_premium_x - both.predicted_premium_y).abs().max() < 1e-6
    assert (both.actual_premium_x != both.actual_premium_y).any()


def test_a_landing_is_read_from_its_folder(spark, small_dir):
    table = Stages(spark, small_dir).endorsements
    landings = endorsements.land_by_date(table.where("landing_date >= '2026-10-01'"), new_output_dir(spark, "landings"))
    days = [n.removeprefix("landing_date=") for n in list_subfolders(spark, landings)]
    day = dt.date.fromisoformat(days[len(days) // 2])
    got = endorsements.lagged_landing_read(spark, None, day + dt.timedelta(days=3), 3, landings_dir=landings)
    assert got.dtypes == table.dtypes and rows(got) == rows(table.where(F.col("landing_date") == F.lit(day)))
    assert all(f"landing_date={day}" in file for file in got.inputFiles())


def test_dictionary_comes_from_the_catalog(spark, small_dir):
    got = analyst.warehouse_data_dictionary(spark, small_dir, "2027-01-10T00:00:00").collect()
    kinds = {(r.table_name, r.column_name): (r.column_type, r.is_partition) for r in got}
    assert len(got) == len(kinds) == 10 + 9 + 6
    assert kinds["fact_policy_transactions", "premium_amount"] == ("decimal(12,2)", False)
    assert [k for k, (_, partition) in kinds.items() if partition] == [
        ("fact_policy_transactions", "processing_date"), ("agg_daily_policy_summary", "summary_date")]
    assert all(r.column_comment.strip() and r.table_comment.strip() for r in got)
    assert len({(r.table_name, r.table_comment) for r in got}) == 3
    missing = next(r.null_count for r in got if r.column_name == "date_of_birth")
    assert missing == Stages(spark, small_dir).dimension.where("date_of_birth IS NULL").count() > 0


def test_versions_are_dealt_out_before_they_are_repeated_for_each_month(spark):
    spans = [(1, 7, "2019-11-15", "2021-02-10"), (1, 7, "2021-02-10", None), (2, 8, "2020-03-31", "2020-04-01"), (3, 9, "2020-05-01", None)]
    history = spark.createDataFrame(spans, "policy_id long, customer_id long, valid_from string, valid_to string").selectExpr(
        "policy_id", "customer_id", "1L coverage_id", "'ACTIVE' policy_status", "1.5D premium_amount", "DATE'2019-11-15' effective_date",
        "DATE'2030-01-01' end_date", "timestamp(valid_from) valid_from", "timestamp(valid_to) valid_to")
    found = snapshots.snapshots(history, spark.createDataFrame([(7,), (8,)], "customer_id long"), dt.date(2019, 12, 31), dt.date(2021, 3, 31))
    got = sorted((r.policy_id, r.processing_date) for r in found.collect())
    assert got == [(1, day) for day in snapshots.month_ends(dt.date(2019, 12, 31), dt.date(2021, 3, 31))] + [(2, dt.date(2020, 3, 31))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RebalancePartitions")  # the plan's last step comes first
