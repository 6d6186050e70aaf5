"""Restarting a failed day, and starting one from a source with its own names."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from lifeflow.plans import imports, jobs, steps
from lifeflow.plans.layout import Layout
from lifeflow.sources.extract import WarehouseNames, conform
from lifeflow.sources.imports import ParquetSource
from lifeflow.sources.raw import RAW_TABLES, read_raw

RUN = dt.datetime(2027, 1, 5, 3, tzinfo=dt.timezone.utc)


def published(spark, layout):
    rows = jobs.read_detail_day(spark, layout, RUN.date()).collect() + jobs.read_summary_day(spark, layout, RUN.date()).collect()
    return sorted(map(str, rows))


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    layout = Layout.fresh(spark, "whole-day")
    jobs.daily_policy_run(spark, small_dir, layout.root, RUN)
    return layout


@pytest.mark.parametrize(("until", "first"), [("land", "cleanse"), ("validate", "deduplicate"), ("dimension", "publish")])
def test_a_restart_ends_like_one_run(spark, small_dir, whole, until, first):
    layout = Layout.fresh(spark, "restarted")
    jobs.daily_policy_run(spark, small_dir, layout.root, RUN, until=until)
    report = jobs.resume_daily_run(spark, layout.root, RUN, first).collect()  # no source is given
    assert published(spark, layout) == published(spark, whole)
    names = list(jobs.RESTART_STEPS)
    assert [(r.step_order, r.step, r.reran) for r in report] == [
        (i + 1, n, i >= names.index(first)) for i, n in enumerate(names)]
    again = jobs.resume_daily_run(spark, whole.root, RUN, "publish").collect()
    assert [r.policy_rows for r in again] == [r.policy_rows for r in report]


def test_a_restart_needs_what_came_before(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path))

    def refused(step, run=RUN):
        with pytest.raises(steps.UnfinishedStep):
            jobs.resume_daily_run(spark, layout.root, run, step)

    refused("cleanse")
    jobs.daily_policy_run(spark, small_dir, layout.root, RUN, until="validate")
    refused("publish")
    refused("deduplicate", RUN + dt.timedelta(days=1))
    steps.note_start(spark, layout, "validate", RUN)  # as if it had failed
    refused("deduplicate")
    jobs.resume_daily_run(spark, layout.root, RUN, "validate")
    jobs.daily_policy_run(spark, small_dir, layout.root, RUN, until="cleanse")
    refused("publish")  # older than what it builds on
    read_raw(spark, small_dir, "policies_raw").limit(3).write.mode("overwrite").parquet(layout.raw("policies_raw"))
    refused("validate")


class Database(ParquetSource):
    """Serves the raw tables under other names and types."""

    def table(self, table, columns=None):
        rows = super().table(f"{table.lower()}_raw", columns)
        return rows.select(*[
            (F.col(c).cast("decimal(38,0)") if kind in ("bigint", "int")
             else F.timestamp_seconds(F.unix_date(c) * 86_400) if kind == "date" else F.col(c)).alias(c.upper())
            for c, kind in rows.dtypes])


def test_a_database_with_other_names_lands_whole(spark, odd_dir, whole, small_dir):
    layout = Layout.fresh(spark, "extract")
    report = imports.land_source_extract(spark, Database(spark, odd_dir), layout.root).collect()
    for table in RAW_TABLES:
        given, landed = read_raw(spark, odd_dir, table), spark.read.parquet(layout.raw(table))
        assert landed.dtypes == given.dtypes
        assert landed.exceptAll(given).count() == given.exceptAll(landed).count() == 0
        own = {r.column_name: r for r in report if r.table_name == table}
        assert [(c, own[c].column_type) for c in own] == given.dtypes
        assert all(r.row_count == given.count() and r.null_count == given.where(F.col(c).isNull()).count()
                   for c, r in list(own.items())[:2])
    layout = Layout.fresh(spark, "from-database")
    jobs.daily_policy_run(spark, None, layout.root, RUN, source=WarehouseNames(Database(spark, small_dir)))
    assert published(spark, layout) == published(spark, whole)


@pytest.mark.parametrize(("column", "value"), [("SCHEDULE_ID", 2**63), ("INSTALLMENT", 2**31), ("POLICY_ID", -(10**30))])
def test_a_number_that_does_not_fit_fails_the_job(spark, column, value):
    names = ("SCHEDULE_ID", "POLICY_ID", "INSTALLMENT")
    row = [decimal.Decimal(value if n == column else 7) for n in names]
    rows = spark.createDataFrame([(*row, None, 1.5, "M")], ", ".join(f"{n} decimal(38,0)" for n in names)
                                 + ", DUE_DATE string, AMOUNT_DUE double, FREQUENCY string")
    with pytest.raises(Exception, match="can't hold"):
        conform(rows, "schedules_raw").collect()


def test_a_date_with_a_time_fails_the_job(spark):
    rows = spark.sql("SELECT 1L endorsement_id, 1L policy_id, '' endorsement_type, 1D premium_change, "
                     "current_timestamp() update_timestamp, timestamp_seconds(86401) landing_date, '' details")
    with pytest.raises(Exception, match="landing_date can't hold"):
        conform(rows, "endorsements_raw").collect()
