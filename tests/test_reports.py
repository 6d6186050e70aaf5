"""Reports without an exact SQL statement: approximate aggregates, the lapse
model, households, landing reads and schema checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifeflow.plans import customers, endorsements, lapse, quality, reports
from lifeflow.plans.stages import Stages


def test_approx_distinct_within_five_percent(spark, medium_dir):
    approx = {r.policy_status: r for r in reports.approx_distinct_customers_by_status(spark, medium_dir).collect()}
    exact = (Stages(spark, medium_dir).deduped_policies.where(F.col("customer_id").isNotNull())
             .groupBy("policy_status").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
             .collect())
    assert {r.policy_status for r in exact} == set(approx)
    for r in exact:
        assert approx[r.policy_status].policy_count == r.n
        assert abs(approx[r.policy_status].approx_customers - r.d) <= 0.05 * r.d


def test_quantiles_within_one_percent_of_rank(spark, medium_dir):
    stages = Stages(spark, medium_dir)
    got = {r.coverage_type: r for r in reports.approx_premium_quantiles(spark, medium_dir).collect()}
    typed = reports.with_coverage_type(stages.detail, stages.cleansed_coverages)
    groups = {}
    for r in typed.select("coverage_type", "premium_amount").collect():
        groups.setdefault(r.coverage_type, []).append(r.premium_amount)
    assert set(groups) == set(got)
    for ctype, values in groups.items():
        values.sort()
        n = len(values)
        assert got[ctype].policy_count == n
        for q, value in ((0.5, got[ctype].p50), (0.9, got[ctype].p90), (0.99, got[ctype].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_lapse_model_meets_the_bar_and_scores_deterministically(spark, medium_dir, tmp_path):
    model = str(tmp_path / "model")
    report = lapse.lapse_model_training(spark, medium_dir, model_path=model).first()
    features = lapse.lapse_features(spark, medium_dir)
    assert report.train_rows + report.test_rows == features.count()
    assert report.test_auc >= 0.65
    stages = Stages(spark, medium_dir)
    first = {r.policy_id: r.lapse_probability for r in lapse.score(features, stages.detail, model).collect()}
    second = {r.policy_id: r.lapse_probability for r in lapse.score(features, stages.detail, model).collect()}
    assert first == second and all(0.0 <= p <= 1.0 for p in first.values())
    active = stages.detail.where("policy_status = 'ACTIVE'").count()
    assert len(first) == active


DIM = ("customer_id bigint, full_name string, gender string, email string, street_address string, city string, "
       "state_province string, postal_code string, country string, date_of_birth date")


def test_households_and_shared_emails(spark):
    # made-up customers for the test
    rows = [(1, "a", "MALE", "a@x.io", "1 Main  St", None, None, "00001", None, None),
            (2, "b", "MALE", "b@x.io", "1 MAIN ST ", None, None, " 00001", None, None),
            (3, "c", "MALE", "b@x.io", None, None, None, None, None, None),
            (4, "d", "MALE", "d@x.io", "2 Side St", None, None, "00002", None, None),
            (5, "e", "MALE", "unknown@", "9 Elm", None, None, "", None, None),
            (6, "f", "MALE", "unknown@", "9 Elm", None, None, "", None, None),
            (7, "g", "MALE", "@x.io", None, None, None, None, None, None),
            (8, "h", "MALE", "@x.io", None, None, None, None, None, None)]
    dim = spark.createDataFrame(rows, DIM)
    got = {r.customer_id: (r.household_id, r.household_size) for r in customers.households(dim).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
    shared = [(r.email, r.customer_count, r.customer_ids) for r in customers.shared_emails(dim).collect()]
    assert shared == [("b@x.io", 2, [2, 3])]


def test_lagged_landing(spark, medium_dir):
    table = Stages(spark, medium_dir).endorsements
    newest = table.agg(F.max("landing_date")).first()[0]
    rows = endorsements.lagged_landing_read(spark, medium_dir, newest + dt.timedelta(days=2))
    assert rows.count() == table.where(F.col("landing_date") == F.lit(newest)).count() > 0
    with pytest.raises(endorsements.MissingLanding):
        endorsements.lagged_landing_read(spark, medium_dir, dt.date(1990, 1, 1))


def test_schema_conformance_stops_on_a_mismatch(spark, small_dir, tmp_path):
    report = quality.schema_conformance(spark, small_dir)
    assert report.where("NOT conforms").count() == 0
    bad = str(tmp_path)
    for t in ("policies_raw", "customers_raw", "payments_raw", "coverages_raw", "schedules_raw", "endorsements_raw"):
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        if t == "schedules_raw":
            df = df.withColumn("installment", F.col("installment").cast("string")).withColumn("extra", F.lit(1))
        df.write.parquet(f"{bad}/{t}.parquet")
    found = {(r.column_name, r.conforms) for r in quality.schema_conformance(spark, bad)
             .where("table_name = 'schedules_raw'").collect()}
    assert ("installment", False) in found and ("extra", False) in found
    with pytest.raises(quality.SchemaMismatch):
        quality.schema_conformance_check(spark, bad)
