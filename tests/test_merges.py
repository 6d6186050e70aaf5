"""Daily merges and imports that are run again after a gap or with other settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifeflow.plans import customers, imports, jobs, lapse
from lifeflow.sources.imports import ParquetSource, modulo_predicates
from lifeflow.sources.raw import read_raw


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(("merge", "table"), [(customers.incremental_policy_merge, "policies_raw"),
                                              (customers.incremental_customer_merge, "customers_raw")])
def test_a_merge_after_missed_days_loses_nothing(spark, small_dir, tmp_path, merge, table):
    """Merge early data, skip many days, merge again: as if built at once."""
    raw = read_raw(spark, small_dir, table)
    early = str(tmp_path / "early")
    raw.where(F.col("update_timestamp") < "2021-06-01").write.parquet(f"{early}/{table}.parquet")
    out = str(tmp_path / "out")
    before = merge(spark, early, out_dir=out).count()
    merged = merge(spark, small_dir, out_dir=out)
    assert merged.count() > before
    assert _rows(merged) == _rows(merge(spark, small_dir, since="2100-01-01", out_dir=str(tmp_path / "whole")))


def test_an_update_dated_in_the_future_hides_no_later_change(spark, tmp_path):
    from lifeflow.sources.schemas import CUSTOMERS_RAW

    def customer(key, city, updated):
        values = {"customer_id": key, "city": city, "update_timestamp": updated}
        return tuple(values.get(name) for name in CUSTOMERS_RAW.fieldNames())

    # Made-up customers; the first has a mistyped year.
    rows = [customer(1, "Rome", "2921-01-01 00:00:00"), customer(2, "Oslo", "2021-01-01 00:00:00")]
    out = str(tmp_path / "out")
    for day, later in enumerate(([], [customer(2, "Bergen", "2021-03-01 00:00:00")])):
        raw = str(tmp_path / f"day{day}")
        spark.createDataFrame(rows + later, CUSTOMERS_RAW).write.parquet(f"{raw}/customers_raw.parquet")
        merged = customers.incremental_customer_merge(spark, raw, out_dir=out)
    assert {r.customer_id: r.city for r in merged.collect()} == {1: "Rome", 2: "Bergen"}


def test_fewer_slices_in_a_rerun_repeat_no_rows(spark, small_dir, tmp_path):
    source = read_raw(spark, small_dir, "policies_raw")
    for slices in (6, 3):
        landed = imports.modulo_sliced_import(spark, small_dir, out_dir=str(tmp_path), slices=slices)
        assert landed.count() == source.count()
    assert _rows(landed) == _rows(source)


def test_slice_filters_use_mod_and_every_predicate_counts(spark, small_dir):
    predicates = modulo_predicates("policy_id", 4)
    assert predicates[1] == "MOD(MOD(policy_id, 4) + 4, 4) = 1"
    source = ParquetSource(spark, small_dir)
    alone = [source.read("policies_raw", [p]).count() for p in predicates]
    assert source.read("policies_raw", predicates[:2], ["customer_id"]).count() == alone[0] + alone[1]
    assert sum(alone) == source.table("policies_raw").count()


def test_lapse_features_of_one_policy_with_payments_around_the_date(spark):
    import datetime as dt

    day = dt.date(2024, 3, 1)
    detail = spark.createDataFrame(
        [(1, "LAPSED", 120.0, dt.date(2023, 3, 2), dt.date(1980, 3, 2)), (2, "ACTIVE", 60.0, None, None)],
        "policy_id long, policy_status string, premium_amount double, effective_date date, date_of_birth date")
    payments = spark.createDataFrame(
        [(1, dt.date(2024, 1, 31), "PAID"), (1, dt.date(2024, 3, 1), "BOUNCED"), (1, dt.date(2024, 3, 2), "PAID"),
         (None, dt.date(2024, 1, 1), "PAID"), (1, None, "PAID")],
        "policy_id long, payment_date date, payment_status string")
    got = {r.policy_id: tuple(r)[1:] for r in lapse.features(detail, payments, day).collect()}
    assert got == {1: (1, 120.0, 365, 43, 2, 1, 1, 0.5, 0), 2: (0, 60.0, None, None, 0, 0, 0, 0.0, None)}


def test_scoring_uses_the_model_that_training_saved(spark, medium_dir, monkeypatch):
    lapse.lapse_model_training(spark, medium_dir)
    monkeypatch.setattr(lapse, "train", lambda *_: pytest.fail("trained again"))
    scores = lapse.lapse_scoring(spark, medium_dir)
    active = jobs.Stages(spark, medium_dir).detail.where("policy_status = 'ACTIVE'").count()
    assert scores.count() == active and scores.where("lapse_probability not between 0 and 1").count() == 0
