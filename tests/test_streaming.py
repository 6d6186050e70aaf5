"""Streaming jobs on small landing folders built by the test, with a restart
between waves of files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lifeflow.operators.dedup import keep_first, latest_by_aggregate, newest_first
from lifeflow.session import new_output_dir
from lifeflow.sinks.parquet import list_subfolders
from lifeflow.sources.schemas import ENDORSEMENTS_RAW, POLICIES_RAW
from lifeflow.streaming.endorsements import land_endorsements
from lifeflow.streaming.policies import compact_policies, upsert_policies
from lifeflow.streaming.validation import count_validation_outcomes

UTC = dt.timezone.utc


def _endorsement(eid, landing_day, kind="ADD_RIDER"):
    return (eid, 10, kind, 1.5, dt.datetime(2026, 1, 1, 12, tzinfo=UTC), dt.date(2026, 1, landing_day), None)


def test_endorsement_landing_keeps_the_earliest_copy_once_across_restarts(spark):
    root = new_output_dir(spark, "stream-endorsements-test")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    waves = [
        [[_endorsement(1, 1), _endorsement(2, 1)], [_endorsement(1, 2), _endorsement(3, 2)]],  # 1 re-lands a day later
        [[_endorsement(3, 3), _endorsement(4, 3)], [_endorsement(2, 4)]],
    ]
    for wave in waves:
        for rows in wave:
            spark.createDataFrame(rows, ENDORSEMENTS_RAW).coalesce(1).write.mode("append").parquet(landing)
        result = land_endorsements(spark, landing, sink, checkpoint, max_files_per_trigger=2)
    got = sorted((r.endorsement_id, r.landing_date.day) for r in result.collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 3)]
    # a further run with nothing new changes nothing
    again = land_endorsements(spark, landing, sink, checkpoint, max_files_per_trigger=2)
    assert again.count() == 4


def _policy(pid, status, premium, updated):
    return (pid, 1, 1, status, None, "2020-01-01 00:00:00", "2030-01-01 00:00:00", premium, updated)


def test_policy_upsert_and_validation_counts_follow_the_batch_rules(spark):
    root = new_output_dir(spark, "stream-policies-test")
    landing = f"{root}/landing"
    files = [
        [_policy(1, "active", 10.0, "2021-01-01 00:00:00"), _policy(2, "active", -1.0, "2021-01-01 00:00:00")],
        [_policy(1, "lapsed", 10.0, "2022-01-01 00:00:00"), _policy(1, "pending", 10.0, "2020-06-01 00:00:00")],
        [_policy(None, None, 5.0, None), _policy(2, "active", 3.0, "2020-01-01 00:00:00")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, POLICIES_RAW).coalesce(1).write.mode("append").parquet(landing)
        table = upsert_policies(spark, landing, f"{root}/policies", f"{root}/quarantine", f"{root}/checkpoint")
        counts = count_validation_outcomes(spark, landing, f"{root}/counts", f"{root}/counts-checkpoint")
        if i == 1:
            compact_policies(spark, f"{root}/policies")
    got = {r.policy_id: (r.policy_status, r.premium_amount) for r in table.collect()}
    assert got == {1: ("LAPSED", 10.0), 2: ("ACTIVE", 3.0)}
    assert {r.error_code: r.row_count for r in counts.collect()} == {
        "NegativePremium": 1, "InvalidDateSequence": 0, "NullPolicyStatus": 1, "NullPolicyId": 1, "Valid": 4}
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


def test_payment_day_totals_move_a_reposted_payment_to_its_new_day(spark):
    from lifeflow.sources.schemas import PAYMENTS_RAW
    from lifeflow.streaming.payments import compact_payment_changes, payment_day_totals

    root = new_output_dir(spark, "stream-payments-test")
    landing = f"{root}/landing"
    files = [
        [(1, 7, 100.0, "2025-01-01 00:00:00", "PAID", "DD", "2025-01-01 10:00:00"),
         (2, 7, 50.0, "2025-01-02 00:00:00", " paid ", "DD", "2025-01-02 10:00:00")],
        [(1, 7, 100.0, "2025-01-01 00:00:00", "RETURNED", "DD", "2025-02-01 10:00:00"),   # reversed later
         (3, 8, 20.0, "2024-12-31 00:00:00", "PAID", "CARD", "2025-03-01 10:00:00")],     # posted months late
        [(2, 7, 50.0, "2025-01-05 00:00:00", "PAID", "DD", "2025-01-06 10:00:00"),        # moved to another day
         (4, 8, 5.0, None, "PAID", "CARD", "2025-01-06 10:00:00")],                       # no day: left out
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PAYMENTS_RAW).coalesce(1).write.mode("append").parquet(landing)
        totals = payment_day_totals(spark, landing, f"{root}/changes", f"{root}/totals", f"{root}/checkpoint")
        if i == 1:
            compact_payment_changes(spark, f"{root}/changes")
    got = {r.payment_date.isoformat(): (r.payment_count, r.paid_amount) for r in totals.collect()}
    assert got == {"2025-01-01": (1, 0.0), "2025-01-05": (1, 50.0), "2024-12-31": (1, 20.0)}


def test_replaced_payments_leave_no_rounding_errors(spark):
    from lifeflow.sources.schemas import PAYMENTS_RAW
    from lifeflow.streaming.payments import payment_day_totals

    root = new_output_dir(spark, "stream-cents-test")
    # Each file replaces the payment of the one before; 0.1 + 0.2 - 0.1 isn't 0.2 in doubles.
    for day, amount in enumerate((0.1, 0.7, 1.1, 0.3), start=1):
        rows = [(1, 7, amount, "2025-01-01 00:00:00", "PAID", "DD", f"2025-01-0{day} 10:00:00"),
                (10 + day, 7, 0.2, "2025-01-01 00:00:00", "PAID", "DD", f"2025-01-0{day} 10:00:00")]
        spark.createDataFrame(rows, PAYMENTS_RAW).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        totals = payment_day_totals(spark, f"{root}/landing", f"{root}/changes", f"{root}/totals", f"{root}/checkpoint",
                                    compact_every=2)
    assert [tuple(r)[1:] for r in totals.collect()] == [(5, 1.1)]
    assert any(name.startswith("_base-") for name in list_subfolders(spark, f"{root}/changes"))


def test_the_latest_row_is_stored_once_in_the_state(spark):
    rows = spark.createDataFrame([(1, "b", "2021-01-01", 2.0), (1, "a", "2021-01-01", None), (1, "c", None, 1.0), (2, None, None, None),
                                  (None, "x", "2020-01-01", 1.0)], "id long, name string, updated string, amount double")
    version = F.to_timestamp("updated")
    latest = latest_by_aggregate(rows, "id", version, ["name", "updated"])
    expected = keep_first(rows, ["id"], newest_first(version, ["name", "updated", "amount"]))
    assert latest.select("row.*").dtypes == rows.dtypes
    assert sorted(map(str, latest.select("row.*").collect())) == sorted(map(str, expected.collect()))
    assert "min_by" not in latest._jdf.queryExecution().optimizedPlan().toString()
