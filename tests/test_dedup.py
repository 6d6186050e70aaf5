"""Keep-latest: readable times win, ties are settled by the other columns,
and the answer does not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lifeflow.plans import rules
from lifeflow.plans.history import build_policy_history

SCHEMA = ("policy_id bigint, customer_id bigint, coverage_id bigint, policy_status string, coverage_details string, "
          "effective_date date, end_date date, premium_amount double, update_timestamp string")
D = dt.date(2020, 1, 1)

ROWS = [
    (1, 10, 1, "ACTIVE", None, D, D, 5.0, "2021-01-01 00:00:00"),
    (1, 10, 1, "LAPSED", None, D, D, 5.0, "2022-01-01 00:00:00"),
    (1, 10, 1, "ACTIVE", None, D, D, 5.0, "2022-01-01 00:00:00.0"),  # same instant, smaller status wins
    (1, 10, 1, "PENDING", None, D, D, 9.0, None),                      # NULL time loses
    (2, 20, 1, "ACTIVE", None, D, D, 1.0, "not a time"),
    (2, 20, 1, "EXPIRED", None, D, D, 1.0, None),                      # only unreadable times: tie rule decides
    (3, None, 1, "ACTIVE", None, D, D, 1.0, "2020-05-05 00:00:00"),
    (3, 30, 1, "ACTIVE", None, D, D, 1.0, "2020-05-05 00:00:00"),      # NULL customer sorts last
]


def _latest(df):
    return sorted(tuple(r) for r in rules.latest_policies(df).collect())


def test_winners(spark):
    got = {r[0]: r for r in _latest(spark.createDataFrame(ROWS, SCHEMA))}
    assert got[1][3] == "ACTIVE" and got[1][8] == "2022-01-01 00:00:00.0"
    assert got[2][3] == "ACTIVE"
    assert got[3][1] == 30


def test_independent_of_partitioning_and_idempotent(spark):
    base = spark.createDataFrame(ROWS * 3, SCHEMA)
    first = _latest(base)
    for n, seed in ((1, 1), (5, 2), (16, 3)):
        assert _latest(base.repartition(n).sortWithinPartitions(F.rand(seed))) == first
    again = rules.latest_policies(rules.latest_policies(base))
    assert sorted(tuple(r) for r in again.collect()) == first


def test_history_current_rows_equal_latest(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    hist = build_policy_history(df)
    current = {r.policy_id: (r.policy_status, r.premium_amount) for r in hist.where("is_current").collect()}
    latest = {r.policy_id: (r.policy_status, r.premium_amount) for r in rules.latest_policies(df).collect()}
    for pid in (1, 3):
        assert current[pid] == latest[pid]
    assert 2 not in current  # no readable time, so no history
    assert hist.where("policy_id = 1").count() == 2
