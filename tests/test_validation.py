"""Validation rules, the quarantine and the observed counts."""

from __future__ import annotations

import datetime as dt

from lifeflow.operators.validate import flag_errors, split_valid
from lifeflow.plans import jobs, rules
from lifeflow.plans.layout import Layout
from lifeflow.session import new_output_dir

SCHEMA = ("policy_id bigint, customer_id bigint, coverage_id bigint, policy_status string, coverage_details string, "
          "effective_date date, end_date date, premium_amount double, update_timestamp string")
D1, D2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)


def _flag(spark, rows):
    return flag_errors(spark.createDataFrame(rows, SCHEMA), rules.policy_rules())


def test_edges_pass_and_every_code_in_order(spark):
    rows = [(1, 1, 1, "A", None, D1, D2, 0.0, None),        # zero premium passes
            (2, 1, 1, "A", None, D1, D1, 1.0, None),        # equal dates pass
            (3, 1, 1, "A", None, None, D1, 1.0, None),      # NULL date passes
            (4, 1, 1, "", None, D1, D2, 1.0, None),         # '' status passes
            (None, 1, 1, None, None, D2, D1, -1.0, None)]   # breaks all four
    flagged = _flag(spark, rows).collect()
    errors = {r.policy_id: r.validation_errors for r in flagged}
    assert errors[1] == errors[2] == errors[3] == errors[4] == []
    assert errors[None] == ["NegativePremium", "InvalidDateSequence", "NullPolicyStatus", "NullPolicyId"]


def test_valid_and_rejected_partition_the_input(spark):
    rows = [(i, 1, 1, "A" if i % 3 else None, None, D1, D2, float(i % 5 - 1), None) for i in range(50)]
    valid, rejected = split_valid(_flag(spark, rows))
    assert valid.count() + rejected.count() == 50
    assert "validation_errors" not in valid.columns
    assert rejected.where("size(validation_errors) = 0").count() == 0


def test_observed_counts_and_clean_rerun_empties_quarantine(spark):
    layout = Layout(new_output_dir(spark, "validate-test"))
    dirty = spark.createDataFrame([(1, 1, 1, "A", None, D1, D2, -1.0, None), (2, 1, 1, "A", None, D1, D2, 1.0, None),
                                   (2, 1, 1, "A", None, D1, D2, 1.0, None)], SCHEMA)
    dirty.write.mode("overwrite").parquet(layout.cleansed("policies"))
    counts = jobs.write_validated(spark, layout)
    assert counts == {"valid_count": 2, "rejected_count": 1, "total_count": 3}
    assert spark.read.parquet(layout.quarantine("policies")).count() == 1
    dirty.where("policy_id = 2").write.mode("overwrite").parquet(layout.cleansed("policies"))
    jobs.write_validated(spark, layout)
    assert spark.read.parquet(layout.quarantine("policies")).count() == 0
