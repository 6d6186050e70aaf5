"""The command line used by scheduled runs."""

from __future__ import annotations

from lifeflow import cli
from lifeflow.session import new_output_dir


def test_wrong_arguments_exit_with_status_one():
    assert cli.main([]) == 1
    assert cli.main(["daily", "only-one-path"]) == 1


def test_report_and_daily_commands_write_their_tables(spark, small_dir):
    out = new_output_dir(spark, "cli")
    assert cli.main(["report", "orphan_policies", small_dir, out]) == 0
    assert spark.read.parquet(f"{out}/orphan_policies").columns == ["policy_id", "customer_id", "reason"]
    assert cli.main(["daily", small_dir, out, "--run-ts", "2027-01-10T00:00:00"]) == 0
    assert spark.read.parquet(f"{out}/warehouse/daily_policy_summary").count() > 0
