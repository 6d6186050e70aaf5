"""Command line for scheduled runs, e.g. with spark-submit:

    spark-submit lifeflow/cli.py daily  RAW_DIR OUT_DIR [--run-ts 2027-01-10T00:00:00]
    spark-submit lifeflow/cli.py cleanse RAW_DIR OUT_DIR
    spark-submit lifeflow/cli.py import  SOURCE_DIR OUT_DIR
    spark-submit lifeflow/cli.py report  NAME RAW_DIR OUT_DIR

``daily`` runs one day end to end; the single-stage commands write one
stage; ``report`` writes any named report as Parquet under OUT_DIR/NAME.
A wrong argument list exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

STAGE_JOBS = {
    "validate": ("jobs", "validate_policies_job"),
    "dedup": ("jobs", "dedup_policies_job"),
    "dimension": ("jobs", "customer_dimension"),
    "publish": ("jobs", "daily_policy_summary"),
}

REPORTS = {
    "customer_360": ("customers", "customer_360"),
    "payment_history_per_policy": ("payments", "payment_history_per_policy"),
    "premium_by_coverage_type": ("reports", "premium_by_coverage_type"),
    "quarterly_enrollment_report": ("reports", "quarterly_enrollment_report"),
    "stage_reconciliation": ("reports", "stage_reconciliation"),
    "column_profile": ("quality", "column_profile"),
    "referential_integrity_report": ("quality", "referential_integrity_report"),
    "duplicate_row_report": ("quality", "duplicate_row_report"),
    "orphan_policies": ("reports", "orphan_policies"),
    "lapse_scoring": ("lapse", "lapse_scoring"),
}


def _function(module: str, name: str):
    import importlib

    return getattr(importlib.import_module(f"lifeflow.plans.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="lifeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily")
    daily.add_argument("raw_dir")
    daily.add_argument("out_dir")
    daily.add_argument("--run-ts")
    for name in STAGE_JOBS:
        p = sub.add_parser(name)
        p.add_argument("raw_dir")
        p.add_argument("out_dir")
    imp = sub.add_parser("import")
    imp.add_argument("source_dir")
    imp.add_argument("out_dir")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("raw_dir")
    rep.add_argument("out_dir")
    try:
        args = parser.parse_args(argv)
    except SystemExit:
        return 1

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"lifeflow-{args.command}").getOrCreate()
    from lifeflow.plans import imports, jobs

    if args.command == "daily":
        jobs.daily_policy_run(spark, args.raw_dir, args.out_dir, args.run_ts).show(truncate=False)
    elif args.command == "import":
        imports.raw_table_import(spark, args.source_dir, args.out_dir).show(truncate=False)
    elif args.command == "report":
        df = _function(*REPORTS[args.name])(spark, args.raw_dir)
        df.write.mode("overwrite").parquet(f"{args.out_dir.rstrip('/')}/{args.name}")
    elif args.command == "cleanse":
        from lifeflow.plans.layout import Layout

        jobs.write_cleansed(spark, args.raw_dir, Layout(args.out_dir))
    else:
        _function(*STAGE_JOBS[args.command])(spark, args.raw_dir, args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
