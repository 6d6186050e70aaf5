"""The daily policy jobs: cleanse -> validate -> deduplicate -> dimension ->
publish detail and summary.

In the daily run every step reads the previous step's written table and
writes its own, so every step boundary cuts the lineage.  Finished steps are
noted, and a failed day can be taken up at the step that failed
(``resume_daily_run``).  A single job run on its own (say, only the
deduplicated policies) plans its upstream stages from the raw tables in one
pass and writes only its own table.  Every job takes ``(spark, raw_dir)``
plus an optional output root and run timestamp, and returns the table it
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.operators.validate import ERRORS, flag_errors, split_valid
from lifeflow.plans import rules, steps
from lifeflow.plans.catalog_schemas import DIM_CUSTOMER, TABLE_COMMENTS, WAREHOUSE_TABLES, commented
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages, conform_fact, publish, stamp
from lifeflow.plans.warehouse import summarize_day, summary_mart as build_summary_mart
from lifeflow.session import as_utc, tune
from lifeflow.sinks import catalog
from lifeflow.sinks.parquet import overwrite, partition_path, replace_partition
from lifeflow.sources.imports import ParquetSource, import_table
from lifeflow.sources.raw import RAW_TABLES, read_raw
from lifeflow.sources.schemas import IMPORT_SPLITS

log = logging.getLogger("lifeflow")

DAILY_STEPS = ("land", "cleanse", "validate", "dedup", "dimension", "publish_detail", "publish_summary")
# The steps at which a day can be taken up again, and what each consists of.
RESTART_STEPS = {
    "land": ("land",), "cleanse": ("cleanse",), "validate": ("validate",), "deduplicate": ("dedup", "dimension"),
    "publish": ("publish_detail", "publish_summary"),
}


def _layout(spark: SparkSession, out_dir: str | None, label: str) -> Layout:
    return Layout(out_dir) if out_dir else Layout.fresh(spark, label)


# ------------------------------------------------------------ stage writers

def run_concurrently(tasks) -> list:
    """Run independent Spark actions as concurrent jobs of one application,
    so small tables do not leave the cluster idle while others are written."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def write_cleansed(spark: SparkSession, raw_dir: str, layout: Layout, customers: bool = True) -> None:
    """Cleanse policies (and customers); outputs replace earlier ones."""
    tasks = [lambda: overwrite(rules.cleanse_policies(read_raw(spark, raw_dir, "policies_raw")),
                               layout.cleansed("policies"))]
    if customers:
        tasks.append(lambda: overwrite(rules.cleanse_customers(read_raw(spark, raw_dir, "customers_raw")),
                                       layout.cleansed("customers")))
    run_concurrently(tasks)


def write_validated(spark: SparkSession, layout: Layout, cleansed: DataFrame | None = None) -> dict[str, int]:
    """Split cleansed policies into valid rows and the quarantine.

    The quarantine is always rewritten, so a clean run leaves it empty.  The
    valid and rejected counts are reported from the two written tables: a
    row count over Parquet needs no column data, so this is not a second
    pass over the input.
    """
    if cleansed is None:
        cleansed = spark.read.parquet(layout.cleansed("policies"))
    flagged = flag_errors(cleansed, rules.policy_rules())
    valid, rejected = split_valid(flagged)
    run_concurrently([lambda: overwrite(valid, layout.validated("policies")),
                      lambda: overwrite(rejected, layout.quarantine("policies"))])
    valid_count = spark.read.parquet(layout.validated("policies")).count()
    rejected_count = spark.read.parquet(layout.quarantine("policies")).count()
    counts = {"valid_count": valid_count, "rejected_count": rejected_count,
              "total_count": valid_count + rejected_count}
    log.info("policy validation: %s", counts)
    return counts


def write_deduped(spark: SparkSession, layout: Layout, valid: DataFrame | None = None) -> None:
    """Keep the latest valid version of each policy; replaces the deduplicated table."""
    if valid is None:
        valid = spark.read.parquet(layout.validated("policies"))
    overwrite(rules.latest_policies(valid), layout.deduped("policies"))


def write_dimension(spark: SparkSession, layout: Layout, database: str | None = None,
                    cleansed: DataFrame | None = None) -> None:
    """dim_customer: the latest cleansed version of each customer, written
    over the previous one and registered as an external catalog table that
    points at this output (dropping an external table keeps its files)."""
    if cleansed is None:
        cleansed = spark.read.parquet(layout.cleansed("customers"))
    latest = rules.latest_customers(cleansed)
    overwrite(rules.conform_customer(latest), layout.warehouse("dim_customer"))
    name = f"{database}.dim_customer" if database else "dim_customer"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    catalog.create_external_table(spark, name, commented(DIM_CUSTOMER), layout.warehouse("dim_customer"),
                                  comment=TABLE_COMMENTS["dim_customer"])


def write_detail(spark: SparkSession, layout: Layout, run_ts: dt.datetime,
                 deduped: DataFrame | None = None, dimension: DataFrame | None = None) -> None:
    """Publish the run date's partition of the policy detail table."""
    if deduped is None:
        deduped = spark.read.parquet(layout.deduped("policies"))
    if dimension is None:
        dimension = spark.read.parquet(layout.warehouse("dim_customer"))
    detail = publish(deduped, dimension, run_ts)
    replace_partition(detail, layout.warehouse("policies_final"), "processing_date", as_utc(run_ts).date())


def republish_detail(spark: SparkSession, layout: Layout, run_ts: dt.datetime, published: dt.date) -> None:
    """Publish the detail of ``published`` for the run date too.

    Both dates must come from the same deduplicated policies and customers, so
    only the stamps differ and no table is joined again.
    """
    day = as_utc(run_ts).date()
    if day == published:  # a partition can't be replaced while it is read
        write_detail(spark, layout, run_ts)
    else:
        replace_partition(stamp(read_detail_day(spark, layout, published), run_ts),
                          layout.warehouse("policies_final"), "processing_date", day)


def read_detail_day(spark: SparkSession, layout: Layout, day: dt.date) -> DataFrame:
    """One processing date of the detail table (only that folder is read)."""
    return (spark.read.parquet(layout.warehouse("policies_final"))
            .where(F.col("processing_date") == F.lit(day)))


def write_summary(spark: SparkSession, layout: Layout, run_ts: dt.datetime) -> None:
    """Summarise the published detail partition into the summary table."""
    day = as_utc(run_ts).date()
    summary = summarize_day(read_detail_day(spark, layout, day))
    replace_partition(summary, layout.warehouse("daily_policy_summary"), "processing_date", day)


def read_summary_day(spark: SparkSession, layout: Layout, day: dt.date) -> DataFrame:
    """One processing date of the summary table, in summary column order."""
    table = spark.read.parquet(layout.warehouse("daily_policy_summary"))
    return (table.where(F.col("processing_date") == F.lit(day))
            .select("processing_date", "policy_status", "policy_count", "total_premium",
                    "average_premium", "distinct_customer_count"))


def land_raw_tables(spark: SparkSession, source_dir: str | None, layout: Layout, source=None) -> None:
    """Import the six source tables in key-range splits and land each as raw
    Parquet, replacing the previous snapshot.  Each landed table is checked
    against its declared schema before any job reads it."""
    from lifeflow.plans.quality import require_conforming

    source = source or ParquetSource(spark, source_dir)

    def land(table: str) -> str:
        key, splits = IMPORT_SPLITS[table]
        return overwrite(import_table(source, table, key, splits), layout.raw(table))

    run_concurrently([lambda t=t: land(t) for t in RAW_TABLES])
    require_conforming(spark, layout.raw_dir)


# ------------------------------------------------------------------ jobs

def cleanse_policies_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleansed policies table: one row per raw row, columns normalised."""
    layout = _layout(tune(spark), out_dir, "cleanse")
    overwrite(rules.cleanse_policies(read_raw(spark, raw_dir, "policies_raw")), layout.cleansed("policies"))
    return spark.read.parquet(layout.cleansed("policies"))


def cleanse_customers_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleansed customers table: names, gender and e-mail normalised."""
    layout = _layout(tune(spark), out_dir, "cleanse")
    overwrite(rules.cleanse_customers(read_raw(spark, raw_dir, "customers_raw")), layout.cleansed("customers"))
    return spark.read.parquet(layout.cleansed("customers"))


def validate_policies_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid cleansed policies; rejected rows go to the quarantine table."""
    layout = _layout(tune(spark), out_dir, "validate")
    write_validated(spark, layout, Stages(spark, raw_dir).cleansed_policies)
    return spark.read.parquet(layout.validated("policies"))


def policy_quarantine(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table: rejected policies with their error codes."""
    layout = _layout(tune(spark), out_dir, "validate")
    write_validated(spark, layout, Stages(spark, raw_dir).cleansed_policies)
    return spark.read.parquet(layout.quarantine("policies"))


def dedup_policies_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest valid version of each policy."""
    layout = _layout(tune(spark), out_dir, "dedup")
    write_deduped(spark, layout, Stages(spark, raw_dir).valid_policies)
    return spark.read.parquet(layout.deduped("policies"))


def customer_dimension(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """dim_customer, written as an external Parquet table and registered."""
    layout = _layout(tune(spark), out_dir, "dimension")
    write_dimension(spark, layout, cleansed=Stages(spark, raw_dir).cleansed_customers)
    return spark.read.parquet(layout.warehouse("dim_customer"))


def step_tables(layout: Layout, day: dt.date) -> dict[str, dict[str, str]]:
    """The tables that each daily step writes, by name."""
    published = {name: partition_path(layout.warehouse(name), "processing_date", day)
                 for name in ("policies_final", "daily_policy_summary")}
    return {
        "land": {t: layout.raw(t) for t in RAW_TABLES},
        "cleanse": {entity: layout.cleansed(entity) for entity in ("policies", "customers")},
        "validate": {"policies": layout.validated("policies"), "quarantine": layout.quarantine("policies")},
        "dedup": {"policies": layout.deduped("policies")},
        "dimension": {"dim_customer": layout.warehouse("dim_customer")},
        "publish_detail": {"policies_final": published["policies_final"]},
        "publish_summary": {"daily_policy_summary": published["daily_policy_summary"]},
    }


def run_steps(spark: SparkSession, raw_dir: str | None, layout: Layout, run_ts: dt.datetime, chosen: Sequence[str],
              source=None) -> None:
    """Run daily steps in order, noting each; the first failure ends the run."""
    actions = {
        "land": lambda: land_raw_tables(spark, raw_dir, layout, source),
        "cleanse": lambda: write_cleansed(spark, layout.raw_dir, layout),
        "validate": lambda: write_validated(spark, layout),
        "dedup": lambda: write_deduped(spark, layout),
        "dimension": lambda: write_dimension(spark, layout),
        "publish_detail": lambda: write_detail(spark, layout, run_ts),
        "publish_summary": lambda: write_summary(spark, layout, run_ts),
    }
    tables = step_tables(layout, run_ts.date())
    for step in chosen:
        started = time.perf_counter()
        steps.note_start(spark, layout, step, run_ts)
        actions[step]()
        counts = run_concurrently([lambda p=path: steps.count_rows(spark, p) for path in tables[step].values()])
        rows = dict(zip(tables[step], counts))
        steps.note_finish(spark, layout, step, run_ts, rows)
        log.info("daily run %s: %s took %.2fs, rows %s", run_ts.date(), step, time.perf_counter() - started, rows)


def daily_policy_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     run_ts: dt.datetime | str | None = None, until: str | None = None,
                     source=None) -> DataFrame | None:
    """Run one day end to end and return that day's summary rows (None when
    ``until`` stops the run before the summary is published).

    Steps run in ``DAILY_STEPS`` order and the run stops at the first failure,
    so nothing is published for the date after a failed step while earlier
    dates stay untouched.  ``until`` ends the run after the named step (to
    re-run part of a day).  One run timestamp stamps detail and summary alike,
    even when the run crosses midnight.  The raw tables come from ``source``
    (say, a database) if one is given, else from the files in ``raw_dir``.
    """
    if until is not None and until not in DAILY_STEPS:
        raise ValueError(f"unknown step {until!r}; expected one of {DAILY_STEPS}")
    tune(spark)
    run_ts = as_utc(run_ts)
    layout = _layout(spark, out_dir, "daily")
    last = DAILY_STEPS.index(until) if until else len(DAILY_STEPS) - 1
    run_steps(spark, raw_dir, layout, run_ts, DAILY_STEPS[:last + 1], source)
    return read_summary_day(spark, layout, run_ts.date()) if last == len(DAILY_STEPS) - 1 else None


def resume_daily_run(spark: SparkSession, out_dir: str, run_ts: dt.datetime | str, first_step: str = "deduplicate",
                     raw_dir: str | None = None, source=None) -> DataFrame:
    """Take up the day ``run_ts`` in ``out_dir`` at ``first_step``, with the tables of the steps before it.

    The run fails and publishes nothing if an earlier step's tables are missing,
    unfinished or from another run.  Only a restart at ``land`` reads the source.
    Returns one row per step: whether it was run again, and how many policy rows
    its table holds now.
    """
    if first_step not in RESTART_STEPS:
        raise ValueError(f"unknown step {first_step!r}; expected one of {tuple(RESTART_STEPS)}")
    tune(spark)
    run_ts, layout = as_utc(run_ts), Layout(out_dir)
    tables = step_tables(layout, run_ts.date())
    at = DAILY_STEPS.index(RESTART_STEPS[first_step][0])
    steps.require_finished(spark, layout, run_ts, {s: tables[s] for s in DAILY_STEPS[:at]})
    run_steps(spark, raw_dir, layout, run_ts, DAILY_STEPS[at:], source)
    policies = (layout.raw("policies_raw"), layout.cleansed("policies"), layout.validated("policies"),
                layout.deduped("policies"), tables["publish_detail"]["policies_final"])
    rows = [(i + 1, name, DAILY_STEPS.index(own[0]) >= at, steps.count_rows(spark, path))
            for i, ((name, own), path) in enumerate(zip(RESTART_STEPS.items(), policies))]
    return spark.createDataFrame(rows, "step_order int, step string, reran boolean, policy_rows bigint")


def publish_policy_detail(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The run date's partition of the policy detail table."""
    run_ts = as_utc(run_ts)
    layout = _layout(tune(spark), out_dir, "publish")
    stages = Stages(spark, raw_dir, run_ts)
    write_detail(spark, layout, run_ts, stages.deduped_policies, stages.dimension)
    return read_detail_day(spark, layout, run_ts.date()).select(*DETAIL_COLUMNS)


def daily_policy_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                         run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The run date's partition of the daily summary table."""
    run_ts = as_utc(run_ts)
    layout = _layout(tune(spark), out_dir, "publish")
    stages = Stages(spark, raw_dir, run_ts)
    write_detail(spark, layout, run_ts, stages.deduped_policies, stages.dimension)
    write_summary(spark, layout, run_ts)
    return read_summary_day(spark, layout, run_ts.date())


def rerun_daily_publish(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Restart drill on one output root: the day before ``run_ts``, then the
    run day, then a run of the day that stops after publishing the detail,
    then the full day again.  Returns detail and summary row counts per date
    afterwards; each equals a single clean run of that date."""
    run_ts = as_utc(run_ts)
    layout = _layout(tune(spark), out_dir, "rerun")
    previous = run_ts - dt.timedelta(days=1)
    daily_policy_run(spark, raw_dir, layout.root, previous)
    daily_policy_run(spark, raw_dir, layout.root, run_ts)
    daily_policy_run(spark, raw_dir, layout.root, run_ts, until="publish_detail")
    daily_policy_run(spark, raw_dir, layout.root, run_ts)
    return partition_row_counts(spark, layout)


def partition_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Detail and summary rows per processing date of one output root."""
    detail = (spark.read.parquet(layout.warehouse("policies_final"))
              .groupBy("processing_date").agg(F.count(F.lit(1)).alias("detail_rows")))
    summary = (spark.read.parquet(layout.warehouse("daily_policy_summary"))
               .groupBy("processing_date").agg(F.count(F.lit(1)).alias("summary_rows")))
    return (detail.join(summary, "processing_date", "left")
            .select("processing_date", "detail_rows",
                    F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows")))


DETAIL_COLUMNS = (
    "customer_id", "policy_id", "coverage_id", "policy_status", "coverage_details", "effective_date",
    "end_date", "premium_amount", "update_timestamp", "full_name", "gender", "email", "street_address",
    "city", "state_province", "postal_code", "country", "date_of_birth", "processed_timestamp",
    "processing_date",
)


# -------------------------------------------------------- fact and mart

def write_fact(spark: SparkSession, layout: Layout, run_ts: dt.datetime, detail: DataFrame | None = None) -> None:
    """fact_policy_transactions for the run date, replacing only that date."""
    day = as_utc(run_ts).date()
    if detail is None:
        detail = read_detail_day(spark, layout, day)
    replace_partition(conform_fact(detail),
                      layout.warehouse("fact_policy_transactions"), "processing_date", day)


def write_mart(spark: SparkSession, layout: Layout, run_ts: dt.datetime) -> None:
    """agg_daily_policy_summary for the run date, from the written fact."""
    day = as_utc(run_ts).date()
    fact_day = (spark.read.parquet(layout.warehouse("fact_policy_transactions"))
                .where(F.col("processing_date") == F.lit(day)))
    replace_partition(build_summary_mart(fact_day), layout.warehouse("agg_daily_policy_summary"), "summary_date", day)


def publish_warehouse_day(spark: SparkSession, raw_dir: str, layout: Layout, run_ts: dt.datetime) -> None:
    """A full day including the conformed fact and summary mart."""
    daily_policy_run(spark, raw_dir, layout.root, run_ts)
    write_fact(spark, layout, run_ts)
    write_mart(spark, layout, run_ts)


def policy_fact(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The run date's partition of fact_policy_transactions."""
    run_ts = as_utc(run_ts)
    layout = _layout(tune(spark), out_dir, "fact")
    write_fact(spark, layout, run_ts, Stages(spark, raw_dir, run_ts).detail)
    fact = spark.read.parquet(layout.warehouse("fact_policy_transactions"))
    return fact.where(F.col("processing_date") == F.lit(run_ts.date())).select(*FACT_COLUMNS)


def summary_mart(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                 run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The run date's partition of agg_daily_policy_summary."""
    run_ts = as_utc(run_ts)
    layout = _layout(tune(spark), out_dir, "mart")
    policy_fact(spark, raw_dir, layout.root, run_ts)
    write_mart(spark, layout, run_ts)
    mart = spark.read.parquet(layout.warehouse("agg_daily_policy_summary"))
    return mart.where(F.col("summary_date") == F.lit(run_ts.date())).select(*MART_COLUMNS)


FACT_COLUMNS = (
    "policy_id", "customer_id", "coverage_id", "policy_status", "premium_amount", "effective_date",
    "end_date", "last_update_timestamp", "processing_date",
)
MART_COLUMNS = (
    "summary_date", "policy_status", "total_policies", "total_premium_value", "average_premium",
    "distinct_customer_count",
)


def register_warehouse(spark: SparkSession, layout: Layout, database: str | None = None,
                       replace: bool = False) -> dict[str, str]:
    """Create the external catalog tables over a warehouse root (idempotent)
    and register every partition found on disk.  With ``replace`` existing
    registrations are re-pointed at this root (files are never dropped)."""
    names = {}
    for table, (schema, partition) in WAREHOUSE_TABLES.items():
        name = f"{database}.{table}" if database else table
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        catalog.create_external_table(spark, name, commented(schema), layout.warehouse(table), partition,
                                      TABLE_COMMENTS[table])
        if partition:
            catalog.recover_partitions(spark, name)
        names[table] = name
    return names


__all__ = [
    "ERRORS",
    "DAILY_STEPS",
    "cleanse_customers_job",
    "cleanse_policies_job",
    "customer_dimension",
    "daily_policy_run",
    "daily_policy_summary",
    "dedup_policies_job",
    "land_raw_tables",
    "policy_fact",
    "policy_quarantine",
    "publish_policy_detail",
    "rerun_daily_publish",
    "resume_daily_run",
    "summary_mart",
    "validate_policies_job",
]
