"""Import jobs: land the source tables as raw Parquet snapshots.

``source`` is a ``JdbcSource`` for a database or a ``ParquetSource`` for an
exported folder; by default the folder passed as ``source_dir`` is read as a
``ParquetSource``.  Landed tables are registered in the catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.plans.jobs import land_raw_tables, run_concurrently
from lifeflow.plans.layout import Layout
from lifeflow.session import tune
from lifeflow.sinks.parquet import commit_version, new_version_path, overwrite, read_current, replace_partition
from lifeflow.sources.extract import WarehouseNames
from lifeflow.sources.imports import ParquetSource, import_sliced, import_table
from lifeflow.sources.raw import RAW_TABLES
from lifeflow.sources.schemas import DECLARED_SCHEMAS, IMPORT_SPLITS

# The fixed source query of the policy extract: five columns, no filter.
POLICY_QUERY_COLUMNS = ("policy_id", "customer_id", "coverage_details", "premium_amount", "effective_date")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared column types (a no-op when they already match)."""
    schema = DECLARED_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _register(spark: SparkSession, name: str, path: str, database: str | None) -> None:
    qualified = f"{database}.{name}" if database else name
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")


def raw_table_import(spark: SparkSession, source_dir: str, out_dir: str | None = None, source=None,
                     database: str | None = None) -> DataFrame:
    """Import all six tables in key-range splits, land each as raw Parquet
    (replacing the previous snapshot), register it, and report row counts."""
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "import")
    source = source or ParquetSource(spark, source_dir)

    def land(table: str) -> None:
        key, splits = IMPORT_SPLITS[table]
        overwrite(_conform(import_table(source, table, key, splits), table), layout.raw(table))

    run_concurrently([lambda t=t: land(t) for t in RAW_TABLES])
    counts = []
    for table in RAW_TABLES:
        _register(spark, table, layout.raw(table), database)
        counts.append(spark.read.parquet(layout.raw(table)).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def modulo_sliced_import(spark: SparkSession, source_dir: str, out_dir: str | None = None, slices: int = 16,
                         source=None) -> DataFrame:
    """Import policies as ``slices`` key-modulo slices plus a NULL-key slice.

    Each slice is read with its own source-side filter and written to its own
    folder, so slices run side by side without replacing each other.  An import
    is a new version of the raw table, which becomes the current one once every
    slice is in: a rerun with another number of slices leaves no old ones behind.
    """
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "sliced")
    source = source or ParquetSource(spark, source_dir)
    root = layout.raw("policies_raw")
    version = new_version_path(root)

    def land(part: DataFrame, name: str) -> None:
        replace_partition(_conform(part, "policies_raw"), version, "slice", name)

    parts = import_sliced(source, "policies_raw", "policy_id", slices)
    run_concurrently([lambda p=part, n=str(i) if i < slices else "null": land(p, n) for i, part in enumerate(parts)])
    commit_version(spark, version)
    return read_current(spark, root).drop("slice")


def query_import_policies(spark: SparkSession, source_dir: str, out_dir: str | None = None, splits: int = 16,
                          source=None) -> DataFrame:
    """Import the five-column policy extract, split into key ranges; only those
    columns are requested from the source."""
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "query-import")
    source = source or ParquetSource(spark, source_dir)
    extract = import_table(source, "policies_raw", "policy_id", splits, list(POLICY_QUERY_COLUMNS))
    path = f"{layout.raw_dir}/policies_extract.parquet"
    overwrite(extract, path)
    return spark.read.parquet(path)


def landed_columns(spark: SparkSession, layout: Layout) -> DataFrame:
    """Type, rows and NULLs of every landed column, from one pass over each table."""
    reports = []
    for table in RAW_TABLES:
        landed = spark.read.parquet(layout.raw(table))
        counts = landed.agg(F.count(F.lit(1)).alias("row_count"), *[
            F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(landed.schema)])
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                                     F.col(f"n{i}").alias("null_count")) for i, f in enumerate(landed.schema)])
        reports.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.inline(columns))
                       .select("table_name", "column_name", "column_type", "row_count", "null_count"))
    return reduce(DataFrame.unionByName, reports)


def land_source_extract(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Land the tables of ``source``, which has its own names and types, as the
    six raw tables, replacing earlier ones; reports the landed columns.

    A value that doesn't fit its declared type fails the job.  A daily run
    starts from such a source with ``source=WarehouseNames(source)``.
    """
    tune(spark)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "source-extract")
    land_raw_tables(spark, None, layout, WarehouseNames(source))
    return landed_columns(spark, layout)
