"""Parquet sinks.

* ``overwrite`` replaces a whole table (a stage output).
* ``replace_partition`` replaces exactly one ``column=value`` partition and
  never touches the others, even when the new content is empty.  Tasks write
  under ``_temporary`` until the job commits, so a run that stops part way
  leaves nothing visible, and a rerun overwrites the same folder.
* ``replace_partitions`` does the same for many dates in one pass.
* ``write_version`` / ``read_current`` give an atomic table replace without a
  table format: each replace writes a new hidden version folder, and readers
  take the newest folder whose write committed (it holds ``_SUCCESS``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def partition_path(root: str, column: str, value) -> str:
    """The folder of partition ``column=value`` under ``root``."""
    return f"{root.rstrip('/')}/{column}={value}"


def replace_partition(df: DataFrame, root: str, column: str, value) -> str:
    """Write ``df`` (which carries ``column`` equal to ``value`` on every row, or
    not at all) as the single partition ``column=value`` under ``root``."""
    data = df.drop(column) if column in df.columns else df
    path = partition_path(root, column, value)
    data.write.mode("overwrite").parquet(path)
    return path


def replace_partitions(df: DataFrame, root: str, column: str, values: Iterable, even: bool = True) -> str:
    """Write ``df`` as the partitions ``values`` of ``column`` under ``root``, in one pass.

    Partitions of other values stay.  One that ``df`` has no rows for becomes
    empty if it exists.  With ``even``, Spark evens the files out, however
    unequal the partitions are; else each task of ``df`` writes what it has.
    """
    spark = df.sparkSession
    earlier = set(list_subfolders(spark, root))
    stale = [v for v in values if f"{column}={v}" in earlier]
    if stale:
        filled = {row[0] for row in df.select(column).distinct().collect()}
        stale = [v for v in stale if v not in filled]
    rows = df.hint("rebalance", F.col(column)) if even else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(root))
    for value in stale:
        replace_partition(df.limit(0), root, column, value)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``, sorted."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def new_version_path(root: str) -> str:
    """A folder for the next version of the table at ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/_version={stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, path: str) -> None:
    """Make a version that was written in several parts the current one."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker, True).close()


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new committed version of the table at ``root``."""
    path = new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder of a versioned table, or None."""
    for name in reversed(list_subfolders(spark, root)):
        if name.startswith("_version=") and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None when the table has none yet."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# ------------------------------------------------ batch-keyed table versions
#
# A streaming micro-batch that is replayed after a failure must produce the
# same table.  Versions are therefore keyed by batch id: batch N reads the
# newest committed version below N and (over)writes version N.

def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/_batch={batch_id:012d}"


def write_batch_version(df: DataFrame, root: str, batch_id: int) -> str:
    """(Over)write the version of a table that micro-batch ``batch_id`` produces."""
    path = _batch_folder(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version_before(spark: SparkSession, root: str, batch_id: int | None = None, schema=None) -> DataFrame | None:
    """Newest committed version with a batch id below ``batch_id`` (any, when None)."""
    for name in reversed(list_subfolders(spark, root)):
        if not name.startswith("_batch="):
            continue
        if batch_id is not None and int(name.split("=", 1)[1]) >= batch_id:
            continue
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(path)
    return None
