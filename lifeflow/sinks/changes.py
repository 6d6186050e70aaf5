"""Tables that a stream keeps as changes.

Every micro-batch writes the rows it touched as its own partition, so a
replayed batch overwrites what it wrote before.  The table itself is the newest
change of each key.  ``compact`` writes that as a base now and then; reads then
take the base and only the changes after it.  Older changes stay in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.operators.dedup import keep_first
from lifeflow.sinks.parquet import list_subfolders, path_exists, replace_partition

BATCH = "batch_id"
# A leading underscore and no "=" keep the bases out of partition discovery.
BASE = "_base-"


def write_changes(rows: DataFrame, root: str, batch_id: int) -> str:
    """(Over)write the changes of one micro-batch; returns their folder."""
    return replace_partition(rows, root, BATCH, batch_id)


def _newest_base(spark: SparkSession, root: str, before: int | None) -> tuple[int, str] | None:
    """The last batch that the newest finished base covers, and its folder."""
    covered = [int(n.removeprefix(BASE)) for n in list_subfolders(spark, root) if n.startswith(BASE)]
    for last in sorted(covered, reverse=True):
        path = f"{root.rstrip('/')}/{BASE}{last}"
        if (before is None or last < before) and path_exists(spark, f"{path}/_SUCCESS"):
            return last, path
    return None


def read_changes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest base and all changes after it, with their batch; None if there are none.

    With ``before``, only what batches below that one wrote.
    """
    if not path_exists(spark, root):
        return None
    changes = spark.read.parquet(root)
    if BATCH not in changes.columns:
        return None
    if before is not None:
        changes = changes.where(F.col(BATCH) < before)
    base = _newest_base(spark, root, before)
    if base is None:
        return changes
    last, path = base
    covered = F.lit(last).cast(changes.schema[BATCH].dataType)
    return changes.where(F.col(BATCH) > last).unionByName(spark.read.parquet(path).withColumn(BATCH, covered))


def newest_change(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last written row of each key."""
    return keep_first(changes, keys, [F.col(BATCH).desc()]).drop(BATCH)


def compact(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> str | None:
    """Write the table as it is (or was before batch ``before``) as a base; returns its folder."""
    changes = read_changes(spark, root, before)
    last = changes.agg(F.max(BATCH)).first()[0] if changes is not None else None
    if last is None:
        return None
    path = f"{root.rstrip('/')}/{BASE}{int(last)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        newest_change(changes, keys).write.mode("overwrite").parquet(path)
    return path
