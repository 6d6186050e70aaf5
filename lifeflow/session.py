"""Session settings and the shared work folder used for intermediate tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins at run time
# (a shuffled side that turns out small becomes a broadcast, a skewed key is
# split), and coalesces small shuffle partitions.  Tasks that write a few
# partitions keep a file open for each instead of sorting their rows first.
# Stored tables are written many times as days are run and rerun, so they are
# compressed with zstd.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.compression.codec": "zstd",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings above unless the caller set them differently."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and restart-safe tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must be
    visible to every executor, and a cluster session without it is an error.
    Only a local-mode session (a laptop or a test) with nothing configured
    gets a local temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lifeflow-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark)}/lifeflow/{label}-{uuid.uuid4().hex[:12]}"


def today_utc_midnight() -> dt.datetime:
    """Start of the current UTC day; the default run timestamp of a daily job."""
    now = dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day, tzinfo=dt.timezone.utc)


def as_utc(ts: dt.datetime | str | None) -> dt.datetime:
    """Normalise a run timestamp to an aware UTC datetime."""
    if ts is None:
        return today_utc_midnight()
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def as_date(value: dt.date | str | None, default: dt.date) -> dt.date:
    """A date parameter given as a date or ISO text; ``default`` when None."""
    if value is None:
        return default
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
