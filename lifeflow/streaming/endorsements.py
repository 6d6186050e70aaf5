"""Endorsement landings as a stream, with re-landed changes dropped.

Each micro-batch keeps the earliest landing of every endorsement_id in the
batch, drops ids already stored by earlier batches (a left anti join on the
id column only), and writes the rest as the batch's own partition of the
sink.  A replayed batch excludes its own earlier output and overwrites its
partition, so the sink holds every change exactly once whatever the batch
boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.plans.endorsements import first_landing
from lifeflow.sinks.parquet import path_exists, replace_partition
from lifeflow.sources.schemas import ENDORSEMENTS_RAW
from lifeflow.streaming.common import read_landing_stream, run_available

BATCH = "batch_id"


def _stored_ids(spark: SparkSession, sink_dir: str, before_batch: int) -> DataFrame | None:
    if not path_exists(spark, sink_dir):
        return None
    stored = spark.read.parquet(sink_dir)
    if BATCH not in stored.columns:
        return None
    return stored.where(F.col(BATCH) < before_batch).select("endorsement_id")


def land_endorsements(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Ingest every landed file not processed yet; returns the sink table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_landing(batch)
        stored = _stored_ids(batch.sparkSession, sink_dir, batch_id)
        new = first if stored is None else first.join(stored, "endorsement_id", "left_anti")
        replace_partition(new, sink_dir, BATCH, batch_id)

    stream = read_landing_stream(spark, landing_dir, ENDORSEMENTS_RAW, max_files_per_trigger)
    run_available(stream, handle, checkpoint_dir)
    return endorsement_table(spark, sink_dir)


def endorsement_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The endorsements stored by the stream, without the batch column."""
    return spark.read.parquet(sink_dir).select(*ENDORSEMENTS_RAW.fieldNames())
