"""Policy changes as a stream: cleanse, validate, quarantine, upsert.

Two streaming queries read the same landing folder, each with its own
checkpoint:

* the quarantine query cleanses and validates every micro-batch and writes
  the rejected rows with their codes as the batch's partition of the
  quarantine (a replayed batch overwrites its own partition);
* the upsert query keeps, in Spark's checkpointed state store, the latest
  valid row per policy (the minimum by the keep-latest order) and writes
  the policies a batch touched as that batch's partition of a change table.

The current table is the newest change per policy (merge on read), which
equals the batch keep-latest over everything that has arrived, whatever the
arrival order, batch boundaries or restarts.  No batch rewrites the table;
``compact_policies`` periodically writes the current table as a base so
reads merge only the changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeflow.operators.dedup import latest_by_aggregate
from lifeflow.operators.validate import flag_errors, split_valid
from lifeflow.plans import rules
from lifeflow.sinks.changes import compact, newest_change, read_changes, write_changes
from lifeflow.sources.schemas import POLICIES_RAW
from lifeflow.streaming.common import keep_state_on_disk, read_landing_stream, run_available

KEY = ["policy_id"]


def upsert_policies(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Apply every landed policy file not processed yet; returns the table."""

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_errors(rules.cleanse_policies(batch), rules.policy_rules())
        write_changes(split_valid(flagged)[1], quarantine_dir, batch_id)

    stream = read_landing_stream(spark, landing_dir, POLICIES_RAW, max_files_per_trigger)
    run_available(stream, quarantine, f"{checkpoint_dir}/quarantine")

    keep_state_on_disk(spark)
    valid, _ = split_valid(flag_errors(rules.cleanse_policies(
        read_landing_stream(spark, landing_dir, POLICIES_RAW, max_files_per_trigger)), rules.policy_rules()))
    ties = [c for c in valid.columns if c != "policy_id"]
    latest = latest_by_aggregate(valid, "policy_id", rules.version_time(), ties)

    def changes(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.select("row.*"), table_dir, batch_id)

    query = (latest.writeStream.outputMode("update").foreachBatch(changes)
             .option("checkpointLocation", f"{checkpoint_dir}/upsert").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_policies(spark, table_dir)


def current_policies(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest change of every policy, or None before the first batch."""
    changes = read_changes(spark, table_dir)
    return newest_change(changes, KEY).select(*rules.POLICY_COLUMNS) if changes is not None else None


def compact_policies(spark: SparkSession, table_dir: str) -> str | None:
    """Write the current table as a base, so later reads merge only the changes after it."""
    return compact(spark, table_dir, KEY)
