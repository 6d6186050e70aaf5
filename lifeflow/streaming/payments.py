"""Running daily payment totals from the payment feed.

Spark's checkpointed state store keeps the latest version of every payment
(the minimum by the keep-latest order, a streaming aggregation in update
mode).  Each micro-batch emits the payments it touched; their previous
winners are looked up in the change table (only those ids are read), the
previous winners leave their day's totals and the new winners enter theirs,
the emitted rows being stored first as the batch's partition of the change
table.  Only those deltas touch the day totals (a small table, versioned by
batch id), so a payment posted months late updates the day it belongs to
and nothing is dropped for lateness.  A replayed batch recomputes the same
deltas from the same predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions.money import to_money
from lifeflow.operators.dedup import latest_by_aggregate
from lifeflow.plans import rules
from lifeflow.sinks.changes import compact, newest_change, read_changes, write_changes
from lifeflow.sinks.parquet import read_version_before, write_batch_version
from lifeflow.sources.schemas import PAYMENTS_RAW
from lifeflow.streaming.common import keep_state_on_disk, read_landing_stream

KEY = ["payment_id"]
TOTALS_SCHEMA = "payment_date date, payment_count bigint, paid_amount double"


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What payments add to their day's totals (or take away), in exact decimals:
    what a payment added is taken away to the last digit when it is replaced."""
    paid = F.when(F.col("payment_status") == "PAID", F.col("payment_amount") * F.lit(sign))
    return rows.where(F.col("payment_date").isNotNull()).select(
        "payment_date", F.lit(sign).cast("bigint").alias("payment_count"),
        F.coalesce(to_money(paid, 28, 8), F.lit(0)).alias("paid_amount"))


def compact_payment_changes(spark: SparkSession, changes_dir: str) -> str | None:
    """Write the latest stored version of every payment as a base, so later
    look-ups read it plus only the changes that follow."""
    return compact(spark, changes_dir, KEY)


def payment_day_totals(spark: SparkSession, landing_dir: str, changes_dir: str, totals_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1, compact_every: int = 50) -> DataFrame:
    """Process every landed payment file not processed yet; returns the totals.

    Every ``compact_every`` batches the stored payments are compacted, so a
    batch never looks through more than that many batches of changes.
    """
    keep_state_on_disk(spark)
    cleansed = rules.cleanse_payments(read_landing_stream(spark, landing_dir, PAYMENTS_RAW, max_files_per_trigger))
    ties = [c for c in cleansed.columns if c != "payment_id"]
    latest = latest_by_aggregate(cleansed, "payment_id", rules.version_time(), ties)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Write the batch's changes first and read them back, so the stateful
        # aggregation runs once per micro-batch however often its rows are used.
        written = write_changes(batch.select("row.*"), changes_dir, batch_id)
        emitted = session.read.parquet(written)
        previous = None
        if batch_id and batch_id % compact_every == 0:
            compact(session, changes_dir, KEY, before=batch_id)
        earlier = read_changes(session, changes_dir, before=batch_id)
        if earlier is not None:
            previous = newest_change(earlier.join(emitted.select(*KEY), KEY, "left_semi"), KEY)
        deltas = _contributions(emitted, 1)
        if previous is not None:
            deltas = deltas.unionByName(_contributions(previous, -1))
        totals = read_version_before(session, totals_dir, batch_id)
        if totals is not None:
            deltas = deltas.unionByName(totals)
        new_totals = (deltas.groupBy("payment_date")
                      .agg(F.sum("payment_count").alias("payment_count"), F.sum("paid_amount").alias("paid_amount"))
                      .where(F.col("payment_count") > 0))
        write_batch_version(new_totals, totals_dir, batch_id)

    query = (latest.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    totals = read_version_before(spark, totals_dir)
    if totals is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return totals.withColumn("paid_amount", F.col("paid_amount").cast("double"))
