"""Running counts of validation outcomes while policy changes stream in.

A native streaming aggregation: each row contributes its error codes (or
'Valid'), and Spark keeps the running count per code in its checkpointed
state store.  Each trigger emits the complete (five-row) result as the next
version of the counts table, so replays and restarts change nothing and readers
always find a whole version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.operators.validate import flag_errors
from lifeflow.plans import rules
from lifeflow.sinks.parquet import read_version_before, write_batch_version
from lifeflow.sources.schemas import POLICIES_RAW
from lifeflow.streaming.common import read_landing_stream

VALID = "Valid"


def outcome_codes(flagged: DataFrame) -> DataFrame:
    """One row per (input row, code): its error codes, or 'Valid'."""
    codes = F.when(F.size("validation_errors") == 0, F.array(F.lit(VALID))).otherwise(F.col("validation_errors"))
    return flagged.select(F.explode(codes).alias("error_code"))


def count_validation_outcomes(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Update the running counts with every landed file not processed yet."""
    stream = read_landing_stream(spark, landing_dir, POLICIES_RAW, max_files_per_trigger)
    flagged = flag_errors(rules.cleanse_policies(stream), rules.policy_rules())
    running = outcome_codes(flagged).groupBy("error_code").agg(F.count(F.lit(1)).alias("row_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, counts_dir, batch_id)

    query = (running.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return validation_counts_table(spark, counts_dir)


def validation_counts_table(spark: SparkSession, counts_dir: str) -> DataFrame:
    """All four error codes and 'Valid', with 0 for codes never seen."""
    codes = spark.createDataFrame([(c,) for c in (*rules.POLICY_ERROR_CODES, VALID)], "error_code string")
    counts = read_version_before(spark, counts_dir)
    if counts is None:
        return codes.withColumn("row_count", F.lit(0).cast("bigint"))
    return (codes.join(counts, "error_code", "left")
            .select("error_code", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
