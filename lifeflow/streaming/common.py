"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """New Parquet files of ``landing_dir``, oldest first, a bounded number per batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep one row per key in RocksDB, not on
    the executors' heaps, unless the caller chose a state store."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider, None) is None:
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
