"""Where data goes: Parquet tables, date partitions, versioned tables, catalog."""

from lifeflow.sinks.parquet import overwrite, read_current, replace_partition, write_version

__all__ = ["overwrite", "read_current", "replace_partition", "write_version"]
