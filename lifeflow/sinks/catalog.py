"""Catalog tables over the warehouse folders, for analysts' SQL.

Tables are external: dropping one never deletes data.  Partitioned tables see
new date folders only after their partitions are registered, which is
idempotent (``RECOVER PARTITIONS`` or ``ADD IF NOT EXISTS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return f"`{field.name}` {field.dataType.simpleString()}" + (f" COMMENT {_quoted(comment)}" if comment else "")


def create_external_table(spark: SparkSession, name: str, schema: StructType, location: str,
                          partition_column: str | None = None, comment: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` over Parquet files at ``location``.

    The partition column goes last, as Spark stores partitioned tables.  A
    field's comment is the ``comment`` of its metadata.
    """
    columns = [_column(f) for f in sorted(schema.fields, key=lambda f: f.name == partition_column)]
    partition = f" PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    about = f" COMMENT {_quoted(comment)}" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet{partition}"
              f" LOCATION '{location}'{about}")


def describe_table(spark: SparkSession, name: str) -> tuple[str | None, list[tuple[str, str, bool, str | None]]]:
    """The comment of a table, and name, type, whether it is a partition column
    and comment of each column, as the catalog has them."""
    columns = [(c.name, c.dataType, c.isPartition, c.description) for c in spark.catalog.listColumns(name)]
    return spark.catalog.getTable(name).description, columns


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register every partition folder found under the table location."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def add_partition(spark: SparkSession, name: str, column: str, value) -> None:
    """Register one partition if it is not registered yet."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{column}` = '{value}')")


def list_partitions(spark: SparkSession, name: str, column: str, dtype: str = "date") -> DataFrame:
    """Registered partitions of ``name`` as one typed column."""
    return (spark.sql(f"SHOW PARTITIONS {name}")
            .selectExpr(f"CAST(substring(partition, {len(column) + 2}) AS {dtype}) AS `{column}`"))
