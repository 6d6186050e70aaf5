"""A source database's own names and types, brought to the warehouse's.

Databases name the tables and columns of the same data in their own way and
serve keys as wide decimals and dates as midnights.  ``WarehouseNames`` wraps
such a source, so that imports see the raw tables under their own names, with
declared columns and types.  A value that a declared type can't hold fails the
job: it never becomes NULL or another value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeflow.functions import utc_date, utc_midnight
from lifeflow.sources.schemas import DECLARED_SCHEMAS


def source_name(raw_table: str) -> str:
    """The source's name of a raw table: policies_raw is POLICIES there."""
    return raw_table.removesuffix("_raw").upper()


def narrowed(column: Column, have: T.DataType, want: T.DataType, name: str) -> Column:
    """``column`` as type ``want``; a value that would change fails the job."""
    if have == want:
        return column
    if isinstance(want, T.DateType) and isinstance(have, T.TimestampType):
        out = utc_date(column)
        same = utc_midnight(out) == column
    else:
        out = column.try_cast(want)
        same = out.try_cast(have).eqNullSafe(column)
    problem = F.concat(F.lit(f"{name} can't hold "), column.cast("string"), F.lit(f" as {want.simpleString()}"))
    return F.when(column.isNull() | (out.isNotNull() & same), out).otherwise(F.raise_error(problem).cast(want))


def conform(rows: DataFrame, raw_table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a source table with the raw table's column names, order and types."""
    found = {f.name.lower(): f for f in rows.schema}
    wanted = [f for f in DECLARED_SCHEMAS[raw_table] if columns is None or f.name in columns]
    missing = [f.name for f in wanted if f.name not in found]
    if missing:
        raise ValueError(f"{source_name(raw_table)} has no columns {missing}")
    return rows.select(*[
        narrowed(F.col(f"`{found[f.name].name}`"), found[f.name].dataType, f.dataType, f.name).alias(f.name) for f in wanted])


class WarehouseNames:
    """A source as imports want it, around one with names and types of its own."""

    def __init__(self, source, name_of: Callable[[str], str] = source_name):
        self.source, self.name_of = source, name_of

    def table(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return conform(self.source.table(self.name_of(table), columns), table, columns)

    def read(self, table: str, predicates: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
        return conform(self.source.read(self.name_of(table), predicates, columns), table, columns)

    def read_ranges(self, table: str, key: str, splits: int, columns: Sequence[str] | None = None) -> DataFrame:
        return conform(self.source.read_ranges(self.name_of(table), key, splits, columns), table, columns)
