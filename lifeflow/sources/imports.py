"""Parallel import of source tables.

A full import reads a table in key-range splits: one lightweight MIN/MAX query
fixes the bounds, and each split becomes one predicate.  The first split also
takes NULL keys and keys below the minimum, the last one keys above the
maximum, so rows that change while the bounds are read are still read, each
exactly once.  Sources:

* ``JdbcSource`` -- a relational database; each predicate becomes one JDBC
  partition (``spark.read.jdbc(predicates=...)``), and the user name and
  password come from a properties file, never from code or arguments.
* ``ParquetSource`` -- an export folder with one ``<table>.parquet`` per table.
  Spark already splits files by block, so a full import is one scan (key
  ranges would only re-read the same files).  A modulo slice filters the rows
  of a full scan: Parquet statistics can't rule out a remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lifeflow.sources.raw import raw_path


def range_predicates(key: str, low: int | None, high: int | None, splits: int) -> list[str]:
    """SQL predicates splitting ``key`` into ``splits`` ranges over [low, high].

    Together they cover every row exactly once: NULL keys go to the first
    predicate, keys below ``low`` to the first and keys above ``high`` to the last.
    """
    if low is None or high is None:
        return ["1 = 1"]
    splits = max(1, min(splits, high - low + 1))
    stride = -(-(high - low + 1) // splits)
    bounds = [low + i * stride for i in range(1, splits)]
    if not bounds:
        return ["1 = 1"]
    preds = [f"({key} < {bounds[0]} OR {key} IS NULL)"]
    preds += [f"({key} >= {a} AND {key} < {b})" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{key} >= {bounds[-1]}")
    return preds


def modulo_predicates(key: str, slices: int) -> list[str]:
    """One predicate per non-negative remainder of ``key`` modulo ``slices``,
    plus one for NULL keys; negative keys land in their non-negative slice.

    ``MOD`` takes the sign of the key in every database, so it is applied twice.
    """
    remainder = f"MOD(MOD({key}, {slices}) + {slices}, {slices})"
    return [f"{remainder} = {i}" for i in range(slices)] + [f"{key} IS NULL"]


def read_credentials(path: str) -> dict[str, str]:
    """``key=value`` lines (``user``, ``password``, optional ``driver``)."""
    props: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                k, v = line.split("=", 1)
                props[k.strip()] = v.strip()
    return props


class ParquetSource:
    """Tables exported as ``<base>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(raw_path(self.base_dir, table))
        return df.select(*columns) if columns else df

    def read(self, table: str, predicates: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
        """The rows that any of the predicates selects, each once."""
        rows = self.spark.read.parquet(raw_path(self.base_dir, table)).where(
            " OR ".join(f"({p})" for p in predicates))
        return rows.select(*columns) if columns else rows

    def read_ranges(self, table: str, key: str, splits: int, columns: Sequence[str] | None = None) -> DataFrame:
        """The whole table in one block-split scan (see the module notes)."""
        return self.table(table, columns)


class JdbcSource:
    """A relational source reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, credentials_file: str, fetch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = read_credentials(credentials_file)
        self.properties.setdefault("fetchsize", str(fetch_size))

    def _relation(self, table: str, columns: Sequence[str] | None) -> str:
        if not columns:
            return table
        return f"(SELECT {', '.join(columns)} FROM {table}) lifeflow_q"

    def table(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(self.url, self._relation(table, columns), properties=self.properties)

    def bounds(self, table: str, key: str) -> tuple[int | None, int | None]:
        query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) lifeflow_b"
        row = self.spark.read.jdbc(self.url, query, properties=self.properties).first()
        lo, hi = row[0], row[1]
        return (None if lo is None else int(lo)), (None if hi is None else int(hi))

    def read(self, table: str, predicates: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(self.url, self._relation(table, columns),
                                    predicates=list(predicates), properties=self.properties)

    def read_ranges(self, table: str, key: str, splits: int, columns: Sequence[str] | None = None) -> DataFrame:
        """One JDBC partition (connection) per key range between MIN and MAX."""
        low, high = self.bounds(table, key)
        return self.read(table, range_predicates(key, low, high, splits), columns)


def import_table(source, table: str, key: str, splits: int,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``table`` (or the listed ``columns`` of it) in ``splits`` parallel parts."""
    return source.read_ranges(table, key, splits, columns)


def import_sliced(source, table: str, key: str, slices: int) -> list[DataFrame]:
    """The ``slices`` modulo slices and the NULL-key slice, each read with its
    own source-side filter so they can run separately."""
    return [source.read(table, [p]) for p in modulo_predicates(key, slices)]
