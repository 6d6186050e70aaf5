"""Keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(version: Column, tie_columns: Sequence[str]) -> list[Column]:
    """Order by ``version`` descending (NULL last), then by ``tie_columns``
    ascending with NULL last.  Strings compare by code point, so the winner
    does not depend on row order or partitioning."""
    return [version.desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark plan a window group limit on both sides
    of the shuffle, so a hot key is cut to one row per map task before it is
    exchanged and no task ever sorts a whole skewed group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def newest_first_key(version: Column, tie_columns: Sequence[str]) -> Column:
    """A single orderable value whose minimum is the row ``newest_first``
    puts first: ``min(key)`` then keeps the latest version with the
    same tie rule, as a plain (and streaming-capable) aggregate."""
    fields = [version.isNull(), -F.unix_micros(version)]
    for c in tie_columns:
        fields += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def latest_by_aggregate(df: DataFrame, key: str, version: Column, tie_columns: Sequence[str],
                        row: str = "row") -> DataFrame:
    """(key, row) with the latest version per key, as the minimum of a struct
    key -- usable in a streaming aggregation, where Spark keeps the running
    winner per key in its checkpointed state store.  The struct holds every
    column, so the row is taken from it and isn't stored a second time."""
    ties = [*tie_columns, *(c for c in df.columns if c != key and c not in tie_columns)]
    winner = df.groupBy(key).agg(F.min(newest_first_key(version, ties)).alias(row))
    place = {c: f"k{2 * i + 3}" for i, c in enumerate(ties)}  # after the version's two fields, each column's follows its NULL flag
    return winner.select(key, F.struct(*[(F.col(row)[place[c]] if c in place else F.col(key)).alias(c)
                                         for c in df.columns]).alias(row))
