"""Slowly changing history: turn versioned rows into validity intervals.

A key may hold a large share of all versions, so no step puts a whole key
into one task: versions are split by the UTC day of their version time, the
next version is found within the day, and the last version of a day takes
the first version of the key's next day from a small per-(key, day) table.
Consecutive versions are then paired by an equi-join on
``(key, valid_to = valid_from)`` instead of a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeflow.operators.dedup import keep_first

_DAY = "__version_day"
_NEXT_IN_DAY = "__next_in_day"
_NEXT_DAY_FIRST = "__next_day_first"


def version_intervals(df: DataFrame, keys: Sequence[str], version: Column, tie_columns: Sequence[str],
                      valid_from: str = "valid_from", valid_to: str = "valid_to",
                      is_current: str = "is_current") -> DataFrame:
    """One row per (key, version instant) with its validity interval.

    Rows whose version instant is NULL are left out.  Rows sharing a key and
    instant collapse to the one ``tie_columns`` order puts first (smallest
    first, NULL last).  ``valid_to`` is the next version's ``valid_from`` and
    NULL for the latest, which is the current row.
    """
    timed = df.withColumn(valid_from, version).where(F.col(valid_from).isNotNull())
    collapsed = keep_first(timed, [*keys, valid_from], [F.col(c).asc_nulls_last() for c in tie_columns])
    dated = collapsed.withColumn(_DAY, F.floor(F.unix_micros(valid_from) / F.lit(86_400_000_000)))
    within_day = Window.partitionBy(*keys, _DAY).orderBy(F.col(valid_from))
    with_next = dated.withColumn(_NEXT_IN_DAY, F.lead(valid_from).over(within_day))
    day_firsts = dated.groupBy(*keys, _DAY).agg(F.min(valid_from).alias("__day_first"))
    following = Window.partitionBy(*keys).orderBy(F.col(_DAY))
    next_day = day_firsts.select(*keys, _DAY, F.lead("__day_first").over(following).alias(_NEXT_DAY_FIRST))
    joined = with_next.join(next_day, [*keys, _DAY], "left")
    return (joined.withColumn(valid_to, F.coalesce(_NEXT_IN_DAY, _NEXT_DAY_FIRST))
            .withColumn(is_current, F.col(valid_to).isNull())
            .drop(_DAY, _NEXT_IN_DAY, _NEXT_DAY_FIRST))


def consecutive_pairs(history: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      valid_from: str = "valid_from", valid_to: str = "valid_to",
                      prefix: str = "previous_") -> DataFrame:
    """Each version with the listed columns of the version just before it
    (NULL for a key's first version): the earlier version is the one whose
    ``valid_to`` equals this version's ``valid_from``."""
    earlier = history.where(F.col(valid_to).isNotNull()).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys], F.col(valid_to).alias("__link"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys] + [F.col(valid_from) == F.col("__link")]
    joined = history.join(earlier, cond, "left")
    return joined.drop(*[f"__k_{k}" for k in keys], "__link")
