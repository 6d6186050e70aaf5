"""As-of join: attach to each event the version in force at the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__asof_key"


def asof_join(events: DataFrame, intervals: DataFrame, key: str, event_time: str,
              start: str, end: str) -> DataFrame:
    """Left join each event to the interval of the same ``key`` with
    ``start <= event_time < end`` (a NULL ``end`` is open).

    Intervals of one key must not overlap, so each event matches at most one
    interval and no event is dropped or repeated.  Spark plans an equi-join on
    ``key`` with the range as a join condition; adaptive execution splits the
    events of a hot key across tasks while its few intervals are replicated.
    """
    iv = intervals.withColumnRenamed(key, _KEY)
    cond = ((F.col(key) == F.col(_KEY)) & (F.col(start) <= F.col(event_time))
            & (F.col(end).isNull() | (F.col(event_time) < F.col(end))))
    return events.join(iv, cond, "left").drop(_KEY)
