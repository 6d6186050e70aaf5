"""Reading the text date-times that the sources emit.

A value is readable only when it is exactly ``yyyy-MM-dd HH:mm:ss`` with
zero-padded fields, optionally followed by ``.`` and one to six fraction
digits, and names a real calendar instant.  Everything else -- date-only text,
2020-02-30, 24:00:00, junk -- reads as NULL and never fails a job.  Times are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: date, a single space, time, optional 1-6 digit
# fraction.  A second 60 would roll over into the next minute.  ``\z`` anchors at the very end (``$`` would allow a final newline).
TEXT_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?\z"
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_text_timestamp(c: Column | str) -> Column:
    """TRUE when the text has the accepted layout (calendar validity aside)."""
    return _col(c).rlike(TEXT_TIMESTAMP_REGEX)


def parse_text_date(c: Column | str) -> Column:
    """Calendar date of a readable date-time text, else NULL."""
    c = _col(c)
    return F.when(readable_text_timestamp(c), F.try_to_date(F.substring(c, 1, 19), DATE_TIME_FORMAT))


def parse_text_timestamp(c: Column | str) -> Column:
    """UTC instant of a readable date-time text (fraction kept), else NULL."""
    c = _col(c)
    parts = [F.substring(c, start, length).try_cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(c, 18, 9).try_cast("decimal(16,6)")
    return F.when(readable_text_timestamp(c), F.try_make_timestamp(*parts, seconds, F.lit("UTC")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years completed from ``start`` to ``end`` (both dates): the year
    difference, less one when the anniversary has not been reached yet."""
    start, end = _col(start), _col(end)
    before = (F.month(end) < F.month(start)) | ((F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)).cast("int")


def utc_midnight(d: Column | str) -> Column:
    """The UTC instant at which a calendar date starts."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86_400))
