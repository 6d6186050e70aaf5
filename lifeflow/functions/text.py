"""Text clean-up expressions.

Spark's ``trim`` removes only the space character U+0020, so tabs and other
white space survive, exactly as the cleansing rules require.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that sources write instead of NULL.  Matching is exact:
# case-sensitive and untrimmed, so 'n/a' or ' N/A' are kept as text.
SENTINELS = ("N/A", "NULL", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """Upper-case, then strip leading and trailing spaces (NULL stays NULL)."""
    return F.trim(F.upper(_col(c)))


def null_if_sentinel(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """NULL when the text is exactly one of ``sentinels``, else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), c)


def null_if_blank_code(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """``clean_code`` followed by ``null_if_sentinel`` on the cleaned text."""
    return null_if_sentinel(clean_code(c), sentinels)


def title_case_words(c: Column | str) -> Column:
    """Capitalise space-separated words, lower-case the rest, trim spaces.

    Letters after hyphens or apostrophes are lower-cased, because only the
    space character separates words: ``mary-jane o'NEIL`` -> ``Mary-jane O'neil``.
    """
    return F.trim(F.initcap(_col(c)))


def trim_lower(c: Column | str) -> Column:
    """Strip spaces, then lower-case."""
    return F.lower(F.trim(_col(c)))


def map_exact(c: Column | str, mapping: Mapping[str, Iterable[str]], default: str) -> Column:
    """Map exact spellings to a closed set of codes; anything else is ``default``.

    ``mapping`` is target code -> accepted spellings.  NULL maps to ``default``.
    """
    c = _col(c)
    out = None
    for target, spellings in mapping.items():
        cond = c.isin(*spellings)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def default_zero(c: Column | str) -> Column:
    """NULL and NaN become 0.0; every other value, negatives included, is kept."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
