"""Money in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Double -> ``decimal(precision, scale)``, rounded half up from the shortest
    decimal text of the double (1.005 gives 1.01).

    A value that does not fit fails the job instead of silently becoming NULL,
    whatever the session's ANSI setting is.
    """
    c = F.col(c) if isinstance(c, str) else c
    dec = c.try_cast(f"decimal({precision},{scale})")
    return F.when(c.isNotNull() & dec.isNull(),
                  F.raise_error(F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "), c.cast("string")))
                  ).otherwise(dec).cast(f"decimal({precision},{scale})")


def round_half_up_cents(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to cents, for a non-negative decimal total.

    Computed in whole cents with integer division, so the result is rounded once
    (a plain decimal divide rounds at scale 6 first and can round twice).
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = (F.lit(2) * cents + n).cast("decimal(38,0)")
    denominator = (F.lit(2) * n).cast("decimal(38,0)")
    # Subtract the remainder first so the division is exact at any scale.
    quotient = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    return F.when(count > 0, (quotient / F.lit(100)).cast("decimal(12,2)"))
