"""Column-wise cleansing: replace columns in place, never change the row count."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnRule = Callable[[Column], Column]


def apply_column_rules(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Replace each named column by ``rule(column)``, keeping column order.

    All rules go into one projection, so the plan has a single Project node
    that Catalyst can collapse into the scan's whole-stage-codegen stage.
    Columns named in ``rules`` but missing from ``df`` are an error.
    """
    missing = [c for c in rules if c not in df.columns]
    if missing:
        raise ValueError(f"cannot cleanse missing columns: {missing}")
    return df.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])
