"""Rule-based validation with a quarantine.

A rule is a code and a predicate; it fires only when the predicate is TRUE,
so a comparison with NULL passes.  Every row gets the list of codes that
fired, in rule order, and is valid when the list is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = "validation_errors"


@dataclass(frozen=True)
class Rule:
    code: str
    fires: Column


def flag_errors(df: DataFrame, rules: Sequence[Rule], column: str = ERRORS) -> DataFrame:
    """Append ``column``: the codes of the rules that fired, in rule order."""
    codes = [F.when(rule.fires, F.lit(rule.code)) for rule in rules]
    return df.withColumn(column, F.array_compact(F.array(*codes)))


def is_valid(column: str = ERRORS) -> Column:
    """TRUE for rows whose error list is empty."""
    return F.size(F.col(column)) == 0


def split_valid(flagged: DataFrame, column: str = ERRORS) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the error column, rejected rows with it)."""
    valid = flagged.where(is_valid(column)).drop(column)
    rejected = flagged.where(~is_valid(column))
    return valid, rejected


def outcome_counts(flagged: DataFrame, column: str = ERRORS) -> DataFrame:
    """One row: valid_count, rejected_count, total_count (one pass, partial aggregation)."""
    return flagged.agg(
        F.count_if(is_valid(column)).alias("valid_count"),
        F.count_if(~is_valid(column)).alias("rejected_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def error_code_counts(rejected: DataFrame, codes: Sequence[str], column: str = ERRORS) -> DataFrame:
    """Per code, how many rows list it; every code appears, with 0 when unused.

    Each code is a conditional count in a single aggregation, then the one
    wide row is unpivoted, so no row is exploded and no join is needed.
    """
    wide = rejected.agg(*[F.count_if(F.array_contains(F.col(column), code)).alias(f"c{i}") for i, code in enumerate(codes)])
    pairs = ", ".join(f"'{code}', c{i}" for i, code in enumerate(codes))
    return wide.selectExpr(f"stack({len(codes)}, {pairs}) as (error_code, row_count)")
