"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("policies_raw", "customers_raw", "payments_raw", "coverages_raw", "schedules_raw",
              "endorsements_raw")


def duck(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    # floats sort last and coarsely, so summation-order noise cannot reorder rows
    exact = tuple((x is None, repr(x)) for x in row if not isinstance(x, float))
    coarse = tuple(float(f"{x:.6g}") for x in row if isinstance(x, float))
    return exact, coarse


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_close(got, want) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))


def assert_same(spark_df, raw_dir: str, sql: str) -> None:
    columns, expected = duck(raw_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if not rows_close(got, want):
        pairs = [(g, w) for g, w in zip(got, want) if not rows_close([g], [w])][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; first differences (got, want): {pairs}")
