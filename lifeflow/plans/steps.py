"""What a warehouse root knows about the steps of its daily runs.

Each step of a daily run notes when it starts and, once its tables are written,
when it finished and how many rows they hold.  A restart reads the notes to
tell which tables it can go on from: a step's tables are usable if it finished
for the same run time, after the steps before it, and the tables still hold
the rows that it wrote.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from lifeflow.plans.layout import Layout
from lifeflow.sinks.parquet import path_exists, read_text, write_text


class UnfinishedStep(RuntimeError):
    """A restart needs the tables of a step that didn't finish."""


def _note_path(layout: Layout, step: str) -> str:
    return layout.state(f"steps/{step}.json")


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")


def note_start(spark: SparkSession, layout: Layout, step: str, run_ts: dt.datetime) -> None:
    """From now on the step's tables are not to be relied on."""
    write_text(spark, _note_path(layout, step), json.dumps({"run": run_ts.isoformat(), "started": _now()}))


def note_finish(spark: SparkSession, layout: Layout, step: str, run_ts: dt.datetime, rows: dict[str, int]) -> None:
    """Note that a step wrote all its tables, and the rows of each."""
    write_text(spark, _note_path(layout, step), json.dumps({"run": run_ts.isoformat(), "finished": _now(), "rows": rows}))


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows of a written table, which Spark takes from the files' footers."""
    return spark.read.parquet(path).count()


def require_finished(spark: SparkSession, layout: Layout, run_ts: dt.datetime, steps: dict[str, dict[str, str]]) -> None:
    """Fail unless each of ``steps`` (name to its tables) finished for ``run_ts``,
    in this order, and its tables are as it left them."""
    before = ""
    for step, tables in steps.items():
        path = _note_path(layout, step)
        note = json.loads(read_text(spark, path)) if path_exists(spark, path) else {}
        if note.get("run") != run_ts.isoformat() or "finished" not in note:
            raise UnfinishedStep(f"step {step!r} of the run for {run_ts} has not finished")
        if note["finished"] < before:
            raise UnfinishedStep(f"step {step!r} was last run before the steps it builds on")
        before = note["finished"]
        for name, table in tables.items():
            if not path_exists(spark, f"{table}/_SUCCESS") or count_rows(spark, table) != note["rows"].get(name):
                raise UnfinishedStep(f"table {name!r} of step {step!r} is missing or has changed")
