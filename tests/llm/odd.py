"""Small made-up documents that every operator must cope with."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, id string, score string, block int, `a.b` string, verdict string"


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, shared passages, repeats within a text, null and empty texts, a
    null id, a repeated row and a long text."""
    passage = words(1, 60)
    rows = [(i, words(100 + i, 5 + 9 * i)) for i in range(12)]
    rows += [(20, passage), (21, f"{words(2, 30)}\n{passage}"), (22, f"{passage}. {words(3, 30)} {passage}"),
             (23, rows[9][1]), (24, None), (25, ""), (26, " \t\n"), (27, "A"), (28, "ab " * 150), (None, rows[8][1]),
             (30, words(7, 6000)), (31, "Ünïcode ŠTRING 中文 " * 40)]
    return [*rows, rows[11]]


def table(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "x", "y", 3, "z", "v") for i, t in rows], SCHEMA)
