"""Importance resampling against a plain computation over the same rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from lifeflow.llm import resampling
from tests.llm import odd


def expected(rows, target, percent, least_words):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    own = Counter(bucket(w) for _, t in rows for w in split(t))
    wanted = Counter(bucket(w) for t in target for w in split(t))
    s, t = sum(own.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000))))
    scored = []
    for i, body in rows:
        words = split(body)
        weight = sum(gain(bucket(w)) for w in words)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, len(words), weight, weight + noise))
    able = sorted((r for r in scored if r[1] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[:percent * len(able) // 100]
    rest = Counter(scored) - Counter(drawn)
    return [(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in rest.elements()]


@pytest.mark.parametrize("percent", [10, 60, 100])
def test_drawn_documents_and_ranks(spark, percent):
    rows = [*odd.texts(), *((100 + i, odd.words(i % 40, 15 + i % 17)) for i in range(300)), (7000, "x" * 200 + " y")]
    target = [odd.words(i, 30) for i in range(5)] + [None, ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(odd.table(spark, rows).repartition(5), items, percent, keep=["score", "id", "a.b"])
    assert got.columns == ["doc_id", "id", "a.b", *resampling.RESULTS]
    got = [(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()]
    assert sorted(got, key=str) == sorted(expected(rows, target, percent, 20), key=str)


def test_empty_tables(spark):
    items = spark.createDataFrame([], "text string")
    assert resampling.resample(odd.table(spark, []), items).count() == 0
    assert resampling.resample(odd.table(spark), items, 100).where("rank is not null").count() > 0
