"""Secrets in made-up texts, against Python's regular expressions."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from lifeflow.llm import credentials
from tests.llm import odd

# All credentials here are made up for the test.
RANDOM = random.Random(11)
MADE_UP = ["".join(RANDOM.choice(string.ascii_letters + string.digits) for _ in range(n)) for n in (18, 24, 32, 40)] * 3


def known(text: str) -> list[tuple[int, int, int]]:
    assign = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def texts():
    access, digits = "AKIA" + "Q7" * 8, "0af3" * 8
    return [*odd.texts(),
            (50, f"é中 token = \"{digits}\", Password:abc secret:token:abcdefgh API_KEY='x{digits}'\n{access}{access}"),
            (51, f"AKIASHORT {access[:19]} {access} {digits[:23]}g{digits}"),
            (52, " ".join(f"passwd={i:06d}ü" for i in range(1500))), (53, digits * 400),
            *((60 + i, f"Here is {value}, the made-up key.") for i, value in enumerate(MADE_UP))]


def test_known_forms_and_random_strings(spark):
    ordinary = spark.createDataFrame([(" ".join(
        ["configuration_settings", "internationalisation", "customerAccountNumber", "4041894974608795", "verylongidentifier",
         odd.words(i, 40), "the quick brown foxes are jumping over many sleeping dogs", "understanding", "documentation",
         f"{i * 7919 + 10 ** 9}"]),) for i in range(300)], "text string")
    ratios = credentials.fit_ratios(credentials.labelled_samples(ordinary))
    got = credentials.find_secrets(odd.table(spark, texts()), ratios, keep=["score", "a.b"])
    assert got.columns == ["doc_id", "score", "a.b", "base_spans", "spans"]
    rows = got.collect()
    assert sorted([(r.doc_id, [tuple(s) for s in r.base_spans]) for r in rows], key=str) == sorted(
        [(i, known(t or "")) for i, t in texts()], key=str)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    assert all(spans[60 + i] == [(8, 3, 8 + len(value))] for i, value in enumerate(MADE_UP))
    assert all(set(r.base_spans) <= set(r.spans) for r in rows)
    plain = credentials.find_secrets(ordinary.withColumn("doc_id", F.lit(1)), ratios)
    assert plain.where("size(spans) > 0").count() == 0


def test_listing_and_empty_tables(spark):
    ratios = credentials.fit_ratios(credentials.labelled_samples(odd.table(spark, [])))
    assert credentials.find_secrets(odd.table(spark, []), ratios).count() == 0
    row = credentials.find_secrets(odd.table(spark, [(1, "token=abcdef")]), ratios).select(
        credentials.listed("base_spans").alias("text"), F.sha2(credentials.listed("base_spans"), 256).alias("digest")).first()
    assert row.text == "assign:0:12" and row.digest == hashlib.sha256(b"assign:0:12").hexdigest()
