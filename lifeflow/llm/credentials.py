"""Find passwords, keys and tokens in texts.

Well-known forms are found by patterns: a value assigned to a telling name, an
access key with its fixed prefix, a long run of hexadecimal digits.  Other
secrets have no form, but they are random, and words, numbers and identifiers
are not.  Two character Markov models tell them apart: one of random strings,
one of ordinary strings, each trained from labelled samples.  A string between
the known forms is a secret if the random model makes it likelier by a wide
margin (the log-likelihood ratio, summed over its pairs of characters).

Everything is built from Spark's own column functions.  They give the strings
that a pattern matches but not their places, so those are running totals of the
lengths of matches and of what lies between them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange

RESULTS = ("base_spans", "spans")
#: Kinds of secrets, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
LEAST_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KNOWN = f"{ASSIGN}|(?-i:{ACCESS}|{HEX})"
#: What strings without a known form are made of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
STRING = r"[A-Za-z0-9+/_-]"
TOTALS = "struct<total: bigint, out: array<bigint>>"
#: How many observations the overall frequency of a character counts for.
PRIOR = 20
#: Lengths that are totalled in one go.
CHUNK = 256


def running_totals(lengths: Column) -> Column:
    """The sum of each element and those before it.  Long arrays are taken in
    chunks, as growing one array element by element would copy it each time."""
    def chunk(number: Column) -> Column:
        first = (number * CHUNK).cast("int")
        before = F.aggregate(F.slice(lengths, F.lit(1), first), F.lit(0).cast("bigint"), lambda a, x: a + x)
        return F.aggregate(
            F.slice(lengths, first + 1, F.lit(CHUNK)), F.struct(before, F.array()).cast(TOTALS),
            lambda a, x: F.struct(a["total"] + x, F.array_append(a["out"], a["total"] + x)).cast(TOTALS),
            lambda a: a["out"])

    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / CHUNK).cast("int")), chunk))


def with_matches(frame: DataFrame, column: str, pattern: str, out: str) -> DataFrame:
    """Add ``out``: value, start and end of each match of ``pattern``, in code points."""
    frame = frame.withColumn("_found", F.regexp_extract_all(column, F.lit(pattern), F.lit(0)))
    some = F.size("_found") > 0
    frame = frame.withColumn("_between", F.when(some, F.slice(F.split(column, pattern, -1), F.lit(1), F.size("_found"))))
    lengths = F.zip_with("_found", "_between", lambda a, b: (F.char_length(a) + F.char_length(b)).cast("bigint"))
    frame = frame.withColumn("_lengths", lengths)
    frame = frame.withColumn("_ends", F.when(some, running_totals(F.col("_lengths"))))
    placed = F.zip_with("_found", "_ends", lambda value, end: F.struct(
        value.alias("value"), (end - F.char_length(value)).alias("start"), end.alias("end")))
    nothing = F.array().cast("array<struct<value: string, start: bigint, end: bigint>>")
    return frame.withColumn(out, F.coalesce(F.when(some, placed), nothing)).drop("_found", "_between", "_lengths", "_ends")


def of_kind(matches: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end")))


def with_known_forms(frame: DataFrame) -> DataFrame:
    """Add base_spans, and ``rest``: the text with all known forms blanked out."""
    frame = with_matches(frame, "text", ASSIGN, "_assign")
    frame = with_matches(frame, "text", ACCESS, "_access")
    frame = with_matches(frame, "text", HEX, "_hex")
    long = F.filter("_assign", lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGN, 2)) >= LEAST_VALUE)
    frame = frame.withColumn("base_spans", F.array_sort(F.concat(
        of_kind(long, "assign"), of_kind(F.col("_access"), "access"), of_kind(F.col("_hex"), "hex"))))
    blanked = F.array_join(F.zip_with(
        F.split("text", KNOWN, -1), F.regexp_extract_all("text", F.lit(KNOWN), F.lit(0)),
        lambda a, b: F.concat(a, F.repeat(F.lit(" "), F.coalesce(F.char_length(b), F.lit(0))))), "")
    return (frame.withColumn("rest", F.when(F.size("base_spans") > 0, blanked).otherwise(F.col("text")))
            .drop("_assign", "_access", "_hex"))


def pairs(value: Column) -> Column:
    """Each character of a string with the next one."""
    letters = F.split(value, "")
    return F.zip_with(letters, F.slice(letters, F.lit(2), F.greatest(F.char_length(value) - 1, F.lit(0))), lambda a, b: F.concat(a, b))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Train both models from samples (value, is_secret).

    Returns, for each pair of characters of ALPHABET, how much likelier random
    strings are to go on like this than ordinary ones, as a logarithm.
    """
    counted = (samples.select("is_secret", F.explode(pairs(F.col("value"))).alias("pair")).where("pair is not null")
               .groupBy("is_secret", "pair").count())
    seen = {(row["is_secret"], row["pair"]): row["count"] for row in counted.collect()}

    def model(secret: bool) -> list[float]:
        """How often each character follows each other one.  Where a character
        was hardly seen, what follows it is as frequent as anywhere."""
        rows = [[seen.get((secret, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        total = sum(map(sum, rows)) + len(ALPHABET)
        anywhere = [(sum(column) + 1) / total for column in zip(*rows)]
        return [math.log((n + PRIOR * p) / (sum(row) + PRIOR)) for row in rows for n, p in zip(row, anywhere)]

    return [x - y for x, y in zip(model(True), model(False))]


def labelled_samples(docs: DataFrame, text_column: str = "text", documents: int = 2000,
                     least_length: int = 8) -> DataFrame:
    """Strings (value, is_secret) to train from, out of about ``documents`` documents.

    Ordinary strings are what those documents hold outside the known forms of
    secrets.  Random strings are digests of the documents in the encodings that
    keys come in: hexadecimal, base 64, and capitals with digits.
    """
    rows = docs.select(F.coalesce(exchange.quoted(text_column).cast("string"), F.lit("")).alias("text"),
                       F.xxhash64(*[exchange.quoted(c) for c in docs.columns]).alias("hash"))
    share = min(1.0, documents / max(1, docs.count()))
    some = rows.where(F.pmod("hash", F.lit(1_000_000)) < math.ceil(1_000_000 * share))
    ordinary = (with_known_forms(some)
                .select(F.explode(F.regexp_extract_all("rest", F.lit(f"{STRING}{{{least_length},}}"), F.lit(0))).alias("value"))
                .distinct().withColumn("is_secret", F.lit(False)))
    digest = F.sha2(F.col("hash").cast("string"), 256)
    coded = F.translate(F.base64(F.unhex(digest)), "=", "")
    random = some.select(F.explode(F.array(digest, coded, F.upper(F.translate(coded, "+/", "")))).alias("value"))
    return ordinary.unionByName(random.withColumn("is_secret", F.lit(True)))


def find_secrets(docs: DataFrame, ratios: Sequence[float], id_column: str = "doc_id", text_column: str = "text",
                 least_length: int = 16, least_ratio: float = 8.0, keep: Sequence[str] = ()) -> DataFrame:
    """Find the secrets of each text.

    ratios: from ``fit_ratios``.  Strings of at least ``least_length``
    characters whose log-likelihood ratio reaches ``least_ratio`` count as random.
    Returns the id, the columns in ``keep``, base_spans (known forms) and spans
    (those and random strings): start, kind (an index into KINDS) and end, in
    code points, the end exclusive, sorted by start.

    Null and empty texts have no secrets.  Repeated rows, null ids and texts of
    any length are taken as they are.  An empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)
    frame = with_matches(with_known_forms(carried.frame), "rest", f"{STRING}{{{least_length},}}", "_strings")
    # One constant rather than thousands of them.
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    place = lambda c: F.instr(F.lit(ALPHABET), c) - 1

    def ratio(value: Column) -> Column:
        steps = F.filter(pairs(value), lambda p: p.isNotNull())
        return F.aggregate(steps, F.lit(0.0), lambda total, p: total + F.element_at(
            table, (place(F.substring(p, 1, 1)) * len(ALPHABET) + place(F.substring(p, 2, 1)) + 1).cast("int")))

    random = F.filter("_strings", lambda m: ratio(m["value"]) >= least_ratio)
    frame = frame.withColumn("spans", F.array_sort(F.concat("base_spans", of_kind(random, "random"))))
    return carried.named(frame, RESULTS)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each known form, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, fit_ratios(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
