"""Line-first text cleaning with Spark's own functions.

Each line is judged by itself: its punctuation, whether it looks like a
navigation bar or a table row, and whether it is boilerplate: a known notice, or
a line that many different documents of the corpus share.  Failing lines go, and a document that loses too much of its text this way is rejected,
as are documents that are very short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm.exchange import quoted

RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept_share",
           "clean_text", "kept")

#: Why a line fails, as a condition on ``l``.  A line is free of words or long
#: enough to judge; short headings pass.
LINE_RULES = {
    # Marks instead of prose: over a tenth of the characters are symbols, or
    # words are followed by piled-up exclamation and question marks.
    "punctuation": r"10 * regexp_count(l, '[#*$%&<>{}~^=\\\\]') > length(l)"
                   r" or 12 * regexp_count(l, '[!?]{2,}') > length(l)",
    # Entries side by side: "Home | About | Contact", "Home > News > Today".
    "navigation": r"regexp_count(l, '\\S[ \t]+[|»›·•>][ \t]+') >= 3",
    # Notices that sites put on every page.
    "boilerplate": r"length(l) < 400 and l rlike '(?i)\\b(all rights reserved|terms (of|and) (use|service|conditions)"
                   r"|privacy policy|cookie policy|(uses|accept( all)?) cookies|enable javascript"
                   r"|subscribe to our newsletter|click here to|sign (in|up) to|log ?in to|lorem ipsum)\\b'",
}
#: Without one of these marks no line can fail for punctuation or navigation.
MARKS = r"'[#*$%&<>{}~^=\\\\|»›·•]|[!?]{2}'"
SPACES = r"'[ \t-\r]+'"
#: The lines of a text that have a word.
FULL_LINES = r"filter(split(text, '\n'), l -> l rlike '[^ \t-\r]')"


def shared_lines(docs: DataFrame, text_column: str = "text", least_share: float = 0.005,
                 least_documents: int = 20) -> DataFrame:
    """One row with ``lines``, the hashes of all lines that many different documents share.

    Documents with the same longest line count as one, so the lines of a text
    that was copied often, or copied with edits, are no boilerplate.  A line
    counts from ``least_share`` of all documents on, and ``least_documents``.
    So there are at most (mean lines of a document) / ``least_share`` of them,
    however large the corpus is.
    """
    lines = docs.select(F.col(text_column).cast("string").alias("text")).selectExpr(f"{FULL_LINES} as l")
    found = lines.selectExpr(
        "explode(array_distinct(transform(l, x -> xxhash64(x)))) as line",
        "xxhash64(array_max(transform(l, x -> struct(length(x) as n, x))).x) as document").distinct()
    documents = docs.agg(F.count(F.lit(1))).scalar()
    often = found.groupBy("line").count().where(
        (F.col("count") >= least_documents) & (F.col("count") >= least_share * documents))
    return often.agg(F.collect_list("line").alias("lines"))


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 10,
                most_repeated_percent: int = 20, least_kept_share: float = 0.5, keep: Sequence[str] = (),
                shared_by: float = 0.005) -> DataFrame:
    """Remove bad lines and decide which documents are worth keeping.

    Returns the id, the columns in ``keep``, n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in five-word windows that the text has more than once), base_failed
    (too few words or too many repeated ones), kept_share (of the characters,
    after removing lines), clean_text and kept.  ``shared_by`` is the share of
    documents from which on a line they have in common is boilerplate.

    Null and empty texts have no words and are not kept.  Repeated rows are
    judged alike.  Very long texts are judged whole, each within one row.  An
    empty table gives an empty table.
    """
    keep = [c for c in keep if c.lower() != id_column.lower()]
    taken = {r.lower() for r in RESULTS}
    kept = {f"k{i}": c for i, c in enumerate(keep) if c.lower() not in taken}
    base = docs.select(quoted(id_column).alias("id"), *[quoted(c).alias(k) for k, c in kept.items()],
                       F.coalesce(quoted(text_column).cast("string"), F.lit("")).alias("text"))
    shared = "array_contains(shared, xxhash64(l))"
    bad = " or ".join([shared, *(f"({rule})" for rule in LINE_RULES.values())])
    plain = f"{shared} or ({LINE_RULES['boilerplate']})"
    own = ["id", *kept]
    # Each step reads columns of the one before, so nothing is worked out
    # twice, and hands on only what the next ones need.
    words = base.selectExpr(
        *own, f"filter(split(text, {SPACES}), w -> w <> '') as words",
        f"{FULL_LINES} as full_lines",
        r"regexp_count(text, '[#*$%&|<>]') as n_symbols", f"text rlike {MARKS} as marked")
    boilerplate = shared_lines(base, least_share=shared_by).scalar()
    words = words.withColumn(
        "shared", F.array_intersect(F.expr("transform(full_lines, l -> xxhash64(l))"), boilerplate))
    hashes = words.selectExpr(
        *own, "n_symbols", "size(words) as n", "length(array_join(words, '')) as word_chars",
        "transform(words, w -> xxhash64(w)) as h", "size(full_lines) - size(array_distinct(full_lines)) as n_dup_lines",
        "length(array_join(full_lines, '')) as line_chars",
        f"if(marked, filter(full_lines, l -> not ({bad})), filter(full_lines, l -> not ({plain}))) as good_lines")
    own += ["n_symbols", "n", "word_chars", "n_dup_lines"]
    windows = hashes.selectExpr(
        *own, "array_join(good_lines, '\n') as clean_text",
        "length(array_join(good_lines, '')) / nullif(line_chars, 0) as kept_share",
        "transform(slice(h, 1, greatest(n - 4, 0)), (x, i) ->"
        " xxhash64(x, h[i + 1], h[i + 2], h[i + 3], h[i + 4])) as windows")
    own += ["clean_text", "kept_share"]
    ranked = windows.selectExpr(
        *own, "if(size(array_distinct(windows)) < size(windows),"
              " array_sort(transform(windows, (h, i) -> struct(h, i))), array()) as ranked")
    again = ranked.selectExpr(
        *own, "sort_array(transform(filter(ranked, (x, j) -> (j > 0 and x.h = ranked[greatest(j - 1, 0)].h)"
              " or (j + 1 < size(ranked) and x.h = ranked[least(j + 1, size(ranked) - 1)].h)), x -> x.i)) as again")
    out = again.selectExpr(
        "id", *kept, "cast(n as long) as n_words", "cast(word_chars as long) as word_chars",
        "cast(n_symbols as long) as n_symbols", "cast(n_dup_lines as long) as n_dup_lines",
        # Every window adds the words that the one before it didn't cover.
        "aggregate(again, struct(0L as n, -5 as last), (a, i) ->"
        " struct(a.n + least(5, i - a.last) as n, i as last), a -> a.n) as n_repeat_words",
        "clean_text", "kept_share").selectExpr(
        "*", f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated_percent} * n_words as base_failed"
    ).selectExpr("*", f"not base_failed and coalesce(kept_share, 0) >= {least_kept_share} as kept")
    return out.select(quoted("id").alias(id_column), *[quoted(k).alias(c) for k, c in kept.items()],
                      *[quoted(r) for r in RESULTS])


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what its lines look like and whether enough of it is worth keeping."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_share")
