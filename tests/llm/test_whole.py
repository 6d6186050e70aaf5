"""Empty tables, and the pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from lifeflow.llm import fingerprints, leaks, lines, pages, quality, scoring, substrings, tokens, urls, windows
from tests.llm import odd


def test_empty_tables_give_empty_tables(spark, small_dir):
    docs = odd.table(spark, [])
    web = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    vocabulary = tokens.read_vocabulary(f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for result in (
            windows.remove_repeated_windows(docs), substrings.remove_repeated_strings(docs),
            fingerprints.near_duplicates(docs), lines.clean_lines(docs), scoring.score_texts(docs, F.lit(False)),
            quality.score_quality(docs, labels), leaks.find_leaks(docs, items), tokens.encode_texts(docs, vocabulary),
            pages.extract_main_text(web), urls.filter_urls(web, urls.CORPUS_RULES)):
        assert result.count() == 0
    assert leaks.find_leaks(odd.table(spark), items).count() == 0


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        left = stage(spark, left, small_dir).checkpoint()
        assert left.dtypes == docs.dtypes, name
        assert left.count() <= before
    good = labels.where("quality = 1").join(docs.where("n_chars > 100"), "doc_id")
    assert good.join(left, "doc_id", "left_semi").count() > 0.8 * good.count()
    assert labels.where("quality = 0").join(left, "doc_id").count() < 0.1 * labels.where("quality = 0").count()
    ids = corpus_pipeline.run(spark, small_dir)
    assert ids.count() == left.count() and ids.where("n_tokens <> size(ids)").count() == 0


def test_one_row_of_each_group_keeps_its_text(spark, small_dir):
    long, other, third = (odd.words(seed, 120) for seed in (70, 71, 72))
    rows = [(1, long), (1, long), (None, other), (None, other), (None, third), (5, third), (None, None), (None, "")]
    docs = odd.table(spark, rows).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert kept.dtypes == docs.dtypes
    cut = corpus_pipeline.cut_repeated_strings(spark, kept.checkpoint(), small_dir).collect()
    assert sorted(((r.doc_id, r.text) for r in cut), key=str) == sorted(
        [(1, long), (None, other), (5, third), (None, "")], key=str)


def test_stages_take_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).checkpoint()
    assert docs.count() > 0
