"""From raw documents to token ids for training a language model.

STAGES lists the steps in order.  Each takes the session, the documents left by
the step before and the folder of the corpus's tables; the result is written as
Parquet and read again as the next step's documents, so a failed run can be
taken up at the last finished step.  All but the last return the columns of
``documents``.

Empty tables pass through every stage.  Null texts count as empty ones.  One row
stays of a document that is there several times, with or without an id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import fingerprints, leaks, quality, substrings, tokens
from lifeflow.session import new_output_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like the ones marked bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.score_quality(docs, labels, keep=docs.columns).where("predicted = 1").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the first by id."""
    return fingerprints.one_of_each_group(docs, shingle=4, most_bits=4)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once, such as licences and page furniture."""
    cut = substrings.remove_repeated_strings(
        docs, keep=[c for c in docs.columns if c != "text"], whole_characters=True)
    cut = cut.withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return leaks.remove_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.encode_texts(docs, vocabulary, keep=["lang", "source"])


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_leaked_items),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through the stages; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
