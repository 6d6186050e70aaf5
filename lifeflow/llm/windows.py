"""Removal of word windows that an earlier document already has.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Spark counts the windows' distinct hashes across the corpus, and each document
loses the words covered by windows that also start in a document with a
smaller id: overlapping windows merge into maximal intervals.  The first
document that holds a passage keeps it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

RESULTS = ("n_words", "n_removed", "removed", "kept_text")


def remove_repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            window: int = 13, keep: Sequence[str] = (),
                            block_bytes: int = exchange.BLOCK_BYTES) -> DataFrame:
    """Cut passages of ``window`` or more words that repeat an earlier document.

    Words are separated by ASCII white space and compared as they are.  Windows
    are judged on the input, not on what is left.  Returns the id, the columns
    named in ``keep``, n_words, n_removed, removed (maximal intervals of word
    positions, end exclusive) and kept_text (the remaining words, joined by a
    space).

    Null and empty texts have no words and give an empty text.  A text shorter
    than the window is never cut.  Rows with a null id count as later than all
    others; rows that share an id (repeated rows too) don't cut each other.
    An empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)
    blocks = exchange.block_count(carried.frame, block_bytes)
    buckets = max(1, blocks // 2)
    dealt = exchange.ordered_blocks(carried.frame, blocks)

    def ask(table: pa.Table) -> pa.Table:
        _, hashes = text.Words(*text.buffer(table["text"])).windows(window)
        return exchange.questions(table["block"][0].as_py(), text.distinct(hashes), buckets)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # nulls last
        data, offsets = text.buffer(table["text"])
        words = text.Words(data, offsets)
        at, hashes = words.windows(window)
        keys, first, key_of = np.unique(hashes, return_index=True, return_inverse=True)
        ids = table["id"].to_numpy()
        # Dense order of ids, so that equal ids are equal and nulls the largest.
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) & ~(np.isnan(ids[1:].astype(float)) & np.isnan(ids[:-1].astype(float)))
        rank = np.cumsum(fresh)[words.row[at]] if len(at) else at
        repeated = exchange.flags(replies, keys, buckets)[key_of] | (rank[first][key_of] < rank)
        gone = text.covered(len(words.hash), at[repeated], window)
        row, start, end = text.spans(gone, words.first)
        raw = data.tobytes()
        kept = []
        lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]) if len(gone) else np.zeros(len(table), int)
        for i in range(len(table)):
            if lost[i]:
                own = slice(words.first[i], words.first[i + 1])
                left = ~gone[own]
                kept.append(b" ".join([raw[a:b] for a, b in zip(words.start[own][left].tolist(),
                                                                words.end[own][left].tolist())]))
            else:
                kept.append(b" ".join(raw[offsets[i]:offsets[i + 1]].split()))
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(table) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"]))
        return exchange.with_results(table, {"n_words": pa.array(np.diff(words.first), pa.int64()),
                                             "n_removed": pa.array(lost, pa.int64()), "removed": spans,
                                             "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    asked = dealt.groupBy("block").applyInArrow(ask, exchange.ASKED)
    replies = exchange.answered(asked, exchange.in_earlier_block)
    out = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(cut, carried.schema(
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"))
    return carried.named(out, RESULTS)


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cost it and a digest of the rest."""
    out = remove_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
