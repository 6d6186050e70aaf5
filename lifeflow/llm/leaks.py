"""Benchmark items that leaked into training texts, exact or edited.

1. *Seeds.*  Every benchmark item is indexed by its n-grams of a few words, and
   each place where one occurs is a candidate, however frequent the n-gram is:
   an edited copy may have no other left, and a popular one makes its own
   n-grams frequent.
2. *Bound.*  A candidate is dropped if the passage around it has too few of the
   item's words to reach the wanted similarity in any order.  That rules out
   nearly all places where a mere phrase of the language occurs, and no others.
3. *Alignment.*  The passage is aligned with the item by Smith-Waterman, word by
   word, so that changed, missing and added words cost a little each.  The score
   says how much of the item is there.

The benchmark is the stated query set.  It is sent to the workers in blocks of
bounded size, each of which is held against the whole corpus.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

#: Bytes of benchmark text that are broadcast at once.
QUERY_BYTES = 32 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Pairs of a seed's place and an item that are held at once, unless one text has more.
PAIRS = 1 << 20


@dataclasses.dataclass
class Queries:
    """Benchmark items as word hashes, with an index of their n-grams."""

    ids: pa.Array
    words: np.ndarray
    first: np.ndarray
    seed: int
    #: Sorted n-gram hashes with the item and the position of each.
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def read(cls, items: pa.Table, seed: int) -> Queries:
        words = items_words(items["text"])
        at, grams = words.windows(seed)
        order = np.argsort(grams, kind="stable")
        row = words.row[at][order]
        return cls(pa.concat_arrays(items["id"].chunks or [pa.array([], items["id"].type)]), words.hash, words.first, seed, grams[order], row, at[order] - words.first[row])

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Indexes of those grams that some item has."""
        if not len(self.grams):
            return np.zeros(0, np.int64)
        # A small table by leading bits drops nearly all of them.
        table = np.zeros(1 << 20, bool)
        table[(self.grams >> np.uint64(44)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(grams >> np.uint64(44)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
        return maybe[self.grams[found] == grams[maybe]]


def items_words(column: pa.Array | pa.ChunkedArray) -> text.Words:
    """Words without punctuation, A-Z in lower case."""
    return text.Words(*text.buffer(column), lower=True, between=text.IS_MARK)


def align(passages: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of one item against rows of passages, and where each ends.

    Gaps cost the same for each word, so the best gap along a passage is a
    running maximum.
    """
    slope = np.arange(passages.shape[1]) * -GAP
    row = np.zeros(passages.shape, np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        step = np.where(passages == word, MATCH, MISMATCH).astype(np.int32)
        step[:, 1:] += row[:, :-1]
        row = np.maximum(np.maximum(step, row + GAP), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        top = row.max(axis=1)
        better = top > best
        end[better] = row[better].argmax(axis=1)
        best = np.maximum(best, top)
    return best, end + 1


def leaks_of(words: text.Words, queries: Queries, least: float) -> dict[str, np.ndarray]:
    """The best alignment of each row and item that share a seed, if it reaches ``least``."""
    at, grams = words.windows(queries.seed)
    hit = queries.hits(grams)
    if not len(hit):
        return {"row": hit, "item": hit, "similarity": np.zeros(0), "end": hit}
    low, high = np.searchsorted(queries.grams, grams[hit]), np.searchsorted(queries.grams, grams[hit], "right")
    row = words.row[at[hit]]
    pairs = np.bincount(row, high - low, len(words.first) - 1).astype(np.int64)
    found = []
    for first, last in text.pieces(np.concatenate([[0], np.cumsum(pairs)]), PAIRS):
        some = slice(*np.searchsorted(row, [first, last]))
        if some.start < some.stop:
            found.append(best_alignments(words, queries, least, at[hit[some]], low[some], high[some]))
    return {k: np.concatenate([part[k] for part in found]) for k in found[0]}


def best_alignments(words: text.Words, queries: Queries, least: float, at: np.ndarray, low: np.ndarray,
                    high: np.ndarray) -> dict[str, np.ndarray]:
    """The same for the seeds at ``at``, which are the index's entries from ``low`` to ``high``."""
    many = high - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]).astype(np.int64), many) + np.arange(many.sum())
    place = np.repeat(at, many)
    item, row = queries.item[entry], words.row[place]
    size = np.diff(queries.first)[item]
    # Where the item would begin; seeds that agree within a quarter share a passage.
    slack = np.maximum(size // 4, 4)
    begin = place - queries.at[entry]
    order = np.lexsort((begin, row, item))
    item, row, begin, size, slack = item[order], row[order], begin[order], size[order], slack[order]
    fresh = np.ones(len(item), bool)
    fresh[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (begin[1:] - begin[:-1] > slack[1:])
    head = np.flatnonzero(fresh)
    last = np.append(head[1:], len(item)) - 1
    start = np.maximum(begin[head] - slack[head], words.first[row[head]])
    stop = np.minimum(begin[last] + size[head] + slack[head], words.first[row[head] + 1])
    out: dict[str, list] = {"row": [], "item": [], "similarity": [], "end": []}
    bounds = np.flatnonzero(np.concatenate([[True], np.diff(item[head]) != 0, [True]]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        which = item[head[a]]
        own = queries.words[queries.first[which]:queries.first[which + 1]]
        # Passages of like length together, in batches of bounded size.
        ranked = a + np.argsort((stop - start)[a:b], kind="stable")
        batch = max(1, (1 << 20) // int((stop - start)[a:b].max()))
        for cut in range(0, len(ranked), batch):
            some = ranked[cut:cut + batch]
            width = int((stop - start)[some].max())
            index = start[some][:, None] + np.arange(width)
            passages = np.where(index < stop[some][:, None], words.hash[np.minimum(index, len(words.hash) - 1)], 0)
            # Each match takes a word of the passage that the item has.
            enough = np.isin(passages, own).sum(axis=1) / len(own) >= least
            some, passages = some[enough], passages[enough]
            score, end = align(passages, own)
            similarity = score / (MATCH * len(own))
            good = similarity >= least
            out["row"].append(row[head[some]][good])
            out["item"].append(np.full(good.sum(), which))
            out["similarity"].append(similarity[good])
            out["end"].append(start[some][good] + end[good] - words.first[row[head[some]][good]])
    found = {k: np.concatenate(v) if v else np.zeros(0) for k, v in out.items()}
    order = np.lexsort((-found["similarity"], found["item"], found["row"]))
    found = {k: v[order] for k, v in found.items()}
    best = np.ones(len(order), bool)
    best[1:] = (found["row"][1:] != found["row"][:-1]) | (found["item"][1:] != found["item"][:-1])
    return {k: v[best] for k, v in found.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text", seed_words: int = 3,
               least_similarity: float = 0.5, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Find documents that hold a benchmark item, or an edited copy of one.

    Returns a row for each document and item: the two ids, similarity (the
    alignment's share of the best possible score, ``least_similarity`` or more)
    and end_word (where the passage ends among the document's words).  If both
    id columns have the same name, the item's is returned as benchmark_<name>.

    Null and empty texts match nothing, nor do items with fewer words than a
    seed.  Ids may be null; repeated rows give repeated results.  If either
    table is empty, so is the result.
    """
    corpus = exchange.Carried(docs, id_column, text_column).frame
    items = exchange.Carried(benchmark, item_id_column, item_text_column).frame
    id_type, item_type = corpus.schema["id"].dataType, items.schema["id"].dataType
    blocks = exchange.block_count(items, query_bytes)
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        some = leaks_in_block(corpus, Queries.read(own, seed_words), least_similarity, f"id {id_type.simpleString()}, item {item_type.simpleString()}")
        found = some if found is None else found.unionByName(some)
    item_name = item_id_column if item_id_column.lower() != id_column.lower() else f"benchmark_{item_id_column}"
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_name), "similarity", "end_word")


def leaks_in_block(corpus: DataFrame, queries: Queries, least: float, ids: str) -> DataFrame:
    spark = corpus.sparkSession
    everything = spark.sparkContext.broadcast(queries)

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, last in text.pieces(text.buffer(batch["text"])[1], exchange.BLOCK_BYTES // 2):
            yield batch.slice(first, last - first)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = everything.value.ids
        for batch in batches:
            for part in parts(batch):
                found = leaks_of(items_words(part["text"]), everything.value, least)
                yield pa.record_batch({
                    "id": part["id"].take(pa.array(found["row"], pa.int64())),
                    "item": names.take(pa.array(found["item"], pa.int64())),
                    "similarity": pa.array(found["similarity"], pa.float64()),
                    "end_word": pa.array(found["end"], pa.int64())})

    return corpus.mapInArrow(search, f"{ids}, similarity double, end_word long")


def remove_leaked(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark item; the others keep all columns.

    Rows that share an id stay or go together; rows without an id stay.
    """
    leaked = find_leaks(docs, benchmark, id_column, text_column).select(exchange.quoted(id_column)).distinct()
    return docs.join(leaked, id_column, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and how much of it."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items)
