"""Draw the documents that look most like a target text collection.

Importance resampling: words fall into buckets by checksum, and a bucket's gain
is how much commoner it is in the target texts than in the corpus.  A document
weighs the sum of its words' gains, looked up in one array.  Adding Gumbel noise
to the weights and taking the highest sums draws documents without replacement,
each by its weight.

The highest sums are found by *parallel sorting by regular sampling*: each
partition sorts its own run and names every so-manyth row of it; these regular
samples give the splitters that cut all rows into even ranges.  Spark exchanges
the ranges, each is put in order by itself, and the number of rows in the
ranges before it turns a row's place there into its exact rank.  Ranges behind
the last drawn row are never moved.  Rows are split by score and id, so equal
scores don't end up in one range.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeflow.llm import exchange, text
from lifeflow.session import work_root

RESULTS = ("n_features", "weight", "score", "rank")
#: Samples that the runs name together, whatever the number of rows.
SAMPLES = 20_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Longer words get their checksum one by one.
LONG = 64


def checksum_steps() -> np.ndarray:
    """What CRC-32 does to each value of the lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (steps >> 1)
    return steps


STEPS = checksum_steps()


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range, byte by byte for all ranges at once."""
    order = np.argsort(start - end, kind="stable")  # longest first
    at, size = start[order], (end - start)[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(min(LONG, int(size[0]) if len(size) else 0)):
        live = np.searchsorted(-size, -k)
        crc[:live] = STEPS[(crc[:live] ^ data[at[:live] + k]) & 255] ^ (crc[:live] >> 8)
    crc = ~crc
    for i in range(np.searchsorted(-size, -LONG)):
        crc[i] = zlib.crc32(data[at[i]:at[i] + size[i]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def word_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of rows: first and last row, and the row and bucket of each word."""
    data, offsets = text.buffer(column)
    for first, last in text.pieces(offsets):
        part = LOWER[data[offsets[first]:offsets[last]]]
        words = text.Words(part, offsets[first:last + 1] - offsets[first], between=text.IS_MARK)
        yield first, last, words.row, checksums(part, words.start, words.end) % np.uint32(buckets)


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of the column ``text`` fall into each bucket, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in word_buckets(batch["text"], buckets):
                total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(some, pa.int32()), "n": pa.array(total[some])})

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The thousandfold log ratio of each bucket's add-one frequencies, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n))))
                     for a, b in zip(corpus, target)], np.int64)


def order_keys(score: pa.Array, ids: pa.Array) -> np.ndarray:
    """Keys of 16 bytes that sort by falling score, then rising id (null last)."""
    flip = np.uint64(1 << 63)
    high = ~(score.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ flip)
    low = ids.cast(pa.int64()).fill_null(2**63 - 1).to_numpy(zero_copy_only=False).view(np.uint64) ^ flip
    return np.ascontiguousarray(np.stack([high, low], axis=1).astype(">u8")).view("S16").ravel()


def with_ranks(rows: DataFrame, drawn: int, total: int) -> DataFrame:
    """Add ``rank`` to the ``drawn`` first of ``total`` rows by falling ``score``
    and rising ``id``, and null to the others."""
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    ranges = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stride = max(1, total // SAMPLES)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = stride // 2
        for batch in batches:
            at = np.arange(-seen % stride, batch.num_rows, stride)
            seen += batch.num_rows
            yield batch.take(pa.array(at))

    runs = rows.select("score", F.col("id").cast("long").alias("id")).sortWithinPartitions(*order)
    samples = runs.mapInArrow(regular, "score long, id long").toArrow()
    keys = np.sort(order_keys(samples["score"].combine_chunks(), samples["id"].combine_chunks()))
    splitters = keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(splitters, order_keys(batch["score"], batch["id"]), "right")
            yield batch.append_column("range", pa.array(at, pa.int32()))

    ranged = rows.mapInArrow(place, T.StructType([*rows.schema, T.StructField("range", T.IntegerType())]))
    sizes = np.zeros(ranges, np.int64)
    for row in ranged.groupBy("range").count().collect():
        sizes[row["range"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    last = int(np.searchsorted(before, drawn)) - 1  # the range of the last drawn row
    place_in_range = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    first = ranged.where(F.col("range") <= last).withColumn(
        "rank", place_in_range + F.element_at(F.lit([int(b) for b in before]), F.col("range") + 1))
    first = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    rest = ranged.where(F.col("range") > last).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).drop("range")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             seed: int = 2024, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
             keep: Sequence[str] = ()) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, by likeness to ``target``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Returns every row: the id, the columns in ``keep``, n_features
    (its words), weight, score (weight plus noise, which depends on ``seed`` and
    the id alone) and rank (1, 2, 3 ... by falling score, then smaller id; null
    if the document wasn't drawn).

    Ids are whole numbers.  Null and empty texts have no words and weigh 0.  A
    null id draws noise like an empty one and comes last among equals.  Repeated
    rows score alike and are drawn one by one.  Long texts are read in pieces.
    An empty table gives an empty table; an empty target weighs words by how
    rare they are.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)
    wanted = target.select(F.coalesce(exchange.quoted(target_column).cast("string"), F.lit("")).alias("text"))
    gains = bucket_gains(count_buckets(carried.frame, buckets), count_buckets(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, weight = np.zeros((2, batch.num_rows), np.int64)
            for first, last, row, bucket in word_buckets(batch["text"], buckets):
                count[first:last] = np.bincount(row, minlength=last - first)
                total = np.concatenate([[0], np.cumsum(gains[bucket])])
                ends = np.cumsum(count[first:last])
                weight[first:last] = total[ends] - total[ends - count[first:last]]
            yield from exchange.with_results(pa.Table.from_batches([batch]), {
                "n_features": pa.array(count), "weight": pa.array(weight)}).to_batches()

    weighed = carried.frame.mapInArrow(weigh, carried.schema("n_features long, weight long"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    work_root(docs.sparkSession)
    scored = scored.checkpoint()
    able = F.col("n_features") >= least_words
    total = scored.where(able).count()
    ranked = with_ranks(scored.where(able), percent * total // 100, total)
    return carried.named(ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))), RESULTS)


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
