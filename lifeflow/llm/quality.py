"""Text quality by a regularised quadratic discriminant.

Each document is described by a few statistics of its text, transformed so that
they spread evenly.  Either class of the labelled documents gets a normal
distribution over them, whose covariance is shrunk towards the pooled one and
its diagonal; a document's score compares the two densities.  The Mahalanobis
distances come from triangular (Cholesky) factors that are worked out once.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

RESULTS = ("score", "predicted")
#: Text that is described in one go: small enough for its arrays to stay in cache.
PIECE_BYTES = 2 << 20
FEATURES = ("words", "word_bytes", "symbols", "marks_in_a_row", "capitals", "digits", "sentence_marks",
            "stutter", "short_cycles", "distinct", "line_words")


def byte_flags(members: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members.encode())] = True
    return flags


SYMBOLS, LOUD = byte_flags("#*$%&|<>{}[]~^=_\\/@+"), byte_flags("!?#*$%&|")
CAPITALS, DIGITS, STOPS = byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_flags("0123456789"), byte_flags(".,;:")


def statistics(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row of FEATURES for each text.  An empty text has only zeros."""
    data, offsets = text.buffer(column)
    words = text.Words(data, offsets)
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    n = np.diff(words.first)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / size

    loud = LOUD[data]
    in_a_row = np.zeros(len(data), bool)
    in_a_row[1:] = loud[1:] & loud[:-1]

    def again(gap: int) -> np.ndarray:
        """Share of words that equal the one ``gap`` words before."""
        same = (words.hash[gap:] == words.hash[:-gap]) & (words.row[gap:] == words.row[:-gap])
        return np.bincount(words.row[gap:], same, rows) / np.maximum(n, 1)

    order = np.lexsort((words.hash, words.row))
    hashes, row = words.hash[order], words.row[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row, fresh, rows)
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets]) + 1
    columns = [
        np.log1p(n), np.log1p(np.bincount(words.row, words.end - words.start, rows) / np.maximum(n, 1)),
        np.sqrt(share(SYMBOLS[data])), np.sqrt(share(in_a_row)), np.sqrt(share(CAPITALS[data])),
        np.sqrt(share(DIGITS[data])), np.sqrt(share(STOPS[data])), np.sqrt(again(1)),
        np.sqrt(again(2) + again(3) + again(4)),
        # Texts use fewer new words as they grow, by about this power.
        np.log1p(distinct) - 0.9 * np.log1p(n), np.log1p(n / lines)]
    out = np.stack(columns, axis=1)
    out[n == 0] = 0
    return out


@dataclasses.dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of both classes."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row belongs to class 1."""
        density = [constant - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, constant in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(rows: DataFrame, features: str, label: str, shrinkage: float = 0.1,
                     ridge: float = 1e-3) -> Discriminant:
    """Fit both classes from their moments, which Spark sums over all labelled rows.

    Rows whose label is neither 0 nor 1 are left out.  A class without rows gets
    the pooled distribution; without any labelled row every score is one half.
    """
    size = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            values = batch["x"].flatten().to_numpy().reshape(-1, size)
            values = np.concatenate([np.ones((len(values), 1)), values], axis=1)
            label = batch["y"].to_numpy(zero_copy_only=False)
            for k in (0, 1):
                total[k] += values[label == k].T @ values[label == k]
        yield pa.record_batch({"i": pa.array(np.arange(total.size), pa.int32()), "v": pa.array(total.ravel())})

    sums = (rows.select(exchange.quoted(features).alias("x"), exchange.quoted(label).cast("int").alias("y"))
            .where("y in (0, 1)").mapInArrow(moments, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")))
    total = np.zeros(2 * (size + 1) ** 2)
    for row in sums.collect():
        total[row["i"]] = row["v"]
    total = total.reshape(2, size + 1, size + 1)

    def normal(moment: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n = max(moment[0, 0], 1.0)
        mean = moment[0, 1:] / n
        return moment[0, 0], mean, moment[1:, 1:] / n - np.outer(mean, mean)

    everyone, middle, pooled = normal(total.sum(axis=0))
    means, factors, constants = [], [], []
    for k in (0, 1):
        n, mean, own = normal(total[k])
        if not n:
            mean, own = middle, pooled
        # Shrink towards the pooled spread of each statistic by itself.
        spread = (1 - shrinkage) * own + shrinkage * np.diag(np.diag(pooled)) + ridge * np.eye(size)
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((n + 1) / (everyone + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality", keep: Sequence[str] = ()) -> DataFrame:
    """Score how likely each text is to be marked good.

    labels holds ``id_column`` and ``label_column``; learn_from, a condition on
    the id, says which of its rows may be learnt from (all by default).  Only
    the text is an input of the score.  Returns the id, the columns in
    ``keep``, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Null and empty texts are scored like a text without words.  Rows with a null
    id are scored but not learnt from.  Repeated rows are scored alike.  An
    empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text.pieces(text.buffer(batch["text"])[1], PIECE_BYTES):
                part = pa.Table.from_batches([batch.slice(first, last - first)])
                values = statistics(part["text"])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES))
                yield from exchange.with_results(part, {"x": lists.cast(pa.list_(pa.float64()))}).to_batches()
        exchange.release_memory()

    known = labels.where(learn_from) if learn_from is not None else labels
    known = known.select(exchange.quoted(id_column).alias("id"), exchange.quoted(label_column).alias("y"))
    # Learning and scoring each describe the texts they need: that is cheaper
    # than keeping the statistics of all.
    described = carried.frame.mapInArrow(describe, carried.schema("x array<double>"))
    model = fit_discriminant(described.join(known, "id"), "x", "y")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["x"].flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = model.score(values)
            table = exchange.with_results(pa.Table.from_batches([batch]), {
                "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))})
            yield from table.to_batches()

    return carried.named(described.mapInArrow(score, carried.schema("score double, predicted int")), RESULTS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of them, by a checksum of the id, is never learnt from."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(docs, labels, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
