"""Exact look-ups of billions of text keys between blocks of documents.

Documents are dealt into *blocks* of a few megabytes of text.  Each block asks
about its distinct 64-bit keys (hashes of words, windows or substrings): the
sorted keys are cut by key range into *buckets*, and a bucket sees the keys of
all blocks, so it can tell which keys other blocks hold too.  It answers with
one value per asked key in the same order, which the block lines up with the
keys that it works out again.  So

* a key that fills a third of the corpus costs one entry a block, in any
  bucket, and no group holds more than its share;
* what is shuffled is the documents once, and the packed distinct keys.

Everything is an ordinary shuffle: a lost executor's blocks are made again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text in a block, which one task holds in memory at a time.
BLOCK_BYTES = 8 << 20

ASKED = "bucket int, block int, keys binary, extra binary"
ANSWERED = "block int, bucket int, reply binary"


def quoted(name: str):
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried_name(name: str) -> bool:
    return name == "id" or name[0] == "k" and name[1:].isdigit()


class Carried:
    """Columns that pass through an operator under neutral names, so that no
    name of the input can clash with the operator's own.  A result column
    replaces an input column of the same name.  Names match as Spark's do,
    whatever their case."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str, keep: Sequence[str] = (),
                 **inputs: Column):
        """inputs: further columns that the operator reads but doesn't return."""
        self.id_column = id_column
        self.keep = [c for c in keep if c.lower() != id_column.lower()]
        self.frame = docs.select(quoted(id_column).alias("id"),
                                 F.coalesce(quoted(text_column).cast("string"), F.lit("")).alias("text"),
                                 *[quoted(c).alias(f"k{i}") for i, c in enumerate(self.keep)],
                                 *[column.alias(name) for name, column in inputs.items()])

    def schema(self, results: str) -> T.StructType:
        """The operator's internal output: id, carried columns, results."""
        kept = [f for f in self.frame.schema if carried_name(f.name)]
        return T.StructType(kept + T.StructType.fromDDL(results).fields)

    def named(self, out: DataFrame, results: Sequence[str]) -> DataFrame:
        """Give the carried columns their own names back."""
        taken = {r.lower() for r in results}
        return out.select(quoted("id").alias(self.id_column),
                          *[quoted(f"k{i}").alias(c) for i, c in enumerate(self.keep) if c.lower() not in taken],
                          *[quoted(r) for r in results])


def with_results(source: pa.Table, results: dict) -> pa.Table:
    """The id and carried columns of ``source`` with the result columns."""
    names = [c for c in source.column_names if carried_name(c)]
    return pa.table([source[c] for c in names] + list(results.values()), names=names + list(results))


def release_memory() -> None:
    """Give memory that Arrow keeps for later back to the system.  Workers live
    on after a task, and the next one may need it for something else."""
    pa.default_memory_pool().release_unused()


def block_count(frame: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    size = frame.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, math.ceil(size / block_bytes))


def hashed_blocks(frame: DataFrame, blocks: int) -> DataFrame:
    """Deal documents out evenly, whatever their ids."""
    return frame.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int"))


def ordered_blocks(frame: DataFrame, blocks: int) -> DataFrame:
    """Deal documents out by ranges of id, so that a smaller block has smaller
    ids.  Null ids come last."""
    cuts = []
    if blocks > 1:
        cuts = sorted(set(frame.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.1 / blocks)))
    bounds = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.full(len(ids), len(bounds), np.int32)
        out[known] = np.searchsorted(bounds, ids[known].to_numpy(np.int64), "right")
        return pd.Series(out)

    return frame.withColumn("block", block_of(F.col("id").cast("long")))


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys byte plane by byte plane: their leading bytes hardly change,
    so the shuffle's compression removes them."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, keys.dtype.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def cut(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins among sorted keys, and the end."""
    lows = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, lows), [len(keys)]])


def questions(block: int | None, keys: np.ndarray, buckets: int, extra: np.ndarray | None = None,
              every: bool = False) -> pa.Table:
    """Ask the buckets about their shares of a block's sorted distinct keys;
    with ``every``, also those that have no share."""
    at = cut(keys, buckets)
    some = np.arange(buckets) if every else np.flatnonzero(np.diff(at))
    return pa.table({
        "bucket": pa.array(some, pa.int32()),
        "block": pa.array(np.full(len(some), 0 if block is None else block), pa.int32()),
        "keys": pa.array([pack(keys[at[b]:at[b + 1]]) for b in some], pa.binary()),
        "extra": pa.array([None if extra is None else pack(extra[at[b]:at[b + 1]]) for b in some], pa.binary())})


def answered(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """Let each bucket answer its blocks.

    answer(keys, blocks, extra) gets the keys of all blocks in order of block
    and returns one value for each.
    """
    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [unpack(k.as_py()) for k in table["keys"]]
        blocks = table["block"].to_numpy()
        extra = None if table["extra"].null_count else np.concatenate(
            [unpack(e.as_py(), np.int64) for e in table["extra"]])
        sizes = [len(p) for p in parts]
        values = answer(np.concatenate(parts), np.repeat(blocks, sizes), extra)
        values = np.packbits if values.dtype == bool else pack, np.split(values, np.cumsum(sizes)[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "reply": pa.array([bytes(values[0](v)) for v in values[1]], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(reply, ANSWERED)


def in_other_block(keys: np.ndarray, blocks: np.ndarray, extra: np.ndarray | None) -> np.ndarray:
    """True where another block asked about the same key (a block asks once)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def in_earlier_block(keys: np.ndarray, blocks: np.ndarray, extra: np.ndarray | None) -> np.ndarray:
    """True where a smaller block asked about the same key."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def flags(replies: pa.Table, keys: np.ndarray, buckets: int) -> np.ndarray:
    """Line one block's yes-or-no answers up with its sorted distinct keys."""
    sizes = np.diff(cut(keys, buckets))
    out = [np.unpackbits(np.frombuffer(r["reply"], np.uint8), count=sizes[r["bucket"]])
           for r in replies.sort_by("bucket").to_pylist()]
    return np.concatenate(out).astype(bool) if out else np.zeros(0, bool)


def numbers(replies: pa.Table, column: str = "reply", kind: type = np.int64) -> np.ndarray:
    """The same for numeric answers."""
    out = [unpack(r, kind) for r in replies.sort_by("bucket")[column].to_pylist()]
    return np.concatenate(out) if out else np.zeros(0, kind)
