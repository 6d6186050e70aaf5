"""Removal of byte strings that occur more than once, by prefix doubling.

The classic way to find repeats is a suffix array built by prefix doubling:
positions get a rank by their first bytes, and pairs of ranks at growing
offsets rank prefixes twice as long, until a rank is unique or long enough.
Here a rank is a 64-bit name of the prefix, so that pairs can be named inside a
task: name(i, 2h) comes from name(i, h) and name(i + h, h).  What needs the
whole corpus is which names are unique, and Spark sorts the names for that:

1. *Short prefixes.*  Each string of ``length`` bytes is stood for by the
   smallest name among the prefixes of ``seed`` bytes inside it.  Equal strings
   choose alike, so a string whose choice is unique in the corpus is unique.
   Neighbouring strings mostly share their choice, so few names are sorted.
2. *Full length.*  The strings that are left double on to ``length`` bytes, and
   Spark sorts those names.

The result is exact over all positions of all documents: no string is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

RESULTS = ("n_bytes", "n_removed", "removed", "kept")
# Positions are named in pieces that stay in the processor's cache.
STEP = 1 << 15


def doubled(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """Names of prefixes of ``want`` bytes from those of ``have`` bytes.

    Each step pairs a position's name with that at an offset of up to the
    length so far, so lengths double until the last.
    """
    while have < want:
        offset = min(have, want - have)
        if offset == have:
            names = names[:-offset] * text.BASE_TO[have] + names[offset:]
        else:  # overlapping halves: both names still fix the longer prefix
            names = names[:-offset] * text.BASE_TO[have] + names[offset:] * text.BYTE_VALUES[7]
        have += offset
    return names


def smallest(names: np.ndarray, width: int) -> np.ndarray:
    """The minimum over each run of ``width`` positions, in doubling steps."""
    have = 1
    while have < width:
        offset = min(have, width - have)
        names = np.minimum(names[:-offset], names[offset:])
        have += offset
    return names


class Strings:
    """Names of all strings of ``length`` bytes in a batch of texts.

    at: where each string starts; choice: the smallest short name inside it.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, seed: int):
        self.data, self.length, self.seed = data, length, seed
        #: Strings begin everywhere but in the last bytes of a text.
        self.valid = np.zeros(len(data), bool)
        long = np.diff(offsets) >= length
        step = np.zeros(len(data) + 1, np.int8)
        step[offsets[:-1][long]] += 1
        step[offsets[1:][long] - length + 1] -= 1
        self.valid = np.cumsum(step[:-1], dtype=np.int8) > 0

    def pieces(self):
        """Start of a piece, names of its short prefixes."""
        n = len(self.data) - self.length + 1
        for low in range(0, max(0, n), STEP):
            part = self.data[low:min(n, low + STEP) + self.length - 1]
            yield low, text.mix(doubled(text.BYTE_VALUES[part], 1, self.seed))

    def sharing(self, keys: np.ndarray) -> np.ndarray:
        """Positions whose string is stood for by one of the sorted ``keys``."""
        width = self.length - self.seed + 1
        out = [np.zeros(0, np.int64)]
        for low, short in self.pieces():
            least = smallest(short, width)
            # Neighbours mostly choose alike: look each run of choices up once.
            fresh = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            found = np.minimum(np.searchsorted(keys, least[fresh]), len(keys) - 1)
            hit = np.repeat(keys[found] == least[fresh], np.diff(np.append(fresh, len(least))))
            out.append(np.flatnonzero(hit & self.valid[low:low + len(least)]) + low)
        return np.concatenate(out)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The short names that stand for some string, and whether the batch
        has them at several positions."""
        width = self.length - self.seed + 1
        n = max(0, len(self.data) - self.length + 1)
        at, names = [], []
        for low, short in self.pieces():
            least = smallest(short, width)
            least[~self.valid[low:low + len(least)]] = 0
            # A position is chosen if it has the minimum of a string around it.
            edge = np.zeros(width - 1, np.uint64)
            most = ~smallest(~np.concatenate([edge, least, edge]), width)
            chosen = np.flatnonzero(most == short)
            at.append(chosen + low)
            names.append(short[chosen])
        if not n or not at:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        at, names = np.concatenate(at), np.concatenate(names)
        _, once = np.unique(at, return_index=True)  # pieces overlap
        keys, counts = np.unique(names[once], return_counts=True)
        return keys, counts > 1

    def full(self, wanted: np.ndarray) -> np.ndarray:
        """Names at full length of the strings at ``wanted``."""
        out = []
        n = len(self.data) - self.length + 1
        for low in range(0, max(0, n), STEP):
            high = min(n, low + STEP)
            own = wanted[np.searchsorted(wanted, low):np.searchsorted(wanted, high)] - low
            if len(own):
                names = doubled(text.BYTE_VALUES[self.data[low:high + self.length - 1]], 1, self.length)
                out.append(text.mix(names[own]))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            length: int = 200, seed: int = 64, keep: Sequence[str] = (),
                            whole_characters: bool = False,
                            block_bytes: int = exchange.BLOCK_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes found elsewhere too.

    Elsewhere is any other position, in the same document or another; matches
    never cross documents, and strings are judged on the input, not on what is
    left.  Returns the id, the columns named in ``keep``, n_bytes, n_removed,
    removed (maximal spans of byte positions, end exclusive) and kept (the
    remaining bytes; a cut can fall inside a character, unless
    ``whole_characters`` lets the rest of such a character go too).

    Null and empty texts count as no bytes.  Texts shorter than ``length`` are
    never cut.  Repeated rows are copies like any other and lose their text;
    null ids are allowed.  An empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)
    blocks = exchange.block_count(carried.frame, block_bytes)
    buckets = max(1, blocks // 2)
    dealt = exchange.hashed_blocks(carried.frame, blocks)

    def strings(table: pa.Table) -> Strings:
        exchange.release_memory()
        # Tasks may see a block's rows in any order; keys don't depend on it.
        return Strings(*text.buffer(table["text"]), length, seed)

    def left_over(own: Strings, replies: pa.Table) -> np.ndarray:
        """Positions whose short name is not unique in the corpus."""
        keys, twice = own.anchors()
        shared = keys[twice | exchange.flags(replies, keys, buckets)] if len(keys) else keys
        return own.sharing(shared) if len(shared) else np.zeros(0, np.int64)

    def ask_short(table: pa.Table) -> pa.Table:
        return exchange.questions(table["block"][0].as_py(), strings(table).anchors()[0], buckets)

    def ask_full(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = strings(table)
        names = text.distinct(own.full(left_over(own, replies)))
        return exchange.questions(table["block"][0].as_py(), names, buckets)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = strings(table)
        data, offsets = text.buffer(table["text"])
        full = replies["full"].to_numpy(zero_copy_only=False).astype(bool)
        at = left_over(own, replies.filter(pa.array(~full)))
        names = own.full(at)
        order = np.argsort(names)
        ranked = names[order]
        fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
        first = np.flatnonzero(fresh)
        counts = np.diff(np.append(first, len(ranked)))
        hit = (counts > 1) | exchange.flags(replies.filter(pa.array(full)), ranked[first], buckets)
        repeated = np.zeros(len(at), bool)
        repeated[order] = np.repeat(hit, counts)
        gone = text.covered(len(data), at[repeated], length)
        if whole_characters:
            later = (data & 0xC0) == 0x80  # all bytes of a character but its first
            for _ in range(3):
                gone[1:] |= gone[:-1] & later[1:]
                gone[:-1] |= gone[1:] & later[1:]
        row, start, end = text.spans(gone, offsets)
        lost = np.bincount(row, end - start, len(table)).astype(np.int64)
        left = data[~gone]
        kept_offsets = offsets - np.concatenate([[0], np.cumsum(lost)])
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(table), [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(left)])
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(table) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"]))
        return exchange.with_results(table, {"n_bytes": pa.array(np.diff(offsets), pa.int64()),
                                             "n_removed": pa.array(lost, pa.int64()), "removed": spans,
                                             "kept": kept.cast(pa.binary())})

    by_block = dealt.groupBy("block")
    short = exchange.answered(by_block.applyInArrow(ask_short, exchange.ASKED), exchange.in_other_block)
    asked = by_block.cogroup(short.groupBy("block")).applyInArrow(ask_full, exchange.ASKED)
    full = exchange.answered(asked, exchange.in_other_block)
    replies = short.withColumn("full", F.lit(False)).unionByName(full.withColumn("full", F.lit(True)))
    out = by_block.cogroup(replies.groupBy("block")).applyInArrow(cut, carried.schema(
        "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"))
    return carried.named(out, RESULTS)


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings cost it, in how many spans, and a digest of the rest."""
    out = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
