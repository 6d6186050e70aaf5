"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so texts that share most shingles differ in few bits.  Finding
all fingerprints within a few bits takes two levels of shared bit patterns:

1. The 64 bits are cut into more parts than bits may differ, so two linked
   fingerprints agree on at least one choice of the remaining parts.  Each such
   choice is a masked pattern, and Spark brings together the fingerprints that
   share one.  With more fingerprints, finer patterns keep the groups small.
2. Groups are sorted by Gray rank, in which neighbours share most bits.  Runs
   of neighbours form nodes that hold the bits which all of them share; nodes of
   nodes hold what those share.  A search goes down from the highest nodes of
   its group, adds up the differing bits and drops a whole node once there are
   too many.

Copies share a fingerprint and are one entry.  Members that are already linked
are not compared again, so a dense group costs no pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text
from lifeflow.operators.components import connected_components
from lifeflow.session import work_root

RESULTS = ("fingerprint", "component_id")
#: Children of an index node.
FANOUT = 16
#: Pairs of fingerprint and node that a search may hold at most.
PAIRS = 1 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(raw: bytes, shingle: int) -> int:
    """Majority vote over the XXH64 hashes (seed 42) of a text's word shingles."""
    words = raw.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    tail = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), tail.tolist())),
                         np.uint64, last)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def patterns(count: int, most_bits: int) -> list[int]:
    """Masks such that fingerprints within ``most_bits`` agree on at least one.

    The 64 bits are cut into b parts; any b - most_bits of them make a mask.
    More parts give more and wider masks; b grows until a mask would spread
    evenly dealt fingerprints to about one a pattern, or 64 a pattern at 5 parts.
    """
    parts = most_bits + 1
    while parts < most_bits + 4 and count > 64 << (64 * (parts - most_bits) // parts):
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(parts)]
    return [sum(chosen) for chosen in itertools.combinations(masks, parts - most_bits)]


class Links:
    """Groups of linked entries, as the smallest index in each."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def settle(self) -> None:
        while True:
            up = self.root[self.root]
            if np.array_equal(up, self.root):
                return
            self.root = up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            self.settle()


class GrayIndex:
    """Levels of nodes over Gray-sorted codes; the lowest level is the codes."""

    def __init__(self, codes: np.ndarray):
        full = np.full(len(codes), ~np.uint64(0))
        #: For each level: the common bits' values, and which bits are common.
        self.levels = [(codes, full)]
        while len(self.levels[-1][0]) > FANOUT:
            value, mask = self.levels[-1]
            heads = np.arange(0, len(value), FANOUT)
            differ = np.bitwise_or.reduceat(value, heads) ^ np.bitwise_and.reduceat(value, heads)
            common = np.bitwise_and.reduceat(mask, heads) & ~differ
            self.levels.append((value[heads] & common, common))

    def link(self, links: Links, queries: np.ndarray, start: np.ndarray, end: np.ndarray, top: int,
             most_bits: int) -> None:
        """Join ``queries`` with the codes from ``start`` to ``end`` within
        ``most_bits``, searching from level ``top`` down."""
        codes, own = self.levels[0][0], links.root
        # Which nodes lie wholly in one linked group, so far.
        groups = [own]
        for value, _ in self.levels[1:top + 1]:
            heads = np.arange(0, len(groups[-1]), FANOUT)
            same = np.minimum.reduceat(groups[-1], heads) == np.maximum.reduceat(groups[-1], heads)
            groups.append(np.where(same, groups[-1][heads], -1))
        first = start // FANOUT ** top
        count = (end - 1) // FANOUT ** top - first + 1
        at = np.repeat(np.arange(len(queries)), count)
        node = first[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        differing = np.zeros(len(at), np.uint8)
        above = np.zeros(len(at), np.uint64)  # bits that an upper node has compared
        for level in range(top, -1, -1):
            value, mask = self.levels[level]
            differing = differing + np.bitwise_count((codes[queries[at]] ^ value[node]) & mask[node] & ~above)
            near = (differing <= most_bits) & (groups[level][node] != own[queries[at]])
            at, node, differing = at[near], node[near], differing[near]
            if level:
                above = np.repeat(mask[node], FANOUT)
                at, differing = np.repeat(at, FANOUT), np.repeat(differing, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(self.levels[level - 1][0])
                at, node, differing, above = at[real], node[real], differing[real], above[real]
        inside = (node >= start[at]) & (node < end[at])  # nodes reach over the ends of groups
        links.join(queries[at[inside]], node[inside])


def link_groups(keys: np.ndarray, codes: np.ndarray, most_bits: int) -> np.ndarray:
    """For codes sorted by key and Gray rank, the first code that each is linked with."""
    links = Links(len(codes))
    if not len(codes):
        return links.root
    index = GrayIndex(codes)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    # A search begins where its group has up to FANOUT nodes.
    tops = np.minimum(np.searchsorted(FANOUT ** np.arange(1, 15), size), len(index.levels) - 1)
    for top in np.unique(tops):
        members = np.flatnonzero((tops == top) & (size > 1))
        # Large groups are searched a few at a time: what is linked already is passed over.
        batch = PAIRS // FANOUT ** min(int(top) + 1, 3)
        for low in range(0, len(members), batch):
            own = members[low:low + batch]
            index.link(links, own, start[own], start[own] + size[own], int(top), most_bits)
    links.settle()
    return links.root


def fingerprinted(carried: exchange.Carried, shingle: int) -> DataFrame:
    """The id and carried columns with each text's fingerprint as ``code``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text.buffer(batch["text"])
            raw = data.tobytes()
            codes = [fingerprint(raw[a:b], shingle) for a, b in itertools.pairwise(offsets.tolist())]
            table = exchange.with_results(pa.Table.from_batches([batch]),
                                          {"code": pa.array(np.array(codes, np.uint64).view(np.int64))})
            yield from table.to_batches()

    # Fingerprints are read several times; the texts aren't needed again.
    return carried.frame.mapInArrow(prints, carried.schema("code long")).checkpoint()


def linked_codes(codes: DataFrame, most_bits: int) -> DataFrame:
    """Add to distinct fingerprints the ``component`` that links of at most ``most_bits`` make."""
    masks = patterns(codes.count(), most_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["code"].to_numpy().view(np.uint64)
            for number, mask in enumerate(masks):
                key = text.mix((own & np.uint64(mask)) + np.uint64(number)).view(np.int64)
                yield pa.record_batch({"key": pa.array(key), "code": batch["code"]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys, own = table["key"].to_numpy(), table["code"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(own), keys))
        keys, own = keys[order], own[order]
        root = link_groups(keys, own, most_bits)
        linked = np.flatnonzero(np.bincount(root, minlength=len(root))[root] > 1)
        yield pa.record_batch({"code": pa.array(own[linked].view(np.int64)),
                               "group": pa.array(own[root[linked]].view(np.int64))})

    edges = (codes.select("code").mapInArrow(spread, "key long, code long").repartition("key")
             .mapInArrow(link, "code long, `group` long").distinct())
    groups = connected_components(edges, "code", "group")
    return codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
                    most_bits: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits.

    Words are separated by ASCII white space, with A-Z in lower case; a text
    with fewer words than a shingle is one shingle.  Returns the id, the columns
    in ``keep``, fingerprint (16 hex digits) and component_id, the smallest id
    that links lead to, the document's own included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows are copies of each other.  A null id is never a component's
    smallest, unless the component has no other.  An empty table gives an empty
    table.
    """
    work_root(docs.sparkSession)  # links are checkpointed
    carried = exchange.Carried(docs, id_column, text_column, keep)
    marked = fingerprinted(carried, shingle)
    codes = marked.groupBy("code").agg(F.min("id").alias("least")).checkpoint()
    least = linked_codes(codes, most_bits)
    ids = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(ids, "component").select("code", "component_id")
    out = marked.join(named, "code").withColumn("fingerprint", F.lower(F.lpad(F.hex("code"), 16, "0")))
    return carried.named(out, RESULTS)


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
                      most_bits: int = 4) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, with all its columns.

    Groups are those of ``near_duplicates``.  The row with the smallest id stays,
    one without an id only if no other is there; of rows that share the id, any one.
    """
    work_root(docs.sparkSession)  # rows are checkpointed, so that their numbers last
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).checkpoint()
    texts = numbered.select(F.col("row").getField(id_column).alias("id"), F.col("row").getField(text_column).alias("text"),
                            "number")
    marked = fingerprinted(exchange.Carried(texts, "id", "text", ["number"]), shingle)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("k0").alias("number"))).alias("first")
    codes = marked.groupBy("code").agg(first).checkpoint()
    chosen = (linked_codes(codes, most_bits).groupBy("component").agg(F.min("first").alias("first"))
              .select("first.number"))
    return numbered.join(chosen, "number", "left_semi").select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, most_bits=4)
