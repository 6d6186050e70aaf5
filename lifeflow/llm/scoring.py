"""Language-model scores from a log-frequency Bloom filter.

The model knows how often words, and pairs of words, occur in the training
texts.  Counts are quantised on a scale whose steps grow with the count, and an
n-gram of level q is put into the filter q times, as (n-gram, 1) ... (n-gram,
q).  A reader probes level after level until the first miss, which gives the
count back within a step.  The filter has no keys and takes about a byte and a
half for each entry.

Each bucket of the key range counts its n-grams and builds its own shard of the
filter.  To score a corpus, the blocks of texts send each bucket their n-grams
once: the bucket learns from them and reads its shard for the same blocks, so no
worker holds more than a shard, however large the corpus.  A word's probability mixes the pair's relative frequency with the
word's own, add-one smoothed.  A text that was learnt from doesn't vouch for
itself: one occurrence of each pair is its own and isn't counted, so texts with
a copy elsewhere stand out whether they were learnt from or not.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

RESULTS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
#: The token that ends each text and stands before its first word.
END = np.uint64(0x51ED270B9F2C6A35)
BITS_PER_ENTRY = 12
PROBES = 5
#: Weight of the pair's frequency against the word's own.
PAIR_WEIGHT = 0.5
#: Distinct n-grams that a task gathers before it passes their counts on.
GATHERED = 2_000_000


def scale(top: float = 1e15, ratio: float = 1.1) -> np.ndarray:
    """The counts at which levels begin: 1, 2, 3 ... and then steps of a tenth."""
    steps = np.floor(ratio ** np.arange(np.log(top) / np.log(ratio)))
    return np.unique(np.concatenate([np.arange(1, 11), steps]))


LEVELS = scale()
#: The count that a level stands for: the middle of its step.
COUNTS = np.concatenate([[0], (LEVELS + np.concatenate([LEVELS[1:] - 1, LEVELS[-1:]])) / 2])


def places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit of one probe for (key, level) among ``bits``."""
    salt = np.uint64(0xD6E8FEB86659FD93 * (level * PROBES + probe) % 2**64)
    return (((text.mix(keys + salt) >> np.uint64(32)) * np.asarray(bits, np.uint64)) >> np.uint64(32)).astype(np.int64)


@dataclasses.dataclass
class LanguageModel:
    """A fitted model: filter shards by key range, training tokens and distinct tokens."""

    bits: np.ndarray
    #: First byte and number of bits of each shard.
    starts: np.ndarray
    sizes: np.ndarray
    tokens: int
    distinct: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram's training count; 0 if the filter lacks it."""
        level = np.zeros(len(keys), np.int64)
        buckets = len(self.sizes)
        shard = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        live = np.flatnonzero(self.sizes[shard] > 0)
        for q in range(1, len(LEVELS) + 1):
            for probe in range(PROBES):
                own = shard[live]
                at = places(keys[live], q, probe, self.sizes[own])
                live = live[(self.bits[self.starts[own] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
            if not len(live):
                break
            level[live] = q
        return level

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Training counts of n-grams within a step; 0 if the filter lacks them."""
        return COUNTS[self.levels(keys)]


def learn(tokens: tuple[np.ndarray, np.ndarray], pairs: tuple[np.ndarray, np.ndarray],
          least_pair_count: int) -> LanguageModel:
    """The model of one key range, a single shard, from distinct n-grams and
    their training counts (0: not learnt)."""
    entries, levels = [], []
    for (keys, counts), least in ((tokens, 1), (pairs, max(1, least_pair_count))):
        entries.append(keys[counts >= least])
        levels.append(np.searchsorted(LEVELS, counts[counts >= least], "right"))
    distinct = len(entries[0])
    keys, level = np.concatenate(entries), np.concatenate(levels)
    size = max(8, int(level.sum()) * BITS_PER_ENTRY)
    bits = np.zeros(size, bool)
    q = 1
    while len(keys):
        for probe in range(PROBES):
            bits[places(keys, q, probe, size)] = True
        keys, level = keys[level > q], level[level > q]
        q += 1
    return LanguageModel(np.packbits(bits), np.zeros(1, np.int64), np.array([size]), int(tokens[1].sum()), distinct)


def token_pairs(words: text.Words, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token sequence of a batch, the hash of each token with the one
    before it, and the row of each token."""
    ends = words.first[1:]
    tokens = np.insert(words.hash, ends, END)
    row = np.insert(words.row, ends, np.arange(rows))
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, text.mix(before * text.BASE + tokens), row


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys of several tallies, with their counts summed up."""
    if len(parts) == 1:
        return parts[0]
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")  # a merge: each part is sorted
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def fit_language_model(docs: DataFrame, text_column: str = "text", least_pair_count: int = 1,
                       max_filter_bytes: int | None = None) -> LanguageModel:
    """Learn word and pair counts from all rows of ``docs``, as one model to score other texts with.

    Pairs seen fewer than ``least_pair_count`` times are not stored; by default
    all are, so that a passage seen once is known.  The filter grows with the
    corpus; if ``max_filter_bytes`` is given, the fit raises an error beyond it.
    """
    frame = docs.select(F.coalesce(exchange.quoted(text_column).cast("string"), F.lit("")).alias("text"))
    buckets = max(1, exchange.block_count(frame) // 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: tuple[list, list] = ([], [])  # tallies of tokens and of pairs

        def passed_on() -> Iterator[pa.RecordBatch]:
            for kind, parts in enumerate(gathered):
                if parts:
                    keys, counts = merged(parts)
                    parts.clear()
                    yield from exchange.questions(kind, keys, buckets, counts).to_batches()

        for batch in batches:
            data, offsets = text.buffer(batch["text"])
            for first, last in text.pieces(offsets, exchange.BLOCK_BYTES):
                part = offsets[first:last + 1]
                words = text.Words(data[part[0]:part[-1]], part - part[0], lower=True)
                tokens, pairs, _ = token_pairs(words, last - first)
                for parts, keys in zip(gathered, (tokens, pairs)):
                    parts.append(tally(keys))
                if sum(len(keys) for keys, _ in gathered[1]) > GATHERED:
                    yield from passed_on()
        yield from passed_on()
        exchange.release_memory()

    def build(table: pa.Table) -> pa.Table:
        """One shard: merge the counts of its key range and fill its bits."""
        kinds, tallies = table["block"].to_numpy(), []
        for kind in (0, 1):
            own = table.filter(pa.array(kinds == kind))
            tallies.append(merged([(exchange.unpack(k.as_py()), exchange.unpack(c.as_py(), np.int64))
                                   for k, c in zip(own["keys"], own["extra"])] or [tally(np.zeros(0, np.uint64))]))
        shard = learn(*tallies, least_pair_count)
        return pa.table({"bucket": pa.array([table["bucket"][0].as_py()], pa.int32()),
                         "bits": pa.array([shard.bits.tobytes()], pa.binary()),
                         "size": pa.array(shard.sizes, pa.int64()), "n_distinct": pa.array([shard.distinct], pa.int64()),
                         "n_tokens": pa.array([shard.tokens], pa.int64())})

    shards = frame.mapInArrow(count, exchange.ASKED).groupBy("bucket").applyInArrow(
        build, "bucket int, bits binary, size long, n_distinct long, n_tokens long")
    starts, sizes = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    parts, at, distinct, tokens = [], 0, 0, 0
    for shard in shards.toLocalIterator():
        starts[shard["bucket"]], sizes[shard["bucket"]] = at, shard["size"]
        parts.append(np.frombuffer(shard["bits"], np.uint8))
        at += len(parts[-1])
        if max_filter_bytes is not None and at > max_filter_bytes:
            raise ValueError(f"the filter takes over {max_filter_bytes} bytes; raise least_pair_count")
        distinct, tokens = distinct + shard["n_distinct"], tokens + shard["n_tokens"]
    return LanguageModel(np.concatenate(parts) if parts else np.zeros(1, np.uint8), starts, sizes, tokens, distinct)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                least_pair_count: int = 1, keep: Sequence[str] = (),
                block_bytes: int = exchange.BLOCK_BYTES) -> DataFrame:
    """Score every text with a model learnt from the rows that aren't held out.

    Words are separated by ASCII white space, with A-Z in lower case; each text
    ends with one more token.  Returns the id, the columns in ``keep``,
    held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (add-one unigram score from exact counts) and score (the
    model's); both are log10 probabilities of the whole text.

    Null and empty texts have one token, the end.  A null ``held_out`` counts as
    training.  If nothing is left to learn from, every token is unknown.
    Repeated rows count as often as they occur.  An empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep, held_out=F.coalesce(held_out, F.lit(False)))
    blocks = exchange.block_count(carried.frame, block_bytes)
    buckets = max(1, blocks // 2)
    dealt = exchange.hashed_blocks(carried.frame, blocks)

    def tokens_of(table: pa.Table):
        exchange.release_memory()
        return token_pairs(text.Words(*text.buffer(table["text"]), lower=True), len(table))

    def ask(table: pa.Table) -> pa.Table:
        """A block's distinct tokens and pairs, and how often it has them to learn from."""
        tokens, pairs, row = tokens_of(table)
        learnt = (~table["held_out"].to_numpy(zero_copy_only=False).astype(bool)).astype(np.int64)[row]
        asked = []
        for keys in (tokens, pairs):
            order = text.sorting(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            asked.append(exchange.questions(table["block"][0].as_py(), keys[first], buckets,
                                            np.add.reduceat(learnt[order], first), every=True))
        return pa.table([*asked[0].columns, *asked[1].select(["keys", "extra"]).columns],
                        names=[*asked[0].column_names, "pairs", "pairs_extra"])

    def answer(table: pa.Table) -> pa.Table:
        """Learn a bucket's shard from all blocks, and read it for each of them."""
        tallies, places_of, cuts = [], [], []
        for name, extra in (("keys", "extra"), ("pairs", "pairs_extra")):
            parts = [exchange.unpack(k.as_py()) for k in table[name]]
            keys, place = text.numbered(np.concatenate(parts))
            learnt = np.concatenate([exchange.unpack(e.as_py(), np.int64) for e in table[extra]])
            tallies.append((keys, np.bincount(place, learnt, len(keys)).astype(np.int64)))
            places_of.append(place)
            cuts.append(np.cumsum([len(p) for p in parts])[:-1])
        shard = learn(*tallies, least_pair_count)

        def replies(kind: int, values: np.ndarray) -> pa.Array:
            return pa.array([exchange.pack(v) for v in np.split(values[places_of[kind]], cuts[kind])], pa.binary())

        exact = replies(0, tallies[0][1])
        near, both = (replies(kind, shard.levels(keys).astype(np.uint16)) for kind, (keys, _) in enumerate(tallies))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "exact": exact, "near": near, "both": both,
                         "n_tokens": pa.array(np.full(len(table), shard.tokens), pa.int64()),
                         "n_distinct": pa.array(np.full(len(table), shard.distinct), pa.int64())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, pairs, row = tokens_of(table)
        keys, token_of = text.numbered(tokens)
        exact = exchange.numbers(replies, "exact")
        # Every bucket answers every block, so a block sees the totals of all.
        trained = int(replies["n_tokens"].to_numpy().sum())
        size = trained + int(replies["n_distinct"].to_numpy().sum()) + 1
        near = COUNTS[exchange.numbers(replies, "near", np.uint16)]
        single = (near + 1) / size
        _, pair_of = text.numbered(pairs)
        own = ~table["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        both = np.maximum(COUNTS[exchange.numbers(replies, "both", np.uint16)][pair_of] - own[row], 0)
        before = np.concatenate([[np.searchsorted(keys, END)], token_of[:-1]]).astype(np.int64)
        ratio = np.minimum(both / np.maximum(near[before], 1), 1)
        chance = PAIR_WEIGHT * ratio + (1 - PAIR_WEIGHT) * single[token_of]
        rows = len(table)
        n = np.bincount(row, minlength=rows)
        results = {
            "held_out": table["held_out"].combine_chunks(),
            "n_tokens": pa.array(n, pa.int64()),
            "n_known": pa.array(np.bincount(row, exact[token_of] > 0, rows).astype(np.int64)),
            "train_tokens": pa.array(np.full(rows, trained), pa.int64()),
            "base_score": pa.array(np.bincount(row, np.log10((exact + 1) / size)[token_of], rows)),
            "score": pa.array(np.bincount(row, np.log10(chance), rows))}
        return exchange.with_results(table, results)

    asked = dealt.groupBy("block").applyInArrow(ask, f"{exchange.ASKED}, pairs binary, pairs_extra binary")
    replies = asked.groupBy("bucket").applyInArrow(
        answer, "block int, bucket int, exact binary, near binary, both binary, n_tokens long, n_distinct long")
    out = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, carried.schema(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    return carried.named(out, RESULTS)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
