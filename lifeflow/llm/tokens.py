"""Byte-pair encoding and decoding over a trie of distinct words.

A text has far fewer distinct words than words, and distinct words share their
beginnings.  So the words that a task hasn't met yet are sorted, which lines
them up as a depth-first walk through their trie, and each step down adds one
character to a prefix whose encoding is known.

All that a prefix needs to keep is the *last token* of its encoding: what comes
before that token is the encoding of a shorter prefix on the same path.  A token
can end a longer prefix if it fits behind the last token of the prefix where it
begins, which means that merging the two tokens' characters gives just those
two.  Exactly one token does.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange, text

WORD_END = "</w>"
#: Distinct words that a worker keeps encodings of before it starts afresh.
REMEMBERED_WORDS = 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if it is visible in Latin-1, else the next free one from 256 on."""
    free = itertools.count(256)
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in visible else next(free)) for b in range(256)]


class WordEncoder:
    """The vocabulary of a word-level BPE file and the encodings found so far."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("not a BPE vocabulary with word ends")
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        #: How long tokens of three or more letters can be, by their last three.
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            letters = token.removesuffix(WORD_END)
            if len(letters) > 2:
                lengths.setdefault(token[len(letters) - 3:], set()).add(len(letters))
        self.lengths = {ending: (*sorted(sizes, reverse=True), 2, 1) for ending, sizes in lengths.items()}
        self.forget()

    def forget(self) -> None:
        """Start the store of encoded words afresh.  Word i has the ids from
        starts[i] to starts[i + 1]; special tokens come first."""
        self.index = {t: i for i, t in enumerate(self.special)}
        self.flat = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special) + 1)
        #: Whether a token can follow another one, as far as it was worked out.
        self.fitting: dict[tuple[str, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours, the pair that was learnt first first."""
        while len(symbols) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(itertools.pairwise(symbols))]
            rank, i = min(ranked)
            if rank == len(self.ranks):
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before`` (nothing, at a word's start)."""
        symbols = [*before, *token.removesuffix(WORD_END)]
        if token.endswith(WORD_END):
            symbols[-1] += WORD_END
        known = self.merged(symbols) == ([before, token] if before else [token])
        self.fitting[before, token] = known
        return known

    def last_token(self, word: str, end: int, last: list[str], ending: str = "") -> str:
        """The token that ends the prefix of ``end`` letters, given those of shorter ones."""
        ids, fitting = self.ids, self.fitting
        for size in self.lengths.get(word[end - 3:end] + ending, (2, 1)) if end > 2 else (2, 1)[2 - end:]:
            if size <= end:
                token = word[end - size:end] + ending
                if token in ids:
                    before = last[end - size]
                    known = fitting.get((before, token))
                    if known or known is None and self.fits(before, token):
                        return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode new words, walking through their trie depth first."""
        if len(self.index) + len(words) > REMEMBERED_WORDS:
            self.forget()
        fresh = sorted((w if w.isascii() and w.isalnum() else "".join([self.letters[b] for b in w.encode()]), w)
                       for w in words if w not in self.index)
        previous, last = "", [""]  # last[i]: the last token of the prefix of i letters
        flat, sizes = [], []
        for spelt, word in fresh:
            inner = len(spelt) - 1
            shared = min(inner, len(last) - 1)
            while spelt[:shared] != previous[:shared]:
                shared -= 1
            del last[shared + 1:]
            for end in range(shared + 1, inner + 1):
                last.append(self.last_token(spelt, end, last))
            previous = spelt
            token = self.last_token(spelt, inner + 1, last, WORD_END)
            tokens, at = [self.ids[token]], inner + 1 - len(token) + len(WORD_END)
            while at:
                tokens.append(self.ids[last[at]])
                at -= len(last[at])
            self.index[word] = len(self.index)
            flat += reversed(tokens)
            sizes.append(len(tokens))
        self.flat = np.concatenate([self.flat, np.array(flat, np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])

    def split(self, value: str) -> list[str]:
        """The words and special tokens of a text."""
        if self.specials and "<|" in value:
            pieces = self.specials.split(value)
            return [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else self.words.findall(plain(piece)))]
        return self.words.findall(plain(value))

    def encode(self, values: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins."""
        words = [self.split(v) for v in values]
        self.learn(set(itertools.chain.from_iterable(words)))
        counts = [len(w) for w in words]
        at = np.fromiter(map(self.index.__getitem__, itertools.chain.from_iterable(words)), np.int64, sum(counts))
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


def plain(value: str) -> str:
    """Composed characters in lower case, each by itself (sigma has one form)."""
    return unicodedata.normalize("NFC", value).replace("Σ", "σ").lower()


_encoders: dict[int, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary, so that tasks share words."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Encode whole texts with a word-level BPE vocabulary.

    vocabulary is the content of a tokenizer file (see read_vocabulary).  Returns
    the id, the columns in ``keep``, n_tokens and ids.  The text of a special
    token becomes that token; none are added.

    Null and empty texts give no ids.  Repeated rows are encoded alike, and any
    id may be null.  An empty table gives an empty table.
    """
    carried = exchange.Carried(docs, id_column, text_column, keep)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for first, last in text.pieces(text.buffer(batch["text"])[1], exchange.BLOCK_BYTES // 4):
                part = pa.Table.from_batches([batch.slice(first, last - first)])
                ids, starts = own.encode(part["text"].to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield from exchange.with_results(part, {"n_tokens": pa.array(np.diff(starts), pa.int64()),
                                                        "ids": lists}).to_batches()
        own.forget()  # the next task has mostly other words, and its worker other uses for the memory
        exchange.release_memory()

    return carried.named(carried.frame.mapInArrow(encode, carried.schema("n_tokens long, ids array<int>")),
                         ["n_tokens", "ids"])


def decode_ids(encoded: DataFrame, vocabulary: str, ids_column: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the text of encoded rows: their tokens, word ends marked, joined by a space.

    Null ids give an empty text.  An input column named like ``output`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        name = encoder(shared.value).names.__getitem__
        return pd.Series([" ".join(map(name, row.tolist())) if row is not None else "" for row in rows], dtype=object)

    return encoded.withColumn(output, decode(exchange.quoted(ids_column)))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text.

    tokenizer_dir holds the vocabulary, by default where TOKENIZER_DIR points.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "word_bpe_49k.json"))
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
