"""Vectorised reading of text columns: words, windows and their hashes.

All functions work on the raw UTF-8 bytes of an Arrow text column, so a task
handles a whole batch of documents with a few numpy passes.  Hashes are
Rabin-Karp polynomials modulo 2**64 over random byte values, finished with a
bit mixer so that their leading bits can deal keys out evenly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
# White space that separates words: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# What separates words if punctuation doesn't count: ASCII but letters and digits.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# The same with A-Z valued as a-z, for case-blind words.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
# Documents are hashed in pieces of about this many bytes, which stay in cache.
PIECE = 1 << 18

#: BASE to the power of each possible step of prefix doubling.
BASE_TO = np.array([pow(int(BASE), i, 2**64) for i in range(4097)], np.uint64)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE * 2)
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return bytes_, (offsets - offsets[0]).astype(np.int64)


def pieces(offsets: np.ndarray, size: int = PIECE) -> list[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` bytes each."""
    out, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        out.append((first, last))
        first = last
    return out


class Words:
    """The words of a batch of texts: row, byte range and hash of each.

    between: which bytes separate words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 between: np.ndarray = IS_SPACE):
        rows, starts, ends, hashes = [], [], [], []
        values = LOWER_VALUES if lower else BYTE_VALUES
        for first, last in pieces(offsets):
            low, high = offsets[first], offsets[last]
            part = data[low:high]
            if not len(part):
                continue
            inside = ~between[part]
            edges = offsets[first:last] - low
            edges = edges[edges < len(part)]
            begin = inside.copy()
            begin[1:] &= ~inside[:-1]
            begin[edges] = inside[edges]
            stop = inside.copy()
            stop[:-1] &= ~inside[1:]
            before = edges[edges > 0] - 1
            stop[before] = inside[before]
            start, end = np.flatnonzero(begin), np.flatnonzero(stop) + 1
            up, down = powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * up[:-1], out=total[1:])
            hashes.append(mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)))
            rows.append(np.searchsorted(offsets[first:last + 1], start + low, "right") - 1 + first)
            starts.append(start + low)
            ends.append(end + low)
        whole = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.row, self.start = whole(rows, np.int64), whole(starts, np.int64)
        self.end, self.hash = whole(ends, np.int64), whole(hashes, np.uint64)
        #: Index of each row's first word; the last entry is the number of words.
        self.first = np.searchsorted(self.row, np.arange(len(offsets)))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all windows of ``length`` words within a row."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = self.hash[:n].copy()
        for i in range(1, length):
            total *= BASE
            total += self.hash[i:i + n]
        at = np.flatnonzero(self.row[:n] == self.row[length - 1:])
        return at, mix(total[at])


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; sorting is much faster here than np.unique's hashing."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def sorting(keys: np.ndarray) -> np.ndarray:
    """The order that sorts hashes.  Their leading bits are sorted together with
    their positions, which is faster than an argsort; hashes that differ only in
    the bits left out may come out of order, and then an argsort follows."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ranked = keys[order]
    return order if np.all(ranked[1:] >= ranked[:-1]) else np.argsort(keys, kind="stable")


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the index among them of each key."""
    order = sorting(keys)
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)]
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(new) - 1
    return ranked[new], index


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n positions lie in a window of ``length`` that begins at one of
    the ascending ``starts``."""
    if not len(starts):
        return np.zeros(n, bool)
    gaps = np.flatnonzero(np.diff(starts) > length)
    step = np.zeros(n + 1, np.int8)
    step[starts[np.concatenate([[0], gaps + 1])]] = 1
    step[starts[np.concatenate([gaps, [len(starts) - 1]])] + length] = -1
    return np.cumsum(step[:n], dtype=np.int8).view(bool)


def spans(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set flags that don't cross rows: row, start and end within the row.

    first: the flag index at which each row begins, with the number of flags at the end.
    """
    begin = flags.copy()
    begin[1:] &= ~flags[:-1]
    stop = flags.copy()
    stop[:-1] &= ~flags[1:]
    heads = first[:-1][first[:-1] < first[1:]]
    begin[heads] = flags[heads]
    tails = first[1:][first[:-1] < first[1:]] - 1
    stop[tails] = flags[tails]
    start, end = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    row = np.searchsorted(first, start, "right") - 1
    return row, start - first[row], end - first[row]
