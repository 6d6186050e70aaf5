"""Repeated windows, repeated strings and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lifeflow.llm import fingerprints, substrings, windows
from tests.llm import odd


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_windows_of_earlier_documents_are_cut(spark, block_bytes):
    rows = odd.texts()
    got = windows.remove_repeated_windows(odd.table(spark), keep=["id", "block", "a.b"], block_bytes=block_bytes)
    assert got.columns == ["doc_id", "id", "block", "a.b", "n_words", "n_removed", "removed", "kept_text"]
    late = lambda i: (i is None, i or 0)
    first = {}
    for i, text in sorted(rows, key=lambda r: late(r[0])):
        w = split(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), late(i))
    want = []
    for i, text in rows:
        w, gone = split(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < late(i):
                gone.update(range(k, k + 13))
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    seen = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()]
    assert sorted(seen, key=str) == sorted(want, key=str) and any(r[2] for r in want)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got.collect())


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
@pytest.mark.parametrize("length", [200, 30])
def test_strings_found_elsewhere_are_cut(spark, block_bytes, length):
    rows = [(i, (t or "").encode()) for i, t in odd.texts()]
    counts = Counter(t[k:k + length] for _, t in rows for k in range(len(t) - length + 1))
    want = []
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = True
        want.append((i, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = substrings.remove_repeated_strings(odd.table(spark), length=length, seed=min(64, length // 3),
                                             block_bytes=block_bytes).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got], key=str) == sorted(want, key=str)


def test_cut_text_can_keep_whole_characters(spark):
    rows = [(1, "é" * 40 + "x" + "ß" * 33), (2, "y" + "é" * 40)]
    got = substrings.remove_repeated_strings(odd.table(spark, rows), length=21, seed=5, whole_characters=True)
    assert all(bytes(r.kept).decode() is not None for r in got.collect())


def test_fingerprint_groups(spark):
    rows = odd.texts()
    got = fingerprints.near_duplicates(odd.table(spark), keep=["score"]).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    codes = []
    for _, text in rows:
        w = split((text or "").translate(lower))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(codes):
            for b, y in enumerate(codes):
                if (x ^ y).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    least = {}
    for (i, _), group in zip(rows, label):
        if i is not None:
            least[group] = min(i, least.get(group, i))
    want = [(i, f"{c:016x}", least.get(g)) for (i, _), c, g in zip(rows, codes, label)]
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in got], key=str) == sorted(want, key=str)


@pytest.mark.parametrize("count", [100, 1500])
def test_gray_index_links_what_a_full_comparison_links(count):
    rnd = random.Random(count)
    centres = [rnd.getrandbits(64) for _ in range(count // 20)]
    codes = np.unique(np.array([rnd.choice(centres) ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(0, 5))})
                                for _ in range(count)], np.uint64))
    codes = codes[np.argsort(fingerprints.gray_rank(codes))]
    root = fingerprints.link_groups(np.zeros(len(codes), np.int64), codes, 4)
    label = np.arange(len(codes))
    near = [np.flatnonzero(np.bitwise_count(codes ^ c) <= 4) for c in codes]
    changed = True
    while changed:
        changed = False
        for own in near:
            if (label[own] != label[own].min()).any():
                label[own], changed = label[own].min(), True
    assert np.array_equal(root, label)


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**12])
def test_near_fingerprints_share_a_pattern(count):
    masks = fingerprints.patterns(count, 4)
    rnd = random.Random(5)
    for _ in range(300):
        flipped = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(not mask & flipped for mask in masks)
