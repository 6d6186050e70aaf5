"""Conversation repair against a search over all edits."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import sys

import numpy as np
import pytest

from lifeflow.llm import conversations

SPACE = " \t\n\x0b\x0c\r"
sys.setrecursionlimit(20_000)  # the search below goes as deep as a conversation is long


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """turns: role and fault (blank, duplicate, truncated or none).  By recursion over every edit."""
    following = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @functools.cache
    def best(i: int, last: str, inserted: int):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        if inserted < 3:
            cost, audit, kept = best(i, due, inserted + 1)
            found.append((3 + cost, "I" + audit, ((due, None), *kept)))
        if i < len(turns):
            role, fault = turns[i]
            cost, audit, kept = best(i + 1, last, 0)
            found.append((4 + cost, "D" + audit, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if (last, role) in following:
                    cost, audit, kept = best(i + 1, role, 0)
                    found.append((extra + cost, "K" + audit, ((role, i), *kept)))
                cost, audit, kept = best(i + 1, due, 0)
                found.append((extra + 3 + cost, "R" + audit, ((due, i), *kept)))
        return min(found, default=(10**6, "", ()))

    return best(0, "", 0)


SYMBOL = {**{(r, ""): k for k, r in enumerate("suax")}, **{(r, "truncated"): 4 + k for k, r in enumerate("suax")},
          **{(r, f): conversations.GONE for r in "suax" for f in ("blank", "duplicate")}}


def test_every_short_conversation():
    kinds = list(itertools.product("suax", ("", "truncated"))) + [("u", "blank")]
    chance = random.Random(3)
    rows = [list(r) for n in range(5) for r in itertools.product(kinds, repeat=n)]
    rows += [[chance.choice(kinds) for _ in range(chance.randint(5, 40))] for _ in range(500)]
    for turns in rows:
        cost, scripts = conversations.cheapest_edits(np.array([SYMBOL[t] for t in turns], np.int64))
        script = "".join(s for s, _ in scripts)
        assert (cost, script.translate(str.maketrans("uaUA", "IIRR"))) == cheapest(turns)[:2], turns


def expected(rows):
    order = lambda r: (r[1] is not None, r[1] or 0, r[2], r[3])
    text = lambda v: " " if v is None else v
    out = {}
    for i in {r[0] for r in rows}:
        own = sorted(((i, t, text(r), text(x)) for c, t, r, x in rows if c == i), key=order)
        seen, turns = set(), []
        for _, _, role, body in own:
            bare = body.strip(SPACE)
            fault = ("blank" if not bare else "duplicate" if (role, body) in seen
                     else "" if bare[-1] in ".!?" else "truncated")
            seen.add((role, body))
            turns.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
        cost, audit, kept = cheapest(turns)
        names = {"u": "user", "a": "assistant"}
        repaired = []
        for role, k in kept:
            old = own[k][2] if k is not None else None
            repaired.append(f"{old if old and old[0] == role else names[role]}:{own[k][3] if k is not None else ''}")
        numbers = [r[1] for r in own if r[1] is not None]
        pairs = "".join(role for role, _ in turns)
        out[i] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                  *(sum(f == k for _, f in turns) for k in ("blank", "duplicate", "truncated")),
                  sum(p not in ("su", "ua", "au") for p in map("".join, zip(pairs, pairs[1:]))), cost, audit,
                  hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)
    return out


@pytest.mark.parametrize("part", [256, 3])
def test_repaired_conversations(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    chance = random.Random(part)
    # Made-up chat turns, some of them broken on purpose.
    bodies = ["Hello.", "What now?", "Well, then!", "and so on", "", " \n", None, "Ünïcode. \t", "é" * 5000 + ".", "A line\nand one more."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [(c, chance.choice([*range(12), None]), chance.choice(roles), chance.choice(bodies))
            for c in [None, *range(60)] for _ in range(chance.randint(1, 14))]
    rows += [(99, 5, "user", "The same again.")] * 40 + [(98, k, "assistant" if k % 2 else "user", f"Turn {k}.") for k in range(700)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn long, role string, text string, part string")
    got = conversations.repair_conversations(table)
    hashes = {r.conv_id: r.repaired_sha256 for r in conversations.digests(got.turns).collect()}
    seen = {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in got.audits.collect()}
    want = expected(rows)
    assert seen.keys() == want.keys()
    assert all(seen[k] == want[k] for k in want), next((k, seen[k], want[k]) for k in want if seen[k] != want[k])


def test_no_turns(spark):
    got = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert got.audits.count() == got.turns.count() == conversations.digests(got.turns).count() == 0
