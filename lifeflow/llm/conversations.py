"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Turns may be kept,
given another role or deleted, and empty turns inserted, each at a cost; blank
and repeated turns have to go.  The cheapest repair is found with the *Four
Russians* speed-up of dynamic programming: what the rest of a conversation costs
from each of four states is a small vector, and once its minimum is taken off,
few different vectors exist.  A table made beforehand says for each such vector
and each block of BLOCK turns which vector comes before it, so a conversation is
read block by block from its end.  The edits are then traced from the start:
each block is expanded turn by turn backward from the vector at its end, and of
all cheapest edits the first by letter is taken.

Conversations may be of any length.  Spark holds turns in parts of PART turn
numbers; only one letter a turn comes together for a whole conversation, and
digests read its text as a stream.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeflow.llm.exchange import quoted

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turn numbers that one task handles together.
PART = 256
#: Turns that are looked up together.
BLOCK = 4
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: at the start, after the system turn, after a user, after an assistant.
# The role that comes next by rights, and the state after it.
DUE = ((2, "user"), (2, "user"), (3, "assistant"), (2, "user"))
#: State after a kept turn of role system, user or assistant; None if it can't stand there.
KEPT = ((1, 2, None), (None, 2, None), (None, None, 3), (None, 2, None))
#: Roles of faultless turns are symbols 0 to 3 (system, user, assistant, other), of truncated ones 4 to 7.
GONE, NOTHING, SYMBOLS = 8, 9, 10
FOREVER = 1 << 30


def choices(state: int, symbol: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in order of their letters: edit, cost with all that follows, next state.

    after: what the rest costs from each state once the turn is done.
    """
    yield "D", DELETE + after[state], state
    if symbol != GONE:
        extra, role = TRUNCATED * (symbol >= 4), symbol % 4
        if role < 3 and KEPT[state][role] is not None:
            yield "K", extra + after[KEPT[state][role]], KEPT[state][role]
        yield "R", extra + RETYPE + after[DUE[state][0]], DUE[state][0]


def before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What a turn and the rest cost from each state, insertions before it included."""
    if symbol == NOTHING:
        return after
    costs = [min(cost for _, cost, _ in choices(state, symbol, after)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[DUE[state][0]]) for state in range(4)]
    return tuple(costs)


@dataclasses.dataclass
class Tables:
    """Normalised cost vectors, and what precedes each of them for single turns and for blocks."""

    vectors: list[tuple[int, ...]]
    #: By vector and symbol, and by vector and block: what was taken off, and the vector before.
    step_cost: np.ndarray
    step: np.ndarray
    block_cost: np.ndarray
    block: np.ndarray


@functools.cache
def tables() -> Tables:
    vectors = [(0, 2 * INSERT, INSERT, 0)]  # at the end: what is missing to end with the assistant
    steps = []
    for vector in vectors:  # grows until no vector is new
        for symbol in range(SYMBOLS):
            costs = before(symbol, vector)
            normal = tuple(c - min(costs) for c in costs)
            if normal not in vectors:
                vectors.append(normal)
            steps.append((min(costs), vectors.index(normal)))
    cost, step = np.array(steps).reshape(len(vectors), SYMBOLS, 2).transpose(2, 0, 1)
    block_cost, block = cost, step
    for _ in range(BLOCK - 1):  # the last turn of a block comes first
        block_cost = (cost[:, None, :] + block_cost[step].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block = block[step].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(vectors, cost, step, block_cost, block)


@functools.lru_cache(100_000)
def expanded(code: int, end: int, state: int) -> tuple[str, int]:
    """The edits of one block and the state after it, given the vector at its end.

    Inserted turns are u or a, by role; new roles are U or A.
    """
    t = tables()
    symbols = [code // SYMBOLS ** k % SYMBOLS for k in range(BLOCK)][::-1]
    vectors = [end]
    for symbol in reversed(symbols):
        vectors.append(t.step[vectors[-1], symbol])
    script = []
    for k, symbol in enumerate(symbols):
        if symbol == NOTHING:
            continue
        after = t.vectors[vectors[BLOCK - 1 - k]]
        costs = before(symbol, after)
        while True:
            edits = dict((edit, (cost, to)) for edit, cost, to in choices(state, symbol, after))
            edits["I"] = INSERT + costs[DUE[state][0]], DUE[state][0]
            edit = min(e for e, (cost, _) in edits.items() if cost == costs[state])
            due = DUE[state][1][0]
            script.append({"I": due, "R": due.upper()}.get(edit, edit))
            state = edits[edit][1]
            if edit != "I":
                break
    return "".join(script), state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, list[tuple[str, int]]]:
    """The cost of the best repair, and the edits of each block with the number of its turns."""
    t = tables()
    padded = np.concatenate([np.full(-len(symbols) % BLOCK, NOTHING), symbols]).reshape(-1, BLOCK)
    codes = (padded @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    ends, cost, vector = [], 0, 0
    for code in reversed(codes):
        ends.append(vector)
        cost += int(t.block_cost[vector, code])
        vector = int(t.block[vector, code])
    cost += t.vectors[vector][0]
    state, scripts = 0, []
    for code, end, turns in zip(codes, reversed(ends), (padded != NOTHING).sum(axis=1).tolist()):
        script, state = expanded(code, end, state)
        scripts.append((script, turns))
    missing = ""
    while state in (1, 2):
        missing += DUE[state][1][0]
        state = DUE[state][0]
    return cost, [*scripts, (missing, 0)]


def by_part(scripts: list[tuple[str, int]], sizes: list[int]) -> list[str]:
    """Cut the edits where the parts of a conversation end; insertions go with the turn after them."""
    out, whole, at = [], "".join(s for s, _ in scripts), 0
    for size in sizes:
        first = at
        while size:
            size -= whole[at] not in "ua"
            at += 1
        out.append(whole[first:at])
    out[-1] += whole[at:]
    return out


SOLVED = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " edits array<struct<part: long, script: string>>")


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit conversations whose turns are given as letters: role + 4 * fault, from A on."""
    for batch in batches:
        out = []
        for pieces in batch["pieces"].to_pylist():
            letters = np.frombuffer("".join(p["symbols"] for p in pieces).encode(), np.uint8).astype(np.int64) - 65
            role, fault = letters % 4, letters // 4
            legal = (role[1:] == 1) & (role[:-1] != 1) & (role[:-1] != 3) | (role[1:] == 2) & (role[:-1] == 1)
            cost, scripts = cheapest_edits(np.where(fault >= 2, GONE, letters))
            edits = by_part(scripts, [len(p["symbols"]) for p in pieces])
            audit = "".join(edits).translate(str.maketrans("uaUA", "IIRR"))
            out.append((*(int((fault == k).sum()) for k in (2, 3, 1)), int((~legal).sum()), cost, audit,
                        [{"part": p["part"], "script": e} for p, e in zip(pieces, edits)]))
        names = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
        columns = list(zip(*out)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.string()]
        yield pa.record_batch({"conversation": batch["conversation"], "gaps": batch["gaps"],
                               **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)},
                               "edits": pa.array(columns[6], pa.list_(pa.struct([("part", pa.int64()), ("script", pa.string())])))})


def marked_parts(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Parts of conversations: their turns in order, each with the letters of its role and faults."""
    spaced = lambda c: F.coalesce(quoted(c).cast("string"), F.lit(" "))
    # Equal turns become one row with a count, before any of them are moved.
    rows = (turns.groupBy(F.struct(quoted(id_column).alias("id")).alias("conversation"),
                          quoted(turn_column).cast("long").alias("turn"), spaced(role_column).alias("role"),
                          spaced(text_column).alias("text")).agg(F.count(F.lit(1)).cast("int").alias("copies")))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    rows = rows.withColumns({
        "blank": trimmed == "", "whole": F.substring(trimmed, -1, 1).isin(".", "!", "?"), "digest": F.md5("text"),
        "kind": F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)})
    same = ["conversation", "role", "digest"]
    repeated = (rows.where(~F.col("blank")).groupBy(*same)
                .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, same, "left")
    letter = lambda fault: F.char(F.col("kind") + 65 + 4 * fault)
    own = F.when(F.col("whole"), letter(0)).otherwise(letter(1))
    symbols = (F.when(F.col("blank"), F.repeat(letter(2), F.col("copies")))
               .when(F.col("first").isNotNull() & (F.struct("turn") != F.col("first")), F.repeat(letter(3), F.col("copies")))
               .otherwise(F.concat(own, F.repeat(letter(3), F.col("copies") - 1))))
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 60))).cast("long")
    return (rows.groupBy("conversation", part.alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", symbols.alias("symbols")))).alias("turns")))


@dataclasses.dataclass
class Repair:
    """Results of ``repair_conversations``.

    audits: one row per conversation with its id, gaps (turn numbers missing
    between the first and the last), blank, duplicate, truncated (turns by their
    first fault), illegal (neighbours in a wrong order), cost, and audit: one
    letter for each edit (Keep, Delete, Insert, Re-role).
    turns: the repaired turns: id, part and position (which order them), role and text.
    """

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> Repair:
    """Find the faults of conversations and repair them at the least cost.

    Turns are ordered by number (null first), then role and text.  A null role
    or text counts as one space; a null id is a conversation like any other.  Roles count
    by their first letter.  Texts of any length are kept whole.  Turns of one
    conversation within PART numbers, or without a number, share a task.  Other
    columns are ignored.  An empty table gives empty tables.
    """
    parts = marked_parts(turns, id_column, turn_column, role_column, text_column)
    numbers = F.transform("turns", lambda t: t["turn"])
    pieces = parts.select(
        "conversation", F.struct("part", F.array_join(F.transform("turns", lambda t: t["symbols"]), "").alias("symbols")).alias("piece"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
        F.size(F.array_distinct(F.array_compact(numbers))).alias("numbers"))
    whole = pieces.groupBy("conversation").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"))
    kind = f"conversation {whole.schema['conversation'].dataType.simpleString()}"
    solved = whole.mapInArrow(solve, f"{kind}, gaps long, {SOLVED}")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, position, roles, texts = [], [], [], []
            for i, (own, script) in enumerate(zip(batch["turns"], batch["script"].to_pylist())):
                old = ((t["role"], t["text"]) for t in own.as_py() for _ in t["symbols"])
                for at, edit in enumerate(script):
                    role, text = ("", "") if edit in "ua" else next(old)
                    if edit != "D":
                        row.append(i)
                        position.append(at)
                        roles.append({"u": "user", "a": "assistant"}.get(edit.lower(), role))
                        texts.append(text)
            row = pa.array(row, pa.int32())
            yield pa.record_batch({"conversation": batch["conversation"].take(row), "part": batch["part"].take(row),
                                   "position": pa.array(position, pa.int32()), "role": pa.array(roles, pa.string()),
                                   "text": pa.array(texts, pa.string())})

    edits = solved.select("conversation", F.inline("edits"))
    repaired = parts.join(edits, ["conversation", "part"]).mapInArrow(
        rewrite, f"{kind}, part long, position int, role string, text string")
    name = F.col("conversation.id").alias(id_column)
    return Repair(solved.select(name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
                  repaired.select(name, "part", "position", "role", "text"))


def digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation: its turns as role:text, joined by line ends.

    A digest needs all bytes in order, so one task reads a conversation, but as
    a stream.  Conversations without turns give no row.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, last, running = [], [], None, None
        for batch in batches:
            for conversation, role, text in zip(batch["conversation"], batch["role"].to_pylist(), batch["text"].to_pylist()):
                if running is None or conversation.as_py() != last:
                    if running is not None:
                        hashes.append(running.hexdigest())
                    ids.append(conversation)
                    last, running = conversation.as_py(), hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if len(ids) > 10_000:
                yield pa.record_batch({"conversation": pa.array(ids[:-1], batch["conversation"].type),
                                       "repaired_sha256": pa.array(hashes, pa.string())})
                ids, hashes = ids[-1:], []
        if running is not None:
            hashes.append(running.hexdigest())
            yield pa.record_batch({"conversation": pa.array(ids, ids[0].type), "repaired_sha256": pa.array(hashes, pa.string())})

    keyed = turns.select(F.struct(quoted(id_column).alias("id")).alias("conversation"), "part", "position", "role", "text")
    ordered = keyed.repartition("conversation").sortWithinPartitions("conversation", "part", "position")
    kind = f"conversation {keyed.schema['conversation'].dataType.simpleString()}"
    return ordered.mapInArrow(digest, f"{kind}, repaired_sha256 string").select(
        F.col("conversation.id").alias(id_column), "repaired_sha256")
