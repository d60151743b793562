"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or starts with an optional system turn and then
alternates between user and assistant, ending with the assistant. Blank and
repeated turns have to go. The cheapest edits come from a shortest path whose
states say which role came last. Equal turns in a row take the same step, so a
stretch of them is crossed by binary powers of that step (a small matrix in
which costs add and the least one wins), and long stretches cost little more
than short ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import ship_package

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
NEVER = 10**17

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
REPLY = (2, 2, 3, 2)  # where the role that has to come next leads
NEXT_ROLE = ("user", "user", "assistant", "user")
TO_SOUND_END = (0, 2 * INSERT, INSERT, 0)

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
BUFFER = 64 << 20


def keep_to(initial: str, state: int) -> int | None:
    """The state after keeping a turn of a role with this initial, or None where the role doesn't fit."""
    if initial == "s":
        return 1 if state == 0 else None
    return REPLY[state] if initial == NEXT_ROLE[state][0] else None


def choices(symbol: tuple[str, str], state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that settle one turn, as (letter, cost, next state), in order of their letters."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault in ("", "truncated"):
        extra = UNFINISHED if fault else 0
        kept = keep_to(initial, state)
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, REPLY[state]


@lru_cache(None)
def power(symbol: tuple[str, str], k: int) -> tuple[tuple[int, ...], ...]:
    """Least costs from state to state over 2**k turns with this symbol, inserted turns included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(NEVER, *(half[i][m] + half[m][j] for m in STATES)) for j in STATES) for i in STATES)
    costs = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:  # more inserted turns than states only lead round in a circle
            for _, cost, after in choices(symbol, state):
                costs[start][after] = min(costs[start][after], spent + cost)
            state, spent = REPLY[state], spent + INSERT
    return tuple(map(tuple, costs))


def before_run(symbol: tuple[str, str], n: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state before ``n`` equal turns, given the same costs behind them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            step = power(symbol, k)
            after = tuple(min(step[i][j] + after[j] for j in STATES) for i in STATES)
    return after


@lru_cache(100_000)
def settle(symbol: tuple[str, str], k: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Letters of the first of the cheapest edit lists for 2**k equal turns, and the state they lead to."""
    if k:
        first, state = settle(symbol, k - 1, state, before_run(symbol, 1 << k - 1, after))
        second, state = settle(symbol, k - 1, state, after)
        return first + second, state
    best, letters = before_run(symbol, 1, after), ""
    while True:
        options = [*choices(symbol, state), ("I", INSERT, None)]
        for letter, cost, to in sorted(options, key=itemgetter(0)):
            if cost + (best[REPLY[state]] if to is None else after[to]) == best[state]:
                break
        letters += letter
        if to is not None:
            return letters, to
        state = REPLY[state]


def cheapest_edits(runs: list[tuple[tuple[str, str], int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for runs of (symbol, length); among equals the letters that sort first."""
    behind = [TO_SOUND_END]
    for symbol, n in reversed(runs):
        behind.append(before_run(symbol, n, behind[-1]))
    cost, state, letters = behind.pop()[0], 0, []
    for symbol, n in runs:
        after = behind.pop()
        while n:
            k = min(n.bit_length() - 1, 8)
            n -= 1 << k
            costs = before_run(symbol, n, after)
            block, state = settle(symbol, k, state, tuple(c - min(costs) for c in costs))
            letters.append(block)
    return cost, "".join(letters) + "I" * (TO_SOUND_END[state] // INSERT)


def apply_edits(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns."""
    turns, state = iter(turns), 0
    for letter in audit:
        if letter == "I":
            role, text = NEXT_ROLE[state], ""
        else:
            role, text = next(turns)
            if letter == "D":
                continue
            if letter == "R":
                role = NEXT_ROLE[state]
        yield role, text
        state = 1 if role[:1] == "s" else REPLY[state]


def examine(rows: Iterable[tuple], spool) -> dict:
    """Read one conversation's (turn, role, text) rows in order into ``spool`` and find its faults and edits."""
    found = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    runs: list[list] = []
    first = last = initial = None
    distinct, seen = 0, set()
    for turn, role, text in rows:
        pickle.dump((role, text), spool)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if initial is not None and initial + role[:1] not in ("su", "ua", "au"):
            found["illegal"] += 1
        initial = role[:1]
        solid = text.rstrip(SPACE)
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not solid else "duplicate" if digest in seen else "" if solid.endswith(SENTENCE_ENDS) else "truncated"
        seen.add(digest)
        if fault:
            found[fault] += 1
        symbol = ("", "gone") if fault in ("blank", "duplicate") else (initial, fault)
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    found["gaps"] = last - first + 1 - distinct if distinct else 0
    found["cost"], found["audit"] = cheapest_edits(runs)
    return found


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation id, findings, repaired turns) from sorted batches of (conv_id, turn, role, text)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, turns in groupby(rows, itemgetter(0)):
        with SpooledTemporaryFile(BUFFER) as spool:
            found = examine((row[1:] for row in turns), spool)
            spool.seek(0)
            n = len(found["audit"]) - found["audit"].count("I")
            yield conv_id, found, apply_edits((pickle.load(spool) for _ in range(n)), found["audit"])


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order: by turn, nulls first, ties by role and text."""
    ship_package(turns.sparkSession)
    full = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), full("role"), full("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` (same role
    and text as an earlier turn) and ``truncated`` (no sentence end) count each
    turn's first fault, ``illegal`` neighbouring turns whose roles can't follow
    each other. ``audit`` has one letter for each edit: Keep, Rerole, Delete or
    Insert; ``cost`` is their price. ``repaired_sha256`` is the hash of the
    repaired ``role:text`` lines. Null roles and texts are read as one space;
    turns with a null conv_id form one conversation.

    A conversation's row has a letter for every turn, so one task reads the
    whole conversation. It does so as a sorted stream: texts go to a temporary
    file once they exceed 64 MB, and only a digest of each turn stays in memory.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = [field.split()[0] for field in REPORT.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for conv_id, found, repaired in conversations(batches):
            digest = sha256()
            for i, (role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            rows.append({"conv_id": conv_id, **{name: found[name] for name in names}, "repaired_sha256": digest.hexdigest()})
            held += 200 + len(found["audit"])
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_turns = in_order(turns)
    ddl = f"conv_id {id_type}, {REPORT}, repaired_sha256 string"
    schema = arrow_schema(sorted_turns, ddl)
    return sorted_turns.mapInArrow(report, ddl)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (counted from 0), role and text of every turn that is left or new."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for conv_id, _, repaired in conversations(batches):
            for turn, (role, text) in enumerate(repaired):
                rows.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
                held += 100 + len(text)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_turns = in_order(turns)
    ddl = f"conv_id {id_type}, turn long, role string, text string"
    schema = arrow_schema(sorted_turns, ddl)
    return sorted_turns.mapInArrow(rewrite, ddl)


def arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)
