"""Conversation repair against a search over all edit lists. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from quarry.llm.conversations import repair_report, repaired_turns

ROLES = ("system", "user", "assistant", "tool", "")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        solid = text.strip(" \t\n\v\f\r")
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(rows):
    """Cheapest (cost, letters, turns) by uniform-cost search over edit lists, letters deciding between equals."""
    found = faults(rows)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, letters, at, turns = heapq.heappop(heap)
        last = [t[0][:1] for t in turns]
        if at == len(rows) and (not last or last[-1] == "a"):
            return cost, letters, turns
        if (at, tuple(last[-1:])) in done:
            continue
        done.add((at, tuple(last[-1:])))
        steps = [("I", 3, at, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append(("D", 4, at + 1, None))
            if found[at] in ("", "truncated"):
                more = 3 if found[at] else 0
                steps += [("K", more, at + 1, (role, text)), ("R", 3 + more, at + 1, ("user", text)), ("R", 3 + more, at + 1, ("assistant", text))]
        for letter, price, to, turn in steps:
            before = turns[-1][0][:1] if turns else ""
            if turn is None or (before, turn[0][:1]) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                heapq.heappush(heap, (cost + price, letters + letter, to, turns + ((turn,) if turn else ())))


def expected(turns):
    """turns: (turn, role, text) of one conversation."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, _, _ in turns if t is not None}
    rows = [(r, x) for _, r, x in turns]
    found = faults(rows)
    cost, audit, repaired = search(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count("blank"), found.count("duplicate"),
            found.count("truncated"), sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())


def made_up(seed: int):
    rng = random.Random(seed)
    cases = {i: [(rng.choice([None, j, j, j * 2]), rng.choice([*ROLES[:3], *ROLES[:3], *ROLES, None]),
                  rng.choice(["Hi.", "Hello there!", f"So {j}?", f"No {j}", "", " \n", None, "é" * 50 + "."])) for j in range(rng.randrange(1, 9))]
             for i in range(150)}
    cases[None] = [(1, "user", "Who?"), (2, "assistant", "Me.")]
    return cases


def test_repairs_equal_a_full_search(spark):
    cases = made_up(1)
    rows = [(i, *turn, "x") for i, turns in cases.items() for turn in turns]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in repair_report(turns).collect()}
    assert found == {i: expected(t) for i, t in cases.items()}
    written = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.turn):
        written.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(sha256("\n".join(written.get(i, [])).encode()).hexdigest() == r[-1] for i, r in found.items())
    assert repair_report(turns.limit(0)).count() == 0


def test_long_runs_of_equal_turns(spark):
    for n in (1, 300, 1025):
        rows = [(1, i, "user", f"Say {i}.") for i in range(n)]
        r = repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
        # Every second turn becomes the assistant's; a last one without an answer gets an empty one.
        assert r.cost == 3 * ((n + 1) // 2) and r.illegal == n - 1
        assert len(r.audit) == n + n % 2 and r.audit.count("D") == 0
