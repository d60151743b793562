"""Small made-up collections for the tests, with odd rows, and their brute-force counterparts."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, Shard string, packed int"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary):x}" for _ in range(n))


def collection(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with shared passages, exact and near copies, nulls, empty and long texts, repeated rows and ids.

    Columns beyond the usual four have names that the operators use themselves.
    """
    rng = random.Random(seed)
    passage, frame = prose(rng, 60), prose(rng, 300)
    texts: list[str | None] = [None, "", " \n\t", "one", "one", "é" * 250, "spam " * 400, prose(rng, 6000)]
    for i in range(n):
        own = prose(rng, rng.randrange(5, 120))
        texts.append([own, f"{own}\n{passage}  {prose(rng, 20)}", own + " " + passage[:rng.randrange(20, 300)],
                      frame, frame.replace(" ", "  ", 3), frame + " end", f"{own} {own}"][i % 7])
    rows = [(i * 3, t, ["en", "fr", None][i % 3], ["hot", "hot", "b", None, "c"][i % 5], i, "s", i) for i, t in enumerate(texts)]
    rows += [rows[10], rows[11], rows[11], (None, passage, "en", "b", 1, None, 2), (None, None, None, None, None, None, None),
             (rows[12][0], prose(rng, 40) + " " + passage, "en", "hot", 0, "s", 0)]
    rng.shuffle(rows)
    return rows
