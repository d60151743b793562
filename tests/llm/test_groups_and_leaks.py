"""Near-duplicate groups and benchmark leaks, against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from quarry.llm.decontamination import add_leaks
from quarry.llm.near_duplicates import covering_masks, drop_near_duplicates, forest, link_fingerprints, near_duplicate_groups, signed
from tests.llm.texts import SCHEMA, collection, prose, words


def fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    w = words(lowered)
    grams = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int) -> list[int]:
    """The smallest index that each print reaches by steps within the radius."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_groups_equal_brute_force(spark):
    rows = collection(3)
    prints = [fingerprint(r[1]) for r in rows]
    root = groups(prints, 4)
    least: dict[int, int] = {}
    for row, r in zip(rows, root):
        if row[0] is not None:
            least[r] = min(least.get(r, row[0]), row[0])
    expected = [(row[0], f"{p:016x}", least.get(r)) for row, p, r in zip(rows, prints, root)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in near_duplicate_groups(docs).collect())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(least.get(r)) for r in set(root))


def test_different_texts_under_one_id_all_stay(spark):
    rng = random.Random(17)
    rows = [(key, prose(rng, 80, 5000), None) for key in (None, None, None, 7, 7, 8)]
    copies = [rows[0], rows[3], (9, rows[1][1], None), (3, rows[4][1], "en"), (None, None, "x"), (None, "x", None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows + copies, "doc_id long, text string, lang string").repartition(4)).collect()
    expected = [rows[0], copies[2], rows[2], rows[3], copies[3], rows[5], *copies[4:]]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in kept)


def test_no_close_pair_escapes_the_masks():
    rng, masks = random.Random(4), covering_masks(4)
    for _ in range(3000):
        apart = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & apart for m in masks)


def test_chains_of_close_prints_are_joined(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        prints.append(rng.choice(prints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(set(prints))
    links = link_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print long"), 4).collect()
    root = {p: p for p in prints}

    def find(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[find(a % 2**64)] = find(b % 2**64)
    expected = groups(prints, 4)
    for i, j in itertools.combinations(range(len(prints)), 2):
        assert (find(prints[i]) == find(prints[j])) == (expected[i] == expected[j])
    assert len(forest(np.array(prints[:1], np.uint64), 4)) == 0


def test_leaks_are_found_where_they_are(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, n, 5000)) for i, n in enumerate([30, 60, 200, 3])] + [(9, None), (10, ""), (None, prose(rng, 40, 5000))]
    changed = items[1][1].split()
    changed[5] = "other"
    rows = [
        (1, f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 50)}", "in full"), (2, prose(rng, 2000), "clean"), (3, None, "null"),
        (4, "", "empty"), (5, prose(rng, 9) + " " + " ".join(changed), "one word changed"), (5, items[2][1], "repeated id"),
        (6, " ".join(items[2][1].split()[:90]), "less than half"), (None, items[3][1] + " " + items[6][1], "two"),
        (7, items[1][1].rsplit(" ", 1)[0], "last word missing"), (8, " ".join(items[0][1].split()[4:]), "first words missing"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    found = add_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    places = {r.text: sorted(((x.item_id, x.first_word) for x in r.leaks), key=str) for r in found}
    assert [places[r[1]] for r in rows] == [[(0, 50)], [], [], [], [(1, 9)], [(2, 0)], [], [(3, 0), (None, 3)], [(1, 0)], [(0, 0)]]
    none = add_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert all(r.leaks == [] for r in none)
