"""Source mix and shards keep their laws on odd rows, whatever the partitions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.mixing import cyclic_weights, mix_sources, source_targets
from quarry.llm.sharding import assign_shards, permute
from tests.llm.texts import SCHEMA, collection, prose, words


def test_targets_follow_weights_up_to_the_cap(spark):
    sizes = [("a", 100, 5.0), ("b", 1000, 2.0), ("c", 4000, 1.0), (None, 50, 5.0), ("z", 0, 2.0)]
    left, open_, target = float(sum(s[1] for s in sizes)), {s[0]: s for s in sizes}, {}
    while open_:
        weight = sum(s[2] for s in open_.values())
        over = [k for k, s in open_.items() if left * s[2] / weight > 3 * s[1]]
        if not over:
            target |= {k: left * s[2] / weight for k, s in open_.items()}
            break
        for k in over:
            target[k] = 3.0 * open_.pop(k)[1]
        left = sum(s[1] for s in sizes) - sum(target.values())
    found = source_targets(spark.createDataFrame(sizes, "source string, source_size long, weight double")).collect()
    assert {r.source: pytest.approx(r.target) for r in found} == target


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(14)
    rows = collection(15) + [(5000 + i, prose(rng, rng.randrange(1, 200)), "en", "hot" if i % 3 else "b", 0, "s", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (mix_sources(d, cyclic_weights(d)).select("doc_id", "text", "source", "size", "target", "copies").collect()
                    for d in (docs.repartition(3), docs.repartition(7)))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert len(first) == len(rows)
    narrow = mix_sources(docs, cyclic_weights(docs), columns=["doc_id"]).select("doc_id", "size", "target", "copies").collect()
    assert sorted(map(repr, map(tuple, narrow))) == sorted(repr((r.doc_id, r.size, r.target, r.copies)) for r in first)
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in first:
        assert r.size == len(words(r.text)) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source], largest[r.source] = r.target, max(largest[r.source], r.size)
    for source, words_wanted in target.items():
        assert abs(taken[source] - words_wanted) <= 0.03 * words_wanted + 2 * largest[source]
    none = docs.limit(0)
    assert mix_sources(none, cyclic_weights(none)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(total):
    assert sorted(permute(np.arange(total), total, 5).tolist()) == list(range(total))


def test_shards_are_even_and_reproducible(spark):
    rows = collection(16)
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (assign_shards(docs.repartition(n), 7).collect() for n in (2, 6))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert "Shard" not in assign_shards(docs, 7).columns
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 7).count() == 0
