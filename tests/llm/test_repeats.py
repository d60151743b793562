"""Removal of repeated byte strings and word passages, against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import anchors, passages, repeated_bytes
from tests.llm.texts import SCHEMA, collection, words


def covered(starts: list[int], length: int, size: int) -> np.ndarray:
    gone = np.zeros(size, bool)
    for s in starts:
        gone[s:s + length] = True
    return gone


@pytest.mark.parametrize("length", [40, 200])
def test_bytes_that_occur_elsewhere_go(spark, length):
    rows = collection()
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for row, t in zip(rows, texts):
        gone = covered([i for i in range(len(t) - length + 1) if times[t[i:i + length]] > 1], length, len(t))
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected.append((row[0], len(t), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), kept))
    found = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    assert sorted(map(repr, expected)) == sorted(repr((*r[:4], bytes(r[4]))) for r in found)


def test_words_that_an_earlier_document_has_go(spark):
    rows = collection(2)
    first: dict[tuple, int] = {}
    lists = [words(r[1]) for r in rows]
    for row, w in zip(rows, lists):
        if row[0] is not None:
            for i in range(len(w) - 12):
                key = tuple(w[i:i + 13])
                first[key] = min(first.get(key, row[0]), row[0])
    expected = []
    for row, w in zip(rows, lists):
        starts = [] if row[0] is None else [i for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < row[0]]
        gone = covered(starts, 13, len(w))
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected.append((row[0], len(w), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sum(e[2] for e in expected) > 1000
    assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], r[2], hashlib.sha256(r[4]).hexdigest())) for r in found)


def test_common_runs_serve_as_anchors_only_where_nothing_else_can():
    hashes = np.random.default_rng(1).integers(0, 2**63, 400, dtype=np.uint64)
    common = np.sort(hashes[100:160])
    chosen = anchors.window_anchors(hashes, 10, common)
    for start, at in enumerate(chosen):
        inside = range(start, start + 10)
        rare = [i for i in inside if not 100 <= i < 160]
        assert at in (rare or inside)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_bytes.drop_repeated_bytes(none).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0
