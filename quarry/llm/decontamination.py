"""Finds passages of a benchmark in documents.

A passage is a window with as many words as the item, or the whole text where
that is shorter. A shingle index picks items and places: a document is looked
at where it shares enough word shingles with an item, which every window
similar enough to count does. There, each window gets a SimHash fingerprint,
which has to be within the radius of the item's: if two fingerprints differ in
23 bits or fewer, one of their eight bytes differs in two at most. What is left
is settled by the exact similarity of the two multisets of shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.common import utf8
from quarry.sources.storage import ship_package
from quarry.sources.tables import read_table

SHINGLE, SIMILARITY, RADIUS = 5, 0.8, 23
# Items whose index is broadcast at once; larger benchmarks take several such blocks in the same pass.
BLOCK = 500
LEAK = "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, given the words' hashes."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.decode("utf-8", "replace").lower().encode().split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles, as eight bytes each: a bit is set if over half the hashes have it."""
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(ones, 0, dtype=np.int32)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, repeats counted."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def least_shared(a: int, b: int) -> float:
    """How many elements multisets of ``a`` and ``b`` elements share at least if they are similar enough."""
    return SIMILARITY * (a + b) / (1 + SIMILARITY) - 1e-9


class BenchmarkIndex:
    """Shingles and fingerprints of a block of items (id, text); items without words are left out."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        texts = [(key, word_hashes(text)) for key, text in items]
        self.items = [(key, len(w), min(SHINGLE, len(w)), shingles(w, min(SHINGLE, len(w)))) for key, w in texts if len(w)]
        self.counts = [Counter(h.tolist()) for *_, h in self.items]
        prints = np.concatenate([fingerprints(h, len(h)) for *_, h in self.items]) if self.items else np.zeros((0, 8), np.uint8)
        self.prints = prints
        # near[i, v]: the items whose byte i differs from v in few bits.
        self.near = np.stack([BITS[np.arange(256, dtype=np.uint8)[:, None] ^ prints[:, i]] <= RADIUS // 8 for i in range(8)])
        self.by_width = {}
        for width in sorted({w for _, _, w, _ in self.items}):
            pairs = sorted({(h, i) for i, (_, _, w, hashes) in enumerate(self.items) if w == width for h in hashes.tolist()})
            self.by_width[width] = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs], np.int64)

    def leaks(self, text: bytes) -> list[dict]:
        """The most similar window for each item that the text holds."""
        words, found = word_hashes(text), []
        for width, (known, owners) in self.by_width.items():
            hashes = shingles(words, width)
            low = np.searchsorted(known, hashes)
            hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
            if not len(hit):
                continue
            high = np.searchsorted(known, hashes[hit], "right")
            at = np.repeat(hit, high - low[hit])
            item = np.concatenate([owners[a:b] for a, b in zip(low[hit], high)])
            for i in np.unique(item).tolist():
                _, n, _, own = self.items[i]
                places = at[item == i]
                if len(places) < least_shared(len(own), min(len(own), len(hashes))):
                    continue
                if best := self._best_window(hashes, places, i):
                    found.append({"item_id": self.items[i][0], "first_word": best[1], "n_words": min(n, len(words)), "similarity": best[0]})
        return found

    def _best_window(self, hashes: np.ndarray, places: np.ndarray, i: int) -> tuple[float, int] | None:
        size = min(len(self.items[i][3]), len(hashes))
        shared = np.zeros(len(hashes) + 1, np.int64)
        shared[places + 1] = 1
        shared = np.cumsum(shared)
        enough = shared[size:] - shared[:-size] >= least_shared(len(self.items[i][3]), size)
        best = None
        starts = np.flatnonzero(enough)
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
            prints = fingerprints(hashes[run[0]:run[-1] + size], size)
            candidate = self.near[np.arange(8), prints, i].any(1)
            candidate &= np.bitwise_count(prints ^ self.prints[i]).sum(1) <= RADIUS
            for start in run[candidate].tolist():
                similarity = weighted_similarity(Counter(hashes[start:start + size].tolist()), self.counts[i])
                if similarity >= SIMILARITY and (best is None or similarity > best[0]):
                    best = similarity, start
        return best


def add_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to every document: item_id, first_word (from 0), n_words and similarity for each item found in it.

    ``benchmark`` (item_id, text) is read in blocks, each indexed and broadcast; documents don't move. Words compare in
    lower case. Items of under five words are one shingle and match word for word; those without words match nothing.
    Null and empty texts have no leaks. Repeated documents and items are reported each. A column of the same name is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks, block = [], []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1].encode()))
        if len(block) == BLOCK:
            blocks.append(spark.sparkContext.broadcast(block))
            block = []
    blocks.append(spark.sparkContext.broadcast(block))

    @F.arrow_udf(LEAK)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = [BenchmarkIndex(b.value) for b in blocks]
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))
        for texts in batches:
            yield pa.array([[leak for index in indexes for leak in index.leaks(t)] for t in utf8(texts)], kind)

    return docs.withColumn("leaks", search.asNondeterministic()("text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    docs = add_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
