"""Anchors: places in a sequence that its content picks.

Every window of a fixed length has one anchor, the leftmost of its short runs
with the smallest hash. Equal windows have equal anchors at equal offsets,
wherever they stand, so grouping by anchor brings all equal windows together.
Neighbouring windows mostly share an anchor and travel as one segment.

Runs that very many places share would draw all those places into one group.
They are listed first and serve as anchors only for windows that have no other
run. Such a window consists of common runs alone, so it is a copy itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import chunks
from quarry.sources.storage import cut_lineage

# A run is common if it makes up this share of all runs, so there are 100,000 common ones at most.
COMMON_SHARE = 1e-5
PLACE = np.uint64(2**32 - 1)


def run_hashes(values: np.ndarray, doublings: int) -> np.ndarray:
    """A hash for each run of 2 to the power ``doublings`` values (64-bit, unsigned)."""
    out = values
    for i in range(doublings):
        step = 1 << i
        out = out[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * i) + out[step:]
        out = out ^ out >> np.uint64(31)
    return out


def is_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among the ``known`` ones, which are sorted."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def window_anchors(hashes: np.ndarray, width: int, common: np.ndarray) -> np.ndarray:
    """For each window of ``width`` hashes, the index of its smallest one, leftmost among equals, common ones last."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.int64)
    ranked = hashes >> np.uint64(1) & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    ranked |= is_in(hashes, common).astype(np.uint64) << np.uint64(63)
    blocks = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & PLACE).astype(np.int64)


def common_runs(texts: DataFrame, run_lists: Callable[[list[bytes]], Iterator[np.ndarray]], most: int) -> np.ndarray:
    """Sorted hashes of the runs that are common in all ``texts`` (one column), read in chunks of ``most`` bytes.

    A chunk reports the runs that are common in it. One that is common in all texts is so in some chunk; a run that
    only some chunks report may be missed, which costs balance but no result.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, most):
            hashes = np.concatenate([np.zeros(0, np.uint64), *run_lists([text for text, in rows])])
            least = max(8, COMMON_SHARE * len(hashes))
            cells = (hashes >> np.uint64(44)).astype(np.int64)
            found, n = np.unique(hashes[np.bincount(cells, minlength=1 << 20)[cells] >= least], return_counts=True)
            found, n = found[n >= least], n[n >= least]
            yield pa.RecordBatch.from_arrays([pa.array([None, *found.view(np.int64).tolist()], pa.int64()),
                                              pa.array([len(hashes), *n.tolist()], pa.int64())], ["run", "n"])

    counts = cut_lineage(texts.mapInArrow(tally, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
    total = counts.where("run is null").first()
    if total is None:
        return np.zeros(0, np.uint64)
    listed = counts.where(F.col("run").isNotNull() & (F.col("n") >= max(8, COMMON_SHARE * total["n"]))).select("run").toPandas()
    return np.sort(listed["run"].to_numpy(np.int64).view(np.uint64))


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal stretches (begin, end) covered by windows of ``length`` at the given starts."""
    if not len(starts):
        return []
    starts = np.unique(starts)
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return list(zip(starts[np.append(0, cut)].tolist(), (starts[np.append(cut, len(starts)) - 1] + length).tolist()))
