"""Best subsets of every size, by branch and bound.

The moments of every group (a whole table, or the training part of each
cross-validation fold) are small. From all candidates, predictors are dropped
one at a time; a branch whose RSS is already above the best known subset can't
lead to a better one and is given up. The first steps run where the moments
are; branches still open then are explored by Spark tasks, each of which
returns its best subset for each group and size. Work doesn't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.operators.moments import Moments
from quarry.sources.storage import ship_package

# Added to the diagonal, so that dependent predictors can be dropped too; bounds are loosened by ten times as much.
SLACK = 1e-10
# Steps of each group's search before its open branches go to tasks.
LOCAL_NODES = 300


def _standardized(m: Moments, y: str, xs: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    idx = [m.index(x) for x in xs]
    a = m.comoment[np.ix_(idx, idx)]
    b = m.comoment[idx, m.index(y)]
    scale = np.sqrt(np.diag(a))
    scale[~(scale > 0)] = 1.0
    return a / np.outer(scale, scale), b / scale, float(m.comoment[m.index(y), m.index(y)])


def _batch_rss(a: np.ndarray, b: np.ndarray, myy: float, sets: np.ndarray) -> np.ndarray:
    """RSS for each row of ``sets`` (B x k candidate indices)."""
    if sets.shape[1] == 0:
        return np.full(len(sets), myy)
    sub_a = a[sets[:, :, None], sets[:, None, :]]
    sub_b = b[sets]
    try:
        sol = np.linalg.solve(sub_a, sub_b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        sol = np.einsum("bij,bj->bi", np.linalg.pinv(sub_a), sub_b)
    return np.maximum(myy - np.einsum("bi,bi->b", sub_b, sol), 0.0)


@dataclass
class _Search:
    """The best subset found so far for each size: (rss, tie-break, members)."""

    system: tuple[np.ndarray, np.ndarray, float]
    best: dict[int, tuple[float, int, tuple[int, ...]]]

    def offer(self, members: Iterable[int]) -> None:
        members = tuple(sorted(members))
        rss = float(_batch_rss(*self.system, np.array([members]))[0])
        tie = -sum(1 << len(self.system[1]) - 1 - i for i in members)
        self.best[len(members)] = min(self.best.get(len(members), (np.inf, 0, ())), (rss, tie, members))

    def branch(self, members: list[int], fixed: int) -> Iterator[tuple[list[int], int]]:
        """Drop each member behind the first ``fixed`` ones; yield the remainders that may hold better subsets.

        No subset has a smaller RSS than the set it is taken from. So a remainder is given up once its own RSS is above
        the best one known for the smallest size that it leads to, which is the largest of the best ones.
        """
        a, b, myy = self.system
        inverse = np.linalg.inv(a[np.ix_(members, members)] + SLACK * np.eye(len(members)))
        slopes = inverse @ b[members]
        grown = myy - b[members] @ slopes + slopes**2 / np.diag(inverse) - 10 * SLACK * (myy + slopes @ slopes)
        for i in range(fixed, len(members)):
            rest = members[:i] + members[i + 1:]
            if rest and grown[i] <= self.best[len(rest)][0]:
                self.offer(rest)
            if max(i, 1) < len(rest) and grown[i] <= self.best[max(i, 1)][0]:
                yield rest, i


def _start(system: tuple[np.ndarray, np.ndarray, float]) -> tuple[_Search, list[tuple[list[int], int]]]:
    """A search that knows the subsets of backward elimination, and its root: all candidates, those that matter most first."""
    search, left, dropped = _Search(system, {}), list(range(len(system[1]))), []
    while left:
        search.offer(left)
        inverse = np.linalg.inv(system[0][np.ix_(left, left)] + SLACK * np.eye(len(left)))
        dropped.append(left.pop(int(np.argmin((inverse @ system[1][left])**2 / np.diag(inverse)))))
    return search, [(dropped[::-1], 0)] if dropped else []


def best_subsets_by_group(spark: SparkSession, groups: dict, y: str, candidates: list[str]) -> dict:
    """For each group and size 1..p: (rss, candidate indices) of the best subset.

    Ties in RSS go to the subset that comes first comparing the candidate
    positions lexicographically.
    """
    keys = list(groups)
    searches, branches = [], []
    for number, key in enumerate(keys):
        search, nodes = _start(_standardized(groups[key], y, candidates))
        for _ in range(LOCAL_NODES):
            if nodes:
                nodes += search.branch(*nodes.pop(0))
        searches.append(search)
        branches += [(number, *node) for node in nodes]

    def explore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for number, members, fixed in pdf.itertuples(index=False):
                search, stack = searches[number], [([int(i) for i in members], fixed)]
                while stack:
                    stack += search.branch(*stack.pop())
        found = [(number, rss, tie, list(members)) for number, search in enumerate(searches) for rss, tie, members in search.best.values()]
        yield pd.DataFrame(found, columns=["number", "rss", "tie", "members"])

    if branches:
        ship_package(spark)
        tasks = spark.createDataFrame(branches, "number int, members array<int>, fixed int").repartition(min(len(branches), 1000))
        found = tasks.mapInPandas(explore, "number int, rss double, tie long, members array<int>")
        best = found.groupBy("number", F.size("members")).agg(F.min(F.struct("rss", "tie", "members")).alias("best"))
        for r in best.collect():
            searches[r["number"]].best[len(r["best"]["members"])] = tuple(r["best"])
    return {key: {k: (rss, list(members)) for k, (rss, _, members) in sorted(search.best.items())} for key, search in zip(keys, searches)}
