"""Moments: the count, means and centred cross-products of a set of columns.

Two light aggregates reduce any number of rows to p means and a p x p
co-moment matrix, optionally per group (fold, class, split): the first finds
the means, the second sums cross-products of the centred values (plain sums,
cheap to generate code for even with hundreds of them). Centring first keeps
the sums accurate; per-group results are corrected from the common centre
exactly, and groups merge with the pairwise update of Chan, Golub and LeVeque. Least squares, subset search, cross-validation, ridge, lasso,
variance inflation and discriminant analysis all work from these matrices,
which are the only data that reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, column means and co-moments (sums of centred cross-products)."""

    names: list[str]
    n: float
    mean: np.ndarray
    comoment: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def covariance(self, ddof: int = 0) -> np.ndarray:
        return self.comoment / (self.n - ddof)

    def __add__(self, other: Moments) -> Moments:
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        comoment = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.names, n, mean, comoment)

    @staticmethod
    def empty(names: list[str]) -> Moments:
        p = len(names)
        return Moments(names, 0.0, np.zeros(p), np.zeros((p, p)))


def moment_columns(columns: dict[str, Column]) -> list[Column]:
    """The aggregate expressions: count, means and pairwise population covariances."""
    names = list(columns)
    exprs = [F.count(F.lit(1)).alias("_n")]
    exprs += [F.avg(columns[a]).alias(f"_m{i}") for i, a in enumerate(names)]
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            exprs.append(F.covar_pop(columns[a], columns[names[j]]).alias(f"_c{i}_{j}"))
    return exprs


def _from_row(names: list[str], row) -> Moments:
    p = len(names)
    n = float(row["_n"])
    if n == 0:
        return Moments.empty(names)
    mean = np.array([float(row[f"_m{i}"]) for i in range(p)])
    comoment = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = float(row[f"_c{i}_{j}"] or 0.0) * n
            comoment[i, j] = comoment[j, i] = v
    return Moments(names, n, mean, comoment)


def _centred_pass(df: DataFrame, cols: dict[str, Column], by: list[str]) -> tuple[list[str], np.ndarray, list]:
    names = list(cols)
    projected = df.select(*by, *[cols[n].alias(f"_x{i}") for i, n in enumerate(names)]).dropna(
        subset=[f"_x{i}" for i in range(len(names))]
    ).persist()
    try:
        first = projected.agg(*[F.avg(f"_x{i}").alias(f"m{i}") for i in range(len(names))]).first()
        centre = np.array([float(first[f"m{i}"]) if first[f"m{i}"] is not None else 0.0 for i in range(len(names))])
        c = [F.col(f"_x{i}") - F.lit(float(centre[i])) for i in range(len(names))]
        exprs = [F.count(F.lit(1)).alias("_n")]
        exprs += [F.sum(c[i]).alias(f"_s{i}") for i in range(len(names))]
        exprs += [(F.min(f"_x{i}") == F.max(f"_x{i}")).alias(f"_k{i}") for i in range(len(names))]
        exprs += [F.sum(c[i] * c[j]).alias(f"_q{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
        rows = (projected.groupBy(*by) if by else projected.groupBy()).agg(*exprs).collect()
    finally:
        projected.unpersist()
    return names, centre, rows


def _from_centred(names: list[str], centre: np.ndarray, row) -> Moments:
    p = len(names)
    n = float(row["_n"])
    if n == 0:
        return Moments.empty(names)
    sums = np.array([float(row[f"_s{i}"]) for i in range(p)])
    q = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            q[i, j] = q[j, i] = float(row[f"_q{i}_{j}"])
    comoment = q - np.outer(sums, sums) / n
    constant = [i for i in range(p) if row[f"_k{i}"]]
    comoment[constant, :] = comoment[:, constant] = 0.0  # not the rounding error of the subtraction
    return Moments(names, n, centre + sums / n, comoment)


def compute_moments(df: DataFrame, columns: list[str] | dict[str, Column]) -> Moments:
    """Moments of the rows of ``df`` complete in all ``columns``."""
    cols = columns if isinstance(columns, dict) else {c: F.col(c).cast("double") for c in columns}
    names, centre, rows = _centred_pass(df, cols, [])
    return _from_centred(names, centre, rows[0]) if rows else Moments.empty(names)


def grouped_moments(df: DataFrame, columns: list[str] | dict[str, Column], by: list[str]) -> dict[tuple, Moments]:
    """Moments per distinct value of ``by``; the number of groups must be model-sized."""
    cols = columns if isinstance(columns, dict) else {c: F.col(c).cast("double") for c in columns}
    names, centre, rows = _centred_pass(df, cols, by)
    return {tuple(r[b] for b in by): _from_centred(names, centre, r) for r in rows}


def merge(parts: list[Moments], names: list[str]) -> Moments:
    total = Moments.empty(names)
    for part in parts:
        total = total + part
    return total
