"""Model terms: numeric columns, factor dummies, interactions and orthonormal polynomials."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.moments import Moments, compute_moments


@dataclass
class Design:
    """An ordered list of predictors; factors expand to one 0/1 term per level but the first.

    ``levels`` holds the sorted levels of each factor as learned from the
    fitting rows; the first (smallest in binary order) is the baseline.
    """

    predictors: list[str]
    factors: dict[str, list[str]] = field(default_factory=dict)

    def term_groups(self) -> list[tuple[str, list[str]]]:
        """(predictor, its term names) in predictor order."""
        groups = []
        for p in self.predictors:
            if p in self.factors:
                groups.append((p, [f"{p}{lv}" for lv in self.factors[p][1:]]))
            else:
                groups.append((p, [p]))
        return groups

    def terms(self) -> list[str]:
        return [t for _, ts in self.term_groups() for t in ts]

    def columns(self) -> dict[str, Column]:
        """Term name to its double-valued column expression."""
        out: dict[str, Column] = {}
        for p in self.predictors:
            if p in self.factors:
                for lv in self.factors[p][1:]:
                    out[f"{p}{lv}"] = (F.col(p) == F.lit(lv)).cast("double")
            else:
                out[p] = F.col(p).cast("double")
        return out


def factor_levels(df: DataFrame, factors: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each factor column. A model has a coefficient for each, so they fit in memory."""
    if not factors:
        return {}
    row = df.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in factors]).first()
    return {f: list(row[f]) for f in factors}


def learn_design(df: DataFrame, predictors: list[str], factors: list[str]) -> Design:
    return Design(predictors, factor_levels(df, factors))


def design_moments(df: DataFrame, design: Design, extra: list[str]) -> Moments:
    """Moments of the columns ``extra`` and of all terms of ``design``, over the rows complete in all of them.

    A dummy is 1 on its level's rows only. So its cross-products with numbers are sums by level, and those with other
    dummies are counts by pair of levels. One aggregate over the sets of grouping columns finds them all, and its size
    follows the pairs that occur, not the square of the number of terms.
    """
    factors = [p for p in design.predictors if p in design.factors]
    numbers = [*extra, *[p for p in design.predictors if p not in factors]]
    rows = df.select(*factors, *[F.col(c).cast("double").alias(c) for c in numbers]).dropna()
    base = compute_moments(rows, numbers)
    if not factors or base.n == 0:
        return base if not factors else Moments.empty(numbers + [t for t in design.terms() if t not in numbers])
    sets = [[f] for f in factors] + [[f, g] for i, f in enumerate(factors) for g in factors[i + 1:]]
    sums = [F.sum(F.col(c) - F.lit(float(base.mean[i]))).alias(f"_s{i}") for i, c in enumerate(numbers)]
    table = rows.groupingSets([[F.col(c) for c in s] for s in sets], *factors).agg(
        F.grouping_id(*factors).alias("_set"), F.count(F.lit(1)).alias("_n"), *sums).toPandas()

    dummies = [(f, level) for f in factors for level in design.factors[f][1:]]
    names, place = numbers + [f"{f}{level}" for f, level in dummies], {dummy: len(numbers) + i for i, dummy in enumerate(dummies)}
    k, products, n = len(numbers), np.zeros((len(names), len(names))), np.zeros(len(names))
    products[:k, :k] = base.comoment
    for s in sets:
        part = table[table["_set"] == sum(1 << len(factors) - 1 - i for i, f in enumerate(factors) if f not in s)]
        at = [part[f].map(lambda level, f=f: place.get((f, level), -1)).to_numpy(int) for f in s]
        known = np.logical_and.reduce([a >= 0 for a in at])
        first, last, count = at[0][known], at[-1][known], part["_n"].to_numpy(float)[known]
        products[first, last] = products[last, first] = count
        if len(s) == 1:
            n[first] = count
            across = part[[f"_s{i}" for i in range(k)]].to_numpy(float)[known]
            products[first, :k], products[:k, first] = across, across.T
    products -= np.outer(n, n) / base.n
    return Moments(names, base.n, np.append(base.mean, n[k:] / base.n), products)


def long_form(df: DataFrame, id_col: str, terms: dict[str, Column]) -> DataFrame:
    """One row per (id, term) with the term's value."""
    entries = F.array(*[F.struct(F.lit(t).alias("term"), c.alias("value")) for t, c in terms.items()])
    return df.select(id_col, F.inline(entries))


def interaction(a: Column, b: Column) -> Column:
    return a * b
