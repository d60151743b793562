"""Orthonormal polynomial bases learned from data (the Stieltjes three-term recurrence).

Z_0 = 1, Z_1 = x - a_0, Z_(d+1) = (x - a_d) Z_d - (s_d / s_(d-1)) Z_(d-1),
with s_d = sum Z_d^2 and a_d = sum x Z_d^2 / s_d over the fitting rows;
P_d = Z_d / sqrt(s_d).

The coefficients come from the modified Chebyshev algorithm (Gautschi): one
pass finds n, min and max, one pass sums the monic Chebyshev polynomials of
the rescaled x up to degree 2d + 1, and the recurrence follows from those
2d + 2 numbers. Chebyshev moments on [min, max] are well conditioned, unlike
raw power sums, and the number of passes does not grow with the degree. The
basis is a single JVM column expression (a higher-order ``aggregate``), so
applying it to new rows needs no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass
class PolynomialBasis:
    alpha: list[float]
    norm2: list[float]

    @property
    def degree(self) -> int:
        return len(self.norm2) - 1

    def raw(self, x: Column, degree: int | None = None) -> Column:
        """Array of the monic polynomials Z_1..Z_d at ``x``."""
        d = self.degree if degree is None else degree
        x = x.cast("double")
        first = x - F.lit(self.alpha[0])
        if d == 1:
            return F.array(first)
        alphas = F.array(*[F.lit(float(a)) for a in self.alpha])
        ratios = F.array(*[F.lit(float(self.norm2[k] / self.norm2[k - 1])) for k in range(1, d)])
        init = F.struct(F.lit(1.0).alias("prev"), first.alias("cur"), F.array(first).alias("vals"))

        def step(acc, k):
            nxt = (x - F.element_at(alphas, k + 1)) * acc["cur"] - F.element_at(ratios, k) * acc["prev"]
            return F.struct(acc["cur"].alias("prev"), nxt.alias("cur"), F.array_append(acc["vals"], nxt).alias("vals"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(d - 1)), init, step)["vals"]

    def values(self, x: Column, degree: int | None = None) -> Column:
        """Array of the orthonormal P_1..P_d at ``x``."""
        d = self.degree if degree is None else degree
        norms = F.array(*[F.lit(math.sqrt(self.norm2[k])) for k in range(1, d + 1)])
        return F.zip_with(self.raw(x, d), norms, lambda z, s: z / s)


def _chebyshev_moments_expr(t: Column, count: int) -> Column:
    """Array of the monic Chebyshev polynomials T_0..T_(count-1) at ``t`` in [-1, 1]."""
    init = F.struct(F.lit(1.0).alias("prev"), t.alias("cur"), F.array(F.lit(1.0), t).alias("vals"))

    def step(acc, k):
        b = F.when(k == 1, F.lit(0.5)).otherwise(F.lit(0.25))
        nxt = t * acc["cur"] - b * acc["prev"]
        return F.struct(acc["cur"].alias("prev"), nxt.alias("cur"), F.array_append(acc["vals"], nxt).alias("vals"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(count - 2)), init, step)["vals"]


def _modified_chebyshev(moments: list[float], n: int) -> tuple[list[float], list[float]]:
    """Recurrence coefficients alpha_0..alpha_(n-1), beta_0..beta_(n-1) on [-1, 1] from 2n modified moments."""
    a = [0.0] * (2 * n)
    b = [0.0] + [0.5] + [0.25] * (2 * n)
    alpha, beta = [a[0] + moments[1] / moments[0]], [moments[0]]
    prev = [0.0] * (2 * n)
    cur = list(moments)
    for k in range(1, n):
        nxt = [0.0] * (2 * n)
        for l in range(k, 2 * n - k):
            nxt[l] = cur[l + 1] - (alpha[k - 1] - a[l]) * cur[l] - beta[k - 1] * prev[l] + b[l] * cur[l - 1]
        alpha.append(a[k] + nxt[k + 1] / nxt[k] - cur[k] / cur[k - 1])
        beta.append(nxt[k] / cur[k - 1])
        prev, cur = cur, nxt
    return alpha, beta


def fit_basis(df: DataFrame, x: str, degree: int) -> PolynomialBasis:
    """Learn the recurrence coefficients up to ``degree`` from the non-null values of ``x`` in two passes."""
    values = df.where(F.col(x).isNotNull()).select(F.col(x).cast("double").alias("x"))
    row = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no values to fit a polynomial basis")
    lo, hi = float(row["lo"]), float(row["hi"])
    centre, half = (lo + hi) / 2.0, (hi - lo) / 2.0
    if half == 0.0:
        raise ValueError("a polynomial basis needs at least two distinct values")
    count = 2 * degree + 2
    t = (F.col("x") - F.lit(centre)) / F.lit(half)
    cheb = values.select(_chebyshev_moments_expr(t, count).alias("_t"))
    sums = cheb.agg(*[F.sum(F.get(F.col("_t"), i)).alias(f"m{i}") for i in range(count)]).first()
    alpha_t, beta_t = _modified_chebyshev([float(sums[f"m{i}"]) for i in range(count)], degree + 1)
    alpha = [centre + half * a for a in alpha_t[:degree]]
    norm2 = [float(n)]
    for d in range(1, degree + 1):
        norm2.append(norm2[-1] * beta_t[d] * half * half)
    return PolynomialBasis(alpha, norm2)
