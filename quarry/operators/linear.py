"""Least squares from moments: estimates, inference, prediction and leverage.

A fit needs only the moments of its columns, so a model of any number of rows
is solved from a p x p system. Terms are taken in order; a term whose
residual, after regression on the earlier kept terms, is numerically zero
is dependent and gets no coefficient.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.operators.distributions import f_upper, t_two_sided
from quarry.operators.moments import Moments

INTERCEPT = "(Intercept)"


@dataclass
class LinearFit:
    terms: list[str]
    kept: list[str]
    intercept: float
    slopes: dict[str, float | None]
    n: float
    rss: float
    tss: float
    xbar: np.ndarray
    inverse: np.ndarray

    @property
    def p(self) -> int:
        return len(self.kept) + 1

    @property
    def df_resid(self) -> float:
        return self.n - self.p

    @property
    def sigma2(self) -> float | None:
        return self.rss / self.df_resid if self.df_resid > 0 else None

    @property
    def r2(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r2(self) -> float | None:
        if self.r2 is None or self.df_resid <= 0:
            return None
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    def f_test(self) -> tuple[float | None, float | None]:
        if self.p <= 1 or not self.sigma2:
            return None, None
        f = ((self.tss - self.rss) / (self.p - 1)) / self.sigma2
        return f, f_upper(f, self.p - 1, self.df_resid)

    def coefficient_table(self) -> list[tuple[str, float | None, float | None, float | None, float | None]]:
        """(term, estimate, std_error, t_value, p_value), the intercept first."""
        s2 = self.sigma2
        rows = []
        var0 = None
        if s2 is not None:
            var0 = s2 * (1.0 / self.n + float(self.xbar @ self.inverse @ self.xbar)) if self.kept else s2 / self.n
        rows.append(self._row(INTERCEPT, self.intercept, var0))
        for t in self.terms:
            if t in self.kept:
                k = self.kept.index(t)
                var = s2 * self.inverse[k, k] if s2 is not None else None
                rows.append(self._row(t, self.slopes[t], var))
            else:
                rows.append((t, None, None, None, None))
        return rows

    def _row(self, term: str, est: float, var: float | None):
        if var is None or var <= 0:
            return (term, est, None, None, None)
        se = math.sqrt(var)
        t = est / se
        return (term, est, se, t, t_two_sided(t, self.df_resid))

    def prediction(self, columns: dict[str, Column]) -> Column:
        """The fitted value as a column expression over the term columns."""
        expr = F.lit(float(self.intercept))
        for t in self.kept:
            expr = expr + F.lit(float(self.slopes[t])) * F.coalesce(columns[t], F.lit(0.0))
        return expr

    def leverage(self, columns: dict[str, Column]) -> Column:
        """Diagonal of the hat matrix for a row: 1/n + (x - xbar)' (X'X_c)^-1 (x - xbar)."""
        lev = F.lit(1.0 / self.n)
        if not self.kept:
            return lev
        chol = np.linalg.cholesky(self.inverse)
        centred = [columns[t] - F.lit(float(self.xbar[k])) for k, t in enumerate(self.kept)]
        for j in range(len(self.kept)):
            z = F.lit(0.0)
            for i in range(len(self.kept)):
                if chol[i, j] != 0.0:
                    z = z + F.lit(float(chol[i, j])) * centred[i]
            lev = lev + z * z
        return lev


def independent_terms(m: Moments, xs: list[str], tol: float = 1e-9) -> list[str]:
    """Terms kept in order: a term is dropped when it is (numerically) a combination of earlier ones.

    The inverse of the kept terms' Cholesky factor grows by a row with each of them, so a model with thousands of terms
    takes no more work than solving it.
    """
    place = {name: i for i, name in enumerate(m.names)}
    spread = np.sqrt(np.diag(m.comoment))
    kept: list[str] = []
    at, inverse = np.zeros(len(xs), int), np.zeros((len(xs), len(xs)))
    for x in xs:
        j, k = place[x], len(kept)
        if not spread[j] > 0:
            continue
        shared = inverse[:k, :k] @ (m.comoment[at[:k], j] / (spread[at[:k]] * spread[j]))
        left = 1.0 - shared @ shared
        if left <= tol:
            continue
        inverse[k, :k], inverse[k, k], at[k] = -(shared @ inverse[:k, :k]) / np.sqrt(left), 1 / np.sqrt(left), j
        kept.append(x)
    return kept


def solve_subset(m: Moments, y: str, kept: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """(slopes, inverse of centred X'X, rss) for the given independent terms."""
    iy = m.index(y)
    myy = m.comoment[iy, iy]
    if not kept:
        return np.zeros(0), np.zeros((0, 0)), myy
    place = {name: i for i, name in enumerate(m.names)}
    idx = [place[k] for k in kept]
    a = m.comoment[np.ix_(idx, idx)]
    b = m.comoment[idx, iy]
    scale = np.sqrt(np.diag(a))
    inv_std = np.linalg.inv(a / np.outer(scale, scale))
    inverse = inv_std / np.outer(scale, scale)
    slopes = inverse @ b
    rss = float(myy - 2 * slopes @ b + slopes @ a @ slopes)
    return slopes, inverse, max(rss, 0.0)


def fit_ols(m: Moments, y: str, xs: list[str], tol: float = 1e-9) -> LinearFit:
    """Least squares of ``y`` on an intercept and ``xs`` from moments."""
    kept = independent_terms(m, xs, tol)
    slopes, inverse, rss = solve_subset(m, y, kept)
    iy = m.index(y)
    xbar = np.array([m.mean[m.index(k)] for k in kept])
    intercept = float(m.mean[iy] - (xbar @ slopes if kept else 0.0))
    coef: dict[str, float | None] = {x: None for x in xs}
    for k, t in enumerate(kept):
        coef[t] = float(slopes[k])
    return LinearFit(list(xs), kept, intercept, coef, m.n, rss, float(m.comoment[iy, iy]), xbar, inverse)


def rss_of(m: Moments, y: str, xs: list[str]) -> float:
    """Residual sum of squares of ``y`` on an intercept and ``xs`` (dependent terms skipped)."""
    return fit_ols(m, y, xs).rss


def squared_error_on(m_test: Moments, y: str, fit: LinearFit) -> float:
    """Sum of squared prediction errors of ``fit`` over rows summarized by ``m_test``.

    The error is a quadratic form in the test moments, so scoring needs no pass
    over the test rows.
    """
    if m_test.n == 0:
        return 0.0
    iy = m_test.index(y)
    w = np.zeros(len(m_test.names))
    w[iy] = 1.0
    for t in fit.kept:
        w[m_test.index(t)] -= fit.slopes[t]
    mean_err = float(w @ m_test.mean) - fit.intercept
    return float(w @ m_test.comoment @ w) + m_test.n * mean_err * mean_err
