"""Ridge and lasso paths from moments.

Predictors are standardized by their population standard deviation s_k on
the fitting rows. With b_k the slopes on the original scale and
beta_k = s_k b_k, the ridge objective is (1/2n) RSS + (lambda / (2 s_y)) |beta|^2
and the lasso objective (1/2n) RSS + lambda |beta|_1; the intercept is never
penalized. Both depend on the rows only through their moments, so a whole
path, or a path per cross-validation fold, costs one aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quarry.operators.moments import Moments


def log_grid(high: float = 1e10, low: float = 1e-2, count: int = 100) -> list[float]:
    """``count`` penalties evenly spaced in log10 from ``high`` down to ``low``."""
    hi, lo = math.log10(high), math.log10(low)
    return [10 ** (hi - (hi - lo) * j / (count - 1)) for j in range(count)]


@dataclass
class PenalizedFit:
    lam: float
    intercept: float
    slopes: np.ndarray


@dataclass
class _Standardized:
    xs: list[str]
    scale: np.ndarray
    active: np.ndarray
    corr: np.ndarray
    target: np.ndarray
    sd_y: float
    xbar: np.ndarray
    ybar: float


def _standardize(m: Moments, y: str, xs: list[str]) -> _Standardized:
    idx = [m.index(x) for x in xs]
    iy = m.index(y)
    n = m.n
    var = np.diag(m.comoment)[idx] / n
    scale = np.sqrt(np.maximum(var, 0.0))
    active = scale > 0
    safe = np.where(active, scale, 1.0)
    corr = m.comoment[np.ix_(idx, idx)] / (n * np.outer(safe, safe))
    target = m.comoment[idx, iy] / (n * safe)
    corr[~active, :] = 0.0
    corr[:, ~active] = 0.0
    target[~active] = 0.0
    return _Standardized(xs, safe, active, corr, target, math.sqrt(max(m.comoment[iy, iy] / n, 0.0)),
                         m.mean[idx], float(m.mean[iy]))


def _to_original(st: _Standardized, lam: float, beta: np.ndarray) -> PenalizedFit:
    slopes = np.where(st.active, beta / st.scale, 0.0)
    return PenalizedFit(lam, float(st.ybar - st.xbar @ slopes), slopes)


def ridge_path(m: Moments, y: str, xs: list[str], lambdas: list[float]) -> list[PenalizedFit]:
    st = _standardize(m, y, xs)
    p = len(xs)
    out = []
    for lam in lambdas:
        ridge = lam / st.sd_y if st.sd_y > 0 else lam
        a = st.corr + ridge * np.eye(p)
        a[~st.active, ~st.active] = 1.0
        out.append(_to_original(st, lam, np.linalg.solve(a, st.target)))
    return out


def _lasso_segments(st: _Standardized, lowest: float) -> Iterator[tuple[float, list[int], np.ndarray, np.ndarray]]:
    """(lower end, support, u, v) of each stretch of penalties, downwards: there the support's slopes are u - penalty * v.

    A stretch ends where a slope reaches zero, or where another predictor's correlation with the residual reaches the
    penalty. A predictor that depends on the support can't exceed the penalty, so it never has to join.
    """
    lam, support, signs = float(np.max(np.abs(st.target), initial=0.0)), [], []
    yield lam, [], np.zeros(0), np.zeros(0)
    while lam > lowest:
        inside = st.corr[np.ix_(support, support)]
        others = np.setdiff1d(np.nonzero(st.active)[0], support)
        solved = np.linalg.solve(inside, np.column_stack([st.target[support], np.array(signs, float), st.corr[np.ix_(support, others)]]))
        u, v, shared = solved[:, 0], solved[:, 1], solved[:, 2:]
        across = st.corr[np.ix_(others, support)]
        rest, slope = st.target[others] - across @ u, across @ v
        free = 1.0 - np.einsum("ij,ji->i", across, shared) > 1e-9
        events = [(u[i] / v[i], -1, i) for i in range(len(support)) if signs[i] * v[i] < 0]
        leaving = len(events)
        for sign in (1, -1):
            reach = 1.0 - sign * slope
            events += [(sign * rest[j] / reach[j], sign, j) for j in np.flatnonzero(free & (reach > 1e-12))]
        at = max(range(len(events)), key=lambda e: events[e][0], default=None)
        lower = min(lam, events[at][0]) if at is not None else 0.0
        yield max(lower, 0.0), list(support), u, v
        if lower <= 0:
            return
        lam, (_, sign, place) = lower, events[at]
        if at < leaving:
            del support[place], signs[place]
        else:
            support.append(int(others[place]))
            signs.append(sign)


def lasso_path(m: Moments, y: str, xs: list[str], lambdas: list[float]) -> list[PenalizedFit]:
    """Exact lasso fits, zeros included: slopes are linear in the penalty between the points where the support changes."""
    st = _standardize(m, y, xs)
    fits, segments = {}, _lasso_segments(st, min(lambdas, default=0.0))
    lower, support, u, v = next(segments)
    for lam in sorted(lambdas, reverse=True):
        while lam < lower:
            lower, support, u, v = next(segments)
        beta = np.zeros(len(xs))
        beta[support] = u - lam * v
        fits[lam] = _to_original(st, lam, beta)
    return [fits[lam] for lam in lambdas]


def squared_error(m_test: Moments, y: str, xs: list[str], fit: PenalizedFit) -> float:
    """Sum of squared errors of a penalized fit over rows summarized by ``m_test``."""
    if m_test.n == 0:
        return 0.0
    w = np.zeros(len(m_test.names))
    w[m_test.index(y)] = 1.0
    for k, x in enumerate(xs):
        w[m_test.index(x)] -= fit.slopes[k]
    mean_err = float(w @ m_test.mean) - fit.intercept
    return float(w @ m_test.comoment @ w) + m_test.n * mean_err * mean_err


def cross_validate(folds: dict, names: list[str], y: str, xs: list[str], lambdas: list[float], method: str) -> list[dict]:
    """Fold-size-weighted CV error and its standard error per penalty, with the min and 1-SE choices."""
    keys = sorted(folds)
    total = Moments.empty(names)
    for k in keys:
        total = total + folds[k]
    path_fn = ridge_path if method == "ridge" else lasso_path
    errors = np.zeros((len(keys), len(lambdas)))
    sizes = np.array([folds[k].n for k in keys])
    for i, k in enumerate(keys):
        train = Moments.empty(names)
        for j in keys:
            if j != k:
                train = train + folds[j]
        fits = path_fn(train, y, xs, lambdas)
        for li, fit in enumerate(fits):
            errors[i, li] = squared_error(folds[k], y, xs, fit) / folds[k].n if folds[k].n else 0.0
    weights = sizes / sizes.sum()
    cv = weights @ errors
    kf = len(keys)
    se = np.sqrt((weights @ (errors - cv) ** 2) / max(kf - 1, 1))
    best = min(range(len(lambdas)), key=lambda i: (cv[i], -lambdas[i]))
    limit = cv[best] + se[best]
    one_se = max((i for i in range(len(lambdas)) if cv[i] <= limit), key=lambda i: lambdas[i])
    return [
        {"lambda": lambdas[i], "cv_mse": float(cv[i]), "cv_se": float(se[i]), "is_min": i == best, "is_1se": i == one_se}
        for i in range(len(lambdas))
    ]
