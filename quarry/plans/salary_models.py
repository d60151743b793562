"""Salary model selection: best subsets, greedy paths, cross-validation, ridge and lasso.

Every search works from moments: one aggregate over the complete player rows
(or one per fold or split), after which subset RSS values, penalized paths
and held-out errors are all computed from p x p matrices. The number of table
scans therefore does not grow with the number of subsets, folds or penalties.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linear, penalized
from quarry.operators.moments import Moments, grouped_moments
from quarry.operators.sampling import assign_folds, exact_split
from quarry.operators.subsets import best_subsets_by_group
from quarry.plans.player_models import CANDIDATES, SEED, candidate_columns, complete_rows, salary_moments

LAMBDAS = penalized.log_grid(1e10, 1e-2, 100)
FOLDS = 10


def _best(spark: SparkSession, m: Moments) -> dict[int, tuple[float, list[str]]]:
    found = best_subsets_by_group(spark, {"all": m}, "salary", CANDIDATES)["all"]
    return {k: (rss, [CANDIDATES[i] for i in idx]) for k, (rss, idx) in found.items()}


def best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-RSS set of predictors of every size, by exhaustive search."""
    m = salary_moments(complete_rows(spark, data_dir))
    tss = m.comoment[m.index("salary"), m.index("salary")]
    rows = []
    for k, (_, v) in sorted(_best(spark, m).items()):
        rss = linear.fit_ols(m, "salary", v).rss
        rows.append((k, v, float(rss), float(1.0 - rss / tss)))
    return spark.createDataFrame(rows, "size int, variables array<string>, rss double, r2 double")


def selection_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted R squared, Cp, AIC and BIC of each best subset, flagging each criterion's choice."""
    m = salary_moments(complete_rows(spark, data_dir))
    n = m.n
    tss = m.comoment[m.index("salary"), m.index("salary")]
    full = linear.fit_ols(m, "salary", CANDIDATES)
    sigma2_full = full.rss / (n - len(CANDIDATES) - 1)
    stats = []
    for k, (_, v) in sorted(_best(spark, m).items()):
        rss = linear.fit_ols(m, "salary", v).rss
        p = k + 1
        r2 = 1.0 - rss / tss
        stats.append((k, float(1.0 - (1.0 - r2) * (n - 1) / (n - p)), float(rss / sigma2_full - n + 2 * p),
                      float(n * math.log(rss / n) + 2 * p), float(n * math.log(rss / n) + p * math.log(n))))
    best_adj = max(stats, key=lambda s: (s[1], -s[0]))[0]
    best_cp = min(stats, key=lambda s: (s[2], s[0]))[0]
    best_aic = min(stats, key=lambda s: (s[3], s[0]))[0]
    best_bic = min(stats, key=lambda s: (s[4], s[0]))[0]
    rows = [(k, a, c, ai, bi, k == best_adj, k == best_cp, k == best_aic, k == best_bic) for k, a, c, ai, bi in stats]
    return spark.createDataFrame(
        rows, "size int, adj_r2 double, cp double, aic double, bic double, best_adj_r2 boolean, best_cp boolean, "
        "best_aic boolean, best_bic boolean",
    )


def _in_order(chosen: set[str]) -> list[str]:
    return [c for c in CANDIDATES if c in chosen]


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward path: each step adds the candidate giving the smallest RSS."""
    m = salary_moments(complete_rows(spark, data_dir))
    chosen: set[str] = set()
    rows = []
    for size in range(1, len(CANDIDATES) + 1):
        options = [(linear.rss_of(m, "salary", _in_order(chosen | {c})), i, c) for i, c in enumerate(CANDIDATES) if c not in chosen]
        rss, _, added = min(options)
        chosen.add(added)
        rows.append((size, added, _in_order(chosen), rss))
    return spark.createDataFrame(rows, "size int, added string, variables array<string>, rss double")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy backward path: from all candidates, drop the one whose removal raises RSS least."""
    m = salary_moments(complete_rows(spark, data_dir))
    chosen = set(CANDIDATES)
    rows = [(len(chosen), None, _in_order(chosen), linear.rss_of(m, "salary", CANDIDATES))]
    while len(chosen) > 1:
        options = [(linear.rss_of(m, "salary", _in_order(chosen - {c})), i, c) for i, c in enumerate(CANDIDATES) if c in chosen]
        rss, _, removed = min(options)
        chosen.discard(removed)
        rows.append((len(chosen), removed, _in_order(chosen), rss))
    return spark.createDataFrame(rows, "size int, removed string, variables array<string>, rss double")


def _fold_moments(rows: DataFrame, k: int = FOLDS, seed: int = SEED) -> dict:
    folded = assign_folds(rows, "player_id", k, seed)
    return {key[0]: m for key, m in grouped_moments(folded, candidate_columns(), ["fold"]).items()}


def subset_cross_validation(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Best-subset selection repeated inside each fold; unweighted mean of fold errors per size."""
    folds = _fold_moments(complete_rows(spark, data_dir), k)
    names = list(candidate_columns())
    train = {}
    for f in folds:
        total = Moments.empty(names)
        for g, part in folds.items():
            if g != f:
                total = total + part
        train[f] = total
    best = best_subsets_by_group(spark, train, "salary", CANDIDATES)
    errors: dict[int, list[float]] = {}
    for f, by_size in best.items():
        for size, (_, idx) in by_size.items():
            fit = linear.fit_ols(train[f], "salary", [CANDIDATES[i] for i in idx])
            errors.setdefault(size, []).append(linear.squared_error_on(folds[f], "salary", fit) / folds[f].n)
    cv = {s: sum(v) / len(v) for s, v in errors.items()}
    best_size = min(cv, key=lambda s: (cv[s], s))
    return spark.createDataFrame([(s, cv[s], s == best_size) for s in sorted(cv)], "size int, cv_mse double, best boolean")


def _path_rows(fits: list[penalized.PenalizedFit]) -> list[tuple]:
    rows = []
    for fit in fits:
        rows.append((fit.lam, linear.INTERCEPT, fit.intercept))
        rows += [(fit.lam, c, float(fit.slopes[i])) for i, c in enumerate(CANDIDATES)]
    return rows


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients of salary at 100 log-spaced penalties."""
    m = salary_moments(complete_rows(spark, data_dir))
    fits = penalized.ridge_path(m, "salary", CANDIDATES, LAMBDAS)
    return spark.createDataFrame(_path_rows(fits), "lambda double, term string, estimate double")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients of salary, with exact zeros, at 100 log-spaced penalties."""
    m = salary_moments(complete_rows(spark, data_dir))
    fits = penalized.lasso_path(m, "salary", CANDIDATES, LAMBDAS)
    return spark.createDataFrame(_path_rows(fits), "lambda double, term string, estimate double")


def _select(spark: SparkSession, rows: DataFrame, method: str) -> list[dict]:
    folds = _fold_moments(rows)
    return penalized.cross_validate(folds, list(candidate_columns()), "salary", CANDIDATES, LAMBDAS, method)


def select_lambda_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold error curve of ridge fits, its best penalty and the one-standard-error penalty."""
    curve = _select(spark, complete_rows(spark, data_dir), "ridge")
    return spark.createDataFrame(
        [(c["lambda"], c["cv_mse"], c["cv_se"], c["is_min"], c["is_1se"]) for c in curve],
        "lambda double, cv_mse double, cv_se double, is_min boolean, is_1se boolean",
    )


def select_lambda_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold error curve of lasso fits with the number of non-zero slopes of the full-data fit."""
    rows = complete_rows(spark, data_dir)
    curve = _select(spark, rows, "lasso")
    fits = penalized.lasso_path(salary_moments(rows), "salary", CANDIDATES, LAMBDAS)
    nonzero = {f.lam: int((f.slopes != 0).sum()) for f in fits}
    return spark.createDataFrame(
        [(c["lambda"], c["cv_mse"], c["cv_se"], nonzero[c["lambda"]], c["is_min"], c["is_1se"]) for c in curve],
        "lambda double, cv_mse double, cv_se double, n_nonzero int, is_min boolean, is_1se boolean",
    )


def _split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    rows = complete_rows(spark, data_dir)
    n = rows.count()
    return exact_split(rows, "player_id", n // 2, seed)


def penalized_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of ridge and lasso at the penalties chosen on the training half; refit sizes on all rows."""
    rows = _split_rows(spark, data_dir)
    train_rows = rows.where(F.col("split") == "train")
    parts = {k[0]: m for k, m in grouped_moments(rows, candidate_columns(), ["split"]).items()}
    names = list(candidate_columns())
    train_m, test_m = parts.get("train", Moments.empty(names)), parts.get("test", Moments.empty(names))
    everything = train_m + test_m
    out = []
    for method in ("ridge", "lasso"):
        curve = _select(spark, train_rows, method)
        path_fn = penalized.ridge_path if method == "ridge" else penalized.lasso_path
        for choice, flag in (("min", "is_min"), ("1se", "is_1se")):
            lam = next(c["lambda"] for c in curve if c[flag])
            fit = path_fn(train_m, "salary", CANDIDATES, [lam])[0]
            mse = penalized.squared_error(test_m, "salary", CANDIDATES, fit) / test_m.n if test_m.n else None
            refit = path_fn(everything, "salary", CANDIDATES, [lam])[0]
            out.append((method, choice, lam, mse, int((refit.slopes != 0).sum())))
    return spark.createDataFrame(out, "method string, choice string, lambda double, test_mse double, n_nonzero int")


def salary_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole salary study: split, then compare least squares, best subsets, ridge and lasso by test error.

    Least squares uses all candidates; best subsets takes the size with the
    lowest BIC on the training half; ridge and lasso take their
    cross-validated minimum-error penalties on the training half.
    """
    rows = _split_rows(spark, data_dir)
    names = list(candidate_columns())
    parts = {k[0]: m for k, m in grouped_moments(rows, candidate_columns(), ["split"]).items()}
    train_m, test_m = parts.get("train", Moments.empty(names)), parts.get("test", Moments.empty(names))
    out = []
    full = linear.fit_ols(train_m, "salary", CANDIDATES)
    out.append(("least_squares", "all candidates", len(full.kept), None,
                linear.squared_error_on(test_m, "salary", full) / test_m.n))
    best = best_subsets_by_group(spark, {"train": train_m}, "salary", CANDIDATES)["train"]
    n = train_m.n
    bic = {k: n * math.log(rss / n) + (k + 1) * math.log(n) for k, (rss, _) in best.items()}
    size = min(bic, key=lambda k: (bic[k], k))
    subset_fit = linear.fit_ols(train_m, "salary", [CANDIDATES[i] for i in best[size][1]])
    out.append(("best_subset", "lowest BIC", len(subset_fit.kept), None,
                linear.squared_error_on(test_m, "salary", subset_fit) / test_m.n))
    train_rows = rows.where(F.col("split") == "train")
    for method, path_fn in (("ridge", penalized.ridge_path), ("lasso", penalized.lasso_path)):
        curve = _select(spark, train_rows, method)
        lam = next(c["lambda"] for c in curve if c["is_min"])
        fit = path_fn(train_m, "salary", CANDIDATES, [lam])[0]
        out.append((method, "cv minimum", int((fit.slopes != 0).sum()), lam,
                    penalized.squared_error(test_m, "salary", CANDIDATES, fit) / test_m.n))
    return spark.createDataFrame(out, "method string, choice string, n_terms int, lambda double, test_mse double")
