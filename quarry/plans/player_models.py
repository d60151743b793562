"""Player salaries: descriptive statistics, resampling, polynomial fits and linear models.

Models use the complete player rows (no missing value in any column). All
linear fits come from moments, so each model costs one aggregate whatever
the number of rows, and only p x p matrices reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linear
from quarry.operators.distributions import normal_quantile
from quarry.operators.moments import Moments, compute_moments, grouped_moments, moment_columns
from quarry.operators.polynomial import fit_basis
from quarry.operators.sampling import assign_folds as hash_folds
from quarry.operators.sampling import bootstrap_replicate_means, exact_split
from quarry.operators.stats import exact_quantiles
from quarry.plans.common import output_folder
from quarry.sources.readers import read_table as read_text_table
from quarry.sources.sinks import write_named_rows, write_table
from quarry.sources.storage import ship_package
from quarry.sources.tables import PLAYER_SEASONS, read_table

NUMERIC = [
    "at_bat", "hits", "hm_run", "runs", "rbi", "walks", "years", "c_at_bat", "c_hits", "c_hm_run",
    "c_runs", "c_rbi", "c_walks", "put_outs", "assists", "errors",
]
# The 19 salary-model candidates in their fixed order; three are 0/1 dummies of factor levels.
CANDIDATES = [
    "at_bat", "hits", "hm_run", "runs", "rbi", "walks", "years", "c_at_bat", "c_hits", "c_hm_run",
    "c_runs", "c_rbi", "c_walks", "leagueN", "divisionW", "put_outs", "assists", "errors", "new_leagueN",
]
DUMMIES = {"leagueN": ("league", "N"), "divisionW": ("division", "W"), "new_leagueN": ("new_league", "N")}
SEED = 1


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")


def load_player_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The columns of the player table after a trip through a text file with row names, with the types found there.

    The loaded rows are written as a typed table.
    """
    folder = output_folder(spark, "load_player_table", out_dir)
    write_named_rows(read_table(spark, data_dir, "player_seasons"), f"{folder}/players.txt", "player_id")
    loaded = write_table(read_text_table(spark, f"{folder}/players.txt"), f"{folder}/table")
    columns = [c for c in loaded.dtypes if c[0] != "row_name"]
    counts = loaded.agg(F.count("*").alias("rows"), *[F.count(f"`{name}`").alias(f"n{i}") for i, (name, _) in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column"), F.lit(kind).alias("type"), F.col(f"n{i}").alias("n_values"),
                 (F.col("rows") - F.col(f"n{i}")).alias("n_missing")) for i, (name, kind) in enumerate(columns)])))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows with no missing value."""
    return players(spark, data_dir).dropna(how="any")


def candidate_columns() -> dict:
    cols = {"salary": F.col("salary").cast("double")}
    for c in CANDIDATES:
        if c in DUMMIES:
            src, level = DUMMIES[c]
            cols[c] = (F.col(src) == F.lit(level)).cast("double")
        else:
            cols[c] = F.col(c).cast("double")
    return cols


def salary_moments(rows: DataFrame) -> Moments:
    return compute_moments(rows, candidate_columns())


def complete_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows complete in every column, all columns unchanged."""
    return complete_rows(spark, data_dir)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, linearly interpolated quantiles of salary."""
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    qs = exact_quantiles(players(spark, data_dir), ["salary"], probs)["salary"]
    return spark.createDataFrame(list(zip(probs, qs)), "p double, q double")


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Players whose salary is strictly above q3 + k * (q3 - q1)."""
    rows = players(spark, data_dir).where(F.col("salary").isNotNull())
    q1, q3 = exact_quantiles(rows, ["salary"], [0.25, 0.75])["salary"]
    if q1 is None:
        return spark.createDataFrame([], "player_id bigint, salary double, fence double")
    fence = q3 + k * (q3 - q1)
    return rows.where(F.col("salary") > F.lit(fence)).select("player_id", "salary", F.lit(fence).alias("fence"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 17 numeric player columns."""
    cols = NUMERIC + ["salary"]
    rows = players(spark, data_dir).dropna(subset=cols)
    m = compute_moments(rows, cols)
    d = np.sqrt(np.diag(m.comoment))
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(m.comoment[i, j] / (d[i] * d[j])) if d[i] > 0 and d[j] > 0 else None
            out.append((a, b, 1.0 if (i == j and r is not None) else r))
    return spark.createDataFrame(out, "a string, b string, r double")


def mean_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and standard error of the mean salary."""
    s = F.col("salary")
    return players(spark, data_dir).agg(
        F.count(s).alias("n"), F.avg(s).alias("mean"),
        F.when(F.count(s) >= 2, F.stddev_samp(s)).alias("sd"),
        F.when(F.count(s) >= 2, F.stddev_samp(s) / F.sqrt(F.count(s))).alias("se"),
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded split of complete players: exactly floor(n/2) 'train' rows, the rest 'test'."""
    rows = complete_rows(spark, data_dir).select("player_id")
    n = rows.count()
    return exact_split(rows, "player_id", n // 2, seed).select("player_id", "split")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Seeded fold in 1..k for each complete player, drawn independently per row."""
    return hash_folds(complete_rows(spark, data_dir).select("player_id"), "player_id", k, seed)


def _bootstrap(spark: SparkSession, data_dir: str, replicates: int, seed: int) -> tuple[float, float, float]:
    rows = players(spark, data_dir).where(F.col("salary").isNotNull())
    estimate = rows.agg(F.avg("salary")).first()[0]
    reps = bootstrap_replicate_means(rows, "salary", replicates, seed)
    r = reps.agg(F.avg("mean").alias("m"), F.stddev_samp("mean").alias("sd")).first()
    return estimate, r["m"] - estimate, r["sd"]


def bootstrap_mean(spark: SparkSession, data_dir: str, replicates: int = 5000, seed: int = SEED) -> DataFrame:
    """Bootstrap estimate, bias and standard error of the mean salary."""
    est, bias, se = _bootstrap(spark, data_dir, replicates, seed)
    return spark.createDataFrame([(est, bias, se, replicates)], "estimate double, bias double, se double, replicates int")


def bootstrap_ci(spark: SparkSession, data_dir: str, replicates: int = 1000, level: float = 0.95, seed: int = SEED) -> DataFrame:
    """Normal bootstrap interval (estimate - bias) -/+ z * se for the mean salary."""
    est, bias, se = _bootstrap(spark, data_dir, replicates, seed)
    z = normal_quantile(0.5 + level / 2)
    centre = est - bias
    return spark.createDataFrame([(level, centre - z * se, centre + z * se)], "level double, lower double, upper double")


def polynomial_basis(spark: SparkSession, data_dir: str, degree: int = 4) -> DataFrame:
    """Orthonormal polynomials of degree 1..d in years, learned on the complete players."""
    rows = complete_rows(spark, data_dir)
    basis = fit_basis(rows, "years", degree)
    return rows.select("player_id", F.posexplode(basis.values(F.col("years"))).alias("pos", "value")).select(
        "player_id", (F.col("pos") + 1).cast("int").alias("degree"), "value"
    )


def univariate_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple regression of salary on each numeric predictor, with slope inference and R squared."""
    m = compute_moments(complete_rows(spark, data_dir), ["salary"] + NUMERIC)
    out = []
    for x in NUMERIC:
        fit = linear.fit_ols(m, "salary", [x])
        table = fit.coefficient_table()
        _, slope, se, t, p = table[1]
        out.append((x, int(m.n), fit.intercept, slope, se, t, p, fit.r2))
    return spark.createDataFrame(
        out, "variable string, n bigint, intercept double, slope double, se double, t_value double, p_value double, r2 double"
    )


def compare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predictor's simple-regression slope beside its multiple-regression coefficient."""
    m = compute_moments(complete_rows(spark, data_dir), ["salary"] + NUMERIC)
    out = [("simple", x, linear.fit_ols(m, "salary", [x]).slopes[x]) for x in NUMERIC]
    multiple = linear.fit_ols(m, "salary", NUMERIC)
    out += [("multiple", x, multiple.slopes[x]) for x in NUMERIC]
    return spark.createDataFrame(out, "method string, variable string, coefficient double")


def log_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of log salary; the error is measured after back-transforming with exp."""
    rows = complete_rows(spark, data_dir).where(F.col("salary") > 0)
    cols = {"log_salary": F.log(F.col("salary")), **{x: F.col(x).cast("double") for x in NUMERIC}}
    m = compute_moments(rows, cols)
    fit = linear.fit_ols(m, "log_salary", NUMERIC)
    pred = F.exp(fit.prediction({x: F.col(x).cast("double") for x in NUMERIC}))
    mse = rows.agg(F.avg((F.col("salary") - pred) ** 2)).first()[0]
    return spark.createDataFrame([(int(m.n), fit.rss, fit.r2, mse)], "n bigint, rss_log double, r2_log double, mse double")


def _poly_columns(degree: int) -> dict:
    return {f"p{d}": F.get(F.col("_p"), d - 1) for d in range(1, degree + 1)}


def polynomial_sweep(spark: SparkSession, data_dir: str, max_degree: int = 10) -> DataFrame:
    """Salary on polynomials of years for degrees 1..10: RSS, R squared and the top term's p-value."""
    from quarry.operators.distributions import t_two_sided

    rows = complete_rows(spark, data_dir)
    basis = fit_basis(rows, "years", max_degree)
    rows = rows.select("salary", basis.values(F.col("years"), max_degree).alias("_p"))
    vals = F.col("_p")
    y = F.col("salary")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar"), F.var_pop(y).alias("vy")]
    aggs += [F.sum(y * F.get(vals, d)).alias(f"c{d + 1}") for d in range(max_degree)]
    r = rows.agg(*aggs).first()
    n = r["n"]
    tss = r["vy"] * n
    out, explained = [], 0.0
    for d in range(1, max_degree + 1):
        c = r[f"c{d}"]
        explained += c * c
        rss = max(tss - explained, 0.0)
        dfr = n - d - 1
        p = t_two_sided(c / math.sqrt(rss / dfr), dfr) if dfr > 0 and rss > 0 else None
        out.append((d, rss, 1.0 - rss / tss if tss > 0 else None, p))
    return spark.createDataFrame(out, "degree int, rss double, r2 double, top_p_value double")


def leave_one_out_cv(spark: SparkSession, data_dir: str, max_degree: int = 4) -> DataFrame:
    """Leave-one-out error of polynomial salary fits, from one fit per degree via leverages."""
    rows = complete_rows(spark, data_dir)
    basis = fit_basis(rows, "years", max_degree)
    rows = rows.select("salary", basis.values(F.col("years"), max_degree).alias("_p"))
    vals = F.col("_p")
    y = F.col("salary")
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar"),
                 *[F.sum(y * F.get(vals, d)).alias(f"c{d + 1}") for d in range(max_degree)]).first()
    n = r["n"]
    aggs = []
    for d in range(1, max_degree + 1):
        fitted = F.lit(r["ybar"])
        lev = F.lit(1.0 / n)
        for j in range(d):
            fitted = fitted + F.lit(r[f"c{j + 1}"]) * F.get(vals, j)
            lev = lev + F.get(vals, j) * F.get(vals, j)
        aggs.append(F.avg(((y - fitted) / (F.lit(1.0) - lev)) ** 2).alias(f"d{d}"))
    e = rows.agg(*aggs).first()
    return spark.createDataFrame([(d, e[f"d{d}"]) for d in range(1, max_degree + 1)], "degree int, loocv_mse double")


def kfold_cross_validation(spark: SparkSession, data_dir: str, max_degree: int = 10, k: int = 10, seed: int = SEED) -> DataFrame:
    """K-fold error (weighted by fold size) of polynomial salary fits, degrees 1..10."""
    rows = hash_folds(complete_rows(spark, data_dir), "player_id", k, seed)
    basis = fit_basis(rows, "years", max_degree)
    rows = rows.select("fold", "salary", basis.values(F.col("years"), max_degree).alias("_p"))
    cols = {"salary": F.col("salary").cast("double"), **_poly_columns(max_degree)}
    folds = grouped_moments(rows, cols, ["fold"])
    names = list(cols)
    n = sum(m.n for m in folds.values())
    out = []
    for d in range(1, max_degree + 1):
        terms = [f"p{j}" for j in range(1, d + 1)]
        sse = 0.0
        for f, test in folds.items():
            train = Moments.empty(names)
            for g, part in folds.items():
                if g != f:
                    train = train + part
            sse += linear.squared_error_on(test, "salary", linear.fit_ols(train, "salary", terms))
        out.append((d, sse / n))
    return spark.createDataFrame(out, "degree int, cv_mse double")


def variance_inflation(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """VIF of each numeric predictor; recomputed once without the worst one when it exceeds the threshold."""
    m = compute_moments(complete_rows(spark, data_dir), NUMERIC)

    def vifs(cols: list[str]) -> list[float | None]:
        out = []
        for x in cols:
            fit = linear.fit_ols(m, x, [c for c in cols if c != x])
            r2 = fit.r2
            out.append(None if r2 is None or r2 >= 1.0 - 1e-15 else 1.0 / (1.0 - r2))
        return out

    first = vifs(NUMERIC)
    rows = [(1, x, v) for x, v in zip(NUMERIC, first)]
    scored = [(v if v is not None else math.inf, -i) for i, v in enumerate(first)]
    worst_v, neg_i = max(scored)
    if worst_v > threshold:
        keep = [x for i, x in enumerate(NUMERIC) if i != -neg_i]
        rows += [(2, x, v) for x, v in zip(keep, vifs(keep))]
    return spark.createDataFrame(rows, "round int, variable string, vif double")


GROUP_TERMS = ["years", "hits", "walks"]


def _group_fits(names: list[str], keys: list[str]):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from quarry.operators.linear import INTERCEPT, fit_ols
        from quarry.operators.moments import _from_row

        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                m = _from_row(names, rec)
                n = int(rec["_n"])
                est = {t: None for t in [INTERCEPT] + GROUP_TERMS}
                if n >= len(GROUP_TERMS) + 1:
                    fit = fit_ols(m, "salary", GROUP_TERMS)
                    est[INTERCEPT] = fit.intercept
                    est.update(fit.slopes)
                for t, v in est.items():
                    out.append({**{k: rec[k] for k in keys}, "term": t, "n": n, "estimate": v})
            yield pd.DataFrame(out, columns=keys + ["term", "n", "estimate"])

    return solve


def ols_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One salary regression on years, hits and walks per (league, division).

    Moments are aggregated per group on the executors and each group's small
    solve runs there too, so the number of groups is not limited by the driver.
    """
    keys = ["league", "division"]
    names = ["salary"] + GROUP_TERMS
    ship_package(spark)
    cols = {c: F.col(c).cast("double") for c in names}
    grouped = complete_rows(spark, data_dir).groupBy(*keys).agg(*moment_columns(cols))
    return grouped.mapInPandas(
        _group_fits(names, keys), "league string, division string, term string, n bigint, estimate double"
    )


_COMPLETE_SQL = "(SELECT * FROM player_seasons WHERE " + " AND ".join(
    f"{f.name} IS NOT NULL" for f in PLAYER_SEASONS.fields
) + ")"

COMPLETE_PLAYERS_SQL = f"SELECT * FROM {_COMPLETE_SQL}"

MEAN_STANDARD_ERROR_SQL = """
SELECT count(salary) AS n, avg(salary) AS mean,
       CASE WHEN count(salary) >= 2 THEN stddev_samp(salary) END AS sd,
       CASE WHEN count(salary) >= 2 THEN stddev_samp(salary) / sqrt(count(salary)) END AS se
FROM player_seasons
"""

COLUMN_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({p} AS DOUBLE) AS p, quantile_cont(salary, {p}) AS q FROM player_seasons"
    for p in ("0.0", "0.05", "0.25", "0.5", "0.75", "0.95", "1.0")
)

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM player_seasons)
SELECT player_id, salary, q3 + 1.5 * (q3 - q1) AS fence FROM player_seasons, q WHERE salary > q3 + 1.5 * (q3 - q1)
"""

_SIMPLE_FIT_SQL = """
SELECT '{x}' AS variable, count(*) AS n, regr_intercept(salary, {x}) AS intercept, regr_slope(salary, {x}) AS slope,
       regr_r2(salary, {x}) AS r2
FROM {rows}
"""

UNIVARIATE_FITS_SQL = "\nUNION ALL\n".join(_SIMPLE_FIT_SQL.format(x=x, rows=_COMPLETE_SQL) for x in NUMERIC)

_CORR_COLUMNS = NUMERIC + ["salary"]

CORRELATION_MATRIX_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_COLUMNS)}
  FROM player_seasons WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _CORR_COLUMNS)}
),
l AS (UNPIVOT r ON {", ".join(_CORR_COLUMNS)} INTO NAME col VALUE x)
SELECT l1.col AS a, l2.col AS b, CASE WHEN l1.col = l2.col THEN 1.0::DOUBLE ELSE corr(l1.x, l2.x) END AS r
FROM l l1 JOIN l l2 ON l1.rid = l2.rid GROUP BY l1.col, l2.col
"""
