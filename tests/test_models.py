"""Linear models from moments, checked against closed forms, NumPy and brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import linear, penalized, subsets
from quarry.operators.moments import Moments, compute_moments, grouped_moments
from quarry.operators.polynomial import fit_basis
from quarry.operators.subsets import best_subsets_by_group
from quarry.plans import player_models, salary_models, store_models


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")


def test_simple_fit_example(tiny):
    m = compute_moments(tiny.withColumn("x2", F.col("x")), ["y", "x", "x2"])
    fit = linear.fit_ols(m, "y", ["x", "x2"])
    assert fit.intercept == pytest.approx(2.2) and fit.slopes["x"] == pytest.approx(0.6)
    assert fit.slopes["x2"] is None
    assert fit.rss == pytest.approx(2.4) and fit.r2 == pytest.approx(0.6)
    lev = [r[0] for r in tiny.orderBy("x").select(fit.leverage({"x": F.col("x")})).collect()]
    assert lev == pytest.approx([0.6, 0.3, 0.2, 0.3, 0.6])


def test_loocv_example(spark, tiny):
    basis = fit_basis(tiny, "x", 1)
    p1 = basis.values(F.col("x"))[0]
    m = compute_moments(tiny.select("y", p1.alias("p1")), ["y", "p1"])
    fit = linear.fit_ols(m, "y", ["p1"])
    e = tiny.select(((F.col("y") - fit.prediction({"p1": p1})) / (1 - fit.leverage({"p1": p1}))).alias("e")).toPandas()["e"]
    assert float((e ** 2).mean()) == pytest.approx(1.456378, abs=1e-6)


def test_full_store_model_matches_numpy(spark, sf):
    coef = {r["term"]: r for r in store_models.ols_coefficients(spark, sf).collect()}
    rows = store_models.model_rows(spark, sf).toPandas()
    design = store_models.learn_design(store_models.model_rows(spark, sf), store_models.PREDICTORS, store_models.FACTORS)
    cols = []
    for p in store_models.PREDICTORS:
        if p in design.factors:
            cols += [(rows[p] == lv).astype(float).to_numpy() for lv in design.factors[p][1:]]
        else:
            cols.append(rows[p].astype(float).to_numpy())
    x = np.column_stack([np.ones(len(rows))] + cols)
    beta, *_ = np.linalg.lstsq(x, rows["sales"].to_numpy(), rcond=None)
    resid = rows["sales"].to_numpy() - x @ beta
    sigma2 = resid @ resid / (len(rows) - x.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    terms = ["(Intercept)"] + design.terms()
    for i, t in enumerate(terms):
        assert coef[t]["estimate"] == pytest.approx(beta[i], rel=1e-7, abs=1e-9)
        assert coef[t]["std_error"] == pytest.approx(se[i], rel=1e-6)
    stats = store_models.ols_fit_statistics(spark, sf).first()
    assert stats["rss"] == pytest.approx(resid @ resid, rel=1e-9)


def test_residual_diagnostics_laws(spark, sf):
    d = store_models.residual_diagnostics(spark, sf).toPandas()
    p = store_models.ols_fit_statistics(spark, sf).first()["p"]
    assert d["leverage"].sum() == pytest.approx(p, rel=1e-9)
    assert d["residual"].sum() == pytest.approx(0.0, abs=1e-6)


def test_log_response_exact_fit_has_zero_error(spark, scratch_dir):
    from quarry.sources.tables import PLAYER_SEASONS

    # Made-up player rows for the test, with salary an exact exponential of the predictors.
    rows = []
    for i in range(1, 40):
        vals = [i % 5 + 1, i % 7 + 2, i % 3, i % 11, i % 13, i % 4, i % 6 + 1, i, i * 2 % 17, i % 9, i % 8, i % 10, i % 12, i % 14, i % 15, i % 16]
        rows.append((i, *vals[:13], "A", "E", *vals[13:], float(np.exp(0.1 * vals[6] + 0.01 * vals[0])), "A"))
    spark.createDataFrame(rows, PLAYER_SEASONS).write.parquet(f"{scratch_dir}/player_seasons.parquet")
    assert player_models.log_response_fit(spark, scratch_dir).first()["mse"] == pytest.approx(0.0, abs=1e-18)


def test_polynomial_basis_is_orthonormal(spark, sf):
    pdf = player_models.polynomial_basis(spark, sf).toPandas().pivot(index="player_id", columns="degree", values="value")
    gram = pdf.to_numpy().T @ pdf.to_numpy()
    assert np.allclose(gram, np.eye(4), atol=1e-9)
    assert np.allclose(pdf.sum().to_numpy(), 0.0, atol=1e-9)


def test_polynomial_sweep_rss_matches_numpy(spark, sf):
    rows = player_models.complete_rows(spark, sf).select("years", "salary").toPandas()
    x = (rows["years"] - rows["years"].mean()) / rows["years"].std()
    got = {r["degree"]: r["rss"] for r in player_models.polynomial_sweep(spark, sf).collect()}
    for d in (1, 2, 3, 5):
        coef = np.polynomial.polynomial.polyfit(x, rows["salary"], d)
        resid = rows["salary"] - np.polynomial.polynomial.polyval(x, coef)
        assert got[d] == pytest.approx(float(resid @ resid), rel=1e-6)
    assert all(got[d] >= got[d + 1] - 1e-6 for d in range(1, 10))


def test_loocv_job_matches_refits(spark, sf):
    rows = player_models.complete_rows(spark, sf).select("years", "salary").toPandas()
    x = rows["years"].to_numpy(float)
    y = rows["salary"].to_numpy(float)
    got = {r["degree"]: r["loocv_mse"] for r in player_models.leave_one_out_cv(spark, sf).collect()}
    xs = (x - x.mean()) / x.std()
    for d in (1, 2):
        v = np.vander(xs, d + 1)
        h = np.einsum("ij,jk,ik->i", v, np.linalg.inv(v.T @ v), v)
        e = y - v @ np.linalg.lstsq(v, y, rcond=None)[0]
        assert got[d] == pytest.approx(float(np.mean((e / (1 - h)) ** 2)), rel=1e-7)


def test_best_subsets_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 6))
    y = x @ np.array([1.0, 0.0, -2.0, 0.5, 0.0, 0.1]) + rng.normal(size=60)
    names = [f"x{i}" for i in range(6)]
    df = spark.createDataFrame([tuple(map(float, row)) + (float(v),) for row, v in zip(x, y)], ", ".join(f"{n} double" for n in names) + ", y double")
    m = compute_moments(df, ["y"] + names)
    best = best_subsets_by_group(spark, {"all": m}, "y", names)["all"]
    for k in range(1, 7):
        brute = min((linear.rss_of(m, "y", [names[i] for i in c]), c) for c in itertools.combinations(range(6), k))
        assert best[k][0] == pytest.approx(brute[0], rel=1e-9)
        assert tuple(best[k][1]) == brute[1]


def random_moments(rng, p, rows=200):
    """Moments of a target y and predictors x0 to x(p-1), some of them nearly or wholly dependent."""
    x = rng.normal(size=(rows, p)) @ (np.eye(p) + 0.3 * rng.normal(size=(p, p)))
    x[:, 1] = x[:, 0]
    x[:, 3] = x[:, 2] + 1e-3 * x[:, 3]
    data = np.column_stack([x @ rng.normal(size=p) + 5 * rng.normal(size=rows), x])
    centred = data - data.mean(axis=0)
    return Moments(["y", *[f"x{i}" for i in range(p)]], float(rows), data.mean(axis=0), centred.T @ centred)


def test_branch_and_bound_equals_full_enumeration(spark, monkeypatch):
    m = random_moments(np.random.default_rng(8), 15)
    names = m.names[1:]
    a, b, myy = subsets._standardized(m, "y", names)
    for steps in (0, 300):  # with and without open branches for the tasks
        monkeypatch.setattr(subsets, "LOCAL_NODES", steps)
        best = best_subsets_by_group(spark, {"all": m}, "y", names)["all"]
        for k in range(1, 15):
            sets = np.array([c for c in itertools.combinations(range(15), k) if not {0, 1} <= set(c)])
            if len(sets):
                assert best[k][0] == pytest.approx(subsets._batch_rss(a, b, myy, sets).min(), rel=1e-6)


def test_thirty_predictors_finish(spark):
    best = best_subsets_by_group(spark, {"all": random_moments(np.random.default_rng(9), 30)}, "y", [f"x{i}" for i in range(30)])["all"]
    assert len(best) == 30 and all(best[k + 1][0] <= best[k][0] * (1 + 1e-9) for k in range(1, 30))


def test_lasso_path_is_optimal_for_dependent_predictors():
    for seed in range(20):
        m = random_moments(np.random.default_rng(seed), 8)
        st = penalized._standardize(m, "y", m.names[1:])
        for fit in penalized.lasso_path(m, "y", m.names[1:], [100.0, *np.geomspace(10, 1e-6, 60)]):
            beta = fit.slopes * st.scale
            grad = st.target - st.corr @ beta
            assert np.all(np.abs(grad) <= fit.lam + 1e-8) and np.allclose(grad[beta != 0], fit.lam * np.sign(beta[beta != 0]), atol=1e-8)


def test_best_subsets_rss_never_rises(spark, sf):
    got = salary_models.best_subsets(spark, sf).orderBy("size").toPandas()
    assert len(got) == 19 and (np.diff(got["rss"]) <= 1e-6).all()


def test_ridge_and_lasso_extremes_and_optimality(spark, sf):
    rows = player_models.complete_rows(spark, sf)
    m = player_models.salary_moments(rows)
    xs = player_models.CANDIDATES
    ridge = penalized.ridge_path(m, "salary", xs, [1e10])[0]
    sd = np.sqrt(np.diag(m.comoment)[[m.index(x) for x in xs]] / m.n)
    assert np.all(np.abs(ridge.slopes * sd) < 1e-6 * np.sqrt(m.comoment[0, 0] / m.n))
    lams = salary_models.LAMBDAS
    fits = penalized.lasso_path(m, "salary", xs, lams)
    assert np.all(fits[0].slopes == 0.0)
    assert fits[0].intercept == pytest.approx(m.mean[m.index("salary")])
    st = penalized._standardize(m, "salary", xs)
    for fit in fits[::9]:
        beta = fit.slopes * st.scale
        grad = st.target - st.corr @ beta
        on = beta != 0
        assert np.allclose(grad[on], fit.lam * np.sign(beta[on]), rtol=1e-6, atol=1e-9 * max(fit.lam, 1))
        assert np.all(np.abs(grad[~on]) <= fit.lam * (1 + 1e-6))


def test_ridge_matches_direct_solve(spark, sf):
    rows = player_models.complete_rows(spark, sf)
    pdf = rows.select(*[player_models.candidate_columns()[c].alias(c) for c in ["salary"] + player_models.CANDIDATES]).toPandas()
    x = pdf[player_models.CANDIDATES].to_numpy()
    y = pdf["salary"].to_numpy()
    n = len(y)
    lam = 3.0
    xs = (x - x.mean(0)) / x.std(0)
    beta = np.linalg.solve(xs.T @ xs / n + lam / y.std() * np.eye(x.shape[1]), xs.T @ (y - y.mean()) / n)
    fit = penalized.ridge_path(player_models.salary_moments(rows), "salary", player_models.CANDIDATES, [lam])[0]
    assert np.allclose(fit.slopes, beta / x.std(0), rtol=1e-7)


def test_kfold_from_moments_matches_refits(spark, sf):
    rows = player_models.complete_rows(spark, sf)
    got = {r["degree"]: r["cv_mse"] for r in player_models.kfold_cross_validation(spark, sf).collect()}
    folds = player_models.hash_folds(rows, "player_id", 10, player_models.SEED).select("years", "salary", "fold").toPandas()
    x = folds["years"].to_numpy(float)
    xs = (x - x.mean()) / x.std()
    err = 0.0
    for f in range(1, 11):
        tr, te = folds["fold"] != f, folds["fold"] == f
        v = np.vander(xs, 3)
        beta = np.linalg.lstsq(v[tr], folds["salary"][tr], rcond=None)[0]
        err += float(((folds["salary"][te] - v[te] @ beta) ** 2).sum())
    assert got[2] == pytest.approx(err / len(folds), rel=1e-7)


def test_grouped_moments_merge(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("a"), (F.col("id") ** 2).alias("b"))
    parts = grouped_moments(df, ["a", "b"], ["g"])
    whole = compute_moments(df, ["a", "b"])
    merged = sum(parts.values(), start=type(whole).empty(["a", "b"]))
    assert np.allclose(merged.comoment, whole.comoment) and np.allclose(merged.mean, whole.mean)


def test_variance_inflation_second_round_drops_worst(spark, sf):
    got = player_models.variance_inflation(spark, sf).toPandas()
    first = got[got["round"] == 1]
    worst = first.loc[first["vif"].idxmax(), "variable"]
    assert worst not in set(got[got["round"] == 2]["variable"])


def test_degree_ten_basis_on_continuous_values(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.gamma(2.0, 3.0, 3000), rng.uniform(40, 60, 50)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    basis = fit_basis(df, "x", 10)
    vals = np.array([r[0] for r in df.select(basis.values(F.col("x"))).collect()])
    assert np.allclose(vals.T @ vals, np.eye(10), atol=1e-8)
    assert np.allclose(vals.sum(axis=0), 0.0, atol=1e-8)


def test_player_table_comes_back_with_its_types(spark, sf):
    """Every column of the table is an integer, but for salary and the single letters."""
    from quarry.sources.tables import read_table

    players = read_table(spark, sf, "player_seasons")
    found = {r.column: r for r in player_models.load_player_table(spark, sf).collect()}
    assert [r.column for r in sorted(found.values(), key=lambda r: r.position)] == players.columns[1:]
    texts = {"league", "division", "new_league"}
    assert {c: r.type for c, r in found.items()} == {c: "string" if c in texts else "double" if c == "salary" else "bigint" for c in players.columns[1:]}
    assert {r.n_values + r.n_missing for r in found.values()} == {players.count()}
    assert found["salary"].n_missing == players.where("salary is null").count()


def test_selection_criteria_follow_from_the_subsets(spark, sf):
    n = player_models.complete_rows(spark, sf).count()
    best = {r["size"]: r["rss"] for r in salary_models.best_subsets(spark, sf).collect()}
    tss = float(np.diag(player_models.salary_moments(player_models.complete_rows(spark, sf)).comoment)[0])
    rows = salary_models.selection_criteria(spark, sf).collect()
    assert len(rows) == 19
    for r in rows:
        assert r["adj_r2"] == pytest.approx(1 - best[r["size"]] / (n - r["size"] - 1) / (tss / (n - 1)), rel=1e-9)


def test_repeated_subset_search_has_one_best_size(spark, sf):
    rows = salary_models.subset_cross_validation(spark, sf).collect()
    assert sorted(r["size"] for r in rows) == list(range(1, 20)) and all(r["cv_mse"] > 0 for r in rows)
    assert [r["cv_mse"] for r in rows if r["best"]] == [min(r["cv_mse"] for r in rows)]
