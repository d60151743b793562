"""Jobs without reference SQL, checked against exact answers, NumPy or the laws they promise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.network import strip_port
from quarry.functions.text import word_tokens
from quarry.plans import catalog_jobs, network_jobs, player_models, salary_models, spam_models, store_models, text_jobs


def test_tcp_fanout_approx_error(spark, sf):
    exact = {r["source"]: r["n"] for r in network_jobs.tcp_host_pairs(spark, sf).groupBy("source").agg(
        F.count_distinct("destination").alias("n")).collect()}
    est = {r["source"]: r["n_destinations_est"] for r in network_jobs.tcp_fanout_approx(spark, sf).collect()}
    assert est.keys() == exact.keys()
    rel = np.array([abs(est[s] - exact[s]) / exact[s] for s in exact])
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15


def test_approx_quantiles_rank_error(spark, sf):
    values = np.sort(np.array([r[0] for r in catalog_jobs.read_table(spark, sf, "tracts").where("aland is not null").select("aland").collect()]))
    n = len(values)
    got = catalog_jobs.approx_quantiles(spark, sf).orderBy("p").collect()
    qs = [r["q"] for r in got]
    assert qs == sorted(qs)
    for r in got:
        lo, hi = np.searchsorted(values, r["q"], "left"), np.searchsorted(values, r["q"], "right")
        assert r["q"] in set(values.tolist())
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_words_bounds(spark, sf):
    words = text_jobs.corpus_lines(spark, sf).select(F.explode(word_tokens(F.col("text"))).alias("word"))
    exact = {r["word"]: r["n"] for r in words.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    est = {r["word"]: r["n_est"] for r in text_jobs.approx_top_words(spark, sf).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= est.keys()
    assert all(exact[w] >= 0.0005 * total for w in est)
    assert all(abs(est[w] - exact[w]) <= 0.0005 * total for w in est)


def test_load_ip_trace_keeps_or_quarantines_every_row(spark, odd, scratch_dir):
    clean = network_jobs.load_ip_trace(spark, odd, scratch_dir).count()
    quarantined = spark.read.parquet(f"{scratch_dir}/trace/status=quarantine").count()
    assert clean + quarantined == network_jobs.read_table(spark, odd, "ip_trace").count()
    assert spark.read.parquet(f"{scratch_dir}/trace/status=quarantine").where("reason is null").count() == 0


def test_fanout_uses_stripped_hosts(spark):
    df = spark.createDataFrame([("10.0.0.1.80",), ("10.0.0.1",)], "a string")
    assert [r[0] for r in df.select(strip_port(F.col("a"))).collect()] == ["10.0.0.1", "10.0.0"]


def _players(spark, sf):
    return player_models.complete_rows(spark, sf).toPandas()


def test_univariate_fits_match_sql(spark, sf, duck_sf):
    ref = duck_sf.execute(player_models.UNIVARIATE_FITS_SQL).df().set_index("variable")
    got = player_models.univariate_regressions(spark, sf).toPandas().set_index("variable")
    for col in ("intercept", "slope", "r2"):
        assert np.allclose(got.loc[ref.index, col], ref[col], rtol=1e-8)
    assert np.allclose(got["t_value"], got["slope"] / got["se"])


def test_multiple_coefficients_and_vif_match_numpy(spark, sf):
    rows = _players(spark, sf)
    x = rows[player_models.NUMERIC].to_numpy(float)
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), rows["salary"].to_numpy(float), rcond=None)[0]
    got = player_models.compare_coefficients(spark, sf).toPandas()
    multiple = got[got["method"] == "multiple"].set_index("variable")["coefficient"]
    assert np.allclose(multiple[player_models.NUMERIC], beta[1:], rtol=1e-6)
    vif = np.diag(np.linalg.inv(np.corrcoef(x, rowvar=False)))
    first = player_models.variance_inflation(spark, sf).toPandas().query("round == 1").set_index("variable")["vif"]
    assert np.allclose(first[player_models.NUMERIC], vif, rtol=1e-6)


def test_ols_by_group_matches_numpy(spark, sf):
    rows = _players(spark, sf)
    got = player_models.ols_by_group(spark, sf).toPandas()
    for (league, division), part in rows.groupby(["league", "division"]):
        x = np.column_stack([np.ones(len(part)), part[player_models.GROUP_TERMS].to_numpy(float)])
        beta = np.linalg.lstsq(x, part["salary"].to_numpy(float), rcond=None)[0]
        mine = got[(got["league"] == league) & (got["division"] == division)].set_index("term")["estimate"]
        assert np.allclose(mine[["(Intercept)"] + player_models.GROUP_TERMS], beta, rtol=1e-6)


def test_forward_selection_matches_greedy_numpy(spark, sf):
    pdf = player_models.complete_rows(spark, sf).select(
        *[c.alias(n) for n, c in player_models.candidate_columns().items()]).toPandas()
    y = pdf["salary"].to_numpy()

    def rss(cols):
        x = np.column_stack([np.ones(len(y))] + [pdf[c].to_numpy() for c in cols])
        r = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return float(r @ r)

    chosen, path = [], []
    for _ in range(5):
        best = min((rss(chosen + [c]), i, c) for i, c in enumerate(player_models.CANDIDATES) if c not in chosen)
        chosen.append(best[2])
        path.append(best)
    got = salary_models.forward_selection(spark, sf).orderBy("size").collect()[:5]
    assert [r["added"] for r in got] == [p[2] for p in path]
    assert np.allclose([r["rss"] for r in got], [p[0] for p in path], rtol=1e-8)


def test_select_lambda_laws(spark, sf):
    for job in (salary_models.select_lambda_ridge, salary_models.select_lambda_lasso):
        got = job(spark, sf).toPandas()
        assert len(got) == 100 and got["is_min"].sum() == 1 and got["is_1se"].sum() == 1
        lam_min = got.loc[got["is_min"], "lambda"].item()
        lam_1se = got.loc[got["is_1se"], "lambda"].item()
        assert lam_1se >= lam_min
        row = got.loc[got["is_min"]].iloc[0]
        assert got.loc[got["is_1se"], "cv_mse"].item() <= row["cv_mse"] + row["cv_se"] + 1e-9


def test_penalized_holdout_laws(spark, sf):
    got = salary_models.penalized_holdout(spark, sf).toPandas()
    assert set(zip(got["method"], got["choice"])) == {("ridge", "min"), ("ridge", "1se"), ("lasso", "min"), ("lasso", "1se")}
    assert (got["test_mse"] > 0).all()
    assert all(any(abs(lam - v) <= 1e-9 * v for v in salary_models.LAMBDAS) for lam in got["lambda"])
    assert (got.loc[got["method"] == "ridge", "n_nonzero"] == 19).all()


def test_holdout_mse_matches_predictions(spark, sf):
    pred = store_models.ols_predict(spark, sf).toPandas().set_index("store_id")
    sales = store_models.model_rows(spark, sf).select("store_id", "sales").toPandas().set_index("store_id")["sales"]
    err = (sales.loc[pred.index] - pred["prediction"]) ** 2
    got = store_models.holdout_mse(spark, sf).toPandas().set_index("split")
    assert got.loc["all", "mse"] == pytest.approx(err.mean())
    assert got.loc["test", "mse"] == pytest.approx(err[pred["split"] == "test"].mean())


def test_threshold_jobs_agree_with_probabilities(spark, sf):
    probs = spam_models.logistic_predict(spark, sf).toPandas().set_index("msg_id")["prob"]
    labels = spam_models.messages(spark, sf).select("msg_id", "is_spam").toPandas().set_index("msg_id")["is_spam"]
    rates = spam_models.error_rates(spark, sf).toPandas().set_index("threshold")
    for t in (0.5, 0.35, 0.17):
        pred = (probs > t).astype(int)
        assert rates.loc[t, "tp"] == int(((pred == 1) & (labels.loc[pred.index] == 1)).sum())
    cm = spam_models.confusion_matrix(spark, sf).toPandas().set_index(["predicted", "actual"])["n"]
    assert cm.sum() == len(probs)
    assert cm.loc[(1, 1)] == rates.loc[0.5, "tp"] and cm.loc[(0, 1)] == rates.loc[0.5, "fn"]


def _store_design(spark, sf):
    rows = store_models.model_rows(spark, sf)
    design = store_models.learn_design(rows, store_models.PREDICTORS, store_models.FACTORS)
    pdf = rows.toPandas()
    cols = {}
    for p in store_models.PREDICTORS:
        if p in design.factors:
            for lv in design.factors[p][1:]:
                cols[f"{p}{lv}"] = (pdf[p] == lv).astype(float).to_numpy()
        else:
            cols[p] = pdf[p].astype(float).to_numpy()
    return pdf, design, cols


def test_stepwise_aic_values_match_numpy(spark, sf):
    pdf, design, cols = _store_design(spark, sf)
    groups = dict(design.term_groups())
    y = pdf["sales"].to_numpy()
    n = len(y)

    def aic(present):
        x = np.column_stack([np.ones(n)] + [cols[t] for p in store_models.PREDICTORS if p in present for t in groups[p]])
        r = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return n * np.log(r @ r / n) + 2 * x.shape[1]

    steps = store_models.stepwise_aic(spark, sf).orderBy("step").collect()
    present = list(store_models.PREDICTORS)
    assert steps[0]["aic"] == pytest.approx(aic(present), rel=1e-9)
    for s in steps[1:]:
        present = [p for p in present if p != s["term"]] if s["action"] == "drop" else present + [s["term"]]
        assert s["aic"] == pytest.approx(aic(present), rel=1e-9)
    assert all(steps[i]["aic"] < steps[i - 1]["aic"] for i in range(1, len(steps)))


def test_backward_elimination_rss_never_falls(spark, sf):
    got = salary_models.backward_elimination(spark, sf).orderBy(F.col("size").desc()).toPandas()
    assert list(got["size"]) == list(range(19, 0, -1)) and got["removed"].iloc[0] is None
    assert (np.diff(got["rss"]) >= -1e-6).all()
    assert all(len(v) == s for v, s in zip(got["variables"], got["size"]))


def test_sales_scenarios_match_model(spark, sf):
    coef = store_models.ols_coefficients(spark, sf).toPandas().set_index("term")["estimate"].fillna(0.0)
    rows = store_models.model_rows(spark, sf).toPandas()
    base = coef["(Intercept)"] + coef["comp_price"] * rows["comp_price"].mean() + coef["income"] * rows["income"].median()
    base += sum(coef[k] * v for k, v in store_models.SCENARIO_CONSTANTS.items())
    base += coef.get("urbanYes", 0.0) + coef.get("usYes", 0.0)
    got = store_models.sales_scenarios(spark, sf).toPandas().set_index("shelve_loc")["prediction"]
    assert got["Bad"] == pytest.approx(base)
    assert got["Good"] == pytest.approx(base + coef.get("shelve_locGood", 0.0))
    assert got["Medium"] == pytest.approx(base + coef.get("shelve_locMedium", 0.0))


def test_subset_validation_laws(spark, sf):
    got = store_models.subset_validation(spark, sf).orderBy("size").toPandas()
    assert (np.diff(got["train_rss"]) <= 1e-6).all() and (got["test_mse"] > 0).all()
    assert all(len(v) == s for v, s in zip(got["variables"], got["size"]))
