"""Classifier fits and evaluation against NumPy and hand-computed cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import classification as clf
from quarry.plans import spam_models
from quarry.sources.tables import MAIL_FEATURES


def _labelled(spark):
    return spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "s double, y int")


def test_error_rates_example(spark):
    row = clf.threshold_counts(_labelled(spark), F.col("s"), F.col("y"), [0.5])[0]
    assert row[6] == 0.0 and row[7] == 0.5


def test_auc_example_with_ties(spark):
    assert clf.auc(_labelled(spark), F.col("s"), F.col("y")) == (2, 2, 0.875)


def test_logistic_matches_newton(spark, sf):
    rows = spam_models.messages(spark, sf).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[MAIL_FEATURES].to_numpy(float)])
    y = rows["is_spam"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        beta = beta + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
    fit = {r["term"]: r for r in spam_models.logistic_fit(spark, sf).collect()}
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * w[:, None]))))
    for i, term in enumerate(["(Intercept)"] + MAIL_FEATURES):
        assert fit[term]["estimate"] == pytest.approx(beta[i], rel=1e-5, abs=1e-7)
        assert fit[term]["std_error"] == pytest.approx(se[i], rel=1e-4)
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert fit["(Intercept)"]["residual_deviance"] == pytest.approx(dev, rel=1e-8)
    assert fit["(Intercept)"]["aic"] == pytest.approx(dev + 56, rel=1e-8)


def test_lda_posterior_matches_numpy(spark, sf):
    rows = spam_models.messages(spark, sf).toPandas()
    x = rows[MAIL_FEATURES].to_numpy(float)
    y = rows["is_spam"].to_numpy()
    mu0, mu1 = x[y == 0].mean(0), x[y == 1].mean(0)
    pooled = ((x[y == 0] - mu0).T @ (x[y == 0] - mu0) + (x[y == 1] - mu1).T @ (x[y == 1] - mu1)) / (len(y) - 2)
    w = np.linalg.solve(pooled, mu1 - mu0)
    eta = x @ w - 0.5 * (mu0 + mu1) @ w + np.log((y == 1).mean() / (y == 0).mean())
    expected = 1 / (1 + np.exp(-eta))
    got = spam_models.lda_classify(spark, sf).toPandas().set_index("msg_id").loc[rows["msg_id"], "posterior"].to_numpy()
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-9)


def test_naive_bayes_matches_numpy(spark, sf):
    rows = spam_models.messages(spark, sf).toPandas()
    x = rows[MAIL_FEATURES].to_numpy(float)
    y = rows["is_spam"].to_numpy()
    logp = []
    for c in (0, 1):
        mu, var = x[y == c].mean(0), x[y == c].var(0, ddof=1)
        logp.append(np.log((y == c).mean()) - 0.5 * np.sum(np.log(2 * np.pi * var) + (x - mu) ** 2 / var, axis=1))
    expected = 1 / (1 + np.exp(np.clip(logp[0] - logp[1], -700, 700)))
    got = spam_models.naive_bayes_classify(spark, sf).toPandas().set_index("msg_id").loc[rows["msg_id"], "posterior"].to_numpy()
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-9)


def test_naive_bayes_null_on_zero_variance(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 0), (2.0, 1), (3.0, 1)], "a double, y int")
    model = clf.naive_bayes_fit(df, "y", ["a"])
    assert df.select(model.posterior()).first()[0] is None


def test_report_laws(spark, sf):
    got = spam_models.spam_classifier_report(spark, sf).toPandas()
    n = spam_models.messages(spark, sf).count()
    assert ((got[["tp", "fp", "tn", "fn"]].sum(axis=1)) == n - n // 2).all()
    assert got.groupby("method")["auc"].nunique().eq(1).all() and got["auc"].between(0, 1).all()


def test_decisions_follow_from_probabilities(spark, sf):
    prob = {r["msg_id"]: r["prob"] for r in spam_models.logistic_predict(spark, sf).collect()}
    decisions = spam_models.classify_threshold(spark, sf).collect()
    assert len(decisions) == 3 * len(prob) and {r["threshold"] for r in decisions} == {0.5, 0.35, 0.17}
    assert all(r["predicted"] == int(prob[r["msg_id"]] > r["threshold"]) for r in decisions)
