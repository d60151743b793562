"""Binary classifiers and their evaluation.

Logistic regression uses MLlib's generalized linear model (IRLS; each
iteration is one distributed pass that aggregates X'WX). Discriminant
analysis and naive Bayes need only per-class moments. Every fitted model
scores rows as a plain column expression, so scoring stays in the JVM.
ROC curves and AUC come from per-score counts and global running sums, never
from a single-partition window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.distributions import normal_two_sided
from quarry.operators.moments import Moments, grouped_moments
from quarry.operators.ranking import running_totals

INTERCEPT = "(Intercept)"


def _linear(intercept: float, weights: dict[str, float]) -> Column:
    eta = F.lit(float(intercept))
    for name, w in weights.items():
        eta = eta + F.lit(float(w)) * F.col(name).cast("double")
    return eta


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


@dataclass
class LogisticModel:
    features: list[str]
    intercept: float
    weights: dict[str, float]
    std_errors: dict[str, float]
    null_deviance: float
    deviance: float

    @property
    def aic(self) -> float:
        return self.deviance + 2 * (len(self.features) + 1)

    def probability(self) -> Column:
        return sigmoid(_linear(self.intercept, self.weights))

    def table(self) -> list[tuple]:
        rows = []
        for term in [INTERCEPT] + self.features:
            est = self.intercept if term == INTERCEPT else self.weights[term]
            se = self.std_errors[term]
            z = est / se if se and se > 0 else None
            rows.append((term, est, se, z, normal_two_sided(z), self.null_deviance, self.deviance, self.aic))
        return rows


def logistic_fit(df: DataFrame, label: str, features: list[str], max_iter: int = 100, tol: float = 1e-10) -> LogisticModel:
    """Unpenalized logistic regression by iteratively reweighted least squares.

    Each iteration is one distributed pass; the assembled features are
    persisted (memory, spilling to disk) so the passes do not re-read the table.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(F.col(label).cast("double").alias("_label"), *[F.col(f).cast("double").alias(f) for f in features])
    )
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol="_label",
        maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
    )
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = glr.fit(assembled)
        summary = model.summary
        errors = list(summary.coefficientStandardErrors)
        null_deviance, deviance = float(summary.nullDeviance), float(summary.deviance)
    finally:
        assembled.unpersist()
    se = {f: errors[i] for i, f in enumerate(features)}
    se[INTERCEPT] = errors[-1]
    return LogisticModel(
        list(features), float(model.intercept), {f: float(w) for f, w in zip(features, model.coefficients)},
        se, null_deviance, deviance,
    )


@dataclass
class DiscriminantModel:
    """Two-class Gaussian discriminant with a shared covariance: log-odds is linear in x."""

    features: list[str]
    intercept: float
    weights: dict[str, float]

    def posterior(self) -> Column:
        return sigmoid(_linear(self.intercept, self.weights))


def _class_moments(df: DataFrame, label: str, features: list[str]) -> tuple[Moments, Moments]:
    parts = grouped_moments(df.withColumn("_y", F.col(label).cast("int")), features, ["_y"])
    empty = Moments.empty(features)
    return parts.get((0,), empty), parts.get((1,), empty)


def lda_fit(df: DataFrame, label: str, features: list[str]) -> DiscriminantModel:
    """Priors from class shares, class means, covariance pooled over n - 2 degrees of freedom."""
    m0, m1 = _class_moments(df, label, features)
    n = m0.n + m1.n
    pooled = (m0.comoment + m1.comoment) / (n - 2)
    diff = m1.mean - m0.mean
    try:
        w = np.linalg.solve(pooled, diff)
    except np.linalg.LinAlgError:
        w = np.linalg.pinv(pooled) @ diff
    intercept = -0.5 * float((m1.mean + m0.mean) @ w) + math.log(m1.n / m0.n)
    return DiscriminantModel(list(features), intercept, {f: float(w[i]) for i, f in enumerate(features)})


@dataclass
class NaiveBayesModel:
    features: list[str]
    log_prior: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    variances: tuple[np.ndarray, np.ndarray]

    @property
    def degenerate(self) -> bool:
        return bool(np.any(self.variances[0] <= 0) or np.any(self.variances[1] <= 0))

    def posterior(self) -> Column:
        if self.degenerate:
            return F.lit(None).cast("double")
        score = F.lit(self.log_prior[1] - self.log_prior[0])
        for i, f in enumerate(self.features):
            x = F.col(f).cast("double")
            for c, sign in ((1, 1.0), (0, -1.0)):
                mu, var = float(self.means[c][i]), float(self.variances[c][i])
                score = score + F.lit(sign) * (F.lit(-0.5 * math.log(2 * math.pi * var)) - (x - F.lit(mu)) ** 2 / F.lit(2 * var))
        return sigmoid(score)


def naive_bayes_fit(df: DataFrame, label: str, features: list[str]) -> NaiveBayesModel:
    """Gaussian naive Bayes with per-class means and sample variances."""
    m0, m1 = _class_moments(df, label, features)
    n = m0.n + m1.n
    var0 = np.diag(m0.comoment) / (m0.n - 1) if m0.n > 1 else np.zeros(len(features))
    var1 = np.diag(m1.comoment) / (m1.n - 1) if m1.n > 1 else np.zeros(len(features))
    return NaiveBayesModel(list(features), (math.log(m0.n / n), math.log(m1.n / n)), (m0.mean, m1.mean), (var0, var1))


def threshold_counts(df: DataFrame, score: Column, actual: Column, thresholds: list[float]) -> list[tuple]:
    """(threshold, tp, fp, tn, fn, error_rate, fpr, fnr) with 'positive' meaning score > threshold."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = score > F.lit(t)
        aggs += [
            F.count_if(pred & (actual == 1)).alias(f"tp{i}"), F.count_if(pred & (actual == 0)).alias(f"fp{i}"),
            F.count_if(~pred & (actual == 0)).alias(f"tn{i}"), F.count_if(~pred & (actual == 1)).alias(f"fn{i}"),
        ]
    row = df.agg(*aggs).first()
    out = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = row[f"tp{i}"], row[f"fp{i}"], row[f"tn{i}"], row[f"fn{i}"]
        n = tp + fp + tn + fn
        out.append((t, tp, fp, tn, fn, (fp + fn) / n if n else None,
                    fp / (fp + tn) if fp + tn else None, fn / (fn + tp) if fn + tp else None))
    return out


def _score_counts(df: DataFrame, score: Column, actual: Column) -> DataFrame:
    return df.where(score.isNotNull()).groupBy(score.alias("score")).agg(
        F.count_if(actual == 1).alias("pos"), F.count_if(actual == 0).alias("neg")
    )


def roc_points(df: DataFrame, score: Column, actual: Column) -> DataFrame:
    """True- and false-positive rates when every row with score >= s is called positive, per distinct s."""
    counts = _score_counts(df, score, actual)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = totals["p"] or 0, totals["n"] or 0
    cum = running_totals(counts, [("score", "desc")], {"pos": F.col("pos"), "neg": F.col("neg")})
    return cum.select(
        "score",
        (F.col("pos_through") / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"),
        (F.col("neg_through") / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"),
    )


def auc(df: DataFrame, score: Column, actual: Column) -> tuple[int, int, float | None]:
    """(n_pos, n_neg, AUC): the share of (positive, negative) pairs ranked correctly, ties counting one half."""
    counts = _score_counts(df, score, actual)
    cum = running_totals(counts, [("score", "asc")], {"neg": F.col("neg")})
    row = cum.agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
        F.sum(F.col("pos") * (F.col("neg_through") - F.col("neg") * 0.5)).alias("wins"),
    ).first()
    p, n = int(row["p"] or 0), int(row["n"] or 0)
    return p, n, (float(row["wins"]) / (p * n) if p and n else None)
