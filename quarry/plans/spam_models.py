"""Spam classification of mail messages: logistic regression, discriminant analysis, naive Bayes.

Models are fitted on all messages unless a job says otherwise; each message
id appears once, and campaign copies under new ids count as messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classification as clf
from quarry.operators.sampling import exact_split
from quarry.plans.common import output_folder
from quarry.sources.readers import read_csv
from quarry.sources.tables import MAIL_FEATURES, MAIL_MESSAGES, read_table

THRESHOLDS = [0.5, 0.35, 0.17]
LABEL = "is_spam"
SEED = 1


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def spam_feature_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of each feature over spam and over other messages, from a CSV file without a header line."""
    path = f"{output_folder(spark, 'spam_feature_profile', out_dir)}/messages"
    messages(spark, data_dir).write.option("header", "false").csv(path)
    spam = F.col(LABEL) == 1
    sides = {"spam": spam, "other": ~spam}
    means = read_csv(spark, path, header=False, schema=MAIL_MESSAGES).agg(
        *[F.count_if(side).alias(f"n_{name}") for name, side in sides.items()],
        *[F.avg(F.when(side, F.col(f))).alias(f"{name}_{f}") for f in MAIL_FEATURES for name, side in sides.items()])
    rows = [F.struct(F.lit(f).alias("feature"), F.col("n_spam"), F.col(f"spam_{f}").alias("mean_spam"), F.col("n_other"),
                     F.col(f"other_{f}").alias("mean_other")) for f in MAIL_FEATURES]
    return means.select(F.inline(F.array(*rows)))


def _logistic(spark: SparkSession, data_dir: str) -> tuple[DataFrame, clf.LogisticModel]:
    rows = messages(spark, data_dir)
    return rows, clf.logistic_fit(rows, LABEL, MAIL_FEATURES)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors, z tests, deviances and AIC of the spam logistic model."""
    _, model = _logistic(spark, data_dir)
    return spark.createDataFrame(
        model.table(),
        "term string, estimate double, std_error double, z_value double, p_value double, "
        "null_deviance double, residual_deviance double, aic double",
    )


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of spam for every message under the logistic model."""
    rows, model = _logistic(spark, data_dir)
    return rows.select("msg_id", model.probability().alias("prob"))


def classify_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam decisions (probability strictly above the threshold) at each threshold."""
    rows, model = _logistic(spark, data_dir)
    scored = rows.select("msg_id", model.probability().alias("prob"))
    return scored.select("msg_id", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold"), "prob").select(
        "msg_id", "threshold", (F.col("prob") > F.col("threshold")).cast("int").alias("predicted")
    )


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts of predicted against actual labels at one threshold, zero cells included."""
    rows, model = _logistic(spark, data_dir)
    _, tp, fp, tn, fn, *_ = clf.threshold_counts(rows, model.probability(), F.col(LABEL), [threshold])[0]
    return spark.createDataFrame([(1, 1, tp), (1, 0, fp), (0, 0, tn), (0, 1, fn)], "predicted int, actual int, n bigint")


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, false-positive and false-negative rates of the logistic model at each threshold."""
    rows, model = _logistic(spark, data_dir)
    return spark.createDataFrame(
        clf.threshold_counts(rows, model.probability(), F.col(LABEL), THRESHOLDS),
        "threshold double, tp bigint, fp bigint, tn bigint, fn bigint, error_rate double, fpr double, fnr double",
    )


def lda_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of spam and the class under linear discriminant analysis."""
    rows = messages(spark, data_dir)
    model = clf.lda_fit(rows, LABEL, MAIL_FEATURES)
    post = model.posterior()
    return rows.select("msg_id", post.alias("posterior"), (post > 0.5).cast("int").alias("predicted"))


def naive_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of spam and the class under Gaussian naive Bayes."""
    rows = messages(spark, data_dir)
    model = clf.naive_bayes_fit(rows, LABEL, MAIL_FEATURES)
    post = model.posterior()
    return rows.select("msg_id", post.alias("posterior"), (post > 0.5).cast("int").alias("predicted"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the longest capital run as a spam score, one per distinct score."""
    rows = messages(spark, data_dir)
    return clf.roc_points(rows, F.col("capital_run_longest"), F.col(LABEL)).select(
        F.col("score").cast("int").alias("score"), "tpr", "fpr"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the longest capital run as a spam score."""
    p, n, area = clf.auc(messages(spark, data_dir), F.col("capital_run_longest"), F.col(LABEL))
    return spark.createDataFrame([(p, n, area)], "n_pos bigint, n_neg bigint, auc double")


def spam_classifier_report(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the three classifiers on a seeded half of the messages and report test errors per threshold."""
    rows = messages(spark, data_dir)
    n = rows.count()
    split = exact_split(rows, "msg_id", n // 2, seed)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    scores = {
        "logistic": clf.logistic_fit(train, LABEL, MAIL_FEATURES).probability(),
        "lda": clf.lda_fit(train, LABEL, MAIL_FEATURES).posterior(),
        "naive_bayes": clf.naive_bayes_fit(train, LABEL, MAIL_FEATURES).posterior(),
    }
    out = []
    for method, score in scores.items():
        _, _, area = clf.auc(test, score, F.col(LABEL))
        for t, tp, fp, tn, fn, err, fpr, fnr in clf.threshold_counts(test, score, F.col(LABEL), THRESHOLDS):
            out.append((method, t, tp, fp, tn, fn, err, fpr, fnr, area))
    return spark.createDataFrame(
        out, "method string, threshold double, tp bigint, fp bigint, tn bigint, fn bigint, "
        "error_rate double, fpr double, fnr double, auc double",
    )


ROC_AUC_SQL = """
WITH s AS (SELECT capital_run_longest AS score, is_spam AS y FROM mail_messages),
pos AS (SELECT score FROM s WHERE y = 1), neg AS (SELECT score FROM s WHERE y = 0)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) FROM pos p, neg q)
       / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS auc
"""

ROC_CURVE_SQL = """
WITH s AS (SELECT capital_run_longest AS score, is_spam AS y FROM mail_messages),
t AS (SELECT sum(y) AS p, sum(1 - y) AS n FROM s)
SELECT d.score, (SELECT count(*) FROM s WHERE s.score >= d.score AND y = 1) / t.p AS tpr,
       (SELECT count(*) FROM s WHERE s.score >= d.score AND y = 0) / t.n AS fpr
FROM (SELECT DISTINCT score FROM s) d, t
"""

SPAM_FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*) FILTER (WHERE is_spam = 1) AS n_spam, avg({f}) FILTER (WHERE is_spam = 1) AS mean_spam, "
    f"count(*) FILTER (WHERE is_spam <> 1) AS n_other, avg({f}) FILTER (WHERE is_spam <> 1) AS mean_other FROM mail_messages"
    for f in MAIL_FEATURES
)
