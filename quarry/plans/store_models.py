"""Store sales: descriptive statistics, the full linear model, its diagnostics and selection.

Rows equal in ``store_id`` are copies, so every job first keeps one row per
store. The sales model regresses ``sales`` on ten predictors, three of them
factors expanded to dummies for every level but the first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linear
from quarry.operators.features import Design, design_moments, learn_design, long_form
from quarry.operators.moments import grouped_moments
from quarry.operators.relational import replace_where
from quarry.operators.stats import exact_quantiles, histogram_counts, pairwise_correlation, summarize
from quarry.operators.subsets import best_subsets_by_group
from quarry.plans.common import output_folder
from quarry.sources.readers import read_headed_fields
from quarry.sources.sinks import write_headed_fields
from quarry.sources.tables import CARSEAT_STORES, read_table

NUMERIC = ["sales", "comp_price", "income", "advertising", "population", "price", "age", "education"]
PREDICTORS = ["comp_price", "income", "advertising", "population", "price", "shelve_loc", "age", "education", "urban", "us"]
FACTORS = ["shelve_loc", "urban", "us"]


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store (repeated rows of a store are exact copies, so a hash ``distinct`` suffices)."""
    return read_table(spark, data_dir, "carseat_stores").distinct()


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores complete in sales and the ten predictors."""
    return stores(spark, data_dir).dropna(subset=["sales"] + PREDICTORS)


def load_store_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store table by way of a text file whose header line names the columns; every value comes back as it was."""
    path = f"{output_folder(spark, 'load_store_table', out_dir)}/stores"
    write_headed_fields(read_table(spark, data_dir, "carseat_stores"), path)
    return read_headed_fields(spark, path, CARSEAT_STORES)


def summarize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, counts, extremes, quartiles and mean of each numeric store column."""
    return summarize(stores(spark, data_dir), NUMERIC)


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales counted in unit-width bins between floor(min) and ceil(max), empty bins included."""
    sales = stores(spark, data_dir).where(F.col("sales").isNotNull()).select("sales")
    row = sales.agg(F.min("sales").alias("lo"), F.max("sales").alias("hi")).first()
    if row["lo"] is None:
        return spark.createDataFrame([], "lower double, upper double, n bigint")
    lower = math.floor(row["lo"])
    n_bins = max(math.ceil(row["hi"]), lower + 1) - lower
    counts = sales.groupBy(histogram_counts(F.col("sales"), lower, n_bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(F.col("id").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        (F.col("bin") + lower).cast("double").alias("lower"),
        (F.col("bin") + lower + 1).cast("double").alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def mean_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store count and mean sales per shelf location, as written."""
    return stores(spark, data_dir).groupBy("shelve_loc").agg(
        F.count(F.lit(1)).alias("n"), F.avg("sales").alias("mean_sales")
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stores with the smallest id."""
    return stores(spark, data_dir).orderBy("store_id").limit(n)


def correlate_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of sales with each numeric column, over rows where both are present."""
    df = stores(spark, data_dir)
    cols = NUMERIC[1:]
    aggs = []
    for i, c in enumerate(cols):
        n, r = pairwise_correlation(F.col("sales"), F.col(c))
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    row = df.agg(*aggs).first()
    return spark.createDataFrame([(c, row[f"n{i}"], row[f"r{i}"]) for i, c in enumerate(cols)], "column string, n bigint, r double")


def design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores(spark, data_dir).dropna(subset=PREDICTORS)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form model matrix: numeric predictors and factor dummies per store."""
    rows = design_rows(spark, data_dir)
    design = learn_design(rows, PREDICTORS, FACTORS)
    return long_form(rows, "store_id", design.columns())


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, the US dummy and their product, the interaction of a price-by-country model."""
    rows = stores(spark, data_dir).where(F.col("price").isNotNull() & F.col("us").isNotNull())
    us_yes = (F.col("us") == "Yes").cast("double")
    return rows.select(
        "store_id", F.col("price").cast("double").alias("price"), us_yes.alias("us_yes"),
        (F.col("price").cast("double") * us_yes).alias("price_x_us_yes"),
    )


def split_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed split of stores from their training flag."""
    return stores(spark, data_dir).select(
        "store_id", F.when(F.col("in_train"), "train").otherwise("test").alias("split")
    )


def _fit(rows: DataFrame) -> tuple[Design, linear.LinearFit]:
    design = learn_design(rows, PREDICTORS, FACTORS)
    moments = design_moments(rows, design, ["sales"])
    return design, linear.fit_ols(moments, "sales", design.terms())


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error, t and p-value of each term of the full sales model."""
    _, fit = _fit(model_rows(spark, data_dir))
    return spark.createDataFrame(
        fit.coefficient_table(), "term string, estimate double, std_error double, t_value double, p_value double"
    )


def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSS, error variance, R squared, adjusted R squared and the overall F test of the sales model."""
    _, fit = _fit(model_rows(spark, data_dir))
    f, fp = fit.f_test()
    return spark.createDataFrame(
        [(int(fit.n), fit.p, fit.rss, fit.sigma2, fit.r2, fit.adj_r2, f, fp)],
        "n bigint, p int, rss double, sigma2 double, r2 double, adj_r2 double, f_stat double, f_p_value double",
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    design, fit = _fit(rows.where(F.col("in_train")))
    return rows.select(
        "store_id", F.when(F.col("in_train"), "train").otherwise("test").alias("split"),
        F.col("sales").cast("double").alias("sales"), fit.prediction(design.columns()).alias("prediction"),
    )


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales model fitted on the flagged training stores, scoring every complete store."""
    return _scored(spark, data_dir).select("store_id", "split", "prediction")


def holdout_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the training-store model on training, test and all rows."""
    err = _scored(spark, data_dir).select("split", ((F.col("sales") - F.col("prediction")) ** 2).alias("se"))
    rows = err.rollup("split").agg(F.count(F.lit(1)).alias("n"), F.avg("se").alias("mse")).collect()
    got = {(r["split"] if r["split"] is not None else "all"): (r["n"], r["mse"]) for r in rows}
    out = [(s, *(got.get(s, (0, None)))) for s in ("train", "test", "all")]
    return spark.createDataFrame(out, "split string, n bigint, mse double")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value, residual, leverage and standardized residual of each store under the full model."""
    rows = model_rows(spark, data_dir)
    design, fit = _fit(rows)
    cols = design.columns()
    sigma = math.sqrt(fit.sigma2) if fit.sigma2 else None
    scored = rows.select(
        "store_id", F.col("sales").cast("double").alias("sales"),
        fit.prediction(cols).alias("fitted"), fit.leverage(cols).alias("leverage"),
    ).withColumn("residual", F.col("sales") - F.col("fitted"))
    std = F.when((F.col("leverage") < 1.0 - 1e-12) & F.lit(sigma is not None),
                 F.col("residual") / (F.lit(sigma or 1.0) * F.sqrt(F.lit(1.0) - F.col("leverage"))))
    return scored.select("store_id", "fitted", "residual", "leverage", std.alias("std_residual"))


SCENARIO_CONSTANTS = {"advertising": 15.0, "population": 500.0, "price": 50.0, "age": 30.0, "education": 10.0}


def sales_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sales per shelf location with other inputs at constants, the mean or the median."""
    rows = model_rows(spark, data_dir)
    design, fit = _fit(rows)
    mean_comp = rows.agg(F.avg("comp_price")).first()[0]
    median_income = exact_quantiles(rows, ["income"], [0.5])["income"][0]
    scenarios = []
    for level in ("Bad", "Good", "Medium"):
        values = {"comp_price": mean_comp, "income": median_income, **SCENARIO_CONSTANTS}
        pred = fit.intercept
        for term in fit.kept:
            if term in values:
                x = values[term]
            elif term.startswith("shelve_loc"):
                x = 1.0 if term == f"shelve_loc{level}" else 0.0
            elif term.startswith("urban"):
                x = 1.0 if term == "urbanYes" else 0.0
            elif term.startswith("us"):
                x = 1.0 if term == "usYes" else 0.0
            else:
                x = 0.0
            pred += fit.slopes[term] * x
        scenarios.append((level, float(pred)))
    return spark.createDataFrame(scenarios, "shelve_loc string, prediction double")


def predict_scenarios_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sales of every store at each shelf location, with the usual competitor price and income."""
    rows = model_rows(spark, data_dir)
    design, fit = _fit(rows)
    usual = {"comp_price": rows.agg(F.avg("comp_price")).first()[0], "income": exact_quantiles(rows, ["income"], [0.5])["income"][0]}
    scenarios = stores(spark, data_dir).withColumns({c: F.lit(v).cast("double") for c, v in usual.items()})
    levels = F.explode(F.array(*[F.lit(level) for level in ("Bad", "Good", "Medium")]))
    return scenarios.withColumn("shelve_loc", levels).select(
        F.col("store_id").alias("scenario"), "shelve_loc", fit.prediction(design.columns()).alias("prediction"))


PRICE_CASES = ("own", "50", "150", "250", "350", "450")


def clamp_negative_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-store predictions at several prices, with negative ones set to zero before they are scored."""
    rows = model_rows(spark, data_dir)
    design, fit = _fit(rows.where(F.col("in_train")))
    cases = rows.where(~F.col("in_train")).withColumn("price_case", F.explode(F.array(*[F.lit(c) for c in PRICE_CASES])))
    priced = cases.withColumn("price", F.coalesce(F.col("price_case").try_cast("int"), F.col("price")))
    scored = priced.select("price_case", "sales", fit.prediction(design.columns()).alias("prediction"))
    clamped = replace_where(scored.withColumn("below", F.col("prediction") < 0), "prediction", F.col("below"), 0.0)
    found = {r["price_case"]: r for r in clamped.groupBy("price_case").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("below").alias("n_clamped"), F.avg("prediction").alias("mean"),
        F.avg((F.col("sales") - F.col("prediction")) ** 2).alias("mse")).collect()}
    out = [(c, r["n"], r["n_clamped"], r["mean"], r["mse"] if c == "own" else None) if (r := found.get(c)) else (c, 0, 0, None, None)
           for c in PRICE_CASES]
    return spark.createDataFrame(out, "price_case string, n bigint, n_clamped bigint, mean_prediction double, mse double")


def stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way stepwise search over whole terms, from the full model, while AIC falls."""
    rows = model_rows(spark, data_dir)
    design = learn_design(rows, PREDICTORS, FACTORS)
    moments = design_moments(rows, design, ["sales"])
    groups = dict(design.term_groups())
    n = moments.n

    def aic(present: list[str]) -> float:
        terms = [t for p in PREDICTORS if p in present for t in groups[p]]
        fit = linear.fit_ols(moments, "sales", terms)
        return n * math.log(fit.rss / n) + 2 * fit.p

    present = list(PREDICTORS)
    current = aic(present)
    steps = [(0, "start", None, current)]
    while True:
        moves = []
        for p in PREDICTORS:
            if p in present:
                moves.append((aic([q for q in present if q != p]), 0, PREDICTORS.index(p), "drop", p))
        for p in PREDICTORS:
            if p not in present:
                moves.append((aic(present + [p]), 1, PREDICTORS.index(p), "add", p))
        if not moves:
            break
        best = min(moves, key=lambda m: (m[0], m[2], m[1]))
        if not best[0] < current:
            break
        current = best[0]
        present = [q for q in present if q != best[4]] if best[3] == "drop" else present + [best[4]]
        steps.append((len(steps), best[3], best[4], current))
    return spark.createDataFrame(steps, "step int, action string, term string, aic double")


def subset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best training subset of each size over the model terms, with its test error."""
    rows = model_rows(spark, data_dir)
    design = learn_design(rows, PREDICTORS, FACTORS)
    terms = sorted(design.terms(), key=lambda t: t not in PREDICTORS)  # numeric columns, then dummies
    cols = {"sales": F.col("sales").cast("double"), **design.columns()}
    parts = grouped_moments(rows, cols, ["in_train"])
    from quarry.operators.moments import Moments

    train = parts.get((True,), Moments.empty(list(cols)))
    test = parts.get((False,), Moments.empty(list(cols)))
    best = best_subsets_by_group(spark, {"train": train}, "sales", terms)["train"]
    out = []
    for size in sorted(best):
        rss, idx = best[size]
        chosen = [terms[i] for i in idx]
        fit = linear.fit_ols(train, "sales", chosen)
        mse = linear.squared_error_on(test, "sales", fit) / test.n if test.n else None
        out.append((size, chosen, fit.rss, mse))
    return spark.createDataFrame(out, "size int, variables array<string>, train_rss double, test_mse double")


_STORES_SQL = "(SELECT DISTINCT ON (store_id) * FROM carseat_stores)"

MEAN_BY_LEVEL_SQL = f"SELECT shelve_loc, count(*) AS n, avg(sales) AS mean_sales FROM {_STORES_SQL} GROUP BY shelve_loc"

FIRST_ROWS_SQL = f"SELECT * FROM {_STORES_SQL} ORDER BY store_id LIMIT 10"

SPLIT_BY_FLAG_SQL = f"SELECT store_id, CASE WHEN in_train THEN 'train' ELSE 'test' END AS split FROM {_STORES_SQL}"

INTERACTION_TERMS_SQL = f"""
SELECT store_id, CAST(price AS DOUBLE) AS price, CAST(CASE WHEN us = 'Yes' THEN 1 ELSE 0 END AS DOUBLE) AS us_yes,
       CAST(price AS DOUBLE) * CAST(CASE WHEN us = 'Yes' THEN 1 ELSE 0 END AS DOUBLE) AS price_x_us_yes
FROM {_STORES_SQL} WHERE price IS NOT NULL AND us IS NOT NULL
"""

HISTOGRAM_BINS_SQL = f"""
WITH s AS (SELECT sales FROM {_STORES_SQL} WHERE sales IS NOT NULL),
r AS (SELECT CAST(floor(min(sales)) AS BIGINT) AS lo, greatest(CAST(ceil(max(sales)) AS BIGINT), CAST(floor(min(sales)) AS BIGINT) + 1) AS hi FROM s),
b AS (SELECT lo + i AS lower FROM r, range(0, (SELECT hi - lo FROM r)) t(i)),
c AS (SELECT greatest(CAST(ceil(sales) AS BIGINT) - (SELECT lo FROM r) - 1, 0) + (SELECT lo FROM r) AS lower, count(*) AS n FROM s GROUP BY 1)
SELECT CAST(b.lower AS DOUBLE) AS lower, CAST(b.lower + 1 AS DOUBLE) AS upper, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c ON b.lower = c.lower
"""

CORRELATE_WITH_TARGET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE sales IS NOT NULL AND {c} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE sales IS NOT NULL AND {c} IS NOT NULL) >= 2 THEN corr(sales, {c}) END AS r "
    f"FROM {_STORES_SQL}"
    for c in NUMERIC[1:]
)

SUMMARIZE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{'double' if c == 'sales' else 'int'}' AS type, count({c}) AS n, "
    f"count(*) - count({c}) AS n_null, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM {_STORES_SQL}"
    for c in NUMERIC
)

_DESIGN_ROWS_SQL = f"(SELECT * FROM {_STORES_SQL} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in PREDICTORS) + ")"

DESIGN_MATRIX_SQL = "\nUNION ALL\n".join(
    [f"SELECT store_id, '{c}' AS term, CAST({c} AS DOUBLE) AS value FROM {_DESIGN_ROWS_SQL}" for c in PREDICTORS if c not in FACTORS]
    + [
        f"SELECT store_id, '{f}' || lv AS term, CAST(CASE WHEN {f} = lv THEN 1 ELSE 0 END AS DOUBLE) AS value "
        f"FROM {_DESIGN_ROWS_SQL}, (SELECT DISTINCT {f} AS lv FROM {_DESIGN_ROWS_SQL} "
        f"WHERE {f} > (SELECT min({f}) FROM {_DESIGN_ROWS_SQL}))"
        for f in FACTORS
    ]
)

LOAD_STORE_TABLE_SQL = "SELECT * FROM carseat_stores"
