"""Quantiles, running sums, splits, folds and the bootstrap."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_rows, running_totals
from quarry.operators.sampling import assign_folds, bootstrap_replicate_means, exact_split
from quarry.operators.stats import exact_quantiles
from quarry.plans import player_models


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 500), np.full(300, 7)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert np.allclose(got, np.quantile(values, probs))


def test_iqr_fence_example(spark, scratch_dir):
    # Made-up player rows for the test: salaries 1, 2, 3, 4, 100 and one missing.
    rows = [(i, None if i > 5 else float(v)) for i, v in enumerate([1, 2, 3, 4, 100, 0], start=1)]
    full = [(pid, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, "A", "E", 1, 1, 1, sal, "A") for pid, sal in rows]
    from quarry.sources.tables import PLAYER_SEASONS

    spark.createDataFrame(full, PLAYER_SEASONS).write.parquet(f"{scratch_dir}/player_seasons.parquet")
    got = player_models.iqr_outliers(spark, scratch_dir).collect()
    assert [(r["player_id"], r["fence"]) for r in got] == [(5, 7.0)]


def test_running_totals_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("w"))
    a = {r["k"]: r["w_through"] for r in running_totals(df.repartition(1), [("k", "asc")], {"w": F.col("w")}).collect()}
    b = {r["k"]: r["w_through"] for r in running_totals(df.repartition(13), [("k", "asc")], {"w": F.col("w")}, 5).collect()}
    expected = np.cumsum([k % 7 for k in range(1000)])
    assert a == b == {k: int(expected[k]) for k in range(1000)}


def test_rank_rows_descending(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 3)], "w string, n bigint")
    got = {r["w"]: r["rank"] for r in rank_rows(df, [("n", "desc"), ("w", "asc")]).collect()}
    assert got == {"b": 1, "a": 2, "c": 3}


def test_exact_split_size_and_partition_independence(spark):
    df = spark.range(2001).withColumnRenamed("id", "pid")
    one = {r["pid"]: r["split"] for r in exact_split(df.repartition(1), "pid", 1000, seed=4).collect()}
    seven = {r["pid"]: r["split"] for r in exact_split(df.repartition(7), "pid", 1000, seed=4).collect()}
    assert one == seven
    assert sum(v == "train" for v in one.values()) == 1000


def test_folds_are_deterministic_and_balanced(spark):
    df = spark.range(5000).withColumnRenamed("id", "pid")
    one = {r["pid"]: r["fold"] for r in assign_folds(df.repartition(1), "pid", 10, 2).collect()}
    seven = {r["pid"]: r["fold"] for r in assign_folds(df.repartition(7), "pid", 10, 2).collect()}
    assert one == seven
    sizes = np.bincount(list(one.values()), minlength=11)[1:]
    assert set(one.values()) == set(range(1, 11))
    assert np.all(np.abs(sizes - 500) <= 5 * math.sqrt(500))


def test_bootstrap_is_seeded_and_close_to_theory(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(10, 2, 400)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(x)], "id long, x double")
    a = bootstrap_replicate_means(df.repartition(1), "x", 2000, 9).orderBy("replicate").collect()
    b = bootstrap_replicate_means(df.repartition(6), "x", 2000, 9).orderBy("replicate").collect()
    assert [r["mean"] for r in a] == [r["mean"] for r in b]
    means = np.array([r["mean"] for r in a])
    s = x.std(ddof=1) / math.sqrt(len(x))
    assert abs(means.std(ddof=1) - s) <= 0.1 * s
    assert abs(means.mean() - x.mean()) <= 0.1 * s


def test_bootstrap_jobs_meet_tolerances(spark, sf):
    salary = np.array([r[0] for r in player_models.players(spark, sf).where("salary is not null").select("salary").collect()])
    s = salary.std(ddof=1) / math.sqrt(len(salary))
    row = player_models.bootstrap_mean(spark, sf).first()
    assert abs(row["se"] - s) <= 0.1 * s and abs(row["bias"]) <= 0.1 * s
    ci = player_models.bootstrap_ci(spark, sf).first()
    m = salary.mean()
    assert abs(ci["lower"] - (m - 1.96 * s)) <= 0.35 * s and abs(ci["upper"] - (m + 1.96 * s)) <= 0.35 * s


def test_train_test_split_job(spark, sf):
    got = player_models.train_test_split(spark, sf).toPandas()
    n = player_models.complete_rows(spark, sf).count()
    assert len(got) == n and (got["split"] == "train").sum() == n // 2
