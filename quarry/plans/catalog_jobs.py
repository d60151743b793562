"""Grouped leaders over the tract gazetteer and the repository listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_rows, top_k
from quarry.operators.relational import argmax_by
from quarry.plans.common import output_folder, publish
from quarry.sources.readers import read_delimited
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import TRACTS, read_table


def top_land_area(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Batch job: the ``k`` states (as written) with the largest total tract land area."""
    folder = output_folder(spark, "top_land_area", out_dir)
    tracts = read_table(spark, data_dir, "tracts")
    land = tracts.groupBy(F.col("usps").alias("state")).agg(F.sum("aland").alias("land"))
    best = top_k(land, [F.col("land").desc_nulls_last(), F.col("state").asc_nulls_last()], k)
    result = best.select("rank", "state", "land")
    return publish(spark, result, folder, lambda d: F.concat_ws("\t", F.coalesce("state", F.lit("")), F.coalesce(F.col("land").cast("string"), F.lit(""))), order=[F.col("rank")])


def population_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: tracts, people, housing and land in each one-degree cell, from a tab-separated tract file."""
    path = f"{output_folder(spark, 'population_grid', out_dir)}/tracts"
    write_delimited(read_table(spark, data_dir, "tracts"), path)
    tracts = read_delimited(spark, path, TRACTS).dropDuplicates(["geoid"])
    cells = tracts.groupBy(F.floor("intptlat").cast("int").alias("lat"), F.floor("intptlong").cast("int").alias("lon")).agg(
        F.count("*").alias("n_tracts"), F.sum("pop10").alias("population"), F.sum("hu10").alias("housing"), F.sum("aland").alias("land"),
        F.sum(F.when(F.col("aland").isNotNull(), F.col("pop10"))).alias("on_land"))
    return cells.select("lat", "lon", "n_tracts", "population", "housing", "land",
                        F.try_divide(1e6 * F.col("on_land"), F.col("land").cast("double")).alias("density"))


POPULATION_GRID_SQL = """
WITH t AS (SELECT DISTINCT ON (geoid) * FROM tracts)
SELECT CAST(floor(intptlat) AS INTEGER) AS lat, CAST(floor(intptlong) AS INTEGER) AS lon, count(*) AS n_tracts,
       CAST(sum(pop10) AS BIGINT) AS population, CAST(sum(hu10) AS BIGINT) AS housing, CAST(sum(aland) AS BIGINT) AS land,
       1e6 * sum(pop10) FILTER (WHERE aland IS NOT NULL) / nullif(sum(aland), 0) AS density
FROM t GROUP BY 1, 2
"""


def language_groups(repos: DataFrame) -> DataFrame:
    """Per language: repository count, most-starred repository (ties to the smaller name) and its stars."""
    groups = repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_repos"), argmax_by(F.col("stars"), F.col("name")).alias("top")
    )
    return groups.select(
        "language", "n_repos", F.col("top.item").alias("top_repo"), (-F.col("top.neg_score")).alias("stars")
    )


def language_leaders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: per language, the repository count and the most-starred repository.

    One aggregate per language: the count and the arg-max merge as partial
    aggregates, so no language's repositories are ever gathered in one place.
    """
    folder = output_folder(spark, "language_leaders", out_dir)
    leaders = language_groups(read_table(spark, data_dir, "repos"))
    ranked = rank_rows(leaders, [("n_repos", "desc"), ("language", "asc_nulls_last")])
    result = ranked.select("rank", "language", "n_repos", "top_repo", "stars")

    def line(d):
        return F.format_string(
            "%s\t%d\t%s\t%s", F.coalesce("language", F.lit("")), F.col("n_repos"),
            F.coalesce("top_repo", F.lit("")), F.coalesce(F.col("stars").cast("string"), F.lit("")),
        )

    return publish(spark, result, folder, line, order=[F.col("rank")])


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 1..99 of tract land area from a mergeable quantile sketch."""
    from quarry.operators.sketches import approx_percentiles

    probs = [round(i / 100, 2) for i in range(1, 100)]
    tracts = read_table(spark, data_dir, "tracts").where(F.col("aland").isNotNull())
    qs = tracts.agg(approx_percentiles(F.col("aland"), probs, accuracy).alias("q"))
    return qs.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("q"))))


TOP_LAND_AREA_SQL = """
WITH g AS (SELECT usps AS state, CAST(sum(aland) AS BIGINT) AS land FROM tracts GROUP BY usps)
SELECT CAST(row_number() OVER (ORDER BY land DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank, state, land
FROM g ORDER BY rank LIMIT 10
"""

LANGUAGE_LEADERS_SQL = """
WITH g AS (
  SELECT language, count(*) AS n_repos,
         arg_min(name, (-stars, name)) FILTER (WHERE stars IS NOT NULL) AS top_repo,
         max(stars) AS stars
  FROM repos GROUP BY language
)
SELECT CAST(row_number() OVER (ORDER BY n_repos DESC, language ASC NULLS LAST) AS INTEGER) AS rank,
       language, n_repos, top_repo, stars
FROM g
"""
